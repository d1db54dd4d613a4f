"""Catalog of named queries, each run on a data folder as `query(spark, folder)`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnline.jobs import (
    chains,
    export,
    file_load,
    lookups,
    maintenance,
    migration,
    quarantine,
    registry,
)
from churnline.ml import discounts, lookalikes, pricing, ratios, risk, segments
from churnline.plans import churn_view
from churnline.reports import (
    associations,
    churn_rates,
    delivery,
    integrity,
    messages,
    quality,
    retention,
    traffic,
    usage,
)
from churnline.streaming import (
    alerts,
    live_analysis,
    monitors,
    profiles,
    resends,
    scoring,
    tables,
    watch_folder,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        chains.files_to_churn_analysis,
        chains.array_files_to_json,
        export.export_customer_records,
        file_load.files_to_topic,
        file_load.lines_to_topic,
        file_load.file_load_report,
        file_load.failed_json_lines,
        lookups.customer_lookup_layout,
        lookups.churn_lookup_layout,
        lookups.error_log_summary,
        maintenance.cascade_delete_customers,
        maintenance.upsert_customers,
        maintenance.remove_replayed_rows,
        migration.migrate_stored_tables,
        quarantine.quarantine_messages,
        quarantine.reprocess_quarantine,
        registry.registry_insert_users,
        registry.registry_insert_projects,
        registry.registry_scan_users,
        registry.restrict_delete_users,
        alerts.stream_churn_transitions,
        alerts.stream_billing_changes,
        live_analysis.stream_refresh_churn_analysis,
        monitors.stream_hourly_churn,
        monitors.stream_quality_monitor,
        monitors.stream_load_runs,
        profiles.stream_to_json,
        profiles.stream_replay_from_start,
        resends.stream_drop_resends,
        scoring.stream_churn_scoring,
        tables.stream_to_tables,
        tables.stream_to_tables_keep_keyless,
        watch_folder.stream_watch_folder,
        churn_view.churn_analysis,
        churn_view.churn_analysis_current,
        churn_view.view_fanout_audit,
        associations.churn_correlations,
        associations.churn_category_tests,
        associations.churn_risk_combinations,
        churn_rates.churn_rate_cube,
        churn_rates.revenue_lost_to_churn,
        churn_rates.churn_by_support_experience,
        churn_rates.churn_by_payment_behaviour,
        delivery.daily_load_balance,
        delivery.reconcile_files_with_topic,
        delivery.topic_partition_audit,
        integrity.check_foreign_keys,
        integrity.check_table_rules,
        messages.customer_key_conflicts,
        messages.parse_records,
        messages.batch_table_counts,
        messages.distinct_customer_profiles,
        messages.plan_history,
        messages.normalize_records,
        quality.record_field_profile,
        quality.schema_drift_report,
        quality.flag_value_audit,
        quality.incoming_data_drift,
        retention.churn_survival_curve,
        retention.customer_lifetime_value,
        retention.cohort_retention,
        retention.plan_migration_matrix,
        retention.retention_call_list,
        retention.network_quality_ranking,
        traffic.approx_distinct_customers,
        traffic.approx_heavy_senders,
        usage.monthly_usage_trend,
        usage.usage_drop_alerts,
        usage.approx_usage_quantiles,
        discounts.discount_retention_effect,
        lookalikes.nearest_churned_customer,
        pricing.expected_monthly_charges,
        ratios.churn_odds_ratios,
        ratios.churn_hazard_ratios,
        risk.churn_risk_scores,
        risk.churn_model_lift,
        risk.churn_risk_explanations,
        segments.usage_segments,
    )
}
