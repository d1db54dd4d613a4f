"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from churnline.reports.traffic import approx_distinct_customers, approx_heavy_senders
from churnline.reports.usage import USAGE_METRICS, PERCENTILES, approx_usage_quantiles
from churnline.sql_statements import load_statement
from tests.support import data_folder, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module", params=["sf0.001", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def senders(folder) -> list[tuple]:
    records = connect_duckdb(folder).sql(load_statement("message_records"))
    return (
        records.filter("customer_id IS NOT NULL")
        .select("sent_at::DATE, customer_id")
        .fetchall()
    )


def test_distinct_customers_within_error_bounds(spark, folder, senders):
    ids_by_period = defaultdict(list)
    for day, customer_id in senders:
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]:
            ids_by_period[period].append(customer_id)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_distinct_customers(spark, folder))
    }
    assert actual == {
        period: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for period, ids in ids_by_period.items()
    }


def test_heavy_senders_within_error_bounds(spark, folder, senders):
    exact_counts = Counter(customer_id for _, customer_id in senders)
    total = len(senders)
    actual = collect_sorted_rows(approx_heavy_senders(spark, folder))
    heavy_hitters = {
        customer_id
        for customer_id, count in exact_counts.items()
        if count > 0.01 * total
    }
    assert heavy_hitters and heavy_hitters <= {row[0] for row in actual}
    for customer_id, estimate, keyed_messages in actual:
        assert exact_counts[customer_id] >= 0.005 * total
        assert abs(estimate - exact_counts[customer_id]) <= 0.001 * total
        assert keyed_messages == total


def test_usage_quantiles_within_error_bounds(spark, folder):
    agg_exprs = ", ".join(
        f"list({name}::DOUBLE) FILTER ({name} IS NOT NULL)" for name in USAGE_METRICS
    )
    usage_by_plan = connect_duckdb(folder).sql(f"""SELECT plan_type, {agg_exprs}
            FROM usage_data LEFT JOIN ({load_statement("latest_subscriptions")}) USING (customer_id)
            WHERE customer_id IS NOT NULL GROUP BY plan_type""")
    exact_values = {
        (plan, metric): np.array(values)
        for plan, *columns in usage_by_plan.fetchall()
        for metric, values in zip(USAGE_METRICS, columns)
        if values
    }
    actual = collect_sorted_rows(approx_usage_quantiles(spark, folder))
    assert (
        len({row[:3] for row in actual})
        == len(actual)
        == len(exact_values) * len(PERCENTILES)
    )
    for plan, metric, percentile, value_count, estimate in actual:
        values = exact_values[plan, metric]
        assert value_count == len(values) and estimate in values
        assert (values <= estimate).mean() >= percentile / 100 - 0.005
        assert (values < estimate).mean() <= percentile / 100 + 0.005


@pytest.mark.parametrize(
    "query", [approx_distinct_customers, approx_heavy_senders, approx_usage_quantiles]
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, data_folder(tmp_path)).collect() == []
