"""The churn analysis view: customers joined with their five child tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnline.model.record import CUSTOMER_KEY
from churnline.model.tables import (
    CHILD_TABLES,
    CUSTOMER_FIELDS,
    CUSTOMER_TABLES,
    CUSTOMERS,
    Table,
)
from churnline.operators.joins import union_all
from churnline.operators.records import drop_null_keys
from churnline.operators.skew import MAX_BUCKETS, SALT_COLUMN, get_target_bucket_rows
from churnline.plans.current import current_values
from churnline.storage import Data, TableStore, open_store

VIEW_NAME = "churn_analysis"

# The columns of the view, in order.
VIEW_COLUMNS = (
    "customer_id",
    "age",
    "gender",
    "location",
    "plan_type",
    "tenure_months",
    "monthly_charges",
    "total_call_minutes",
    "data_usage_gb",
    "customer_service_calls",
    "customer_feedback_score",
    "payment_failures",
    "device_type",
    "multiple_lines",
    "family_plan",
    "premium_support",
    "churn",
)
VIEW_CATEGORICAL_COLUMNS = tuple(
    name
    for name in VIEW_COLUMNS[1:-1]
    if CUSTOMER_FIELDS[name].type in ("string", "boolean")
)
VIEW_NUMERIC_COLUMNS = tuple(
    name for name in VIEW_COLUMNS[1:-1] if name not in VIEW_CATEGORICAL_COLUMNS
)

# Row count column name for each table: subscription_rows, usage_rows and so on.
ROW_COUNT_COLUMNS = {
    table: table.key.replace("_id", "_rows") for table in CUSTOMER_TABLES
}


def churn_analysis(spark: SparkSession, data: Data) -> DataFrame:
    """Left join customers to all child tables and register the result as a temporary view.

    Columns are null where a table has no row for the customer. Child rows are not deduplicated, so
    a customer loaded n times fans out to n^5 rows; `churn_analysis_current` returns one.
    """
    store = open_store(spark, data)
    tables = {table: store.read(table) for table in CUSTOMER_TABLES}
    view_df = _join_with_salting(
        tables, find_skewed_customers(tables, get_target_bucket_rows(spark))
    )
    view_df.createOrReplaceTempView(VIEW_NAME)
    return view_df


def churn_analysis_current(spark: SparkSession, data: Data) -> DataFrame:
    """Return the view with one row per customer, so repeated loads don't distort an analysis."""
    return current_values(open_store(spark, data), VIEW_COLUMNS[1:])


def view_fanout_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Find customers with join fan-out or missing child rows from repeated or partial loads."""
    store = open_store(spark, data)
    count_columns = [ROW_COUNT_COLUMNS[table] for table in CHILD_TABLES]
    min_rows, max_rows = (
        f"{func}({', '.join(count_columns)})" for func in ("least", "greatest")
    )
    view_rows = " * ".join(
        f"CAST(greatest({name}, 1) AS decimal(38,0))" for name in count_columns
    )
    return (
        count_rows_per_customer(store)
        .filter(f"customer_rows > 0 AND ({min_rows} != 1 OR {max_rows} != 1)")
        .selectExpr(
            CUSTOMER_KEY,
            *count_columns,
            f"{view_rows} AS view_rows",
            f"{min_rows} != {max_rows} AS uneven",
        )
    )


def count_rows_per_customer(store: TableStore) -> DataFrame:
    """Count rows per table for every customer id found in any of the six tables."""
    return _count_rows({table: store.read(table) for table in CUSTOMER_TABLES})


def join_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Build the view with five unsalted joins, shuffling each table once unless it is bucketed."""
    view_df = tables[CUSTOMERS]
    for table in CHILD_TABLES:
        view_df = view_df.join(tables[table], CUSTOMER_KEY, "left")
    return view_df.selectExpr(*VIEW_COLUMNS)


def _count_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    keys_df = union_all(
        tables[t].selectExpr(CUSTOMER_KEY, f"{i} AS source")
        for i, t in enumerate(tables)
    )
    count_aggs = [
        F.expr(f"count_if(source = {i}) AS {ROW_COUNT_COLUMNS[t]}")
        for i, t in enumerate(tables)
    ]
    return drop_null_keys(keys_df).groupBy(CUSTOMER_KEY).agg(*count_aggs)


def find_skewed_customers(
    tables: Mapping[Table, DataFrame], bucket_size: int
) -> DataFrame:
    """Find customers with more than `bucket_size` view rows.

    Returns each customer's bucket count (`pieces`) and largest child table index (`largest`).
    Uses exact counts rather than a sample: just 40 rows per table fan out to 100 million.
    """
    counts_df = _count_rows({table: tables[table] for table in CHILD_TABLES})
    factors = [f"greatest({ROW_COUNT_COLUMNS[table]}, 1)" for table in CHILD_TABLES]
    view_rows = " * ".join(["1D", *factors])
    max_rows = f"greatest({', '.join(factors)})"
    return counts_df.filter(f"{view_rows} > {bucket_size}").selectExpr(
        CUSTOMER_KEY,
        f"int(ceil(least({view_rows} / {bucket_size}, {max_rows}, {MAX_BUCKETS}))) AS pieces",
        f"array_position(array({', '.join(factors)}), {max_rows}) - 1 AS largest",
    )


def _join_with_salting(
    tables: Mapping[Table, DataFrame], skewed_df: DataFrame
) -> DataFrame:
    """Join the tables, salting each skewed customer's largest table and replicating the others.

    Spark broadcasts `skewed_df` once runtime statistics show it is small. A customer filter is
    pushed down to both the counts and the tables.
    """
    num_buckets = F.coalesce("pieces", F.lit(1))
    all_salts = F.sequence(F.lit(0), num_buckets - 1)

    view_df = (
        tables[CUSTOMERS]
        .join(skewed_df, CUSTOMER_KEY, "left")
        .withColumn(SALT_COLUMN, F.explode(all_salts))
    )
    # AQE sizes tasks by input. A fixed partition count stops it coalescing buckets that fan out.
    num_partitions = int(view_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    view_df = view_df.repartition(num_partitions, CUSTOMER_KEY, SALT_COLUMN)
    for index, table in enumerate(CHILD_TABLES):
        is_salted = F.col("largest").eqNullSafe(index)
        row_salt = F.array(F.pmod(F.hash(table.key), num_buckets))
        salts = F.when(is_salted, row_salt).otherwise(all_salts)
        child_df = (
            tables[table]
            .join(skewed_df, CUSTOMER_KEY, "left")
            .withColumn(SALT_COLUMN, F.explode(salts))
        )
        # Drop empty salt buckets so they aren't mistaken for a customer with no child rows.
        view_df = view_df.join(
            child_df.drop("pieces", "largest"), [CUSTOMER_KEY, SALT_COLUMN], "left"
        ).filter(F.col(table.key).isNotNull() | ~is_salted)
    return view_df.selectExpr(*VIEW_COLUMNS)
