"""Approximate dashboard metrics that use sketches to avoid shuffling every key."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import (
    hours_between,
    truncate_to_month,
    in_trailing_window,
)
from parcelloom.operators.records import (
    create_placeholder_groups,
    with_email_key,
    union_by_name,
)
from parcelloom.plans.events import HOME_MODE, POINT_MODES, read_deliveries
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import read_table
from parcelloom.workspace import resolve_output_folder

# 2^15 HyperLogLog registers: 32 KiB per sketch, for a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
REACH_WINDOWS = (1, 12, 24, 36)
SKETCH_BRANCHES = 1000


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_LG_CONFIG_K
    )


def _hll_union_estimate(sketches: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Union it with itself so the
    # estimate depends only on the set of values.
    merged = F.hll_union_agg(sketches)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_purchase_frequency(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Estimate orders, customers and their ratio per country; a null country is the grand total."""
    sketches = (
        read_deliveries(spark, data_dir, "event_country")
        .filter(in_trailing_window("first_event_date", run_date, months))
        .groupBy("event_country")
        .agg(
            _distinct_sketch("shipping_id").alias("orders"),
            _distinct_sketch("recipient_email").alias("customers"),
        )
        .withColumn("event_country", F.explode(F.array("event_country", F.lit(None))))
    )
    return (
        union_by_name(
            sketches, create_placeholder_groups(spark, "event_country", [None])
        )
        .groupBy("event_country")
        .agg(
            _hll_union_estimate(F.col("orders")).alias("total_orders"),
            _hll_union_estimate(F.col("customers")).alias("unique_customers"),
        )
        .withColumn(
            "average_order_frequency", F.try_divide("total_orders", "unique_customers")
        )
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each month's active customers over every trailing window from monthly sketches."""
    month_offsets = F.sequence(F.lit(0), F.lit(max(REACH_WINDOWS) - 1))
    reach_aggs = [
        _hll_union_estimate(F.when(F.col("age") < n, F.col("customers"))).alias(
            f"reach_{n}"
        )
        for n in REACH_WINDOWS
    ]
    return (
        sketches.withColumn("age", F.explode(month_offsets))
        .groupBy(F.add_months("month", "age").alias("month"), "delivery_mode")
        .agg(F.min("age").alias("age"), *reach_aggs)
        .filter(F.col("age") == 0)
        .drop("age")
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate active customers per month and delivery mode over 1, 12, 24 and 36 months.

    Writes one bounded-size sketch per month and mode to `output`. No email addresses are stored.
    """
    deliveries = read_deliveries(spark, data_dir, "first_event_date")
    sketches = (
        with_email_key(deliveries, "recipient_email")
        .filter(F.col("delivery_mode").isin(*POINT_MODES, HOME_MODE))
        .groupBy(truncate_to_month("first_event_date").alias("month"), "delivery_mode")
        .agg(_distinct_sketch("email_key").alias("customers"))
    )
    output_dir = resolve_output_folder(spark, output, "approx_rolling_reach")
    return estimate_customer_reach(write_parquet(sketches, output_dir))


def approx_delivery_time_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 hours from first event to delivery, by country and mode.

    Each estimate is an observed duration with a relative rank error of at most `rank_error`.
    """
    levels = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    group_cols = ["recipient_country", "delivery_mode"]
    quantiles = F.percentile_approx(
        "hours", list(levels.values()), ceil(1 / rank_error)
    )
    return (
        read_deliveries(spark, data_dir, "numero_colis")
        .filter(F.col("event_date") >= F.col("first_event_date"))
        .groupBy(*group_cols, "numero_colis")
        .agg(F.min(hours_between("first_event_date", "event_date")).alias("hours"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("parcel_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(levels)],
        )
    )


def approx_heavy_recipients(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter recipient emails in the event log, such as shared or placeholder addresses.

    Every email with at least `share` of the rows is reported, and none with less than half that.
    Partial sketches are merged in two stages to bound the input to the final task.
    """
    threshold = 0.75 * share
    # A frequent-items sketch that tracks k items has an error below 3.5 / k of the total row count.
    max_items_tracked = ceil(3.5 / (share / 8))
    top_items = F.expr(f"approx_top_k_estimate(sketch, {ceil(2 / share)})")
    return (
        with_email_key(read_table(spark, data_dir, "parcel_events"), "recipient_email")
        .withColumn("branch", F.spark_partition_id() % SKETCH_BRANCHES)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(email_key, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(
            F.lit(True)
        )  # Constant key: empty input yields no rows instead of an empty sketch
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(F.inline(top_items).alias("email_key", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
