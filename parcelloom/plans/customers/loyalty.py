"""Customer retention, repurchase and churn metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.contacts import email_key
from parcelloom.functions.measures import percentage
from parcelloom.functions.periods import (
    calendar_months_between,
    truncate_to_day,
    truncate_to_month,
    shift_months,
)
from parcelloom.functions.segments import recency_segment
from parcelloom.plans.events import customer_orders
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.tables import read_table


def _read_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and order month, which keeps window partitions small."""
    orders = customer_orders(read_table(spark, data_dir, "parcel_events"))
    return orders.select(
        "email_key", truncate_to_month("order_time").alias("month")
    ).distinct()


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and retention by month for each monthly acquisition cohort."""
    first_month = F.min("month").over(Window.partitionBy("email_key"))
    # Every member is active in the acquisition month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _read_order_months(spark, data_dir)
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def repurchase_intervals(
    spark: SparkSession, data_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the median and longest gap between order days for each repeat customer.

    A customer is `overdue` if the time since their last order exceeds their longest gap.
    """
    # Deduplicate by customer and day so the date range bounds the window and median input sizes.
    order_days = (
        customer_orders(read_table(spark, data_dir, "parcel_events"))
        .select("email_key", truncate_to_day("order_time").alias("day"))
        .filter(F.col("day") <= run_date)
        .distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("email_key").orderBy("day"))
    days_since_last_order = F.datediff(F.lit(run_date), "last_order_date")
    return (
        order_days.withColumn("gap", F.datediff("day", previous_day))
        .dropna(subset=["gap"])
        .groupBy("email_key")
        .agg(
            (F.count("*") + 1).alias("order_days"),
            F.max("day").alias("last_order_date"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn("overdue", days_since_last_order > F.col("longest_gap_days"))
    )


def recency_segment_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12
) -> DataFrame:
    """Count web users, including prospects, by recency segment transition over the last `months`.

    `percentage` is each transition's share of the users in its starting segment.
    """
    cutoffs = {
        "segment_before": shift_months(run_date, -months),
        "segment_after": run_date,
    }
    day = truncate_to_day("order_time")
    last_orders = (
        customer_orders(read_table(spark, data_dir, "parcel_events"))
        .groupBy("email_key")
        .agg(
            *[
                F.max(F.when(day <= cutoff, day)).alias(name)
                for name, cutoff in cutoffs.items()
            ]
        )
    )
    users = read_table(spark, data_dir, "web_users").groupBy(
        email_key("email").alias("email_key")
    )
    initial_segment_size = F.sum("user_count").over(
        Window.partitionBy("segment_before")
    )
    return (
        users.count()
        .join(last_orders, "email_key", "left")
        .select(
            "count",
            *[
                recency_segment(name, cutoff).alias(name)
                for name, cutoff in cutoffs.items()
            ]
        )
        .groupBy(*cutoffs)
        .agg(F.sum("count").alias("user_count"))
        .withColumn("percentage", percentage("user_count", initial_segment_size))
    )


def customer_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12
) -> DataFrame:
    """Count `new`, reactivated (`won_back`) and churned (`lost`) customers per month.

    A customer stays active for `months` months, starting with the month of an order. The cumulative
    sum of `net_change` gives the number of active customers in each month.
    """
    window = Window.partitionBy("email_key").orderBy("month")
    prev_month = F.lag("month").over(window)
    next_month = F.lead("month").over(window)
    activation_label = F.when(prev_month.isNull(), "new").when(
        F.add_months(prev_month, months) < F.col("month"), "won_back"
    )
    churn_month = F.add_months("month", months)
    churn_label = F.when(next_month.isNull() | (next_month > churn_month), "lost")
    transitions = F.array(
        F.struct("month", F.col("arrival").alias("move")),
        F.struct(churn_month.alias("month"), F.col("departure").alias("move")),
    )
    transition_labels = ("new", "won_back", "lost")
    return (
        _read_order_months(spark, data_dir)
        .withColumns({"arrival": activation_label, "departure": churn_label})
        .select(F.inline(transitions))
        .filter(F.isnotnull("move") & (F.col("month") <= run_date))
        .groupBy("month")
        .agg(
            *[
                F.count_if(F.col("move") == label).alias(label)
                for label in transition_labels
            ]
        )
        .withColumn("net_change", F.col("new") + F.col("won_back") - F.col("lost"))
    )
