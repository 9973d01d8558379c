"""Customer churn prediction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.functions.periods import truncate_to_day, shift_months
from parcelloom.models.training import (
    with_binary_label,
    build_classifier,
    fit_or_load,
    with_probability,
)
from parcelloom.plans.events import customer_orders
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder

FEATURES = ("past_orders", "orders_last_year", "recency_days", "tenure_days")


def customer_snapshots(
    orders: DataFrame, cutoffs: Sequence[date], horizon_months: int
) -> DataFrame:
    """Compute each customer's features before each `cutoff` and a `churned` label for the horizon."""
    order_day = truncate_to_day("order_time")
    cutoff = F.col("cutoff")
    past_order_day = F.when(order_day < cutoff, order_day)
    in_horizon = (order_day >= cutoff) & (
        order_day < F.add_months(cutoff, horizon_months)
    )
    return (
        orders.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("email_key", "cutoff")
        .agg(
            F.count(past_order_day).alias("past_orders"),
            F.count_if(past_order_day >= F.add_months(cutoff, -12)).alias(
                "orders_last_year"
            ),
            F.datediff(cutoff, F.max(past_order_day)).alias("recency_days"),
            F.datediff(cutoff, F.min(past_order_day)).alias("tenure_days"),
            (~any_true(in_horizon)).alias("churned"),
        )
        .filter(F.col("past_orders") > 0)
    )


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = date(2024, 5, 1),
    horizon_months: int = 6,
) -> DataFrame:
    """Predict each customer's probability of not ordering within `horizon_months` of `cutoff`.

    The model is trained on the two horizons before the cutoff, whose labels were known by then, so
    `churned` can be used for evaluation without leakage. The model is saved to `output`. Pass
    `model` to score with a saved model instead.
    """
    cutoffs = [shift_months(cutoff, -n * horizon_months) for n in range(3)]
    orders = customer_orders(read_table(spark, data_dir, "parcel_events"))
    features = {f"log_{name}": F.log1p(name) for name in FEATURES}
    snapshots = materialize(customer_snapshots(orders, cutoffs, horizon_months))
    snapshots = snapshots.withColumns(features)
    fitted_model = fit_or_load(
        build_classifier(features),
        with_binary_label(snapshots.filter(F.col("cutoff") < cutoff), "churned"),
        resolve_output_folder(spark, output, "churn_scores"),
        model,
    )
    customers = snapshots.filter(F.col("cutoff") == cutoff)
    scored = with_probability(fitted_model, customers, "churn_probability")
    return scored.select(
        "email_key", "past_orders", "recency_days", "churned", "churn_probability"
    )
