"""Propensity model for whether a customer's next order is delivered to a locker."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.periods import epoch_seconds, timestamp_ntz_lit
from parcelloom.models.training import (
    with_binary_label,
    build_classifier,
    fit_or_load,
    with_probability,
)
from parcelloom.operators.ordered import day_block, with_running_aggregates
from parcelloom.plans.events import aggregate_point_orders
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder


def with_order_history(orders: DataFrame) -> DataFrame:
    """Add per-customer `earlier_orders` and `earlier_lockers` counts, excluding timestamp ties."""
    return with_running_aggregates(
        orders,
        ["email_key"],
        [(epoch_seconds("order_time") * 1_000_000).cast("long")],
        day_block("order_time"),
        {"earlier_orders": F.lit(1), "earlier_lockers": F.col("to_locker").cast("int")},
        exclusive=True,
    )


def _build_features() -> dict[str, Column]:
    locker_orders = F.col("earlier_lockers")
    shop_orders = F.col("earlier_orders") - locker_orders
    return {
        "log_lockers": F.log1p(locker_orders),
        "log_staffed": F.log1p(shop_orders),
        "locker_share": (locker_orders + 1) / (locker_orders + shop_orders + 2),
        # Time trend: locker adoption grows every year, including among new customers.
        "years": day_block("order_time") / 365.25,
    }


def locker_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Predict the probability of locker rather than shop delivery for orders on or after `cutoff`.

    The model is trained on orders before the cutoff, using only the order time and the customer's
    earlier orders. The model is saved to `output`. Pass `model` to score with a saved model instead.
    """
    features = _build_features()
    orders = aggregate_point_orders(read_table(spark, data_dir, "parcel_events"))
    orders = materialize(with_order_history(orders)).withColumns(features)
    is_before_cutoff = F.col("order_time") < timestamp_ntz_lit(cutoff)
    fitted_model = fit_or_load(
        build_classifier(features),
        with_binary_label(orders.filter(is_before_cutoff), "to_locker"),
        resolve_output_folder(spark, output, "locker_propensity"),
        model,
    )
    scored = with_probability(
        fitted_model, orders.filter(~is_before_cutoff), "locker_probability"
    )
    order_cols = ("shipping_id", "email_key", "order_time")
    return scored.select(
        *order_cols, "earlier_orders", "to_locker", "locker_probability"
    )
