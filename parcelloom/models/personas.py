"""Customer segmentation into personas."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.functions.periods import truncate_to_day, in_trailing_window
from parcelloom.plans.events import HOME_MODE, LOCKER_MODE, customer_orders
from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize, resolve_output_folder

FEATURES = ("order_count", "recency_days", "locker_share", "home_share")


def build_customer_features(
    events: DataFrame, run_date: date, months: int
) -> DataFrame:
    """Compute order count, recency, and locker and home delivery shares per recent customer."""
    modes = {"locker_share": LOCKER_MODE, "home_share": HOME_MODE}
    mode_flags = [
        any_true(F.col("delivery_mode") == mode).alias(name)
        for name, mode in modes.items()
    ]
    return (
        customer_orders(events, *mode_flags)
        .filter(
            in_trailing_window(
                truncate_to_day("order_time"), run_date, months, capped=True
            )
        )
        .groupBy("email_key")
        .agg(
            F.count("*").alias("order_count"),
            F.datediff(F.lit(run_date), truncate_to_day(F.max("order_time"))).alias(
                "recency_days"
            ),
            *[(F.count_if(name) / F.count("*")).alias(name) for name in modes],
        )
    )


def _assign_personas(customers: DataFrame, personas: int, seed: int) -> DataFrame:
    if customers.isEmpty():
        return customers.withColumn("persona", F.lit(0))
    features = customers.withColumn("log_orders", F.log("order_count"))
    model = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["log_orders", *FEATURES[1:]], outputCol="traits"
            ),
            StandardScaler(inputCol="traits", outputCol="features", withMean=True),
            KMeans(k=personas, seed=seed, maxIter=30, tol=0.01),
        ]
    ).fit(features)
    centers = [tuple(center) for center in model.stages[-1].clusterCenters()]
    persona_ids = F.lit([sorted(centers).index(center) for center in centers])
    return model.transform(features).select(
        *customers.columns, persona_ids[F.col("prediction")].alias("persona")
    )


def customer_personas(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 24,
    personas: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment recent customers by order volume, recency, and use of lockers and home delivery.

    Personas are k-means clusters of the standardized features, numbered by ascending order volume.
    Each persona's size and feature means are written to `output`.
    """
    events = read_table(spark, data_dir, "parcel_events")
    features = materialize(build_customer_features(events, run_date, months))
    customers = _assign_personas(features, personas, seed)
    persona_summary = customers.groupBy("persona").agg(
        F.count("*").alias("customers"),
        *[F.avg(name).alias(f"mean_{name}") for name in FEATURES],
    )
    write_parquet(
        persona_summary, resolve_output_folder(spark, output, "customer_personas")
    )
    return customers
