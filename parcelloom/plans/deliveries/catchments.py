"""Catchment areas: groups of pickup points that serve the same customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.operators.communities import modularity_communities
from parcelloom.operators.joins import with_group_totals
from parcelloom.operators.records import with_email_key, top_per_group
from parcelloom.plans.events import read_deliveries
from parcelloom.workspace import materialize


def build_shared_customer_edges(deliveries: DataFrame, max_points: int) -> DataFrame:
    """Build edges in both directions between points `a` and `b`, weighted by shared customers.

    Emails with more than `max_points` points are excluded: they are shared by many people and say
    nothing about proximity. Collecting at most `max_points + 1` points per email is enough to
    detect them and bounds the array size.
    """
    customer_points = (
        with_email_key(deliveries, "recipient_email")
        .select("email_key", "delivery_point_code")
        .distinct()
    )
    return (
        top_per_group(
            customer_points, ["email_key"], ["delivery_point_code"], max_points + 1
        )
        .groupBy("email_key")
        .agg(F.collect_list("delivery_point_code").alias("points"))
        .filter(F.size("points").between(2, max_points))
        .withColumn("a", F.explode("points"))
        .withColumn("b", F.explode(F.array_remove("points", F.col("a"))))
        .groupBy("a", "b")
        .agg(F.count("*").alias("weight"))
    )


def point_catchment_areas(
    spark: SparkSession, data_dir: str, *, max_points: int = 20
) -> DataFrame:
    """Cluster pickup points into areas by shared customers, regardless of postal boundaries.

    Each area is identified by its smallest point code. Points with no shared customer are excluded.
    """
    deliveries = read_deliveries(spark, data_dir, "delivery_point_code")
    edges = materialize(build_shared_customer_edges(deliveries, max_points))
    node_weights = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("weight").alias("link_weight")
    )
    points = materialize(node_weights.join(modularity_communities(edges), "node"))
    areas = with_group_totals(
        points,
        "community",
        F.min("node").alias("area"),
        F.count("*").alias("area_size"),
    )
    return areas.drop("community").withColumnRenamed("node", "point_code")
