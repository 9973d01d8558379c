"""Pickup point recommendations based on usage by similar customers.

Points are ranked within three increasingly broad peer groups: users of the customer's home (most
used) point, customers in the same department, and all customers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.functions.periods import timestamp_ntz_lit
from parcelloom.functions.places import department
from parcelloom.operators.joins import lookup_join
from parcelloom.operators.records import with_email_key, union_by_name, top_per_group
from parcelloom.plans.events import read_deliveries
from parcelloom.workspace import materialize

_EVERYBODY, _SAME_DEPARTMENT, _SAME_POINT = range(3)


def _peer_group(closeness: int, location_col: str | None = None) -> Column:
    location = F.col(location_col) if location_col else F.lit("")
    return F.struct(F.lit(closeness).alias("closeness"), location.alias("place"))


def _customer_peer_groups() -> list[Column]:
    return [
        _peer_group(_SAME_POINT, "home"),
        _peer_group(_SAME_DEPARTMENT, "area"),
        _peer_group(_EVERYBODY),
    ]


def _rank_pickup_points(point_usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank the points in each peer group (`circle`), with `score` as closeness plus vote share.

    A customer votes for each point they use in their own peer groups, and for their home point in
    the peer group of each other point. This gives four votes per usage row, whereas pairing all of
    a customer's points would be quadratic. Email addresses used at many points are down-weighted.
    """
    point = F.col("point_code")
    vote_targets = [(peer_group, point) for peer_group in _customer_peer_groups()]
    vote_targets.append((_peer_group(_SAME_POINT, "point_code"), F.col("home")))
    votes = F.array(
        *[F.struct(g.alias("circle"), p.alias("point_code")) for g, p in vote_targets]
    )
    # Decimal sums are order-independent, so tied weights stay tied.
    vote_weight = (1 / F.col("points")).cast("decimal(8,7)")
    # Each window partition has at most one row per pickup point.
    peer_window = Window.partitionBy("circle")
    vote_share = F.col("weight") / (F.sum("weight").over(peer_window) + 1.0)
    return (
        lookup_join(point_usage.drop("area"), customers, "email_key")
        .select(F.inline(votes), vote_weight.alias("weight"))
        .filter(
            (F.col("circle.closeness") == _EVERYBODY) | (F.col("circle.place") != point)
        )
        .groupBy("circle", "point_code")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "circle",
            "point_code",
            F.row_number()
            .over(peer_window.orderBy(F.desc("weight"), "point_code"))
            .alias("rank"),
            (F.col("circle.closeness") + vote_share).alias("score"),
        )
    )


def point_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 1, 1),
    suggestions: int = 3
) -> DataFrame:
    """Recommend pickup points each customer has not used, based on deliveries before `cutoff`.

    Scores of 2 or more come from users of the same point; scores in [1, 2) from the department.
    """
    deliveries = read_deliveries(spark, data_dir, "delivery_point_code")
    area = F.concat(F.upper("recipient_country"), department("recipient_postal_code"))
    point_usage = materialize(
        with_email_key(
            deliveries.filter(F.col("event_date") < timestamp_ntz_lit(cutoff)),
            "recipient_email",
        )
        .groupBy("email_key", F.col("delivery_point_code").alias("point_code"))
        .agg(
            F.count_distinct("event_date").alias("visits"),
            F.max("event_date").alias("latest"),
            F.max(area).alias("area"),
        )
    )
    preference_order = F.struct("visits", "latest", "point_code")
    customers = materialize(
        point_usage.groupBy("email_key").agg(
            F.max_by("point_code", preference_order).alias("home"),
            F.max_by("area", preference_order).alias("area"),
            F.count("*").cast("int").alias("points"),
        )
    )
    # The best unused points in a peer group are always within its top `points + suggestions`.
    ranks = F.sequence(F.lit(1), F.col("points") + suggestions)
    candidate_keys = customers.withColumn(
        "circle", F.explode(F.array(*_customer_peer_groups()))
    )
    candidate_keys = candidate_keys.select(
        "email_key", "circle", F.explode(ranks).alias("rank")
    )
    candidates = lookup_join(
        candidate_keys, _rank_pickup_points(point_usage, customers), ["circle", "rank"]
    )
    unused_points = (
        union_by_name(candidates, point_usage)
        .groupBy("email_key", "point_code")
        .agg(F.max("score").alias("score"), F.count("visits").alias("used"))
        .filter((F.col("used") == 0) & F.isnotnull("score"))
    )
    top_points = top_per_group(
        unused_points, ["email_key"], [F.desc("score"), "point_code"], suggestions
    )
    return top_points.select("email_key", "position", "point_code", "score")
