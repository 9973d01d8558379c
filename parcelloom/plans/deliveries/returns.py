"""Returns and replacements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.operators.documents import may_contain
from parcelloom.operators.graphs import find_roots
from parcelloom.operators.joins import with_group_totals
from parcelloom.sources.feeds import ANNOUNCEMENT_FIELDS, parse_announcements, read_feed
from parcelloom.workspace import materialize


def return_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every return and replacement back to its root shipment.

    `chain_size` includes the root. Shipments whose ancestry contains a cycle keep their
    `parent_id` but have no root.
    """
    may_have_parent = may_contain("doc", ANNOUNCEMENT_FIELDS["id_origine"])
    candidates = read_feed(spark, data_dir, "announcements").filter(may_have_parent)
    announcements = parse_announcements(
        candidates, [], required=["idfast", "id_origine"]
    )
    edges = materialize(
        announcements.groupBy(F.col("idfast").alias("node")).agg(
            F.min("id_origine").alias("parent")
        )
    )
    chains = with_group_totals(
        find_roots(edges), "root", (F.count("*") + 1).alias("chain_size")
    )
    return edges.join(chains, "node", "left").select(
        F.col("node").alias("idfast"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "chain_size",
    )
