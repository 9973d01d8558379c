"""Customer graph analytics: identity resolution, referral chains and sender influence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import dialable_phone, email_key
from parcelloom.functions.measures import any_true
from parcelloom.operators.graphs import (
    connected_components,
    pagerank,
    find_roots_and_descendant_counts,
)
from parcelloom.operators.joins import lookup_join, with_group_totals
from parcelloom.operators.records import with_email_key
from parcelloom.plans.events import read_deliveries
from parcelloom.sources.consent_files import OPTOUT, read_keyed_records
from parcelloom.sources.feeds import PARTY_PHONES, parse_announcements, read_feed
from parcelloom.sources.tables import read_table
from parcelloom.workspace import materialize


def _filter_high_degree_links(edges: DataFrame, max_degree: int) -> DataFrame:
    """Keep edges whose email and phone nodes both have a degree of at most `max_degree`."""
    filtered_edges = edges
    for node_col in ("email_key", "phone"):
        high_degree_nodes = (
            edges.groupBy(node_col).count().filter(F.col("count") > max_degree)
        )
        filtered_edges = lookup_join(
            filtered_edges, high_degree_nodes, node_col, "left_anti"
        )
    return filtered_edges


def contact_identity_clusters(
    spark: SparkSession, data_dir: str, *, max_links: int = 10
) -> DataFrame:
    """Cluster recipient emails into households by shared phone, and flag clusters with an opt-out.

    An email or phone with more than `max_links` links is treated as a marketplace contact or a
    placeholder. Its links are ignored for clustering, but the emails remain in the result.
    """
    phone_cols = PARTY_PHONES["destinataire"]
    messages = parse_announcements(
        read_feed(spark, data_dir, "announcements"), ["email_destinataire", *phone_cols]
    )
    contacts = materialize(
        with_email_key(messages, "email_destinataire")
        .select(
            "email_key",
            F.explode(F.array(*map(dialable_phone, phone_cols))).alias("phone"),
        )
        .distinct()
    )
    households = connected_components(
        _filter_high_degree_links(contacts.dropna(), max_links), "email_key", "phone"
    )
    optouts = read_keyed_records(spark, data_dir, OPTOUT).groupBy("email_key").count()
    members = materialize(
        contacts.select("email_key")
        .distinct()
        .join(households, "email_key", "left")
        .join(optouts, "email_key", "left")
        .select(
            "email_key",
            F.coalesce("component", "email_key").alias("cluster_key"),
            "count",
        )
    )
    return with_group_totals(
        members,
        "cluster_key",
        F.count("*").alias("cluster_size"),
        any_true(F.col("count") > 0).alias("any_optout"),
    ).drop("count")


def _get_first_contacts(parcels: DataFrame) -> DataFrame:
    """Return each email with its `first_seen` timestamp and its referrer (`recruiter`), if any."""
    customers = materialize(
        parcels.select(
            F.explode(F.array("sender", "email_key")).alias("email_key"), "dateannonce"
        )
        .dropna()
        .groupBy("email_key")
        .agg(F.min("dateannonce").alias("first_seen"))
    )
    first_parcels = lookup_join(
        parcels,
        customers,
        {"email_key": "email_key", "dateannonce": "first_seen"},
        "left_semi",
    )
    referrers = (
        lookup_join(first_parcels, customers, {"sender": "email_key"}, "inner")
        .filter(F.col("first_seen") < F.col("dateannonce"))
        .groupBy("email_key")
        .agg(F.min("sender").alias("recruiter"))
    )
    return customers.join(referrers, "email_key", "left")


def recruitment_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace referral chains to their root, linking each customer to their first parcel's sender.

    A referrer must have been seen before the referred customer, so the graph is acyclic.
    """
    messages = parse_announcements(
        read_feed(spark, data_dir, "announcements"),
        ["email_expediteur", "email_destinataire"],
        required=["dateannonce"],
    )
    parcels = messages.select(
        email_key("email_expediteur").alias("sender"),
        email_key("email_destinataire").alias("email_key"),
        "dateannonce",
    )
    customers = materialize(_get_first_contacts(materialize(parcels)))
    edges = customers.select("email_key", "recruiter").dropna().toDF("node", "parent")
    roots, descendants = find_roots_and_descendant_counts(edges)
    return (
        customers.join(
            roots.withColumnRenamed("node", "email_key"), "email_key", "left"
        )
        .join(descendants.withColumnRenamed("node", "email_key"), "email_key", "left")
        .select(
            *customers.columns,
            F.coalesce("root", "email_key").alias("root_key"),
            F.zeroifnull("depth").cast("int").alias("generation"),
            F.zeroifnull("descendants").alias("descendants"),
        )
    )


def sender_influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each email's influence as a sender using weighted PageRank.

    Edges point from recipient to sender and are weighted by delivered parcel count, so a sender
    scores highly when its recipients also send parcels to others.
    """
    received = (
        with_email_key(read_deliveries(spark, data_dir), "recipient_email", "source")
        .select("numero_colis", "source")
        .distinct()
    )
    sent = with_email_key(
        read_table(spark, data_dir, "parcels"), "email_expediteur", "target"
    )
    edges = (
        lookup_join(received, sent, "numero_colis", "inner")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(edges, iterations, damping).toDF(
        "email_key", "recipients", "influence"
    )
