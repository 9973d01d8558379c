"""Customer acquisition and customer overlap by retailer."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.measures import any_true
from parcelloom.operators.associations import association_rules
from parcelloom.operators.records import with_email_key
from parcelloom.sources.feeds import parse_announcements, read_feed
from parcelloom.sources.sinks import write_parquet
from parcelloom.sources.tables import read_table
from parcelloom.workspace import resolve_output_folder

# A theta sketch retains about 2^14 hashes, for a standard error of 0.8%.
THETA_LG_NOM_ENTRIES = 14


def _read_purchases(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read announcements that have both a retailer code and a recipient email."""
    announcements = parse_announcements(
        read_feed(spark, data_dir, "announcements"),
        ["email_destinataire"],
        required=["codeenseigne", *required_cols],
    )
    return with_email_key(announcements, "email_destinataire")


def retailer_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by acquiring retailer and acquisition year.

    Also counts those who used another retailer, have an active account, or opted in on one.
    """
    first_announcement = F.min(F.struct("dateannonce", "message_id", "codeenseigne"))
    customers = (
        _read_purchases(spark, data_dir, "dateannonce")
        .groupBy("email_key")
        .agg(
            first_announcement.alias("first"),
            (F.min("codeenseigne") != F.max("codeenseigne")).alias("multi_retailer"),
        )
    )
    accounts = (
        with_email_key(
            read_table(spark, data_dir, "accounts").filter("membreactif"), "email"
        )
        .groupBy("email_key")
        .agg(any_true("estabonneoptinmr").alias("opted_in"))
    )
    return (
        customers.join(accounts, "email_key", "left")
        .groupBy("first.codeenseigne", F.year("first.dateannonce").alias("first_year"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("multi_retailer").alias("multi_retailer"),
            F.count("opted_in").alias("with_account"),
            F.count_if("opted_in").alias("opted_in"),
        )
    )


def retailer_affinity_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.005,
    min_customers: int = 3,
    max_retailers: int = 3,
) -> DataFrame:
    """Mine association rules between the retailers each customer uses, for cross-marketing."""
    rules = association_rules(
        _read_purchases(spark, data_dir),
        basket="email_key",
        item="codeenseigne",
        min_support=Fraction(str(min_support)),
        min_baskets=min_customers,
        max_items=max_retailers,
    )
    return rules.withColumn(
        "antecedent", F.array_join("antecedent", "+")
    ).withColumnRenamed("baskets", "customers")


def estimate_retailer_overlap(sketches: DataFrame, top: int) -> DataFrame:
    """Estimate pairwise customer overlap among the `top` retailers from their theta sketches."""
    top_retailers = sketches.orderBy(F.desc("messages"), "codeenseigne").limit(top)
    codes = sorted(
        row.codeenseigne for row in top_retailers.select("codeenseigne").collect()
    )
    top_sketches = sketches.filter(F.col("codeenseigne").isin(codes)).select(
        "codeenseigne", "customers"
    )
    pairs = (
        top_sketches.toDF("retailer_a", "a")
        .withColumn("retailer_b", F.explode(F.lit(codes).cast("array<string>")))
        .filter(F.col("retailer_a") < F.col("retailer_b"))
        .join(top_sketches.toDF("retailer_b", "b"), "retailer_b")
    )
    union_size = F.round(
        F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LG_NOM_ENTRIES))
    ).cast("long")
    intersection_size = F.round(
        F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    ).cast("long")
    return (
        pairs.withColumn("combined_customers", union_size)
        .withColumn(
            "shared_customers", F.least(intersection_size, "combined_customers")
        )
        .withColumn("overlap", F.col("shared_customers") / F.col("combined_customers"))
        .select(
            "retailer_a",
            "retailer_b",
            "combined_customers",
            "shared_customers",
            "overlap",
        )
    )


def approx_retailer_overlap(
    spark: SparkSession, data_dir: str, *, output: str | None = None, top: int = 20
) -> DataFrame:
    """Estimate pairwise customer overlap among the retailers with the most announcements.

    Writes one bounded-size sketch per retailer to `output`. No email addresses are stored.
    """
    sketches = (
        _read_purchases(spark, data_dir)
        .groupBy("codeenseigne")
        .agg(
            F.count("*").alias("messages"),
            F.theta_sketch_agg("email_key", THETA_LG_NOM_ENTRIES).alias("customers"),
        )
    )
    output_dir = resolve_output_folder(spark, output, "approx_retailer_overlap")
    return estimate_retailer_overlap(write_parquet(sketches, output_dir), top)
