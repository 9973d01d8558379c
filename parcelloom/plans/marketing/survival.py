"""Survival analysis of subscriber retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelloom.settings import DEFAULT_RUN_DATE
from parcelloom.sources.consent_files import OPTIN, OPTOUT, read_keyed_records


def build_subscription_intervals(optins: DataFrame, optouts: DataFrame) -> DataFrame:
    """Return each email's first opt-in (`source`, `start`) and next opt-out date (`end`)."""
    first_optin = F.min(F.struct("day", "file_name", "line_no", "source"))
    subscriptions = optins.groupBy("email_key").agg(
        first_optin.day.alias("start"), first_optin.source.alias("source")
    )
    # The set holds at most one opt-out per day for each email, which bounds its size.
    optout_dates = optouts.groupBy("email_key").agg(F.collect_set("day").alias("exits"))
    end_date = F.array_min(F.filter("exits", lambda day: day >= F.col("start")))
    return subscriptions.join(optout_dates, "email_key", "left").select(
        "source", "start", end_date.alias("end")
    )


def optin_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    optin_path: str | None = None,
    optout_path: str | None = None,
) -> DataFrame:
    """Estimate the share of subscribers retained, by opt-in source and tenure in days.

    `survival` is the Kaplan-Meier estimate. Subscribers still active on the run date are `censored`
    at that date: they count as `at_risk` for as long as they were observed, but not as opt-outs.
    """
    optins, optouts = (
        read_keyed_records(spark, data_dir, layout, path).filter(
            F.col("day") <= run_date
        )
        for layout, path in ((OPTIN, optin_path), (OPTOUT, optout_path))
    )
    tenure = F.datediff(F.coalesce("end", F.lit(run_date)), "start").alias(
        "tenure_days"
    )
    # Each source has one row per tenure value, which bounds the size of the window partitions.
    source_window = Window.partitionBy("source")
    tenure_desc_window = source_window.orderBy(F.desc("tenure_days"))
    at_risk = F.sum(F.col("opted_out") + F.col("censored")).over(tenure_desc_window)
    conditional_survival = 1 - F.col("opted_out") / F.col("at_risk")
    return (
        build_subscription_intervals(optins, optouts)
        .groupBy("source", tenure)
        .agg(
            F.count("end").alias("opted_out"),
            F.count_if(F.isnull("end")).alias("censored"),
        )
        .select(
            "source", "tenure_days", at_risk.alias("at_risk"), "opted_out", "censored"
        )
        .withColumn(
            "survival",
            F.product(conditional_survival).over(source_window.orderBy("tenure_days")),
        )
    )
