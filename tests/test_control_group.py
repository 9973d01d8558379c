"""Tests for the campaign control (holdout) group."""

from collections import Counter

from pyspark.sql import functions as F

from parcelloom.plans.marketing.mailing import (
    assign_experiment_arms,
    campaign_control_group,
)
from parcelloom.sources.consent_files import read_csv
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows


def test_holds_out_exactly_one_tenth_of_each_department(spark, large_dir, tmp_path):
    arms_df = campaign_control_group(spark, large_dir, output=str(tmp_path))
    assert_same_rows(arms_df.drop("arm"), sql_rows(large_dir, "campaign_strata"))
    rows = arms_df.collect()
    control_counts = Counter(row.department for row in rows if row.arm == "control")
    assert all(control_counts[row.department] == row.stratum_size // 10 for row in rows)
    for arm in ("target", "control"):
        written_keys = collect_sorted_rows(
            read_csv(spark, str(tmp_path / arm)).select("email_key")
        )
        assert written_keys == sorted(
            (row.email_key,) for row in rows if row.arm == arm
        )


def test_strata_match_sql_on_edge_cases(spark, awkward_dir):
    arms_df = campaign_control_group(spark, awkward_dir)
    assert_same_rows(arms_df.drop("arm"), sql_rows(awkward_dir, "campaign_strata"))


def test_assignment_depends_on_seed_not_partitioning(spark):
    def get_control_keys(seed, num_partitions):
        audience_df = spark.range(5000, numPartitions=num_partitions).select(
            F.col("id").cast("string").alias("email_key"),
            F.lit("75").alias("department"),
        )
        arms_df = assign_experiment_arms(audience_df, "department", seed, one_in=10)
        return {
            int(row.email_key) for row in arms_df.filter("arm = 'control'").collect()
        }

    baseline_keys = get_control_keys(seed=1, num_partitions=1)
    assert get_control_keys(seed=1, num_partitions=7) == baseline_keys
    assert 25 < len(baseline_keys & get_control_keys(seed=2, num_partitions=1)) < 80
    assert 200 < sum(key < 2500 for key in baseline_keys) < 300
