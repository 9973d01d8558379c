"""Tests that jobs reusing an intermediate result scan each input only once."""

import re
from collections import Counter

import pytest

from parcelloom.jobs import get_all_jobs
from tests.support import executed_plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_purchase_frequency",
        "collection_wait_times",
        "consent_at_order_time",
        "delivery_mode_cube",
        "dominant_pickup_share",
        "locker_adoption",
        "mode_mix_share",
        "pickup_delay_by_retailer",
        "rolling_purchase_frequency",
    ],
)
def test_each_table_is_scanned_once(spark, sample_dir, name):
    plan = executed_plan(get_all_jobs()[name](spark, sample_dir))
    scan_counts = Counter(re.findall(r"FileScan .*?/(\w+)\.parquet\]", plan))
    assert set(scan_counts.values()) == {1}


def test_mode_reports_reuse_shipment_shuffle(spark, sample_dir):
    plan = executed_plan(get_all_jobs()["customer_profile_report"](spark, sample_dir))
    assert plan.count("FileScan") == 4
