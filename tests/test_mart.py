"""Tests for the parcel data mart across multiple builds."""

import pytest

from parcelloom.plans.warehouse import mart
from tests.support import assert_same_rows, collect_sorted_rows, sql_rows


def ids_by_dimension(rows):
    key_pairs = {name: set() for name in mart.DIMENSIONS}
    for id_column, (name, value_column) in mart.FOREIGN_KEYS.items():
        key_pairs[name] |= {(row[id_column], row[value_column]) for row in rows}
    for dim_pairs in key_pairs.values():
        assert (
            len(dim_pairs)
            == len(dict(dim_pairs))
            == len({value for _, value in dim_pairs})
        )
        assert all(
            dim_id >= 0 and (dim_id == 0) == (value is None)
            for dim_id, value in dim_pairs
        )
    return key_pairs


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_builds_fact_rows_and_surrogate_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    parcels_df = mart.parcel_mart_build(spark, data_dir)
    assert_same_rows(
        parcels_df.drop(*mart.FOREIGN_KEYS), sql_rows(data_dir, "described_parcels")
    )
    ids_by_dimension(parcels_df.collect())
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM dim_customer WHERE customer_id = 0")
    ) == [(0, None)]
    assert "sender_key" not in spark.table("fact_parcel").columns


def test_surrogate_keys_are_stable_after_interrupted_build_and_new_rows(
    spark, awkward_tables, awkward_dir, data, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def build(data_dir):
        return mart.parcel_mart_build(spark, data_dir, output=str(tmp_path))

    initial_df = build(data(parcel_events=awkward_tables["parcel_events"][:4]))
    ids_before = ids_by_dimension(initial_df.collect())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mart, "verify_references", interrupt)
        build(data(parcels=awkward_tables["parcels"]))
    parcels_df = build(awkward_dir)
    assert_same_rows(
        parcels_df.drop(*mart.FOREIGN_KEYS), sql_rows(awkward_dir, "described_parcels")
    )
    ids_after = ids_by_dimension(parcels_df.collect())
    for name in mart.DIMENSIONS:
        stored_ids = {row[:2] for row in spark.table(name).collect()}
        assert ids_before[name] < stored_ids and ids_after[name] <= stored_ids


@pytest.mark.parametrize(
    "customers, fault", [([0], "has 0 rows"), ([0, 1, 1], "has 2 rows")]
)
def test_verify_references_raises_on_missing_or_duplicate_dimension_row(
    spark, customers, fault
):
    facts_df = spark.createDataFrame([(1, 0, 0)], list(mart.FOREIGN_KEYS))
    dimensions = {
        "dim_customer": spark.createDataFrame(
            [(customer_id,) for customer_id in customers], ["customer_id"]
        ),
        "dim_point": spark.createDataFrame([(0,)], ["point_id"]),
    }
    with pytest.raises(RuntimeError, match=fault):
        mart.verify_references(facts_df, dimensions)
