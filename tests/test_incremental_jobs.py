"""Test incremental jobs: reruns, revisions, refreshes and recovery from interruptions."""

import pytest
from pyspark.sql.functions import col
from hazecast.jobs.refresh import ObservationStore
from hazecast.jobs.revisions import CurrentReadings
from hazecast.plans import preparation_sql
from hazecast.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopped_before_marking
from tests.odd_tables import write_table
from tests.rows import (
    collect_column,
    timestamp_at_hour,
    make_network_readings,
    make_reading,
    get_table_row_counts,
    table,
)


def test_revisions_tolerate_batching_reordering_replay_and_interruption(
    spark, odd_dir, tmp_path
):
    def open_store():
        return CurrentReadings(spark, str(tmp_path), "quarter")

    readings_df = read_table(spark, odd_dir, "readings")
    revisions_df = read_table(spark, odd_dir, "reading_revisions")
    open_store().load(readings_df)
    initial_snapshot = open_store().read().toArrow()
    with stopped_before_marking(str(tmp_path)):
        open_store().revise(revisions_df)
    assert_same_rows(open_store().read(), initial_snapshot)

    for remainder in (2, 0, 2, 2, 1, 0):
        open_store().revise(revisions_df.filter(col("revision_id") % 3 == remainder))
    open_store().load(readings_df)
    assert_same_rows(
        open_store().read(), run_sql(preparation_sql.REVISED_READINGS, odd_dir)
    )


def test_refresh_interrupted_at_every_step_matches_full_recompute(
    spark, odd_dir, tmp_path
):
    def open_store():
        return ObservationStore(spark, str(tmp_path), "quarter")

    readings_df = read_table(spark, odd_dir, "readings")
    early_df = readings_df.filter("received_at < TIMESTAMP_NTZ '2025-03-31 00:00:00'")
    with stopped_before_marking("/aligned/"):
        open_store().refresh(early_df, "year")
    for failure_path in ("/readings/", "/totals/", "/batches/"):
        with stopped_before_marking(failure_path):
            open_store().refresh(readings_df, "year")
    open_store().refresh(readings_df, "year")
    open_store().refresh(readings_df, "year")

    assert_same_rows(
        open_store().read(), run_sql(preparation_sql.PREPARED_OBSERVATIONS, odd_dir)
    )
    assert collect_column(open_store().history(), "n_received") == [readings_df.count()]


def test_late_readings_merge_by_key_and_update_imputed_value(spark, tmp_path):
    initial_records = [
        make_reading("o3", 10.0),
        make_reading("no2", 1.0),
        make_reading("no2", 2.0, at=1),
    ]
    late_records = [make_reading("o3", 30.0, received_at=timestamp_at_hour(3000))]
    store = ObservationStore(spark, str(tmp_path))

    store.refresh(
        table(spark, "readings", [make_reading("so2", 1.0, at=-5), *initial_records])
    )
    concentrations_df = store.read().select("no2", "o3", "co")
    assert sorted(concentrations_df.collect()) == [(1, 10, None), (2, 10, None)]
    store.refresh(table(spark, "readings", initial_records + late_records))
    assert sorted(store.read().select("no2", "o3").collect()) == [
        (1, 10),
        (1, 30),
        (2, 20),
    ]
    assert collect_column(store.history(), "n_observations", "batch_start") == [0, 2, 3]


def test_late_reading_rewrites_only_affected_key(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))
    store.refresh(make_network_readings(spark))
    late_df = table(
        spark, "readings", [make_reading("o3", 5.0, received_at=timestamp_at_hour(30))]
    )
    store.refresh(make_network_readings(spark).union(late_df))
    expected = {"arrivals": 1, "readings": 1, "aligned": 2, "totals": 1, "batches": 0}
    assert get_table_row_counts(spark, tmp_path) == expected
    assert store.read().count() == make_network_readings(spark).count()
