"""Incremental refresh of observations as readings arrive, avoiding a full recompute."""

from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    xxhash64,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType

from hazecast.functions.dates import period_start
from hazecast.operators.alignment import align_pollutants
from hazecast.operators.imputation import fit_means, mean_of_totals
from hazecast.operators.observations import complete_observations
from hazecast.operators.readings import filter_accepted_readings
from hazecast.schema import KEYS, POLLUTANTS, READING_COLUMNS, ROW_ORDER, build_schema
from hazecast.sources import versions
from hazecast.sources.scratch import store
from hazecast.sources.stored_table import StoredTable, by_period
from hazecast.sources.tables import small_table

_INGESTED_COLUMNS = (*READING_COLUMNS, "received_at")
_TOTALS_COLUMN_TYPES = {
    "n_rows": LongType(),
    **{f"n_{pollutant}": LongType() for pollutant in POLLUTANTS},
    **{f"sum_{pollutant}": DoubleType() for pollutant in POLLUTANTS},
}
_HISTORY_SCHEMA = (
    "batch_start date, n_received long, n_observations long, n_sites long, "
    + ", ".join(f"mean_{pollutant} double" for pollutant in POLLUTANTS)
)


class ObservationStore:
    """Incrementally maintained observations, equivalent to a full recompute over all readings.

    Each batch is applied to five datasets. Each tracks its last applied batch, so an interrupted
    refresh can resume, and writes only that batch's changes:

    - ``arrivals``: all ingested rows, partitioned by arrival time, used to detect new rows.
    - ``readings``: accepted rows, partitioned by event time, to combine with late-arriving data.
    - ``aligned``: observations before imputation, with their multiplicity in ``copies``. Only keys
      affected by a batch are realigned; their previous rows are retracted with negative
      ``copies`` values.
    - ``totals``: per-site counts and sums, used to compute the means.
    - ``batches``: a commit log of completed batches and their means. Missing values are imputed on
      read; otherwise every change to a mean would rewrite the whole table.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        by_arrival = by_period("received_at", period)
        by_event_time = by_period("date_start", period)
        ingest_schema = build_schema(*_INGESTED_COLUMNS, batch=IntegerType())
        aligned_schema = build_schema(*ROW_ORDER, copies=LongType())
        totals_schema = build_schema("date_start", "site_code", **_TOTALS_COLUMN_TYPES)
        self._spark = spark
        self._arrivals = StoredTable(
            spark, f"{folder}/arrivals", ingest_schema, by_arrival
        )
        self._readings = StoredTable(
            spark, f"{folder}/readings", ingest_schema, by_event_time
        )
        self._aligned = StoredTable(
            spark, f"{folder}/aligned", aligned_schema, by_event_time, _net_copies
        )
        by_year = by_period("date_start", "year")
        self._totals = StoredTable(
            spark, f"{folder}/totals", totals_schema, by_year, _aggregate_totals
        )
        self._ledger = f"{folder}/batches"

    def refresh(self, readings: DataFrame, batch_period: str = "quarter") -> None:
        """Ingest new readings, with one batch per ``batch_period`` of arrival time.

        ``readings`` may be the full feed or an increment, with arbitrary arrival times. Rows are
        compared with stored rows as a multiset, including arrival time. Arrival days with an
        unchanged checksum are skipped without a row-level comparison.
        """
        self._finish_batch()
        day_stats = self._state()["days"]
        changed_days = [
            day
            for day in _summarize_arrival_days(readings, batch_period)
            if day_stats.get(day.day) != day.tally
        ]
        for start, days in groupby(changed_days, lambda day: day.batch_start):
            arrival_dates = [day.day for day in days]
            date_filter = period_start("received_at", "day").isin(
                *map(date.fromisoformat, arrival_dates)
            )
            new_df = readings.filter(date_filter).select(*_INGESTED_COLUMNS)
            if day_stats.keys() & arrival_dates:
                existing_df = self._arrivals.read(self._arrivals.partitions_of(new_df))
                new_df = store(
                    new_df.exceptAll(
                        existing_df.filter(date_filter).select(*_INGESTED_COLUMNS)
                    )
                )
                if new_df.isEmpty():
                    continue
            batch_id = (self._arrivals.last_batch or 0) + 1
            self._arrivals.merge(
                new_df.withColumn("batch", lit(batch_id)), batch_id, batch_start=start
            )
            self._finish_batch()

    def read(self) -> DataFrame:
        """Return the current observations. Pollutants with no values so far are null."""
        copies = explode(array_repeat(lit(True), col("copies").cast("int")))
        aligned_df = self._aligned.read().withColumn("copies", copies)
        state = self._state()
        is_state_current = state["batch"] == self._aligned.last_batch
        means = state["means"] if is_state_current else fit_means(aligned_df)
        return complete_observations(aligned_df, means)

    def history(self) -> DataFrame:
        """Return one row of store statistics per arrival period, as of that period's last batch."""
        records = (
            {**record, "batch_start": date.fromisoformat(start)}
            for start, record in self._state()["history"].items()
        )
        return small_table(self._spark, records, _HISTORY_SCHEMA)

    def _finish_batch(self) -> None:
        """Apply the latest ``arrivals`` batch downstream, unless it is already committed."""
        batch_id = self._arrivals.last_batch
        state = self._state()
        if batch_id == state["batch"]:
            return
        batch_df = self._arrivals.last_written().filter(col("batch") == batch_id)
        accepted_df = filter_accepted_readings(batch_df, keep=["received_at", "batch"])
        if not self._totals.has_applied(batch_id):
            existing_df = self._readings.matching(accepted_df, KEYS).filter(
                col("batch") < batch_id
            )
            deltas_df = store(
                _compute_observation_deltas(store(existing_df, "earlier"), accepted_df),
                "realigned",
            )
            self._readings.merge(accepted_df, batch_id)
            self._aligned.merge(deltas_df, batch_id, is_reduced=True)
            self._totals.merge(_deltas_to_totals(deltas_df), batch_id)

        for day in _summarize_arrival_days(batch_df, "day"):
            previous_stats = state["days"].get(day.day, [0, 0])
            state["days"][day.day] = [
                old + new for old, new in zip(previous_stats, day.tally)
            ]
        start = self._arrivals.notes["batch_start"]
        summary = self._describe()
        n_received = (
            state["history"].get(start, {}).get("n_received", 0) + batch_df.count()
        )
        state["history"][start] = {"n_received": n_received, **summary}
        means = {pollutant: summary[f"mean_{pollutant}"] for pollutant in POLLUTANTS}
        versions.publish_metadata(
            self._spark, self._ledger, **{**state, "batch": batch_id, "means": means}
        )

    def _describe(self) -> dict:
        summary_df = self._totals.read_unreduced().agg(
            coalesce(F.sum("n_rows"), lit(0)).alias("n_observations"),
            count_distinct("site_code").alias("n_sites"),
            *(
                mean_of_totals(pollutant).alias(f"mean_{pollutant}")
                for pollutant in POLLUTANTS
            ),
        )
        return summary_df.first().asDict()

    def _state(self) -> dict:
        version = versions.latest(self._spark, self._ledger)
        initial_state = {"batch": None, "means": {}, "days": {}, "history": {}}
        return version.details if version else initial_state


class _ArrivalDay(NamedTuple):
    """An arrival date with its batch start date, row count and checksum."""

    day: str
    batch_start: str
    tally: list[int]


def _summarize_arrival_days(
    readings: DataFrame, batch_period: str
) -> list[_ArrivalDay]:
    periods = (
        period_start("received_at", unit).cast("string")
        for unit in ("day", batch_period)
    )
    checksum = F.sum(xxhash64(*_INGESTED_COLUMNS).cast("decimal(20)"))
    day_stats = readings.groupBy(*periods).agg(count("*"), checksum).collect()
    return sorted(
        _ArrivalDay(day, start, [n, int(hash_sum)])
        for day, start, n, hash_sum in day_stats
    )


def _compute_observation_deltas(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the net change in ``copies`` per observation from adding new readings to each key."""
    retractions = align_pollutants(existing_df).withColumn("copies", lit(-1))
    insertions = align_pollutants(existing_df.unionByName(new_df)).withColumn(
        "copies", lit(1)
    )
    return _net_copies(retractions.union(insertions))


def _net_copies(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*ROW_ORDER)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def _deltas_to_totals(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.selectExpr(
        "CAST(trunc(date(date_start), 'year') AS timestamp_ntz) AS date_start",
        "site_code",
        "copies AS n_rows",
        *(f"if({p} IS NULL, 0, copies) AS n_{p}" for p in POLLUTANTS),
        *(f"{p} * copies AS sum_{p}" for p in POLLUTANTS),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in _TOTALS_COLUMN_TYPES)
    return totals.groupBy("date_start", "site_code").agg(*sums)
