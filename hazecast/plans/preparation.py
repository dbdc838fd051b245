"""Queries that transform raw readings and exports into observations and audit each step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazecast.functions.dates import with_calendar_features
from hazecast.jobs.prepare import load_observations, run_preparation
from hazecast.jobs.refresh import ObservationStore
from hazecast.jobs.revisions import CurrentReadings
from hazecast.operators import alignment, imputation
from hazecast.operators.observations import count_by_site
from hazecast.operators.readings import filter_accepted_readings
from hazecast.reports import feed
from hazecast.schema import KEYS
from hazecast.sources import csv_files, exports, versions
from hazecast.sources.feed import Feed
from hazecast.sources.scratch import new_scratch_folder, store
from hazecast.sources.tables import read_table, table_path


def filter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted readings of the five pollutants, used as input to preparation."""
    return filter_accepted_readings(read_table(spark, data_dir, "readings"))


def align_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the five pollutants in wide format on the seven join keys, without imputation."""
    return alignment.align_pollutants(filter_readings(spark, data_dir))


def align_pollutants_any_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align pollutants regardless of unit, so co shares rows with the other pollutants."""
    join_keys = [key for key in KEYS if key not in ("unit_measure", "code_quality")]
    return alignment.align_pollutants(filter_readings(spark, data_dir), join_keys)


def prepare_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preparation job on the readings and return the saved observations."""
    return _run_preparation(spark, Feed(table_path(data_dir, "readings")), output)


def prepare_observations_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preparation job on the raw exports and return the saved observations."""
    return _run_preparation(spark, _export_feed(data_dir), output)


def _run_preparation(
    spark: SparkSession, source: Feed, output: str | None
) -> DataFrame:
    folder = output or new_scratch_folder(spark, "observations")
    run_preparation(spark, source, folder)
    return load_observations(spark, folder)


def _export_feed(data_dir: str) -> Feed:
    return Feed(table_path(data_dir, "export_files"), "export-table")


def read_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw exports into typed readings and quarantine malformed lines."""
    with versions.publish(
        spark, output or new_scratch_folder(spark, "exports")
    ) as version:
        return _export_feed(data_dir).read(spark, version.path("quarantine"))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined export lines and files with their location and rejection reason."""
    files = read_table(spark, data_dir, "export_files")
    return exports.quarantined_lines(exports.parse_export_table(files))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export's status, rejected line counts by reason, and duplicate flag."""
    return feed.audit_exports(read_table(spark, data_dir, "export_files"))


def impute_from_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing values with means from the training period only, and save those means."""
    aligned_df = store(align_pollutants(spark, data_dir), "aligned")
    flagged_df = imputation.mark_training_period(aligned_df)
    means = imputation.fit_means(flagged_df.filter("is_train"))
    imputation.save_means(
        spark, means, output or new_scratch_folder(spark, "fill-values")
    )
    return imputation.fill_gaps(flagged_df, means)


def observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations per site and in total, without materialising them."""
    key_multiplicities = alignment.compute_key_multiplicities(
        filter_readings(spark, data_dir)
    )
    counts = count_by_site(key_multiplicities, weight="n_aligned_rows")
    return counts.per_site.withColumns(
        {
            "total_observations": lit(counts.n_observations).cast("long"),
            "total_sites": lit(counts.n_sites).cast("long"),
        }
    )


def observations_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive to CSV and read it back, with empty strings normalised to null."""
    archive = read_table(spark, data_dir, "observation_archive").replace("", None)
    with versions.publish(
        spark, output or new_scratch_folder(spark, "handover")
    ) as version:
        csv_files.write_observations(
            with_calendar_features(archive), version.path("observations")
        )
    return csv_files.read_observations(spark, version.path("observations"))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys that cause join fan-out, and whether their values conflict."""
    return feed.repeated_keys(filter_readings(spark, data_dir))


def imputed_share_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each site's prepared series that is imputed with the network mean."""
    return feed.compute_imputed_shares(align_pollutants(spark, data_dir))


def upsert_reading_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the current readings, merge all revisions into them, and return the updated table."""
    table = CurrentReadings(
        spark, output or new_scratch_folder(spark, "current-readings")
    )
    table.load(read_table(spark, data_dir, "readings"))
    table.revise(read_table(spark, data_dir, "reading_revisions"))
    return table.read()


def refresh_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh an observation store in batches by arrival quarter; return its stats after each."""
    store = ObservationStore(
        spark, output or new_scratch_folder(spark, "observation-store")
    )
    store.refresh(read_table(spark, data_dir, "readings"))
    return store.history()
