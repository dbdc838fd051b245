"""Queries that evaluate training runs using their logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from hazecast.functions.dates import season
from hazecast.functions.wording import concentration
from hazecast.models.forecasting import with_advisories
from hazecast.reports import accuracy
from hazecast.reports.accuracy import RUN
from hazecast.sources import versions
from hazecast.sources.csv_files import read_csv, write_csv
from hazecast.sources.scratch import new_scratch_folder
from hazecast.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def prediction_advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction formatted for display, with its threshold and advisory."""
    predictions = _read_prediction_log(spark, data_dir).select(
        "prediction_id", "pollutant", "predicted"
    )
    advisories = with_advisories(predictions, read_table(spark, data_dir, "thresholds"))
    return advisories.select(
        *advisories.drop("advisory").columns,
        upper("pollutant").alias("pollutant_label"),
        concentration("predicted").alias("shown"),
        "advisory",
    )


def holdout_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's scores per pollutant as a CSV metrics table, and return that table."""
    scores = accuracy.scores(_read_prediction_log(spark, data_dir))
    with versions.publish(
        spark, output or new_scratch_folder(spark, "scores")
    ) as version:
        write_csv(scores, version.path("metrics"))
    return read_csv(spark, version.path("metrics"), scores.schema)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the scatter plot of predicted against actual values."""
    predictions = _read_prediction_log(spark, data_dir).select(
        "prediction_id", *RUN, "actual", "predicted"
    )
    return accuracy.scatter_table(predictions)


def recent_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 actual/predicted pairs per run and pollutant for the time series plot."""
    order_by = ["date_start", "site_code", "prediction_id"]
    return accuracy.trace_table(_read_prediction_log(spark, data_dir), RUN, order_by)


def errors_by_site_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors by site and season to show where a model trained on all sites fails."""
    group_by = [*RUN, "site_code", season("date_start").alias("saison")]
    return accuracy.error_summary(_read_prediction_log(spark, data_dir), group_by)


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the data points that both scored."""
    return accuracy.compare_runs(_read_prediction_log(spark, data_dir))


def warning_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's hits, misses and false alarms against the thresholds."""
    thresholds = read_table(spark, data_dir, "thresholds")
    return accuracy.warning_outcomes(_read_prediction_log(spark, data_dir), thresholds)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the residual quantiles that define a 90% prediction interval."""
    return accuracy.residual_band(_read_prediction_log(spark, data_dir))
