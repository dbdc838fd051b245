"""Queries that prepare site data and forecast requests for model inference."""

from pyspark.sql import DataFrame, SparkSession

from hazecast.models import inputs
from hazecast.operators import labels, requests, sites
from hazecast.operators.features import feature_arrays
from hazecast.operators.grid import SERVING_GRID
from hazecast.operators.reshape import conform_features
from hazecast.reports.training_data import compute_serving_skew
from hazecast.schema import POLLUTANTS
from hazecast.sources import versions
from hazecast.sources.scratch import truncate_lineage, new_scratch_folder
from hazecast.sources.tables import read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observation_archive")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def site_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites available for forecasting, in first-seen order, with their map markers."""
    return sites.site_directory(_read_archive(spark, data_dir))


def encode_site_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode archived site names and codes as dense ids, then decode them from saved mappings."""
    sites_df = _read_archive(spark, data_dir).select(
        "date_start", "site_name", "site_code"
    )
    with versions.publish(
        spark, output or new_scratch_folder(spark, "labels")
    ) as version:
        mappings = [
            labels.fit_and_save_labels(sites_df, column, version.path(column))
            for column in ("site_name", "site_code")
        ]
    decoded_df = labels.decode_labels(
        truncate_lineage(labels.encode_labels(sites_df, mappings)), mappings
    )
    return decoded_df.select(
        "date_start", "site_name_id", "site_code_id", "site_name", "site_code"
    )


def site_history(
    spark: SparkSession, data_dir: str, site_name: str | None = None
) -> DataFrame:
    """Return the full numbered history for ``site_name`` (default: first in the site directory)."""
    archive = _read_archive(spark, data_dir)
    name = sites.first_site_name(archive) if site_name is None else site_name
    return sites.site_history(archive, name)


def requested_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered history of every site with a forecast request."""
    return sites.requested_history(
        _read_archive(spark, data_dir), _read_requests(spark, data_dir)
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving snapshot: time series features at each site name's latest observation."""
    return sites.site_snapshot(_read_archive(spark, data_dir)).select(
        "site_name", "n_rows", "date_start", *POLLUTANTS, *feature_arrays(SERVING_GRID)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its effective date, calendar features and validation errors."""
    return requests.check_requests(
        _read_requests(spark, data_dir), _read_archive(spark, data_dir)
    )


def request_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input features for each valid request and pollutant."""
    allowed_df = requests.allowed_requests(_read_requests(spark, data_dir))
    joined_df = requests.request_features(
        allowed_df, sites.site_snapshot(_read_archive(spark, data_dir))
    )
    manifest = inputs.default_manifest()
    conformed_df = conform_features(
        joined_df, inputs.all_inputs(manifest), keep=allowed_df.columns
    )
    stacked_df = inputs.stack_inputs(conformed_df, allowed_df.columns, manifest)
    return stacked_df.select("request_id", "pollutant", *requests.QUESTION, "features")


def as_of_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time pollutant levels for each request's site, before the requested day."""
    allowed_df = requests.allowed_requests(_read_requests(spark, data_dir))
    return requests.features_as_of(allowed_df, read_table(spark, data_dir, "readings"))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each feature."""
    return compute_serving_skew(_read_archive(spark, data_dir))
