"""The ordered input features of each pollutant's model, and the manifest that records them."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.functions.dates import CALENDAR_FEATURES
from hazecast.operators.grid import TRAINING_GRID, FeatureGrid
from hazecast.operators.reshape import as_array, stack_pollutants
from hazecast.schema import POLLUTANTS
from hazecast.sources import files
from hazecast.sources.tables import small_table

Manifest = Mapping[str, Sequence[str]]

BASE_INPUTS = (*CALENDAR_FEATURES, "latitude", "longitude")

# Cross-pollutant features, appended after a model's own features.
CROSS_INPUTS = {
    "pm10": (
        "pm2_5_lag1",
        "pm2_5_lag7",
        "pm2_5_lag14",
        "pm2_5_rolling7",
        "pm2_5_rolling14",
        "pm2_5_rolling28",
        "pm2_5_std7",
        "pm2_5_max7",
        "pm2_5_min7",
        "no2_lag1",
        "no2_rolling7",
        "no2_std7",
    ),
}


def model_inputs(pollutant: str, grid: FeatureGrid = TRAINING_GRID) -> tuple[str, ...]:
    """Return the calendar, location, pollutant and cross-pollutant feature names for ``grid``."""
    cross_features = available_inputs(
        CROSS_INPUTS.get(pollutant, ()), grid.names(*POLLUTANTS)
    )
    return (*BASE_INPUTS, *grid.names(pollutant), *cross_features)


def available_inputs(requested: Iterable[str], columns: Iterable[str]) -> list[str]:
    """Return the ``requested`` names that exist in ``columns``, in the requested order."""
    available = set(columns)
    return [name for name in requested if name in available]


def default_manifest(grid: FeatureGrid = TRAINING_GRID) -> Manifest:
    """Build the input manifest for all five models."""
    return {pollutant: model_inputs(pollutant, grid) for pollutant in POLLUTANTS}


def all_inputs(manifest: Manifest) -> list[str]:
    """Return the distinct input columns across all models."""
    return list(dict.fromkeys(name for inputs in manifest.values() for name in inputs))


def input_vector(input_cols: Sequence[str]) -> Column:
    """Assemble ``input_cols`` into a feature vector, replacing nulls with NaN.

    Values are cast to single precision. Long runs of one fill value produce features that differ
    only by rounding error from summation order, and the trees must not split on that noise.
    """
    return as_array([f"ifnull(float({name}), float('NaN'))" for name in input_cols])


def manifest_table(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Return one row per ``pollutant`` and ``feature``, with a 1-based ``input_no``."""
    records = (
        {"pollutant": pollutant, "input_no": position, "feature": name}
        for pollutant, inputs in manifest.items()
        for position, name in enumerate(inputs, 1)
    )
    return small_table(spark, records, "pollutant string, input_no int, feature string")


def save_manifest(spark: SparkSession, manifest: Manifest, path: str) -> None:
    """Write the manifest as a JSON file that maps each pollutant to its ordered input names."""
    files.create_text(spark, path, json.dumps(dict(manifest), indent=1))


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a saved manifest."""
    text = files.read_text(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    return {pollutant: tuple(inputs) for pollutant, inputs in json.loads(text).items()}


def stack_inputs(
    df: DataFrame, id_cols: Sequence[str], manifest: Manifest
) -> DataFrame:
    """Unpivot to one row per input row and ``pollutant``, with its model inputs as ``features``."""
    return stack_pollutants(
        df, id_cols, lambda p: {"features": as_array(manifest[p])}, manifest
    )


def stack_examples(
    df: DataFrame, id_cols: Sequence[str], manifest: Manifest
) -> DataFrame:
    """Like ``stack_inputs``, but also include the row's pollutant value as ``label``."""
    stacked_df = stack_pollutants(
        df,
        id_cols,
        lambda p: {"label": col(p), "features": as_array(manifest[p])},
        manifest,
    )
    return stacked_df.select("pollutant", *id_cols, "label", "features")
