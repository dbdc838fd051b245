"""Versioned model storage.

A version contains ``inputs.json`` with each model's ordered input names, and ``models/<pollutant>``
with the trees and a ``card.json`` of training metadata. Models inherited unchanged from an earlier
version are not copied; the version's marker records their source version under ``borrowed``.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from hazecast.concurrency import map_concurrently
from hazecast.models.ensemble import Ensemble, Models, get_manifest
from hazecast.models.inputs import Manifest, load_manifest, save_manifest
from hazecast.models.settings import from_record, to_record
from hazecast.models.trees import Trees
from hazecast.operators.grid import FeatureGrid
from hazecast.sources import files, versions


class IncompleteModelsError(FileNotFoundError):
    """Raised when a model folder has no model for a requested pollutant."""


def write_model(
    spark: SparkSession, model: Ensemble, version: versions.Version
) -> None:
    """Write one model's trees and settings into a version that is being published."""
    folder = version.path("models", model.pollutant)
    model.trees.save(spark, f"{folder}/trees")
    metadata = {
        "grid": asdict(model.grid),
        "settings": to_record(model.settings),
        "train_mean": model.train_mean,
        "n_train": model.n_train,
        "n_tasks": model.n_tasks,
    }
    files.create_text(spark, f"{folder}/card.json", json.dumps(metadata, indent=1))


def write_version_manifest(
    spark: SparkSession,
    models: Models,
    version: versions.Version,
    base_version: versions.Version | None = None,
) -> None:
    """Write a manifest listing ``models`` and any others inherited from ``base_version``."""
    base_manifest = _load_version_manifest(spark, base_version)
    version.details["borrowed"] = {
        p: _resolve_model_version(base_version, p)
        for p in base_manifest
        if p not in models
    }
    save_manifest(
        spark, {**base_manifest, **get_manifest(models)}, version.path("inputs.json")
    )


def save_models(
    spark: SparkSession, models: Models, folder: str, **details: object
) -> versions.Version:
    """Publish ``models`` with ``details`` as metadata, inheriting other pollutants' models."""
    base_version = versions.latest(spark, folder)
    with versions.publish_after(spark, folder, base_version, **details) as version:
        map_concurrently(
            spark, lambda model: write_model(spark, model, version), models.values()
        )
        write_version_manifest(spark, models, version, base_version)
    return version


def list_saved_pollutants(spark: SparkSession, folder: str) -> list[str]:
    """List the pollutants that have a current model in ``folder``."""
    return list(_load_version_manifest(spark, versions.latest(spark, folder)))


def load_models(
    spark: SparkSession,
    folder: str,
    pollutants: Sequence[str] | None = None,
    number: int | None = None,
) -> Models:
    """Load models for ``pollutants`` (default: all) from version ``number`` (default: current)."""
    version = versions.get_version(
        spark, folder, number or versions.get_current_version(spark, folder).number
    )
    manifest = _load_version_manifest(spark, version)
    requested = list(manifest if pollutants is None else pollutants)
    if missing := [pollutant for pollutant in requested if pollutant not in manifest]:
        raise IncompleteModelsError(f"{folder} has no model for {', '.join(missing)}")

    def load_model(pollutant: str) -> Ensemble:
        path = (
            f"{folder}/{_resolve_model_version(version, pollutant)}/models/{pollutant}"
        )
        text = files.read_text(spark, f"{path}/card.json")
        if text is None:
            raise IncompleteModelsError(f"{path} is missing")
        metadata = json.loads(text)
        settings = from_record(metadata.pop("settings"))
        grid = FeatureGrid.from_record(metadata.pop("grid"))
        trees = Trees.load(spark, f"{path}/trees", settings)
        return Ensemble(
            pollutant, grid, tuple(manifest[pollutant]), settings, trees, **metadata
        )

    return dict(zip(requested, map_concurrently(spark, load_model, requested)))


def _load_version_manifest(
    spark: SparkSession, version: versions.Version | None
) -> Manifest:
    return load_manifest(spark, version.path("inputs.json")) if version else {}


def _resolve_model_version(version: versions.Version, pollutant: str) -> str:
    return version.details["borrowed"].get(pollutant, version.name)
