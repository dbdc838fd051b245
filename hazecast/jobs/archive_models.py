"""On-demand training and persistence of models for an observation archive."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame

from hazecast.models.ensemble import Models, fit_models
from hazecast.models.settings import DEFAULT_SETTINGS, Settings
from hazecast.models.storage import load_models, save_models, list_saved_pollutants
from hazecast.models.training_table import TrainingTable, store_training_table
from hazecast.operators.grid import TRAINING_GRID, FeatureGrid
from hazecast.schema import POLLUTANTS
from hazecast.sources.scratch import new_scratch_folder

# Serializes model publishing across concurrent fits within one application.
_publish_lock = Lock()


class ArchiveModels:
    """Models trained on the observations in ``archive`` and saved in ``folder``."""

    def __init__(
        self,
        archive: DataFrame,
        folder: str,
        grid: FeatureGrid = TRAINING_GRID,
        settings: Mapping[str, Settings] = DEFAULT_SETTINGS,
    ):
        self.archive = archive
        self.folder = folder
        self._spark = archive.sparkSession
        self._grid = grid
        self._settings = settings

    @cached_property
    def table(self) -> TrainingTable:
        """The archive's training table, materialized separately for each instance."""
        folder = new_scratch_folder(self._spark, "training-table")
        return store_training_table(self.archive, folder, self._grid)

    def fit(self, pollutants: Sequence[str] = POLLUTANTS) -> Models:
        """Fit models for ``pollutants`` and publish them together, replacing previous versions."""
        models = fit_models(self.table, {p: self._settings[p] for p in pollutants})
        with _publish_lock:
            save_models(self._spark, models, self.folder)
        return models

    def complete(self, pollutants: Sequence[str] = POLLUTANTS) -> None:
        """Fit models for any ``pollutants`` that have no saved model."""
        saved = list_saved_pollutants(self._spark, self.folder)
        if missing := [pollutant for pollutant in pollutants if pollutant not in saved]:
            self.fit(missing)

    def load(self, pollutants: Sequence[str] = POLLUTANTS) -> Models:
        """Load the saved models for ``pollutants``, fitting any missing ones first."""
        self.complete(pollutants)
        return load_models(self._spark, self.folder, pollutants)
