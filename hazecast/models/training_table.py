"""The persisted feature table used to train all five models."""

import math
from collections.abc import Collection
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from hazecast.models.inputs import input_vector, model_inputs
from hazecast.models.settings import LABEL_COL, FEATURES_COL
from hazecast.operators.features import build_split_feature_matrix
from hazecast.operators.grid import TRAINING_GRID, FeatureGrid
from hazecast.operators.splits import DEFAULT_SPLIT, SplitRule, split_observations
from hazecast.sources import versions
from hazecast.sources.scratch import truncate_lineage

# Tasks emit fixed-size histograms, so small tasks are mostly overhead; large ones strain the cache.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 500_000
_FEWEST_TASKS, _MOST_SMALL_TASKS = 2, 256


class TrainingStats(NamedTuple):
    """The row count, label sum and time range of a set of training rows."""

    n_rows: int
    label_sum: float
    earliest: datetime
    latest: datetime


@dataclass(frozen=True)
class TrainingExamples:
    """One pollutant's training rows: ``row_no``, ``fold``, the label and the feature vector."""

    pollutant: str
    grid: FeatureGrid
    inputs: tuple[str, ...]
    rows: DataFrame
    n_tasks: int
    folds: tuple[TrainingStats, ...]

    def extent(self, folds: Collection[int]) -> TrainingStats:
        """Return the combined statistics of the given folds."""
        counts, sums, starts, ends = zip(*(self.folds[fold] for fold in folds))
        return TrainingStats(sum(counts), math.fsum(sums), min(starts), max(ends))


@dataclass(frozen=True)
class TrainingTable:
    """The usable observations with ``row_no``, ``split``, ``fold`` and one column per feature."""

    rows: DataFrame
    grid: FeatureGrid
    n_train: int
    n_test: int
    n_folds: int

    @property
    def holdout(self) -> DataFrame:
        """The test rows, which are excluded from training."""
        return self.rows.filter("split = 'test'")

    @property
    def n_tasks(self) -> int:
        """The number of training partitions, which depends only on the training row count."""
        n_small_tasks = min(
            math.ceil(self.n_train / _MIN_ROWS_PER_TASK), _MOST_SMALL_TASKS
        )
        return max(
            _FEWEST_TASKS, n_small_tasks, math.ceil(self.n_train / _MAX_ROWS_PER_TASK)
        )

    def examples(self, pollutant: str) -> TrainingExamples:
        """Prepare a pollutant's training rows for fitting.

        Rows are partitioned and sorted by ``row_no``, then materialized, so that a seed samples the
        same rows in every run, on any cluster, and when a lost partition is recomputed.
        """
        if self.n_train < self.n_folds:
            raise ValueError(
                f"{self.n_train} training rows are too few for {self.n_folds} folds"
            )
        inputs = model_inputs(pollutant, self.grid)
        train_df = self.rows.filter("split = 'train'")
        label = col(pollutant).alias(LABEL_COL)
        vector = input_vector(inputs).alias(FEATURES_COL)
        # Build the vector before the shuffle, as it is half the size of its source columns.
        examples_df = truncate_lineage(
            train_df.select("row_no", "fold", label, vector)
            .repartition(self.n_tasks, "row_no")
            .sortWithinPartitions("row_no")
        )
        fold_stats_df = train_df.groupBy("fold").agg(
            count("*"), F.sum(pollutant), F.min("date_start"), F.max("date_start")
        )
        fold_stats = tuple(
            TrainingStats(*row[1:]) for row in sorted(fold_stats_df.collect())
        )
        return TrainingExamples(
            pollutant, self.grid, inputs, examples_df, self.n_tasks, fold_stats
        )


def store_training_table(
    observations: DataFrame,
    folder: str,
    grid: FeatureGrid = TRAINING_GRID,
    rule: SplitRule = DEFAULT_SPLIT,
) -> TrainingTable:
    """Split the observations, derive their features, and publish the result in ``folder``."""
    spark = observations.sparkSession
    split = split_observations(observations, grid.warmup, rule)
    sizes = {"n_train": split.n_train, "n_test": split.n_test, "n_folds": rule.n_folds}
    with versions.publish(spark, folder, grid=asdict(grid), sizes=sizes) as version:
        # Dictionary encoding saves little on computed values and doubles the write cost.
        writer = build_split_feature_matrix(split, grid).write.option(
            "parquet.enable.dictionary", False
        )
        # Zstd compresses these values much better than the default, Snappy.
        writer.parquet(version.path("rows"), compression="zstd")
    return load_training_table(spark, folder)


def load_training_table(spark: SparkSession, folder: str) -> TrainingTable:
    """Read the latest published training table from ``folder``."""
    version = versions.get_current_version(spark, folder)
    grid = FeatureGrid.from_record(version.details["grid"])
    return TrainingTable(
        spark.read.parquet(version.path("rows")), grid, **version.details["sizes"]
    )
