"""Training and inference for per-pollutant ensemble models."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from hazecast.concurrency import map_concurrently
from hazecast.models.boosting import fit_boosted
from hazecast.models.forest import fit_forests
from hazecast.models.inputs import Manifest, input_vector
from hazecast.models.settings import FEATURES_COL, Boosting, Settings
from hazecast.models.training_table import TrainingExamples, TrainingTable
from hazecast.models.trees import Trees
from hazecast.operators.grid import FeatureGrid
from hazecast.operators.reshape import stack_pollutants
from hazecast.schema import require_columns

# Model settings and the folds to train on.
FitSpec = tuple[Settings, Collection[int]]

# Limit concurrent fits: each boosted fit caches its binned rows, and each forest broadcasts its trees.
_BOOSTING_BATCH_SIZE = 18
_MAX_CONCURRENT_FORESTS = 3


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble that predicts ``pollutant`` from ``inputs``.

    It was trained on ``n_train`` rows in ``n_tasks`` partitions; sampling depends on that partitioning.
    """

    pollutant: str
    grid: FeatureGrid
    inputs: tuple[str, ...]
    settings: Settings
    trees: Trees
    train_mean: float
    n_train: int
    n_tasks: int

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the feature vector, selecting input columns by name and raising if any is missing."""
        require_columns(df, self.inputs, f"the input of the {self.pollutant} model")
        return df.withColumn(FEATURES_COL, input_vector(self.inputs))

    def predict(
        self,
        df: DataFrame,
        output_col: str = "predicted",
        condition: Column | bool = True,
    ) -> DataFrame:
        """Add the unclipped prediction where ``condition`` holds and no input is null, else null."""
        has_all_inputs = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self.inputs)
        )
        masked_df = self.assemble(df).withColumn(
            FEATURES_COL, when(has_all_inputs & condition, col(FEATURES_COL))
        )
        return self.trees.predict(masked_df, output_col).drop(FEATURES_COL)


Models = Mapping[str, Ensemble]


def fit_ensembles(
    examples: TrainingExamples, specs: Sequence[FitSpec]
) -> list[Ensemble]:
    """Fit one model per spec on the pooled rows of all sites.

    Boosted fits share passes over the data, and forests on the same folds reuse common trees.
    """
    spark = examples.rows.sparkSession
    boosted_ids = [
        fit_id for fit_id, spec in enumerate(specs) if isinstance(spec[0], Boosting)
    ]
    forest_groups: dict[tuple, list[int]] = {}
    for fit_id, (settings, folds) in enumerate(specs):
        if fit_id not in boosted_ids:
            forest_groups.setdefault((settings.stump, frozenset(folds)), []).append(
                fit_id
            )

    def fit_all_boosted() -> list[Trees]:
        batches = batched(
            (specs[fit_id] for fit_id in boosted_ids), _BOOSTING_BATCH_SIZE
        )
        return [
            trees for batch in batches for trees in fit_boosted(examples.rows, batch)
        ]

    def fit_forest_group(fit_ids: list[int]) -> list[Trees]:
        train_df = examples.rows.filter(col("fold").isin(*specs[fit_ids[0]][1]))
        return fit_forests(
            train_df, [specs[fit_id][0] for fit_id in fit_ids], examples.n_tasks
        )

    def fit_all_forests() -> list[Trees]:
        groups = forest_groups.values()
        return list(
            chain(
                *map_concurrently(
                    spark, fit_forest_group, groups, _MAX_CONCURRENT_FORESTS
                )
            )
        )

    results = map_concurrently(
        spark, lambda fit_fn: fit_fn(), (fit_all_boosted, fit_all_forests)
    )
    models = {}
    for fit_id, trees in zip(
        chain(boosted_ids, *forest_groups.values()), chain(*results)
    ):
        fold_stats = examples.extent(specs[fit_id][1])
        train_stats = (
            fold_stats.label_sum / fold_stats.n_rows,
            fold_stats.n_rows,
            examples.n_tasks,
        )
        metadata = examples.pollutant, examples.grid, examples.inputs
        models[fit_id] = Ensemble(*metadata, trees.settings, trees, *train_stats)
    return [models[fit_id] for fit_id in range(len(specs))]


def fit_ensemble(
    examples: TrainingExamples, settings: Settings, folds: Collection[int] | None = None
) -> Ensemble:
    """Fit one model on the given ``folds``, or on all training rows by default."""
    return fit_ensembles(examples, [(settings, folds or range(len(examples.folds)))])[0]


def fit_models(table: TrainingTable, settings: Mapping[str, Settings]) -> Models:
    """Fit one model per pollutant concurrently, using all training rows."""

    def fit(pollutant: str) -> Ensemble:
        return fit_ensemble(table.examples(pollutant), settings[pollutant])

    return dict(zip(settings, map_concurrently(table.rows.sparkSession, fit, settings)))


def get_manifest(models: Models) -> Manifest:
    """Return the ordered input columns of each model."""
    return {pollutant: model.inputs for pollutant, model in models.items()}


def get_feature_grid(models: Models) -> FeatureGrid:
    """Return the feature grid the models were trained on, raising unless they all share one."""
    grids = {model.grid for model in models.values()}
    if len(grids) != 1:
        raise ValueError(
            "the models must have been trained on one and the same feature grid"
        )
    return grids.pop()


def predict_all(
    models: Models,
    df: DataFrame,
    prefix: str = "pred",
    condition_fn: Callable[[str], Column | bool] = lambda pollutant: True,
) -> DataFrame:
    """Add a ``<prefix>_<pollutant>`` prediction column for every model in a single pass.

    Rows that fail ``condition_fn(pollutant)`` are not scored and get a null prediction.
    """
    for pollutant, model in models.items():
        df = model.predict(df, f"{prefix}_{pollutant}", condition_fn(pollutant))
    return df


def build_prediction_pairs(models: Models, df: DataFrame, **features: str) -> DataFrame:
    """Return ``actual``, ``train_mean`` and ``predicted`` per training-table row and pollutant.

    Each keyword argument adds a column with one of the pollutant's features, e.g. ``previous="lag1"``.
    """

    def build_pair_columns(pollutant: str) -> dict[str, Column]:
        return {
            **{
                name: col(name)
                for name in ("row_no", "split", "site_code", "date_start")
            },
            "actual": col(pollutant),
            **{name: col(f"{pollutant}_{suffix}") for name, suffix in features.items()},
            "train_mean": lit(models[pollutant].train_mean),
            "predicted": col(f"pred_{pollutant}"),
        }

    return stack_pollutants(predict_all(models, df), [], build_pair_columns, models)
