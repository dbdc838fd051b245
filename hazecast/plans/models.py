"""Queries that fit, validate, inspect and apply the models.

Training queries always fit their models. The others load saved models and fit only the missing
ones. Pass ``model_folder`` to persist models after the application exits; otherwise they are saved
in its scratch space. Each query also accepts custom ``settings`` or a custom ``recipe``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hazecast.concurrency import map_concurrently
from hazecast.jobs.archive_models import ArchiveModels
from hazecast.jobs.forecast import load_forecasts, publish_forecasts
from hazecast.jobs.retrain import run_retraining
from hazecast.jobs.score import load_scores, run_scoring
from hazecast.jobs.train import DEFAULT_RECIPE, Recipe, load_metrics, run_training
from hazecast.jobs.tune import run_tuning
from hazecast.jobs.workflow import Folders, run_workflow, workflow_summary
from hazecast.models import horizon, inspection, validation
from hazecast.models.ensemble import predict_all, build_prediction_pairs
from hazecast.models.forecasting import Forecaster, forecast_ahead
from hazecast.models.settings import DEFAULT_SETTINGS, Boosting, Settings, expand_grid
from hazecast.operators.features import build_split_feature_matrix
from hazecast.operators.grid import CAUSAL_GRID, TRAINING_GRID, FeatureGrid
from hazecast.operators.observations import prepare_observations
from hazecast.operators.splits import split_observations
from hazecast.reports.accuracy import verify_forecasts
from hazecast.schema import POLLUTANTS
from hazecast.sources import files, versions
from hazecast.sources.feed import Feed
from hazecast.sources.scratch import get_application_folder, new_scratch_folder
from hazecast.sources.tables import read_table, small_table, table_path

SettingsByPollutant = Mapping[str, Settings]

_DEFAULT_BOOSTED_POLLUTANTS = ("pm2_5", "no2", "o3")

BOOSTING_CANDIDATES = (
    Boosting(n_trees=200, learning_rate=0.1, max_depth=3),
    Boosting(n_trees=300, learning_rate=0.1, max_depth=3),
    Boosting(n_trees=100, learning_rate=0.05, max_depth=5),
)

FAMILY_GRID = {
    "boosted": {"n_trees": [100], "max_depth": [5]},
    "forest": {"n_trees": [100, 300], "max_depth": [7, 15]},
}

_FOLD_SCORES_SCHEMA = (
    "pollutant string, fold int, n_fit long, n_scored long,"
    " label_variance double, rmse double, r2 double, cv_r2 double"
)
_TRIALS_SCHEMA = (
    "candidate int, fold int, n_trees int, learning_rate double, max_depth int,"
    " n_scored long, r2 double, cv_r2 double, is_best boolean, test_r2 double"
)
_FAMILY_TRIALS_SCHEMA = (
    "family string, n_trees int, max_depth int, fold int, n_scored long, label_variance double,"
    " rmse double, r2 double, cv_r2 double, is_best boolean, train_r2 double, test_r2 double"
)
_BACKTEST_SCHEMA = (
    "fold int, n_fit long, n_scored long, fit_until timestamp_ntz, scored_from timestamp_ntz,"
    " baseline_rmse double, rmse double, r2 double"
)


def archive_models(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
    grid: FeatureGrid = TRAINING_GRID,
) -> ArchiveModels:
    """Return the model store for the observation archive in ``data_dir``.

    The default folder is keyed on the archive's files, the grid and the settings, so stale models
    are never loaded from it.
    """
    if model_folder is None:
        fingerprint = files.fingerprint(
            spark, table_path(data_dir, "observation_archive")
        )
        model_folder = get_application_folder(
            spark, f"models-{files.digest(fingerprint, grid, settings)}"
        )
    archive = read_table(spark, data_dir, "observation_archive")
    return ArchiveModels(archive, model_folder, grid, settings)


def fit_boosted_models(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit and save the boosted models for pm2_5, no2 and o3, and predict on the holdout set."""
    store = archive_models(spark, data_dir, settings, model_folder)
    return build_prediction_pairs(
        store.fit(_DEFAULT_BOOSTED_POLLUTANTS), store.table.holdout
    ).drop("split")


def fit_pm10_forest(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit and save the pm10 random forest, and predict on the holdout set."""
    store = archive_models(spark, data_dir, settings, model_folder)
    return build_prediction_pairs(store.fit(["pm10"]), store.table.holdout).drop(
        "pollutant", "split"
    )


def fit_co_boosted(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit and save the co model, and predict on all rows, as few holdout rows have measured co."""
    store = archive_models(spark, data_dir, settings, model_folder)
    return build_prediction_pairs(store.fit(["co"]), store.table.rows).drop("pollutant")


def train_causal_models(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Fit and save causal one-step-ahead models; return holdout predictions with lag-1 values."""
    store = archive_models(spark, data_dir, settings, model_folder, CAUSAL_GRID)
    return build_prediction_pairs(
        store.fit(), store.table.holdout, previous="lag1"
    ).drop("split")


def cross_validate_models(
    spark: SparkSession, data_dir: str, settings: SettingsByPollutant = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate each pollutant's model on the training set and return per-fold scores."""
    table = archive_models(spark, data_dir).table

    def cross_validate_pollutant(pollutant: str) -> validation.Trial:
        return validation.cross_validate(table.examples(pollutant), settings[pollutant])

    trials = map_concurrently(spark, cross_validate_pollutant, settings)
    records = (
        {**asdict(fold), "pollutant": pollutant, "cv_r2": trial.cv_r2}
        for pollutant, trial in zip(settings, trials)
        for fold in trial.folds
    )
    return small_table(spark, records, _FOLD_SCORES_SCHEMA)


def grid_search_boosted(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "o3",
    candidates: Sequence[Boosting] = BOOSTING_CANDIDATES,
    model_folder: str | None = None,
) -> DataFrame:
    """Return each candidate's fold scores; refit the best, score it on the holdout and save it."""
    table = archive_models(spark, data_dir).table
    folder = model_folder or new_scratch_folder(spark, f"tuned-{pollutant}")
    return small_table(
        spark, run_tuning(table, pollutant, candidates, folder), _TRIALS_SCHEMA
    )


def select_model_family(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "co",
    grid: Mapping[str, Mapping[str, Sequence]] = FAMILY_GRID,
    model_folder: str | None = None,
) -> DataFrame:
    """Grid search boosted and forest models, refit and save the best, and return fold scores."""
    candidates = expand_grid(grid, pollutant)
    table = archive_models(spark, data_dir).table
    folder = model_folder or new_scratch_folder(spark, f"tuned-{pollutant}")
    return small_table(
        spark, run_tuning(table, pollutant, candidates, folder), _FAMILY_TRIALS_SCHEMA
    )


def forward_backtest(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "pm2_5",
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return fold scores from an expanding-window backtest that never trains on future rows."""
    examples = archive_models(spark, data_dir).table.examples(pollutant)
    trial = validation.backtest(examples, settings[pollutant])
    return small_table(spark, map(asdict, trial.folds), _BACKTEST_SCHEMA)


def feature_importances(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Rank the features of the five models by importance."""
    store = archive_models(spark, data_dir, settings, model_folder)
    return inspection.importances(spark, store.load())


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Return learning curves (error by number of trees) for the pm2_5, no2 and o3 models."""
    store = archive_models(spark, data_dir, settings, model_folder)
    return inspection.learning_curves(
        store.load(_DEFAULT_BOOSTED_POLLUTANTS), store.table
    )


def predict_all_pollutants(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Apply the archive's models to observations prepared from new readings, without refitting."""
    models = archive_models(spark, data_dir, settings, model_folder).load()
    observations = prepare_observations(
        read_table(spark, data_dir, "readings")
    ).observations
    matrix = build_split_feature_matrix(
        split_observations(observations, TRAINING_GRID.warmup)
    )
    return predict_all(models, matrix).select(
        "row_no",
        "site_code",
        "date_start",
        *POLLUTANTS,
        *(f"pred_{p}" for p in POLLUTANTS),
    )


def forecast_with_advisories(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Run the forecast job with the archive's models and return the published forecasts."""
    store = archive_models(spark, data_dir, settings, model_folder)
    requests = read_table(spark, data_dir, "forecast_requests")
    forecaster = Forecaster(store.load(), read_table(spark, data_dir, "thresholds"))
    folder = new_scratch_folder(spark, "forecasts")
    publish_forecasts(forecaster, store.archive, requests, folder)
    return load_forecasts(spark, folder)


def forecast_verification(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Compare the requested forecasts with actual measurements for the same site and day."""
    forecasts = forecast_with_advisories(spark, data_dir, settings, model_folder)
    return verify_forecasts(forecasts, read_table(spark, data_dir, "readings"))


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    n_steps: int = 5,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Forecast ``n_steps`` ahead per site by feeding predictions back into the causal models."""
    store = archive_models(spark, data_dir, settings, model_folder, CAUSAL_GRID)
    return forecast_ahead(store.archive, store.load(), n_steps)


def horizon_backtest(
    spark: SparkSession,
    data_dir: str,
    n_steps: int = 7,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write recursive forecasts from every holdout row, and return the error at each step."""
    store = archive_models(spark, data_dir, settings, model_folder, CAUSAL_GRID)
    pairs = horizon.backtest_forecasts(store.archive, store.load(), n_steps)
    with versions.publish(
        spark, output or new_scratch_folder(spark, "horizon")
    ) as version:
        pairs.write.parquet(version.path("pairs"))
    return horizon.compute_errors_by_step(spark.read.parquet(version.path("pairs")))


def score_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the scoring job on the raw exports with the archive's models, and return its scores."""
    store = archive_models(spark, data_dir, settings, model_folder)
    store.complete()
    feed = Feed(table_path(data_dir, "export_files"), "export-table")
    folder = output or new_scratch_folder(spark, "scores")
    run_scoring(spark, store.folder, feed, folder)
    return load_scores(spark, folder)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    settings: SettingsByPollutant = DEFAULT_SETTINGS,
    model_folder: str | None = None,
) -> DataFrame:
    """Publish the archive's models, retrain on new readings, and promote any that score better."""
    folder = model_folder or new_scratch_folder(spark, "models")
    archive_models(spark, data_dir, settings, folder).complete()
    return run_retraining(spark, Feed(table_path(data_dir, "readings")), folder)


def train_pollutant_models(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    model_folder: str | None = None,
) -> DataFrame:
    """Run the training job on the raw readings and return the saved metrics."""
    folder = model_folder or new_scratch_folder(spark, "models")
    run_training(spark, Feed(table_path(data_dir, "readings")), folder, recipe)
    return load_metrics(spark, folder)


def prepare_train_forecast(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe = DEFAULT_RECIPE,
    output: str | None = None,
) -> DataFrame:
    """Run all three stages on the raw readings, and summarise the forecasts.

    A previous run is resumed only if ``output`` is provided; otherwise every stage runs.
    """
    folders = Folders.below(output or new_scratch_folder(spark, "workflow"))
    feed = Feed(table_path(data_dir, "readings"))
    requests_path = table_path(data_dir, "forecast_requests")
    run_workflow(
        spark, feed, requests_path, folders, table_path(data_dir, "thresholds"), recipe
    )
    return workflow_summary(spark, folders)
