"""Test jobs that save, promote and score with models in a given folder, using small ensembles."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql.functions import col
from hazecast.models.ensemble import build_prediction_pairs
from hazecast.models.storage import load_models
from hazecast.operators.grid import CAUSAL_GRID
from hazecast.plans import models, preparation_sql
from hazecast.plans.common_sql import (
    ROW_ORDER,
    KEY_COLUMNS,
    POLLUTANT_COLUMNS,
    aligned,
    numbered_series_sql,
    split,
)
from hazecast.schema import POLLUTANTS, TABLE_SCHEMAS
from hazecast.sources import versions
from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopped_before_marking
from tests.quick_models import FAST_MODEL_SETTINGS
from tests.rows import table


@pytest.fixture(scope="module")
def model_folder(spark, tiny_dir, tmp_path_factory):
    """Return a folder containing the five models saved by the three training queries."""
    folder = str(tmp_path_factory.mktemp("models"))
    for fit in (
        models.fit_boosted_models,
        models.fit_pm10_forest,
        models.fit_co_boosted,
    ):
        fit(spark, tiny_dir, FAST_MODEL_SETTINGS, folder)
    return folder


def test_new_deliveries_are_scored_only_for_measured_values(
    spark, tiny_dir, model_folder, tmp_path
):
    folders = model_folder, str(tmp_path)
    scores_df = models.score_new_deliveries(
        spark, tiny_dir, FAST_MODEL_SETTINGS, *folders
    )
    saved_models = load_models(spark, model_folder, POLLUTANTS)
    train_means = {
        pollutant: model.train_mean for pollutant, model in saved_models.items()
    }
    imputed_columns = ", ".join(
        f"coalesce({p}, '{mean}'::DOUBLE) AS {p}" for p, mean in train_means.items()
    )
    expected_sql = f"""
        FROM (SELECT site_code, seq, unnest({list(POLLUTANTS)}) AS pollutant, date_start,
                     unnest(measured) AS actual,
                     CASE WHEN seq < 29 THEN 'insufficient_history'
                          WHEN latitude + longitude IS NULL THEN 'no_location'
                          ELSE 'ok' END AS status,
                     unnest({list(train_means.values())}::DOUBLE[]) AS train_mean
              FROM (SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY {ROW_ORDER}) AS seq
                    FROM (SELECT {KEY_COLUMNS}, [{POLLUTANT_COLUMNS}] AS measured, {imputed_columns}
                          FROM ({aligned(f"({preparation_sql.EXPORT_READINGS})")}))))
        WHERE site_code IS NOT NULL AND actual IS NOT NULL"""
    assert_same_rows(scores_df.drop("predicted"), run_sql(expected_sql, tiny_dir))
    scores = scores_df.toPandas()
    assert (np.isfinite(scores.predicted) == (scores.status == "ok")).all()

    version = versions.get_current_version(spark, str(tmp_path))
    log_df = spark.read.parquet(version.path("prediction_log"))
    assert log_df.schema == TABLE_SCHEMAS["prediction_log"]
    assert (
        log_df.select("prediction_id").distinct().count()
        == (scores.status == "ok").sum()
        > 0
    )
    quarantine_df = spark.read.parquet(version.path("quarantine"))
    assert_same_rows(
        quarantine_df, run_sql(preparation_sql.EXPORT_QUARANTINE, tiny_dir)
    )


def test_retraining_serves_lower_rmse_model_per_pollutant(
    spark, tiny_dir, model_folder
):
    initial_version = versions.get_current_version(spark, model_folder)
    with stopped_before_marking(model_folder):
        models.retrain_and_promote(spark, tiny_dir, FAST_MODEL_SETTINGS, model_folder)
    assert versions.get_current_version(spark, model_folder) == initial_version

    results = models.retrain_and_promote(
        spark, tiny_dir, FAST_MODEL_SETTINGS, model_folder
    ).collect()
    old_models, served_models = (
        load_models(spark, model_folder, number=initial_version.number + n)
        for n in (0, 1)
    )
    assert sorted(row.pollutant for row in results) == sorted(POLLUTANTS)
    for row in results:
        assert row.promoted == (row.new_rmse < row.old_rmse)
        assert row.served_rmse == pytest.approx(min(row.old_rmse, row.new_rmse))
        assert old_models[row.pollutant].n_train == row.n_train_old != row.n_train_new
        n_train = row.n_train_new if row.promoted else row.n_train_old
        assert served_models[row.pollutant].n_train == n_train


def test_best_model_family_is_refitted_and_saved(spark, tiny_dir, tmp_path):
    param_grid = {
        "forest": {"n_trees": [3], "max_depth": [4]},
        "boosted": {"n_trees": [1], "max_depth": [1]},
    }
    trials = models.select_model_family(
        spark, tiny_dir, "no2", param_grid, str(tmp_path)
    ).toPandas()
    assert trials.groupby("family").fold.apply(sorted).tolist() == [[0, 1, 2, 3, 4]] * 2
    np.testing.assert_allclose(
        trials.cv_r2, trials.groupby("family").r2.transform("mean")
    )
    assert (trials.is_best == (trials.cv_r2 == trials.cv_r2.max())).all()
    assert (trials.is_best == trials.train_r2.notna()).all()
    best_trial = trials[trials.is_best].iloc[0]
    assert load_models(spark, str(tmp_path))["no2"].settings.family == best_trial.family
    assert (
        versions.get_current_version(spark, str(tmp_path)).details["test_r2"]
        == best_trial.test_r2
    )


def test_horizon_backtest_scores_each_step_from_every_holdout_origin(
    spark, tiny_dir, tmp_path
):
    metrics_df = models.horizon_backtest(
        spark, tiny_dir, 3, FAST_MODEL_SETTINGS, output=str(tmp_path)
    )
    expected_sql = f"""
        WITH series AS ({numbered_series_sql()}), sides AS ({split("FROM series", 29)}),
        held AS (FROM sides WHERE split = 'test'),
        steps AS (
            SELECT (later.seq - held.seq + 1)::INT AS step_no,
                   later.o3 AS actual, series.o3 AS before
            FROM held JOIN held later USING (site_code) JOIN series USING (site_code)
            WHERE later.seq - held.seq BETWEEN 0 AND 2 AND series.seq = held.seq - 1
            QUALIFY step_no = rank() OVER (PARTITION BY site_code, held.seq ORDER BY later.seq))
        SELECT step_no, count(*) AS n_runs, sqrt(avg((before - actual) ** 2)) AS persistence_rmse,
               sqrt(avg(((SELECT avg(o3) FROM sides WHERE split = 'train') - actual) ** 2))
                   AS baseline_rmse
        FROM steps GROUP BY ALL"""
    o3_metrics_df = metrics_df.where("pollutant = 'o3'").drop("pollutant", "rmse")
    assert_same_rows(o3_metrics_df, run_sql(expected_sql, tiny_dir))

    store = models.archive_models(
        spark, tiny_dir, FAST_MODEL_SETTINGS, grid=CAUSAL_GRID
    )
    predictions_df = spark.read.parquet(
        versions.get_current_version(spark, str(tmp_path)).path("pairs")
    )
    comparison_dfs = predictions_df.where(col("step_no") == 1), build_prediction_pairs(
        store.load(), store.table.holdout
    )
    columns = ("pollutant", "site_code", "date_start", "actual", "predicted")
    assert_same_rows(*(df.select(*columns) for df in comparison_dfs))
