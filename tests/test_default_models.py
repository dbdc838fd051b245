"""Test that the default ensembles clearly beat the training-mean baseline on the sample data.

The forest test always runs. The others take minutes, so they run only with ``-m full_size``.
"""

import pytest
from pyspark.sql.functions import col, lit

from hazecast.functions.statistics import rmse
from hazecast.operators.reshape import stack_pollutants
from hazecast.plans import models
from tests.rows import collect_column


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def max_error_ratio(predictions_df, *group_cols):
    ratio = (rmse() / rmse(predicted="train_mean")).alias("ratio")
    return max(collect_column(predictions_df.groupBy(*group_cols).agg(ratio), "ratio"))


@pytest.mark.full_size
def test_boosted_models_beat_baseline(spark, data_dir):
    assert (
        max_error_ratio(models.fit_boosted_models(spark, data_dir), "pollutant") < 0.6
    )


def test_pm10_forest_beats_baseline(spark, data_dir):
    assert max_error_ratio(models.fit_pm10_forest(spark, data_dir)) < 0.6


@pytest.mark.full_size
def test_co_model_beats_baseline_on_training_split(spark, data_dir):
    assert (
        max_error_ratio(models.fit_co_boosted(spark, data_dir).where("split = 'train'"))
        < 0.8
    )


@pytest.mark.full_size
@pytest.mark.parametrize(
    "query", [models.train_causal_models, models.score_new_deliveries]
)
def test_causal_and_new_delivery_predictions_beat_baseline(spark, data_dir, query):
    predictions_df = query(spark, data_dir).where(
        "pollutant != 'co' AND predicted IS NOT NULL"
    )
    assert max_error_ratio(predictions_df, "pollutant") < 1


@pytest.mark.full_size
def test_archive_models_beat_baseline_on_next_year(spark, data_dir):
    saved_models = models.archive_models(spark, data_dir).load()

    def get_evaluation_columns(pollutant):
        train_mean = lit(saved_models[pollutant].train_mean)
        return {
            "actual": col(pollutant),
            "predicted": col(f"pred_{pollutant}"),
            "train_mean": train_mean,
        }

    predictions_df = stack_pollutants(
        models.predict_all_pollutants(spark, data_dir), [], get_evaluation_columns
    )
    assert max_error_ratio(predictions_df.where("pollutant != 'co'"), "pollutant") < 1


@pytest.mark.full_size
def test_more_trees_lower_the_training_error(spark, data_dir):
    curve = (
        models.boosting_curve(spark, data_dir)
        .toPandas()
        .set_index(["n_trees", "pollutant"])
    )
    assert (curve.train_rmse[200] < curve.train_rmse[10]).all()
    assert (curve.train_rmse[200] < curve.train_std[200]).all()


ACCEPTANCE_CRITERIA = {
    models.train_pollutant_models: "pollutant = 'co' OR rmse < 0.6 * baseline_rmse",
    models.retrain_and_promote: "pollutant = 'co' OR new_rmse < 0.6 * baseline_rmse",
    models.cross_validate_models: "pollutant = 'co' OR cv_r2 > 0.6",
    models.grid_search_boosted: "NOT is_best OR least(cv_r2, test_r2) > 0.6",
    models.select_model_family: "NOT is_best OR train_r2 > 0.36",
    models.forward_backtest: "n_fit < 5000 OR rmse < baseline_rmse",
    models.horizon_backtest: "pollutant = 'co' OR step_no > 1 OR rmse < baseline_rmse",
}


@pytest.mark.full_size
@pytest.mark.parametrize("query", ACCEPTANCE_CRITERIA, ids=lambda query: query.__name__)
def test_reported_metrics_meet_acceptance_criteria(spark, data_dir, query):
    assert (
        query(spark, data_dir)
        .selectExpr(f"every(({ACCEPTANCE_CRITERIA[query]}) IS TRUE)")
        .first()[0]
    )
