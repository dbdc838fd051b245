"""Test the model queries and jobs end to end, using small ensembles."""

import numpy as np
import pytest
from hazecast.models.settings import Boosting
from hazecast.plans import features_sql, models, serving_sql
from hazecast.plans.common_sql import POLLUTANT_COLUMNS, numbered_series_sql, split
from hazecast.schema import POLLUTANTS
from hazecast.sources.tables import small_table
from tests.comparison import assert_same_rows, run_sql
from tests.quick_models import FAST_BOOSTING, FAST_MODEL_SETTINGS
from tests.rows import table


@pytest.fixture(scope="module")
def forecasts(spark, odd_dir):
    return models.forecast_with_advisories(spark, odd_dir, FAST_MODEL_SETTINGS)


def load_labelled_rows(data_dir, pollutants, warmup=28):
    """Return the expected output of the training queries, excluding the predictions."""
    sql_template = f"""
        SELECT '{{0}}' AS pollutant, row_no, split, site_code, date_start, {{0}} AS actual,
               avg({{0}}) FILTER (split = 'train') OVER () AS train_mean
        FROM ({split(numbered_series_sql(), warmup)})"""
    return run_sql(" UNION ALL ".join(map(sql_template.format, pollutants)), data_dir)


def get_holdout_rows(labelled_rows):
    return run_sql(
        "SELECT * EXCLUDE (split) FROM labelled WHERE split = 'test'",
        "",
        labelled=labelled_rows,
    )


def assert_beats_mean_baseline(predictions_df):
    mse_df = predictions_df.selectExpr(
        "avg(pow(predicted - actual, 2))", "avg(pow(train_mean - actual, 2))"
    )
    model_mse, baseline_mse = mse_df.first()
    assert model_mse < baseline_mse


def test_boosted_models_predict_holdout(spark, tiny_dir):
    predictions_df = models.fit_boosted_models(spark, tiny_dir, FAST_MODEL_SETTINGS)
    expected = get_holdout_rows(load_labelled_rows(tiny_dir, ["pm2_5", "no2", "o3"]))
    assert_same_rows(predictions_df.drop("predicted"), expected)
    assert_beats_mean_baseline(predictions_df)


def test_forest_predicts_holdout(spark, tiny_dir):
    predictions_df = models.fit_pm10_forest(spark, tiny_dir, FAST_MODEL_SETTINGS)
    expected = get_holdout_rows(load_labelled_rows(tiny_dir, ["pm10"])).drop_columns(
        "pollutant"
    )
    assert_same_rows(predictions_df.drop("predicted"), expected)
    assert_beats_mean_baseline(predictions_df)


def test_co_model_predicts_all_rows(spark, tiny_dir):
    predictions_df = models.fit_co_boosted(spark, tiny_dir, FAST_MODEL_SETTINGS)
    expected = load_labelled_rows(tiny_dir, ["co"]).drop_columns("pollutant")
    assert_same_rows(predictions_df.drop("predicted"), expected)
    assert_beats_mean_baseline(predictions_df.where("split = 'train'"))


def test_causal_models_predict_holdout_and_forecast_recursively(spark, odd_dir):
    predictions_df = models.train_causal_models(spark, odd_dir, FAST_MODEL_SETTINGS)
    expected = get_holdout_rows(load_labelled_rows(odd_dir, POLLUTANTS, warmup=29))
    assert_same_rows(predictions_df.drop("predicted", "previous"), expected)
    lagged_sql = f"""
        SELECT *, lag([{POLLUTANT_COLUMNS}]) OVER (PARTITION BY site_code ORDER BY seq) AS earlier
        FROM ({numbered_series_sql()})"""
    previous_values_sql = f"""
        SELECT unnest({list(POLLUTANTS)}) AS pollutant, row_no, unnest(earlier) AS previous
        FROM ({split(lagged_sql, 29)}) WHERE split = 'test'"""
    assert_same_rows(
        predictions_df.select("pollutant", "row_no", "previous"),
        run_sql(previous_values_sql, odd_dir),
    )

    steps = models.recursive_forecast(spark, odd_dir, 2, FAST_MODEL_SETTINGS).toPandas()
    assert len(steps) == 2 * run_sql(serving_sql.SITE_DIRECTORY, odd_dir).num_rows
    assert (
        np.isfinite(steps[list(POLLUTANTS)]).all(axis=1) == (steps.status == "ok")
    ).all()


def test_cross_validation_reports_every_fold(spark, odd_dir):
    settings = {
        pollutant: FAST_MODEL_SETTINGS[pollutant] for pollutant in ("pm10", "co")
    }
    fold_metrics_df = models.cross_validate_models(spark, odd_dir, settings)
    profile_sql = f"""
        SELECT pollutant, segment[5:]::INT AS fold, n_rows AS n_scored, label_variance
        FROM ({features_sql.LABEL_PROFILE})
        WHERE segment != 'test' AND pollutant IN ('pm10', 'co')"""
    expected = run_sql(profile_sql, odd_dir)
    assert_same_rows(fold_metrics_df.select(*expected.column_names), expected)

    scores = fold_metrics_df.toPandas().set_index("pollutant")
    pm10, co = scores.loc["pm10"], scores.loc["co"]
    np.testing.assert_allclose(pm10.r2, 1 - pm10.rmse**2 / pm10.label_variance)
    np.testing.assert_allclose(pm10.cv_r2, pm10.r2.mean())
    assert (co.label_variance == 0).all() and (co.r2 == (co.rmse == 0)).all()


def test_grid_search_and_backtest_report_per_fold_results(spark, tiny_dir):
    candidates = [Boosting(n_trees=1, max_depth=1), FAST_BOOSTING]
    trials = models.grid_search_boosted(spark, tiny_dir, "no2", candidates).toPandas()
    assert (
        trials.groupby("candidate").fold.apply(sorted).tolist() == [[0, 1, 2, 3, 4]] * 2
    )
    assert (trials.is_best == (trials.cv_r2 == trials.cv_r2.max())).all()
    assert (trials.is_best == trials.test_r2.notna()).all()

    fold_metrics = models.forward_backtest(
        spark, tiny_dir, "o3", FAST_MODEL_SETTINGS
    ).toPandas()
    assert fold_metrics.n_scored.tolist() == trials.n_scored[1:5].tolist()
    assert fold_metrics.n_fit.tolist() == trials.n_scored[:4].cumsum().tolist()


def test_feature_importances_are_normalized_and_ranked(spark, odd_dir):
    importances = models.feature_importances(
        spark, odd_dir, FAST_MODEL_SETTINGS
    ).toPandas()
    assert len(importances) == 212
    for pollutant, features in importances.groupby("pollutant"):
        ranked = features.sort_values(
            ["importance", "input_no"], ascending=[False, True]
        )
        assert ranked.importance_rank.tolist() == list(range(1, len(features) + 1))
        assert features.zero_filled.sum() == 7
        assert features.importance.min() >= 0
        assert pollutant == "co" or features.importance.sum() == pytest.approx(1)


def test_boosting_curve_covers_three_standard_models(spark, odd_dir):
    settings = dict.fromkeys(POLLUTANTS, Boosting(n_trees=10, max_depth=1))
    curve_df = models.boosting_curve(spark, odd_dir, settings).select(
        "pollutant", "n_trees"
    )
    assert sorted(curve_df.collect()) == [("no2", 10), ("o3", 10), ("pm2_5", 10)]


def test_predict_all_pollutants_scores_every_row(spark, odd_dir):
    scored = models.predict_all_pollutants(
        spark, odd_dir, FAST_MODEL_SETTINGS
    ).toArrow()
    columns = ["row_no", "site_code", "date_start", *POLLUTANTS]
    expected = run_sql(features_sql.TRAINING_TABLE, odd_dir)
    assert_same_rows(scored.select(columns), expected.select(columns))
    assert np.isfinite(scored.drop_columns(columns).to_pandas()).all(axis=None)


def test_every_allowed_request_gets_a_status(forecasts, odd_dir):
    expected = run_sql(serving_sql.FORECAST_STATUSES, odd_dir)
    assert_same_rows(forecasts.select(*expected.column_names), expected)
    results = forecasts.toPandas()
    assert results.status.nunique() == 4
    for column in ("predicted", "exceeded", "advisory"):
        assert (results[column].notna() == (results.status == "ok")).all()


@pytest.mark.parametrize("pollutant", ["pm10", "o3"])
def test_forecasts_match_predictions_on_request_features(
    spark, forecasts, odd_dir, pollutant
):
    model = models.archive_models(spark, odd_dir, FAST_MODEL_SETTINGS).load(
        [pollutant]
    )[pollutant]
    records = (
        {
            "request_id": row["request_id"],
            **dict(zip(model.inputs, row["features"], strict=True)),
        }
        for row in run_sql(serving_sql.REQUEST_INPUTS, odd_dir).to_pylist()
        if row["pollutant"] == pollutant
    )
    schema = ", ".join(
        ["request_id long", *(f"{name} double" for name in model.inputs)]
    )
    expected_df = model.predict(small_table(spark, records, schema))
    actual_df = forecasts.where(f"pollutant = '{pollutant}'")
    assert_same_rows(
        *(
            df.select("request_id", "predicted").dropna()
            for df in (actual_df, expected_df)
        )
    )


def test_forecasts_are_verified_against_daily_means(spark, forecasts, odd_dir):
    expected_sql = """
        SELECT site_name, forecast_date, pollutant, n_requests, n_readings, threshold, measured,
               measured - threshold > 1e-9 AS measured_exceeded, predicted,
               predicted > threshold AS warned, predicted - measured AS forecast_error
        FROM (SELECT site_name, forecast_date, pollutant, threshold, predicted,
                     count(*) AS n_requests
              FROM forecasts WHERE status = 'ok' GROUP BY ALL)
        JOIN (SELECT site_name, date_start::DATE AS forecast_date, pollutant,
                     count(*) AS n_readings, avg(valeur) AS measured
              FROM readings WHERE code_quality = 'A' AND isfinite(valeur) GROUP BY ALL)
        USING (site_name, forecast_date, pollutant)"""
    expected = run_sql(expected_sql, odd_dir, forecasts=forecasts.toArrow())
    assert expected.num_rows
    assert_same_rows(
        models.forecast_verification(spark, odd_dir, FAST_MODEL_SETTINGS), expected
    )
