"""Measure forecast error by horizon, by backtesting from every holdout observation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, get, lit, sort_array

from hazecast.functions.statistics import rmse
from hazecast.models.ensemble import Models, get_feature_grid
from hazecast.models.forecasting import step_ahead
from hazecast.operators.features import add_features, required_lookback_rows
from hazecast.operators.grid import FeatureGrid, ewm_decay_factor
from hazecast.operators.partitions import deal_by_key
from hazecast.operators.reshape import stack_pollutants
from hazecast.operators.series import build_blocks_from_numbered, drop_overlap_rows
from hazecast.operators.splits import (
    DEFAULT_SPLIT,
    Split,
    SplitRule,
    split_observations,
)
from hazecast.schema import POLLUTANTS
from hazecast.sources.scratch import store

_RUN_KEYS = ["site_code", "first_seq"]


def backtest_forecasts(
    observations: DataFrame,
    models: Models,
    n_steps: int,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Backtest recursive forecasts, returning one row per run, step and pollutant.

    Each row has ``actual``, ``predicted``, ``before_run`` and ``train_mean``.

    A run starts at every holdout row and continues through consecutive rows of its series, for
    ``n_steps`` or until it reaches a non-holdout row. Its predictions are fed back in place of the
    actual values. All runs advance together, and each needs only a summary of its history.
    Summaries are wide, so each carries its upcoming rows to avoid a shuffle at every step.
    """
    grid = get_feature_grid(models)
    if not grid.causal or n_steps < 1:
        raise ValueError(
            "replaying forecasts needs causal models and at least one step"
        )
    split = split_observations(observations, grid.warmup, rule)
    origins = _summarize_prior_history(split.rows, grid).join(
        _get_horizon_rows(split, n_steps), _RUN_KEYS
    )

    def build_result_columns(pollutant: str) -> dict:
        return {
            "step_no": (col("n_rows") - col("first_seq") + 1).cast("int"),
            "actual": col("actual")[pollutant],
            "predicted": col(f"pred_{pollutant}"),
            "before_run": col("before_run")[pollutant],
            "train_mean": lit(models[pollutant].train_mean),
        }

    runs_df, step_dfs = store(origins, "runs"), []
    output_cols = ["actual", *(f"pred_{pollutant}" for pollutant in POLLUTANTS)]
    for _ in range(n_steps):
        active_df = runs_df.withColumn("next", get("ahead", 0)).filter(
            "next.seq = n_rows + 1"
        )
        next_df = active_df.select(*runs_df.columns, "next.*")
        forecast_df = step_ahead(
            next_df.withColumn("ahead", F.slice("ahead", 2, n_steps)), models
        )
        step_dfs.append(
            store(forecast_df.select(*runs_df.columns, *output_cols), "runs")
        )
        runs_df = step_dfs[-1].drop(*output_cols)
    results = reduce(DataFrame.union, step_dfs)
    return stack_pollutants(
        results, ["site_code", "first_seq", "date_start"], build_result_columns
    )


def compute_errors_by_step(backtest_df: DataFrame) -> DataFrame:
    """Compute RMSE by pollutant and step for the forecast, persistence and the training mean."""
    return backtest_df.groupBy("pollutant", "step_no").agg(
        count("*").alias("n_runs"),
        rmse().alias("rmse"),
        rmse(predicted="before_run").alias("persistence_rmse"),
        rmse(predicted="train_mean").alias("baseline_rmse"),
    )


def _get_horizon_rows(split: Split, n_steps: int) -> DataFrame:
    """Return the ordered holdout rows in the ``n_steps`` window starting at each ``first_seq``."""
    targets_df = split.rows.filter("split = 'test'").selectExpr(
        "site_code",
        f"explode(sequence(seq - {n_steps - 1}, seq)) AS first_seq",
        "struct(seq, date_start AS expected_at, latitude, longitude,"
        f" struct({', '.join(POLLUTANTS)}) AS actual) AS target",
    )
    by_run = deal_by_key(targets_df, _RUN_KEYS, n_steps * split.n_test).groupBy(
        *_RUN_KEYS
    )
    return by_run.agg(sort_array(collect_list("target")).alias("ahead"))


def _summarize_prior_history(numbered_df: DataFrame, grid: FeatureGrid) -> DataFrame:
    """Summarize, for each holdout row, all preceding rows of its series."""
    lags = tuple(range(1, grid.distances[-1] + 2))
    history_grid = FeatureGrid(lags=lags, spans=grid.spans, causal=True)
    blocks = build_blocks_from_numbered(
        numbered_df, ["site_code"], required_lookback_rows(history_grid)
    )
    exprs = [
        f"struct({', '.join(f'{p}_lag1 AS {p}' for p in POLLUTANTS)}) AS before_run"
    ]
    for p in POLLUTANTS:
        exprs.append(f"array({', '.join(f'{p}_lag{k}' for k in lags)}) AS {p}_recent")
        for span in grid.spans:
            weight = f"(1 - pow({ewm_decay_factor(span)!r}D, seq - 1)) / (1 - {ewm_decay_factor(span)!r}D)"
            exprs.append(f"{p}_ewm{span} * {weight} AS {p}_decayed{span}")
    origins = drop_overlap_rows(
        add_features(blocks, ["site_code"], history_grid)
    ).filter("split = 'test'")
    return origins.selectExpr(
        "site_code", "seq AS first_seq", "seq - 1 AS n_rows", "date_start", *exprs
    )
