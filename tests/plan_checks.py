"""Helpers to force and inspect the physical plans used for large datasets."""

import contextlib
import re
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe

from hazecast.operators.skew import MIN_HOT_ROWS_SETTING

# Force large-table code paths on small inputs: hot key splitting, many tasks, no broadcast joins.
LARGE_TABLE_CONF = {
    MIN_HOT_ROWS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output without capturing stdout, which all threads share."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python operators or unpartitioned windows."""
    plan = get_query_plan(df)
    assert not [node for node in _FORBIDDEN_OPERATORS if node in plan]
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@contextlib.contextmanager
def checking_intermediate_plans():
    """Run ``assert_scalable_plan`` on every DataFrame that is checkpointed, written or collected."""

    def with_plan_check(action):
        def wrapper(df):
            assert_scalable_plan(df)
            return action(df)

        return wrapper

    dataframe_cls = dataframe.DataFrame
    with patch.multiple(
        dataframe_cls,
        checkpoint=with_plan_check(dataframe_cls.checkpoint),
        collect=with_plan_check(dataframe_cls.collect),
        write=property(with_plan_check(dataframe_cls.write.fget)),
    ):
        yield
