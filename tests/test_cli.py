"""End-to-end tests for every CLI command."""

import json

import pytest

from hazecast.cli import main
from hazecast.jobs.refresh import ObservationStore
from hazecast.jobs.revisions import CurrentReadings
from hazecast.plans import preparation_sql, serving_sql, streams_sql
from hazecast.schema import POLLUTANTS
from hazecast.sources.tables import table_path
from hazecast.streaming.levels import LiveAlignment
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_table
from tests.rows import collect_column, make_reading


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run


def test_fit_tune_retrain_and_score_commands(spark, command, tiny_dir, tmp_path):
    archive_path, readings_path = (
        table_path(tiny_dir, name) for name in ("observation_archive", "readings")
    )
    models_dir = tmp_path / "models"
    candidates_path = tmp_path / "candidates.json"
    param_grid = {"boosted": {"n_trees": [1], "max_depth": [1, 2]}}
    candidates_path.write_text(json.dumps(dict.fromkeys(POLLUTANTS, param_grid)))

    assert command(
        "fit", archive_path, models_dir, "--candidates", candidates_path
    ) == ", ".join(POLLUTANTS)
    assert (
        len(
            command(
                "tune", "o3", archive_path, models_dir, "--candidates", candidates_path
            ).split("\n")
        )
        == 10
    )
    assert "promoted" in command("retrain", readings_path, models_dir)
    output_dir = command("score", models_dir, readings_path, tmp_path / "scored")
    assert spark.read.parquet(f"{output_dir}/prediction_log").first().run_id == 3


def test_revise_stream_and_refresh_commands_update_tables(
    spark, command, odd_dir, tmp_path
):
    readings_path = table_path(odd_dir, "readings")
    command(
        "revise",
        readings_path,
        table_path(odd_dir, "reading_revisions"),
        tmp_path / "revised",
    )
    revised_df = CurrentReadings(spark, f"{tmp_path}/revised").read()
    assert_same_rows(revised_df, run_sql(preparation_sql.REVISED_READINGS, odd_dir))

    command("stream", "alignment", readings_path, tmp_path / "live")
    aligned_df = LiveAlignment(spark, f"{tmp_path}/live").read()
    assert_same_rows(aligned_df, run_sql(streams_sql.LIVE_ALIGNMENT, odd_dir))

    write_table(tmp_path / "new.parquet", "readings", [make_reading("o3", 7.0)])
    command("refresh", tmp_path / "new.parquet", tmp_path / "store")
    assert collect_column(
        ObservationStore(spark, f"{tmp_path}/store").read(), "o3"
    ) == [7.0]


def test_query_command_publishes_result_and_supersedes_previous_version(
    spark, command, odd_dir, tmp_path
):
    first_path, second_path = (
        command("query", "serving.site_directory", odd_dir, tmp_path) for _ in "12"
    )
    assert_same_rows(
        spark.read.parquet(second_path), run_sql(serving_sql.SITE_DIRECTORY, odd_dir)
    )
    assert command("obsolete", tmp_path) == first_path.removesuffix("/rows")
    with pytest.raises(SystemExit):
        command("query", "serving.nothing", odd_dir, tmp_path)
