"""Tests for reading and writing CSV, export directories, versioned directories and tables."""

import shutil
from contextlib import suppress
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from hazecast.concurrency import map_concurrently
from hazecast.plans import monitoring, preparation
from hazecast.schema import READINGS_SCHEMA, MissingColumnsError
from hazecast.sources import files, versions
from hazecast.sources.scratch import new_scratch_folder
from hazecast.sources.tables import read_parquet, read_table, read_thresholds
from tests.comparison import assert_same_rows
from tests.faults import stopped_before_marking
from tests.plan_checks import get_query_plan
from tests.rows import table

SPECIAL_CHAR_TEXT = st.text(
    st.sampled_from(list("ab ,;\"\\\r\n\t#é\U0001f3ed\N{BOM}'")), max_size=6
)


def test_rejects_table_missing_required_columns(spark, tiny_dir):
    with pytest.raises(MissingColumnsError, match="pollutant, valeur"):
        read_parquet(spark, f"{tiny_dir}/observation_archive.parquet", READINGS_SCHEMA)


def test_default_thresholds_match_sample_network(spark, tiny_dir):
    assert_same_rows(read_thresholds(spark), read_table(spark, tiny_dir, "thresholds"))


@pytest.mark.parametrize(
    "query", [preparation.align_pollutants, monitoring.daily_site_series]
)
def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, query):
    plan = get_query_plan(query(spark, tiny_dir), "formatted")
    assert "EqualTo(code_quality,A)" in plan
    assert "remark" not in plan


def test_readers_see_only_committed_versions(spark, tmp_path):
    root = str(tmp_path)
    assert versions.latest(spark, root) is None
    versions.publish_metadata(spark, root, run=1)
    with stopped_before_marking(root), versions.publish(spark, root, run=2) as version:
        spark.range(1).write.parquet(version.path("rows"))
    assert versions.get_current_version(spark, root).details == {"run": 1}
    assert versions.publish_metadata(
        spark, root, run=3
    ) == versions.get_current_version(spark, root)


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a.csv").write_text("12")
    assert files.fingerprint(spark, str(tmp_path)) != before


def test_current_version_lookup_uses_few_existence_checks(spark, tmp_path):
    root = str(tmp_path)
    for run in range(1, 41):
        assert versions.publish_metadata(spark, root, run=run).number == run
    with patch.object(files, "list_names") as mock_list_names:
        with patch.object(files, "exists", wraps=files.exists) as exists_spy:
            assert versions.get_current_version(spark, root).details == {"run": 40}
    assert exists_spy.call_count <= 12 and not mock_list_names.called


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    root, commit_barrier = str(tmp_path), Barrier(6)

    def try_commit(writer_id):
        with suppress(versions.ConcurrentChangeError):
            with versions.publish(spark, root, writer=writer_id):
                commit_barrier.wait()
            return writer_id

    for _ in range(5):
        committed_writers = list(
            filter(None, map_concurrently(spark, try_commit, range(1, 7)))
        )
        assert committed_writers == [
            versions.get_current_version(spark, root).details["writer"]
        ]


def test_scratch_folder_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")
