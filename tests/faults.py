"""Fault injection that fails a job after its data is written but before it is committed."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from hazecast.sources import files


@contextmanager
def stopped_before_marking(path_fragment: str):
    """Fail commits to paths containing ``path_fragment`` and assert that the block raises."""
    original_create_text = files.create_text

    def fail_on_commit(spark, path, text):
        if path_fragment in path and path.endswith("_FINISHED.json"):
            raise RuntimeError("stopped on purpose")
        original_create_text(spark, path, text)

    with patch.object(files, "create_text", fail_on_commit):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
