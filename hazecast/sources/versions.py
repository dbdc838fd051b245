"""Versioned output directories with atomic commits.

Each run writes to its own directory, such as ``<root>/v000001-9f2c41``, and commits by moving a
marker to ``<root>/_finished/v000001``. Readers use the highest-numbered marker, so a rerun replaces
the previous output for all readers and a failed run leaves it in place. Nothing is ever deleted.

Markers are numbered consecutively, so an exponential search finds the latest in a few lookups.
On file systems with atomic directory renames, only one concurrent run can commit a given number.
"""

import json
import logging
import re
import secrets
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from hazecast.sources import files

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_FINISHED.json"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")


class ConcurrentChangeError(RuntimeError):
    """Raised when a concurrent job has already committed the same version number."""


@dataclass(frozen=True)
class Version:
    """The output of one run. ``details`` is the JSON metadata stored in its commit marker."""

    root: str
    name: str
    details: dict[str, Any]

    @property
    def number(self) -> int:
        """The version number, starting at 1."""
        return number_of(self.name)

    def path(self, *parts: str) -> str:
        """Return a path inside this version's directory."""
        return "/".join((self.root, self.name, *parts))


def list_version_names(spark: SparkSession, root: str) -> list[str]:
    """Return all version names, committed or not, oldest first. Lists the entire directory."""
    return sorted(
        filter(_VERSION_NAME_PATTERN.fullmatch, files.list_names(spark, root)),
        key=number_of,
    )


def number_of(name: str) -> int:
    """Parse the version number from the name of a committed or uncommitted version."""
    return int(_VERSION_NAME_PATTERN.fullmatch(name)[1])


def get_version(spark: SparkSession, root: str, number: int) -> Version:
    """Return committed version ``number``, or raise ``FileNotFoundError``."""
    marker = files.read_text(spark, f"{_marker_folder(root, number)}/{_COMMIT_MARKER}")
    if marker is None:
        raise FileNotFoundError(f"{root} has no version {number}")
    return Version(root, **json.loads(marker))


def latest(spark: SparkSession, root: str) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""

    def is_uncommitted(number: int) -> bool:
        return not files.exists(
            spark, f"{_marker_folder(root, number)}/{_COMMIT_MARKER}"
        )

    upper_bound = 1
    while not is_uncommitted(upper_bound):
        upper_bound *= 2
    latest_number = (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            upper_bound,
            key=is_uncommitted,
        )
        - 1
    )
    return get_version(spark, root, latest_number) if latest_number else None


def get_current_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError``."""
    version = latest(spark, root)
    if version is None:
        raise FileNotFoundError(f"{root} holds no finished output")
    return version


def publish(
    spark: SparkSession, root: str, **details: Any
) -> AbstractContextManager[Version]:
    """Yield a new version to write to, and commit it if the block exits without error."""
    return publish_after(spark, root, latest(spark, root), **details)


@contextmanager
def publish_after(
    spark: SparkSession, root: str, previous: Version | None, **details: Any
) -> Iterator[Version]:
    """Like ``publish``, but fail if another version has been committed since ``previous``."""
    number = previous.number + 1 if previous else 1
    # The random suffix prevents concurrent runs from writing to the same directory.
    version = Version(root, f"v{number:06d}-{secrets.token_hex(3)}", details)
    yield version
    marker = json.dumps({"name": version.name, "details": version.details}, indent=1)
    staging_dir = version.path(f"_marker-{version.name}")
    files.create_text(spark, f"{staging_dir}/{_COMMIT_MARKER}", marker)
    # If the target exists, the move nests the directory inside it and leaves its marker intact.
    files.move(spark, staging_dir, _marker_folder(root, number))
    if get_version(spark, root, number).name != version.name:
        raise ConcurrentChangeError(f"another job has changed {root} in the meantime")
    log.info("published %s", version.path())


def publish_metadata(spark: SparkSession, root: str, **details: Any) -> Version:
    """Publish a metadata-only version containing ``details``."""
    with publish(spark, root, **details) as version:
        return version


def _marker_folder(root: str, number: int) -> str:
    return f"{root}/_finished/v{number:06d}"
