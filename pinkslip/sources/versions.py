"""Versioned output that is replaced atomically, only after the new version is fully written.

Writes alternate between two subdirectories. A commit marker file, written last, identifies the newer version.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pinkslip.sources import filesystem

_MARKER_PREFIX = "_VERSION_"


def _get_latest_version(spark: SparkSession, folder: str) -> int:
    markers = filesystem.list_file_names(spark, folder, f"version-*/{_MARKER_PREFIX}*")
    return max(
        (int(marker.removeprefix(_MARKER_PREFIX)) for marker in markers), default=-1
    )


def _path(folder: str, version: int) -> str:
    return f"{folder}/version-{'ab'[version % 2]}"


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    version = _get_latest_version(spark, folder)
    if version < 0:
        raise FileNotFoundError(
            f"{folder} holds no complete output; run the job that writes it"
        )
    return _path(folder, version)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the output path for the next version, and commit it if the ``with`` block exits without an error."""
    version = _get_latest_version(spark, folder) + 1
    yield _path(folder, version)
    filesystem.touch(spark, f"{_path(folder, version)}/{_MARKER_PREFIX}{version}")
