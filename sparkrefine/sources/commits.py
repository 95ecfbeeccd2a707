"""Atomic table commits based on numbered, write-once directories.

Each change is written to a new directory and becomes visible only once its commit marker exists. Output from an
interrupted run has no marker, so readers skip it. Assumes a single writer at a time.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from sparkrefine import filesystem

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_DIR_PATTERN = re.compile(r"(\d{10})\.\w+")


def _list_commit_dirs(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in filesystem.list_directory(spark, path)
        if _COMMIT_DIR_PATTERN.fullmatch(name)
    ]


def iter_commits_newest_first(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the committed directories under ``path``, newest first."""
    for name in reversed(_list_commit_dirs(spark, path)):
        if filesystem.exists(spark, f"{path}/{name}/{_COMMIT_MARKER}"):
            yield f"{path}/{name}"


def iter_active_commits(
    spark: SparkSession, path: str, get_level: Callable[[str], float]
) -> Iterator[str]:
    """Like :func:`iter_commits_newest_first`, but skip commits superseded by a newer commit of a higher level.

    Superseded commits are identified by directory name, so skipping them requires no file system calls.
    """
    level = 0
    for name in reversed(_list_commit_dirs(spark, path)):
        if get_level(name) >= level and filesystem.exists(
            spark, f"{path}/{name}/{_COMMIT_MARKER}"
        ):
            level = get_level(name)
            yield f"{path}/{name}"


@contextmanager
def commit(spark: SparkSession, path: str, kind: str) -> Iterator[str]:
    """Yield a new directory path named ``<version>.<kind>`` and commit it if the block exits without an error."""
    last_version = max(
        (int(name.partition(".")[0]) for name in _list_commit_dirs(spark, path)),
        default=0,
    )
    commit_dir = f"{path}/{last_version + 1:010d}.{kind}"
    yield commit_dir
    filesystem.touch(spark, f"{commit_dir}/{_COMMIT_MARKER}")
