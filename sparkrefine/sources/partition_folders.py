"""Hive-style ``name=value`` partition paths, encoded to match Spark, and staged writes to partitioned datasets."""

import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)

from sparkrefine import filesystem
from sparkrefine.operators.columns import column
from sparkrefine.sources.footers import escape_glob_path
from sparkrefine.sources.small_files import write_files

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The placeholder for null and empty partition values, and the characters that are percent-encoded.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")


def _escape_partition_value(text: str) -> str:
    return _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _unescape_partition_value(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def default_archive_path(path: str) -> str:
    """Return the default archive location for files removed from the dataset at ``path``."""
    return f"{path.rstrip('/')}.archive"


def build_partition_path(by: Sequence[str], values: Sequence[str | None]) -> str:
    """Return the relative directory path for the given partition values."""
    return "/".join(
        f"{_escape_partition_value(name)}={_escape_partition_value(value or _NO_VALUE)}"
        for name, value in zip(by, values)
    )


def parse_partition_values(partition_path: Column, by: Sequence[str]) -> Column:
    """Parse a partition path into a struct of string partition values."""
    escaped_values = (
        substring_index(split(partition_path, "/")[level], "=", -1)
        for level in range(len(by))
    )
    values = (
        nullif(_unescape_partition_value(text), lit(_NO_VALUE))
        for text in escaped_values
    )
    return struct(*(value.alias(name) for value, name in zip(values, by)))


def add_partition_folder(files: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``folder`` column with the partition directory of each ``path``.

    A file outside the partition layout fails the job with an error that names the file.
    """
    layout_pattern = "".join(
        f"{re.escape(_escape_partition_value(name))}=[^/]+/" for name in by
    )
    layout_error = raise_error(
        concat(lit(f"not in a partition by {', '.join(by)}: "), "file_name")
    )
    folder = when(
        col("path").rlike(f"(?i)^{layout_pattern}[^/]+$"),
        substring_index("path", "/", len(by)),
    )
    return files.withColumn("folder", folder.otherwise(layout_error))


@contextmanager
def staged_files(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    apart_by: Sequence[str] = (),
    grouped: bool = False,
) -> Iterator[tuple[DataFrame, str]]:
    """Stage ``df`` in a hidden directory under ``path``. Yield the moves that publish the files, and the staging path.

    Each task writes one file per partition and distinct value of the ``apart_by`` columns, which are not stored. The
    staging directory is unique to this call and is deleted on exit, along with any output from failed task attempts.
    Set ``grouped`` to skip the sort when the rows are already clustered by those columns within each task.
    """
    spark = df.sparkSession
    staging_dir = f"{path}/_staging-{uuid.uuid4().hex}"
    partition_names = df.select(*map(column, by)).columns
    keys = [
        *(coalesce(column(name).cast("string"), lit("")) for name in by),
        *map(column, apart_by),
    ]
    data_cols = [*map(column, df.drop(*by, *apart_by).columns)]
    with filesystem.own_folder(spark, staging_dir):
        moves = write_files(
            df,
            data_cols,
            keys,
            staging_dir,
            lambda *values: build_partition_path(partition_names, values),
            grouped,
        )
        moves.write.json(f"{staging_dir}/moves")
        (uri,) = filesystem.qualify_paths(spark, [f"{staging_dir}/moves"])
        yield spark.read.json(
            escape_glob_path(uri), moves.schema, mode="FAILFAST"
        ), staging_dir
