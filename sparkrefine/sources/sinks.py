"""Parquet and CSV writers, and their matching readers."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct, substring_index
from pyspark.sql.types import StructType

from sparkrefine import filesystem
from sparkrefine.operators.columns import column, select_columns, unique_column_name
from sparkrefine.sources import commits
from sparkrefine.sources.partition_folders import (
    default_archive_path,
    staged_files,
    parse_partition_values,
    add_partition_folder,
)
from sparkrefine.sources.small_files import (
    cluster_within_partitions,
    is_mounted,
    is_arrow_compatible,
    list_files,
    move_files,
    read_files,
)
from sparkrefine.workspace import limit_listing_parallelism

# LF line endings and doubled quotes. Without an explicit separator, the reader may auto-detect one from inside a value.
_CSV_DIALECT = {"lineSep": "\n", "escape": '"', "encoding": "UTF-8"}

# Null is normally an empty field. With a single column that is a blank line, which is skipped, so this marker is used.
_LONE_NULL = r"\N"

_FINISHED = "_SUCCESS"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset in schema column order. The schema keeps partition values such as '07' as strings."""
    with limit_listing_parallelism(spark):
        return select_columns(spark.read.schema(schema).parquet(path), schema.names)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: Sequence[str],
    where: Column | str = "true",
    row_index: str | None = None,
) -> DataFrame:
    """Like :func:`read_parquet`, for a dataset partitioned by the ``by`` columns, with any number of partitions.

    On a mounted filesystem, executors list and read the files on every action. Pass a predicate on the partition
    columns as ``where`` to prune partitions. ``row_index`` names an extra column holding each row's index in its file.
    """
    column_types = {field.name.lower(): field.dataType for field in schema}
    data_schema = StructType(
        [field for field in schema if field.name.lower() not in map(str.lower, by)]
    )
    if (
        is_arrow_compatible(data_schema)
        and is_mounted(spark, path)
        and filesystem.exists(spark, path)
    ):
        files = list_files(spark, [path], len(by)).filter(
            (col("size") > 0) & col("path").contains("/")
        )
        raw_values = parse_partition_values(col("folder"), by)
        file_col = unique_column_name("_file", by)
        typed_values = (
            raw_values[name].cast(column_types[name.lower()]) for name in by
        )
        selected_files = (
            add_partition_folder(files, by)
            .select("file_name", *typed_values)
            .toDF(file_col, *by)
            .filter(where)
        )
        file_metadata = selected_files.select(file_col, struct(*map(column, by))).toDF(
            "file_name", "values"
        )
        df = read_files(
            file_metadata, data_schema, unique_column_name("_origin", schema.names)
        )
        origin = column(df.columns[-1])
        df = df.withColumns({name: origin["values"][name] for name in by})
    else:
        with limit_listing_parallelism(spark):
            df = spark.read.schema(schema).parquet(path)
        origin, df = df.metadataColumn("_metadata"), df.filter(where)
    return df.select(
        *map(column, schema.names),
        *([origin["row_index"].alias(row_index)] if row_index else []),
    )


def _replace_in_single_string_column(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    """Apply a regex replacement if ``df`` consists of a single string column.

    Used to escape and unescape values that look like the null marker, which are stored with an extra backslash.
    """
    if [data_type for _, data_type in df.dtypes] != ["string"]:
        return df
    return df.select(
        regexp_replace(column(df.columns[0]), pattern, replacement).alias(df.columns[0])
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read a CSV directory written by :func:`write_csv`."""
    may_span_lines = any(field.dataType.typeName() == "string" for field in schema)
    # An empty field is always read as null. A marker that matches no value keeps a quoted '' distinct from null.
    null_marker = _LONE_NULL if len(schema) == 1 else uuid.uuid4().hex
    # This option defaults to the NUL character, which the reader would then drop from quoted values.
    reader = spark.read.option("charToEscapeQuoteEscaping", '"')
    df = reader.csv(
        path,
        schema,
        header=header,
        multiLine=may_span_lines,
        nullValue=null_marker,
        **_CSV_DIALECT,
    )
    return _replace_in_single_string_column(df, r"\A\\(\\+N)\z", "$1")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if the destination exists."""
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_csv(
    df: DataFrame, path: str, header: bool = False, mode: str = "error"
) -> DataFrame:
    """Write ``df`` as CSV and read it back. By default, fails if the destination exists."""
    _replace_in_single_string_column(df, r"\A\\+N\z", r"\\$0").write.csv(
        path,
        mode,
        header=header,
        nullValue=_LONE_NULL if len(df.columns) == 1 else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_DIALECT,
    )
    return read_csv(df.sparkSession, path, df.schema, header)


def _rebalance_by_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rebalance so that skewed partitions are split across tasks and small ones usually produce a single file."""
    return df.hint("rebalance", *map(column, by))


def cluster_for_write(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rebalance and sort rows for a partitioned write. ``by`` may be any columns that identify the same partitions."""
    return cluster_within_partitions(
        _rebalance_by_partition(df, by), [*map(column, by)]
    )


def requires_spark_writer(df: DataFrame, path: str, by: Sequence[str]) -> bool:
    """Return whether the filesystem, a column type, a per-file row limit or an empty ``by`` requires Spark's writer."""
    has_row_limit = (
        int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")) > 0
    )
    return has_row_limit or not (
        by
        and is_arrow_compatible(df.drop(*by).schema)
        and is_mounted(df.sparkSession, path)
    )


def _move_to_archive(names: DataFrame, path: str, archive: str | None) -> None:
    """Move the relative paths in ``names`` from the dataset to its archive.

    These runs are numbered separately from maintenance runs so that they never mask an interrupted rewrite.
    """
    moves = names.toDF("source").withColumn("target", col("source"))
    with commits.commit(
        names.sparkSession,
        f"{archive or default_archive_path(path)}/replaced",
        "overwrite",
    ) as run_dir:
        move_files(moves, path, run_dir, missing_ok=True)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    only_present: bool = False,
    archive: str | None = None,
    grouped: bool = False,
) -> None:
    """Overwrite a Parquet dataset partitioned by the ``by`` columns.

    With ``only_present``, only partitions that have rows in ``df`` are replaced (dynamic partition overwrite). To
    remove partitions, see :class:`sparkrefine.sources.partitions.PartitionedDataset`.

    On a mounted filesystem, executors stage the files and move them into place. Once all files are staged, the data
    they replace is moved to ``archive``, which defaults to ``path`` with ".archive" appended. If Spark's native writer
    is required, it overwrites without archiving.

    Set ``grouped`` to skip the shuffle when ``df`` has already been through :func:`cluster_for_write`. This allows
    derived columns to be added after the shuffle.
    """
    spark = df.sparkSession
    output_df = df if grouped else _rebalance_by_partition(df, by)
    if requires_spark_writer(df, path, by):
        writer = output_df.write.option(
            "partitionOverwriteMode", "dynamic" if only_present else "static"
        )
        writer.parquet(path, "overwrite", list(by))
        return
    existing_entries = [] if only_present else filesystem.list_directory(spark, path)
    with staged_files(output_df, path, by, grouped=grouped) as (moves, staging_dir):
        if only_present:
            _move_to_archive(
                moves.select(substring_index("target", "/", len(by))).distinct(),
                path,
                archive,
            )
        elif existing_entries:
            _move_to_archive(
                spark.createDataFrame(zip(existing_entries), "name string"),
                path,
                archive,
            )
        move_files(moves, staging_dir, path)
    filesystem.touch(spark, f"{path}/{_FINISHED}")


def append_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Append rows as new files to a dataset with the layout used by :func:`write_partitioned`."""
    if requires_spark_writer(df, path, by):
        _rebalance_by_partition(df, by).write.parquet(path, "append", list(by))
        return
    with staged_files(_rebalance_by_partition(df, by), path, by) as (
        moves,
        staging_dir,
    ):
        move_files(moves, staging_dir, path)
    filesystem.touch(df.sparkSession, f"{path}/{_FINISHED}")
