"""Read and profile Parquet files with schema drift between deliveries."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    left,
    length,
    lit,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import NullType, StructField, StructType

from sparkrefine import filesystem
from sparkrefine.operators.columns import column, unique_column_name
from sparkrefine.operators.dates import add_batch_date
from sparkrefine.operators.relational import union_strict
from sparkrefine.sources.footers import escape_glob_path, read_footers
from sparkrefine.sources.widening import resolve_read_type, common_type, widen_column
from sparkrefine.task_files import SUPPORTED_SCHEME_PATTERN
from sparkrefine.workspace import limit_listing_parallelism, materialize

_COLUMN_STRUCT = pa.struct(
    dict.fromkeys(["column_name", "stored_type", "common_type"], pa.string())
)
_LAYOUT_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "untyped": pa.list_(pa.string()),
        "columns": pa.list_(_COLUMN_STRUCT),
    }
)


def list_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a scan with only the partition columns, listing the files without opening them."""
    with limit_listing_parallelism(spark):
        return spark.read.schema(StructType()).parquet(*paths)


def infer_layout_schemas(
    spark: SparkSession, footers_df: DataFrame
) -> list[tuple[Row, StructType]]:
    """Return one sample file for each distinct layout, paired with the schema that Spark infers for it."""

    def infer_schema(sample: Row) -> StructType:
        fields = spark.read.parquet(escape_glob_path(sample.file_name)).schema
        return StructType(
            [
                (
                    StructField(field.name, NullType())
                    if field.name in sample.untyped
                    else field
                )
                for field in fields
            ]
        )

    samples = (
        footers_df.dropna()
        .groupBy("layout", "untyped")
        .agg(F.min("file_name").alias("file_name"))
        .collect()
    )
    with ThreadPoolExecutor(8) as pool:
        return list(zip(samples, pool.map(infer_schema, samples)))


def profile_file_columns(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``file_name, n_rows, column_name, stored_type, common_type`` per file and column, reading only footers.

    Column names are lowercased. ``common_type`` is the type that :func:`scan_parquet` would use, or null if the
    column's types are incompatible. Unlike a scan, which fails on the first type conflict, this reports all of them.
    """
    footers_df = materialize(
        read_footers(filesystem.list_input_files(list_parquet(spark, paths))), "footers"
    )
    layouts = infer_layout_schemas(spark, footers_df)
    types_by_column = defaultdict(dict)
    common_types = {}
    for sample, schema in layouts:
        for field in schema:
            types_by_column[field.name.lower()][sample.file_name] = field.dataType
    for name, types_by_file in types_by_column.items():
        with suppress(ValueError):
            common_types[name] = common_type(types_by_file, name).simpleString()

    def describe_field(field: StructField) -> tuple[str, str, str | None]:
        return (
            field.name.lower(),
            field.dataType.simpleString(),
            common_types.get(field.name.lower()),
        )

    layout_rows = [
        sample.asDict() | {"columns": [*map(describe_field, schema)]}
        for sample, schema in layouts
    ]
    files_df = footers_df.join(
        spark.createDataFrame(pa.Table.from_pylist(layout_rows, _LAYOUT_SCHEMA)),
        ["layout", "untyped"],
    )
    return files_df.select("file_name", "n_rows", inline("columns"))


def summarize_type_drift(profile_df: DataFrame) -> DataFrame:
    """Aggregate :func:`profile_file_columns` output to ``n_files, n_rows, first_file`` per column and stored type."""
    aggs = (
        count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.min("file_name").alias("first_file"),
    )
    return profile_df.groupBy("column_name", "stored_type", "common_type").agg(*aggs)


def _add_row_origin(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, str]:
    origin_col = unique_column_name("_origin", columns)
    metadata = df.metadataColumn("_metadata")
    origin = struct(
        *(metadata[name].alias(name) for name in ("file_path", "row_index"))
    )
    return df.select("*", origin.alias(origin_col)), origin_col


def _scan_with_widening(
    reader: DataFrameReader,
    paths: Sequence[str],
    source_schema: StructType,
    target_schema: StructType,
) -> DataFrame:
    read_schema = StructType(
        [field for field in source_schema if field.dataType != NullType()]
    )
    df, origin_col = _add_row_origin(
        reader.schema(read_schema).parquet(*paths), target_schema.names
    )

    def cast_field(source: StructField, target: StructField) -> Column:
        if source.dataType == NullType():
            return lit(None).cast(target.dataType).alias(target.name)
        error_prefix = lit(
            f"column {target.name} would lose digits as {target.dataType.simpleString()} in "
        )
        error_message = concat(error_prefix, col(origin_col)["file_path"])
        return widen_column(
            column(source.name), source.dataType, target.dataType, error_message
        ).alias(target.name)

    return df.select(*map(cast_field, source_schema, target_schema), origin_col)


def scan_with_origin(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Like :func:`scan_parquet`, but append a struct column with each row's ``file_path`` and ``row_index``."""
    with limit_listing_parallelism(spark):
        if schema or (
            paths
            and not re.match(
                SUPPORTED_SCHEME_PATTERN, *filesystem.qualify_paths(spark, paths[:1])
            )
        ):
            reader = (
                spark.read.schema(schema)
                if schema
                else spark.read.option("mergeSchema", True)
            )
            df = reader.parquet(*paths)
            return _add_row_origin(df, df.columns)[0]

        listing_df = list_parquet(spark, paths)
        footers_df = read_footers(filesystem.list_input_files(listing_df))
        partition_schema = listing_df.schema
        layouts = infer_layout_schemas(spark, footers_df)
        merged_schema = common_type(
            {"": StructType()}
            | {sample.file_name: file_schema for sample, file_schema in layouts}
        )
        target_schema = StructType(
            [
                *(
                    field
                    for field in merged_schema
                    if field.name not in partition_schema.names
                ),
                *partition_schema,
            ]
        )
        layouts_by_schema = defaultdict(list)
        for sample, file_schema in layouts:
            layouts_by_schema[resolve_read_type(target_schema, file_schema)].append(
                sample.layout
            )
        if len(layouts_by_schema) <= 1:
            return _scan_with_widening(
                spark.read,
                paths,
                next(iter(layouts_by_schema), target_schema),
                target_schema,
            )

        files_by_layout = dict(
            footers_df.groupBy("layout").agg(collect_list("file_name")).collect()
        )
        reader = (
            spark.read.option("basePath", paths[0]) if partition_schema else spark.read
        )
        path_groups = (
            [
                escape_glob_path(file)
                for layout in group
                for file in files_by_layout[layout]
            ]
            for group in layouts_by_schema.values()
        )
        return union_strict(
            [
                _scan_with_widening(reader, group, source_schema, target_schema)
                for source_schema, group in zip(layouts_by_schema, path_groups)
            ]
        )


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files into one DataFrame, matching column names case-insensitively. Missing columns are null.

    Without a schema, executors read every footer and each column is widened to its
    :func:`sparkrefine.sources.widening.common_type`. Incompatible types raise ``ValueError`` immediately, and a lossy
    cast fails the job; both errors name the column and the file. The plan has one scan per distinct combination of
    types, regardless of file count. The full file list is collected to the Python driver only if there are multiple
    scans. On file systems that PyArrow cannot open, this falls back to ``mergeSchema``, which rejects differing types.
    """
    df = scan_with_origin(spark, paths, schema)
    return df.drop(df.columns[-1])


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Return a hash that changes when a file under the paths is added, removed or rewritten. Reads no file content."""
    with limit_listing_parallelism(spark):
        files_df = spark.read.format("binaryFile").load(list(paths))
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def scan_dated_files(
    spark: SparkSession,
    dates_by_path: Mapping[str, str | None],
    schema: StructType | None = None,
    file_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read files like :func:`scan_parquet` and add ``batch_date`` from the yyyyMMdd values in ``dates_by_path``.

    If ``file_ids`` is given, each path's ``file_id`` is also added. A path may be a file or a directory of part files.
    These columns are joined on each row's source file path, so additional paths do not add scans.
    """
    manifest = {
        "path": filesystem.qualify_paths(spark, list(dates_by_path)),
        "day": dates_by_path.values(),
    }
    manifest = {
        name: pa.array(values, pa.string()) for name, values in manifest.items()
    }
    if file_ids is not None:
        manifest["file_id"] = pa.array(
            [file_ids[path] for path in dates_by_path], pa.int64()
        )
    manifest_df = add_batch_date(
        spark.createDataFrame(pa.table(manifest)), col("day")
    ).drop("day")
    added_columns = manifest_df.drop("path").columns
    lookup_df = manifest_df.select("path", struct(*added_columns))

    df = scan_with_origin(spark, list(dates_by_path), schema)
    *_, origin_col = df.columns
    temp_columns = [
        unique_column_name(name, df.columns)
        for name in ("_file", "_folder", "_of_file", "_of_folder")
    ]
    file_col, dir_col, file_match_col, dir_match_col = temp_columns
    path = col(origin_col)["file_path"]
    parent_dir = left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
    return (
        df.withColumns({file_col: path, dir_col: parent_dir})
        .join(lookup_df.toDF(file_col, file_match_col), file_col, "left")
        .join(lookup_df.toDF(dir_col, dir_match_col), dir_col, "left")
        .withColumns(
            {
                name: coalesce(file_match_col, dir_match_col)[name]
                for name in added_columns
            }
        )
        .drop(origin_col, *temp_columns)
    )
