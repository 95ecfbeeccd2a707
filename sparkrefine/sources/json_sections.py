"""Split JSON arrays of any size into sections on record boundaries, so that one file can be read in parallel.

A record boundary depends on all preceding bytes, since a comma may be inside a string or a nested array. The steps are:

1. Scan each byte range independently for both possible initial states: outside a string and inside one.
2. Use cumulative sums over the statistics (one small row per range) to resolve each range's initial state and depth.
3. Take the first comma in each range that belongs to the top-level array as a split point. The bytes between two split
   points are read as a standalone array.

Split points need no separate validation. If every section is a valid, non-empty array, the original document is a valid
array of exactly those records. Conversely, a valid document is only ever split between records.
"""

import re
import shutil
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkrefine import filesystem
from sparkrefine.operators.relational import union_strict
from sparkrefine.sources.small_files import (
    repartition_files,
    batch_by_weight,
    is_mounted,
    list_files,
)
from sparkrefine.task_files import SUPPORTED_SCHEME_PATTERN, FileSystemCache
from sparkrefine.workspace import (
    new_scoped_temp_path,
    materialize,
    get_default_task_count,
    get_task_count_for_size,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 128 * 2**20

_SECTION_BYTES_RANGE = (64 * 2**10, 4 * 2**20)
_BYTES_PER_TASK = 64 * 2**20
_BYTES_PER_BATCH = 2**20

# Compression codecs by file extension, and the extensions that only Hadoop can decompress.
_CODECS = {"bz2": "bz2", "gz": "gzip", "gzip": "gzip", "zst": "zstd", "zstd": "zstd"}
_HADOOP_ONLY_CODECS = ("deflate", "lz4", "snappy")

# ``cases`` holds the statistics for each initial state: index 0 starts outside a string, index 1 inside one.
_RANGE_STATS_SCHEMA = """file_name string, source string, size long, start long, opens_object boolean, n_quotes long,
    cases array<struct<rise long, comma_depth long, first_comma long, n_commas long>>"""
_SECTION_SCHEMA = "file_name string, offset long, first_record long, body binary"

_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), [*b'"[]{},'])
_DEPTH_DELTA = np.isin(np.arange(256), [*b"[{"]).astype(np.int8) - np.isin(
    np.arange(256), [*b"]}"]
)


def _is_escaped_at(file: pa.NativeFile, offset: int) -> bool:
    """Return whether the byte at ``offset`` is immediately preceded by an odd number of backslashes."""
    position, step = offset, 16
    while position:
        chunk = file.read_at(min(step, position), max(position - step, 0))
        position, step = position - len(chunk) + len(
            stripped := chunk.rstrip(b"\\")
        ), min(2 * step, 2**20)
        if stripped:
            break
    return (offset - position) % 2 == 1


def _scan_range_stats(file: pa.NativeFile, start: int, stop: int) -> dict:
    """Count a byte range's quotes, and compute its net depth change and outermost commas for each initial state."""
    data = file.read_at(stop - start, start)
    if _is_escaped_at(file, start):
        data = b" " + data[1:]
    masked_bytes = np.frombuffer(
        data.replace(rb"\\", b"  ").replace(rb"\"", b"  "), np.uint8
    )
    positions = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked_bytes])
    tokens = masked_bytes[positions]
    n_quotes = np.cumsum(tokens == ord('"'))
    cases = []
    for starts_in_string in 0, 1:
        outside_string = n_quotes % 2 == starts_in_string
        depth_deltas = _DEPTH_DELTA[tokens] * outside_string
        is_comma = outside_string & (tokens == ord(","))
        stats = {"rise": depth_deltas.sum()}
        depths = np.cumsum(depth_deltas)[is_comma]
        if len(depths):
            outermost = positions[is_comma][depths == depths.min()]
            stats |= {
                "comma_depth": depths.min(),
                "first_comma": start + outermost[0],
                "n_commas": len(outermost),
            }
        cases.append(stats)
    return {
        "opens_object": data.lstrip().startswith(b"{"),
        "n_quotes": n_quotes[-1:].sum(),
        "cases": cases,
    }


def _read_section_body(file: pa.NativeFile, offset: int, stop: int, size: int) -> bytes:
    """Read a section as a JSON array. An empty split implies a dangling comma, so it is returned as invalid JSON."""
    body = (
        b"[" * (offset > 0) + file.read_at(stop - offset, offset) + b"]" * (stop < size)
    )
    return (
        b"[,]"
        if stop - offset < size and re.fullmatch(rb"\s*\[\s*]\s*", body)
        else body
    )


def _decompress_files(files_df: DataFrame) -> DataFrame:
    """Decompress files to the shared temp directory, returning each copy's path as ``source`` and its ``size``.

    Compressed streams are not seekable, so one task decompresses each file in 1 MB chunks. Later steps run in parallel.
    """
    temp_dir = new_scoped_temp_path(files_df.sparkSession, "unpacked")
    filesystem.create_directory(files_df.sparkSession, temp_dir)
    (temp_uri,) = filesystem.qualify_paths(files_df.sparkSession, [temp_dir])

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for uri in (uri for batch in batches for uri in batch["file_name"].to_pylist()):
            dst_uri = f"{temp_uri}/{uuid.uuid4().hex}"
            codec = _CODECS[uri.rpartition(".")[2]]
            (src_fs, src), (dst_fs, dst) = fs_cache.locate(uri), fs_cache.locate(
                dst_uri
            )
            with src_fs.open_input_stream(
                src, codec
            ) as reader, dst_fs.open_output_stream(dst) as writer:
                try:
                    shutil.copyfileobj(reader, writer, 2**20)
                except OSError as error:
                    raise OSError(f"cannot unpack {uri}") from error
            yield pa.record_batch(
                {
                    "file_name": [uri],
                    "source": [dst_uri],
                    "size": [dst_fs.get_file_info(dst).size],
                }
            )

    return materialize(
        files_df.mapInArrow(
            decompress_partition, "file_name string, source string, size long"
        ),
        "unpacked-files",
    )


def _read_ranges(
    df: DataFrame,
    n_tasks: int,
    read_fn: Callable[[pa.NativeFile, dict], dict],
    schema: str,
) -> DataFrame:
    """Open each row's ``source`` and merge in the result of ``read_fn``. Tasks hold one range in memory at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, path = fs_cache.locate(row["source"])
            with fs.open_input_file(path) as file:
                if file.size() != row["size"]:
                    raise OSError(f"{row['file_name']} has changed since it was listed")
                yield pa.RecordBatch.from_pylist(
                    [row | read_fn(file, row)], arrow_schema
                )

    return df.repartition(n_tasks).mapInArrow(read_partition, schema)


def _cuts(stats_df: DataFrame) -> DataFrame:
    """Compute section boundaries from range statistics, as ``file_name, source, size, offset, stop, first_record``."""
    window = Window.partitionBy("file_name").orderBy("start")

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    resolved_df = stats_df.withColumn(
        "case", col("cases")[sum_preceding(col("n_quotes")) % 2]
    ).select("*", "case.*")
    has_split = (sum_preceding(col("rise")) + col("comma_depth") == 1) & ~first(
        "opens_object"
    ).over(window)
    numbered_df = resolved_df.withColumn("n_commas", when(has_split, col("n_commas")))
    numbered_df = numbered_df.withColumn(
        "first_record", sum_preceding(col("n_commas")) + 2
    )
    section_starts = array(
        when(
            col("start") == 0,
            struct(lit(0).alias("offset"), lit(1).alias("first_record")),
        ),
        when(
            col("n_commas") > 0,
            struct((col("first_comma") + 1).alias("offset"), "first_record"),
        ),
    )
    sections_df = numbered_df.select(
        "file_name", "source", "size", inline(array_compact(section_starts))
    )
    next_split = (
        lead("offset").over(Window.partitionBy("file_name").orderBy("offset")) - 1
    )
    return sections_df.withColumn("stop", coalesce(next_split, "size"))


def list_documents(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """List ``file_name, size`` on the executors for files at the paths, directly under them or in their partitions.

    Return None for glob patterns, missing paths and non-mounted file systems, which fall back to Spark's readers.
    """

    def is_listable(path: str) -> bool:
        return (
            not re.search(r"[\\*?\[\]{}]", path)
            and is_mounted(spark, path)
            and filesystem.exists(spark, path)
        )

    if not paths or not all(map(is_listable, paths)):
        return None
    return (
        list_files(spark, paths)
        .where(~col("path").contains("/") | col("path").rlike("=.*/"))
        .drop("path")
    )


def _read_whole_files(files_df: DataFrame) -> DataFrame:
    """Read small, uncompressed files in full as ``file_name, body``."""

    def read_file(fs_cache: FileSystemCache, uri: str) -> dict:
        fs, path = fs_cache.locate(uri)
        with fs.open_input_file(path) as file:
            return {"file_name": uri, "body": file.read()}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        rows = (
            read_file(fs_cache, uri)
            for batch in batches
            for uri in batch["file_name"].to_pylist()
        )
        return map(
            pa.RecordBatch.from_pylist,
            batch_by_weight(rows, _BYTES_PER_BATCH, lambda row: len(row["body"])),
        )

    bodies_df = repartition_files(files_df).mapInArrow(
        read_partition, "file_name string, body binary"
    )
    return bodies_df.withColumn("body", col("body").cast("string"))


def read_sections(
    spark: SparkSession,
    paths: str | Sequence[str],
    section_bytes: int | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Split JSON files into sections that are standalone documents, as ``file_name, offset, first_record, body``.

    A file is valid if and only if all its sections are. ``offset`` is the byte offset of a section's records, and
    ``first_record`` is the 1-based index of its first record. Formatting is irrelevant, so a file may be a single line.

    A file of up to ``section_bytes`` is returned unchanged as one section. The default is the input size divided by the
    task count, clamped between 64 KB and 4 MB. Larger gzip, bzip2 and zstd files are first decompressed to the shared
    temp directory. Files that use a Hadoop-only codec, or a file system that PyArrow cannot open, are never split.

    A missing quote or bracket can make the rest of a file look like one record. A section longer than
    ``section_bytes + max_record_bytes`` is therefore not read and gets a null body.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    metadata = col("_metadata")
    file_columns = metadata["file_path"].alias("file_name"), metadata[
        "file_size"
    ].alias("size")
    if (listing_df := list_documents(spark, paths)) is None:
        files_df = spark.read.format("binaryFile").load(paths).select(*file_columns)
    else:
        files_df = materialize(listing_df.where(col("size") > 0), "json-files")

    def classify_file(name: Column) -> tuple[Column, Column]:
        extension = substring_index(name, ".", -1)
        return name.rlike(SUPPORTED_SCHEME_PATTERN) & ~extension.isin(
            *_HADOOP_ONLY_CODECS
        ), extension.isin(*_CODECS)

    file_name = col("file_name")
    size = col("size")
    is_splittable, is_compressed = classify_file(file_name)
    splittable_size = when(is_splittable, size)
    is_seekable = is_splittable & ~is_compressed
    aggs = (
        F.sum(splittable_size),
        F.max(splittable_size),
        F.max(when(is_compressed, splittable_size)),
        count_if(~is_seekable),
    )
    n_bytes, max_size, max_compressed_size, n_unseekable = (
        value or 0 for value in files_df.agg(*aggs).first()
    )
    section_bytes = section_bytes or int(
        np.clip(n_bytes // get_default_task_count(spark), *_SECTION_BYTES_RANGE)
    )

    should_split = is_splittable & (size > section_bytes)
    unsplit_dfs = []
    if listing_df is not None:
        unsplit_dfs.append(
            _read_whole_files(files_df.where(is_seekable & ~should_split))
        )
    if listing_df is None or n_unseekable:
        can_open, has_codec = classify_file(metadata["file_path"])
        is_read_by_arrow = can_open & (
            (metadata["file_size"] > section_bytes)
            | (lit(listing_df is not None) & ~has_codec)
        )
        text_df = spark.read.text(paths, wholetext=True).where(~is_read_by_arrow)
        unsplit_dfs.append(
            text_df.select(metadata["file_path"], "value").toDF("file_name", "body")
        )
    start_columns = (
        lit(value).cast("long").alias(name)
        for name, value in (("offset", 0), ("first_record", 1))
    )
    whole_files_df = union_strict(unsplit_dfs).select(file_name, *start_columns, "body")
    if max_size <= section_bytes:
        return whole_files_df

    def scan_range(file: pa.NativeFile, row: dict) -> dict:
        return _scan_range_stats(
            file, row["start"], min(row["start"] + section_bytes, row["size"])
        )

    def read_body(file: pa.NativeFile, row: dict) -> dict:
        is_too_long = row["stop"] - row["offset"] > section_bytes + max_record_bytes
        return {
            "body": (
                None
                if is_too_long
                else _read_section_body(file, row["offset"], row["stop"], row["size"])
            )
        }

    large_files_df = files_df.where(should_split & ~is_compressed).select(
        file_name, file_name.alias("source"), size
    )
    if max_compressed_size > section_bytes:
        large_files_df = large_files_df.union(
            _decompress_files(
                repartition_files(
                    files_df.where(should_split & is_compressed).select(file_name)
                )
            )
        )
        n_bytes = large_files_df.agg(F.sum("size")).first()[0]
    n_tasks = get_task_count_for_size(spark, n_bytes, _BYTES_PER_TASK)
    range_starts = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(section_bytes)
    )
    ranges_df = large_files_df.withColumn("start", explode(range_starts))
    splits_df = materialize(
        _cuts(_read_ranges(ranges_df, n_tasks, scan_range, _RANGE_STATS_SCHEMA)),
        "json-cuts",
    )
    sections_df = _read_ranges(splits_df, n_tasks, read_body, _SECTION_SCHEMA)
    return whole_files_df.union(
        sections_df.withColumn("body", col("body").cast("string"))
    )
