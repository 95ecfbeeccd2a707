"""List, read, write and move large numbers of small files on the executors using PyArrow.

Spark's native scans and writers keep every file name on the driver, which also commits files one at a time. On a
mounted filesystem, Hadoop without its native library also spawns a process for each file and directory it creates.
Here Spark still distributes and shuffles the rows, but the file listing is an ordinary DataFrame.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from sparkrefine import filesystem
from sparkrefine.task_files import FileSystemCache
from sparkrefine.workspace import get_default_task_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_ENTRY_SCHEMA = pa.schema(
    {"file_name": "string", "path": "string", "size": "int64"}
)
_MOVE_SCHEMA = pa.schema({"source": "string", "target": "string"})

# The file names that Spark's scans skip, and the characters they percent-encode in reported paths.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r"""[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]""")

_ARROW_COMPATIBLE_TYPES = (
    "binary",
    "boolean",
    "date",
    "string",
    "timestamp",
    "timestamp_ntz",
)
_CODECS = {"uncompressed": "none", "lz4_raw": "lz4", "lzo": "snappy"}

_BATCH_ROWS = 10_000
_BATCH_BYTES = 2 * 2**20
_ROW_GROUP_BYTES = 32 * 2**20

# Below this file size, dictionary encoding takes much of the write time and saves almost no space.
_DICTIONARY_BYTES = 64 * 2**10


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted filesystem, which PyArrow can access without configuration."""
    return filesystem.qualify_paths(spark, [path])[0].startswith("file:")


def is_arrow_compatible(data_type: DataType) -> bool:
    """Return whether Spark and PyArrow use the same Parquet representation for the type."""
    if isinstance(data_type, StructType):
        return bool(data_type.fields) and all(
            is_arrow_compatible(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return is_arrow_compatible(data_type.elementType)
    if isinstance(data_type, MapType):
        return is_arrow_compatible(data_type.keyType) and is_arrow_compatible(
            data_type.valueType
        )
    return (
        isinstance(data_type, NumericType)
        or data_type.simpleString() in _ARROW_COMPATIBLE_TYPES
    )


def batch_by_weight(
    items: Iterable, limit: int, weight: Callable[..., int] = lambda _: 1
) -> Iterator[list]:
    """Yield the items in batches, flushing each batch once its total weight reaches ``limit``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        if (total_weight := total_weight + weight(item)) >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by ``file_name`` with an explicit task count, since each row is small but expensive to process."""
    spark = files.sparkSession
    return files.repartition(
        min(get_default_task_count(spark), 4 * spark.sparkContext.defaultParallelism),
        "file_name",
    )


def _expand_directories(entries: DataFrame, max_depth: float) -> DataFrame:
    """Expand each entry with a null size by up to ``max_depth`` levels. A file entry only has its size filled in."""

    def walk(
        fs_cache: FileSystemCache, entry: dict, remaining_depth: float
    ) -> Iterator[dict]:
        if entry["size"] is not None or not remaining_depth:
            yield entry
            return
        fs, path = fs_cache.locate(entry["file_name"])
        if not entry["path"] and (root_info := fs.get_file_info(path)).is_file:
            yield entry | {"size": root_info.size}
            return
        for child in fs.get_file_info(FileSelector(path)):
            if not _HIDDEN_FILE_PATTERN.fullmatch(name := child.base_name):
                uri = f"{entry['file_name']}/{_URI_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), name)}"
                child_entry = {
                    "file_name": uri,
                    "path": posixpath.join(entry["path"], name),
                    "size": child.size,
                }
                yield from walk(fs_cache, child_entry, remaining_depth - 1)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        expanded = (
            child
            for batch in batches
            for entry in batch.to_pylist()
            for child in walk(fs_cache, entry, max_depth)
        )
        return (
            pa.RecordBatch.from_pylist(chunk, _FILE_ENTRY_SCHEMA)
            for chunk in batch_by_weight(expanded, _BATCH_ROWS)
        )

    return entries.mapInArrow(
        expand_batches, "file_name string, path string, size long"
    )


def list_files(spark: SparkSession, roots: Sequence[str], depth: int = 1) -> DataFrame:
    """Recursively list non-hidden files as ``file_name, path, size``, where ``path`` is relative to the root.

    ``file_name`` has the same format as ``_metadata.file_path``. Directories ``depth`` levels down, and their parents,
    are distributed across tasks. The listing is recomputed on every action.
    """
    uris = explode(lit(filesystem.qualify_paths(spark, list(roots)))).alias("file_name")
    entries = spark.range(0, 1, 1, 1).select(
        uris, lit("").alias("path"), lit(None).cast("long").alias("size")
    )
    if depth > 1:
        entries = _expand_directories(entries, depth - 1).repartition(
            spark.sparkContext.defaultParallelism
        )
    return _expand_directories(
        _expand_directories(entries, 1).repartition(
            spark.sparkContext.defaultParallelism
        ),
        np.inf,
    )


def _conform_to_schema(table: pa.Table, schema: pa.Schema) -> pa.Table:
    columns_by_name = dict(zip(map(str.lower, table.column_names), table.columns))
    columns = [
        columns_by_name.get(field.name.lower(), pa.nulls(len(table), field.type)).cast(
            field.type
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def read_files(files: DataFrame, schema: StructType, origin: str) -> DataFrame:
    """Read each Parquet ``file_name``, matching columns to ``schema`` case-insensitively. Missing columns are null.

    Appends a struct column named ``origin`` with the other columns of ``files`` and the ``row_index`` within the file.
    """
    data_schema = schema.toNullable()
    origin_schema = files.drop("file_name").schema.toNullable().add("row_index", "long")
    arrow_schema = to_arrow_schema(data_schema)
    requested_names = {name.lower() for name in data_schema.names}

    def iter_file_batches(
        fs_cache: FileSystemCache, uris: list[str]
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for file_index, uri in enumerate(uris):
            fs, path = fs_cache.locate(uri)
            with fs.open_input_file(path) as source:
                try:
                    parquet_file, row_offset = (
                        pq.ParquetFile(source, coerce_int96_timestamp_unit="us"),
                        0,
                    )
                except pa.ArrowInvalid as error:
                    raise ValueError(f"not a Parquet file: {uri}") from error
                column_names = [
                    name
                    for name in parquet_file.schema_arrow.names
                    if name.lower() in requested_names
                ]
                for data_batch in parquet_file.iter_batches(
                    _BATCH_ROWS, columns=column_names, use_threads=False
                ):
                    yield file_index, row_offset, data_batch
                    row_offset += len(data_batch)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            file_batches = iter_file_batches(fs_cache, batch["file_name"].to_pylist())
            # Add a fixed overhead per batch, since its buffers use memory regardless of the row count.
            for chunk in batch_by_weight(
                file_batches,
                _BATCH_BYTES,
                lambda item: item[2].get_total_buffer_size() + 8192,
            ):
                file_indices, row_offsets, data_batches = zip(*chunk)
                tables = (
                    pa.Table.from_batches(group)
                    for _, group in groupby(
                        data_batches, lambda data_batch: data_batch.schema
                    )
                )
                combined = pa.concat_tables(
                    _conform_to_schema(table.combine_chunks(), arrow_schema)
                    for table in tables
                )
                row_counts = np.array([*map(len, data_batches)])
                row_indices = np.arange(len(combined)) + np.repeat(
                    row_offsets - (row_counts.cumsum() - row_counts), row_counts
                )
                metadata_cols = (
                    batch.drop_columns("file_name")
                    .take(np.repeat(file_indices, row_counts))
                    .columns
                )
                origins = pa.StructArray.from_arrays(
                    [*metadata_cols, pa.array(row_indices)], origin_schema.names
                )
                yield from combined.append_column(
                    origin, origins
                ).combine_chunks().to_batches()

    return repartition_files(files).mapInArrow(
        read_partition, StructType([*data_schema, StructField(origin, origin_schema)])
    )


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[tuple, pa.RecordBatch, int]]:
    """Yield the key values, rows and estimated byte size of each run of consecutive rows with equal keys in a batch.

    The key columns are those that follow the ``schema`` columns.
    """
    for batch in filter(len, batches):
        rows, keys = (
            pa.record_batch(batch.columns[: len(schema)], schema=schema),
            batch.columns[len(schema) :],
        )
        key_changed = np.any(
            [
                pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ],
            axis=0,
        )
        starts, bytes_per_row = [
            0,
            *(np.flatnonzero(key_changed) + 1).tolist(),
        ], batch.nbytes // len(batch)
        run_keys = zip(*(key.take(starts).to_pylist() for key in keys))
        for key_values, start, stop in zip(run_keys, starts, [*starts[1:], len(batch)]):
            yield key_values, rows.slice(start, stop - start), (
                stop - start
            ) * bytes_per_row


def cluster_within_partitions(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Sort within each Spark partition so that rows with equal keys are adjacent."""
    # Sorting on a single hash is fastest. A hash collision only results in extra files.
    return df.sortWithinPartitions(xxhash64(*keys))


def write_files(
    df: DataFrame,
    columns: Sequence[Column],
    keys: Sequence[Column],
    root: str,
    folder_of: Callable[..., str],
    grouped: bool = False,
) -> DataFrame:
    """Return a lazy DataFrame whose tasks each write ``columns`` under ``root``, one Parquet file per distinct key.

    ``keys`` must not be null. The result has one row per file: its path as ``source``, and a ``target`` in the
    directory that ``folder_of`` returns for its key values. File names are unique to each task attempt, so materialize
    the result once and use only the files it lists. Set ``grouped`` to skip the sort when ``df`` has already been
    through :func:`cluster_within_partitions`.
    """
    spark = df.sparkSession
    schema = to_arrow_schema(df.select(*columns).schema.toNullable())
    (uri,), codec = (
        filesystem.qualify_paths(spark, [root]),
        spark.conf.get("spark.sql.parquet.compression.codec").lower(),
    )
    options = {"compression": _CODECS.get(codec, codec), "store_schema": False}

    def write_key_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        (fs, root_dir), attempt_id = FileSystemCache().locate(uri), uuid.uuid4().hex
        fs.create_dir(f"{root_dir}/{attempt_id}", recursive=False)
        for file_index, (key_values, runs) in enumerate(
            groupby(_iter_key_runs(batches, schema), lambda run: run[0])
        ):
            source = f"{attempt_id}/{file_index}"
            row_groups = batch_by_weight(runs, _ROW_GROUP_BYTES, lambda run: run[2])
            first_row_group = next(row_groups)
            use_dictionary = (
                sum(n_bytes for *_, n_bytes in first_row_group) >= _DICTIONARY_BYTES
            )
            with fs.open_output_stream(f"{root_dir}/{source}", None, 2**16) as sink:
                with pq.ParquetWriter(
                    sink, schema, use_dictionary=use_dictionary, **options
                ) as writer:
                    for row_group in chain([first_row_group], row_groups):
                        writer.write_table(
                            pa.Table.from_batches([rows for _, rows, _ in row_group])
                        )
            yield {
                "source": source,
                "target": f"{folder_of(*key_values)}/part-{attempt_id}-{file_index}.parquet",
            }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(chunk, _MOVE_SCHEMA)
            for chunk in batch_by_weight(write_key_groups(batches), _BATCH_ROWS)
        )

    clustered = df if grouped else cluster_within_partitions(df, keys)
    positional_cols = (
        col.alias(f"_{index}") for index, col in enumerate([*columns, *keys])
    )
    return clustered.select(*positional_cols).mapInArrow(
        write_partition, "source string, target string"
    )


def move_files(
    moves: DataFrame, source_root: str, target_root: str, missing_ok: bool = False
) -> None:
    """Move each file or directory from ``source`` under ``source_root`` to ``target`` under ``target_root``."""
    uris = filesystem.qualify_paths(moves.sparkSession, [source_root, target_root])

    def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source_dir), (_, target_dir) = map(FileSystemCache().locate, uris)
        for batch in batches:
            for row in batch.to_pylist():
                source = f"{source_dir}/{row['source']}"
                target = f"{target_dir}/{row['target']}"
                fs.create_dir(posixpath.dirname(target))
                # Another attempt of the same task may have already moved it.
                with suppress(FileNotFoundError):
                    fs.move(source, target)
                if (
                    not missing_ok
                    and fs.get_file_info(target).type == FileType.NotFound
                ):
                    raise FileNotFoundError(source)
            yield batch

    moves.mapInArrow(apply_moves, moves.schema).count()
