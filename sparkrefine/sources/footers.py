"""Read Parquet footer metadata on the executors without scanning any row data."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sparkrefine.task_files import FileSystemCache

_FOOTER_SCHEMA = pa.schema(
    {"n_rows": "int64", "layout": "string", "untyped": pa.list_(pa.string())}
)
_FILES_PER_BATCH = 1000


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark's readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def read_footers(files_df: DataFrame) -> DataFrame:
    """Add the footer metadata columns ``n_rows, layout, untyped`` for each ``file_name``.

    Files have the same ``layout`` if their columns match in name, order and type. ``untyped`` lists the columns that
    were written with the null type because they held only nulls. Zero-byte files, which scans skip, get zero rows and a
    null layout. Any other non-Parquet file fails the job with an error that names the file.
    """

    def read_footer(fs_cache: FileSystemCache, uri: str) -> dict:
        fs, path = fs_cache.locate(uri)
        with fs.open_input_file(path) as source:
            if not source.size():
                return {"n_rows": 0}
            try:
                file = pq.ParquetFile(source)
            except pa.ArrowInvalid as error:
                raise ValueError(f"not a Parquet file: {uri}") from error
        # Drop the first line of the schema string, which contains the object's memory address.
        layout = str(file.schema).partition("\n")[2]
        untyped_columns = [
            field.name for field in file.schema_arrow if pa.types.is_null(field.type)
        ]
        return {
            "n_rows": file.metadata.num_rows,
            "layout": layout,
            "untyped": untyped_columns,
        }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                footers = [
                    read_footer(fs_cache, uri) for uri in chunk["file_name"].to_pylist()
                ]
                columns = pa.RecordBatch.from_pylist(footers, _FOOTER_SCHEMA).columns
                yield pa.record_batch(
                    [*chunk.columns, *columns],
                    [*chunk.schema.names, *_FOOTER_SCHEMA.names],
                )

    return files_df.mapInArrow(
        read_partition,
        StructType([*files_df.schema, *from_arrow_schema(_FOOTER_SCHEMA)]),
    )
