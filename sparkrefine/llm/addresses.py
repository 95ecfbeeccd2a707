"""Filter rows by address, without shuffling their text or using a broadcast.

A stored row is addressed by its file and its row index in that file. Rows are selected using a narrow DataFrame that
carries this address. The selected addresses are written to shared storage, partitioned by block, and each task that
scans the documents reads only the blocks for its own rows. This is analogous to a deletion vector in table formats.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, sort_array, xxhash64

from sparkrefine import filesystem
from sparkrefine.llm.words import flatten_list_array
from sparkrefine.task_files import FileSystemCache
from sparkrefine.workspace import new_scoped_temp_path, materialize

ROW_ADDRESS_COLUMNS = ("block", "row_in_block")

_ROWS_PER_BLOCK = 2**20


def ensure_addressable(docs: DataFrame) -> DataFrame:
    """Return ``docs`` unchanged if it is a plain Parquet scan, otherwise a materialized copy."""
    return (
        docs
        if filesystem.is_plain_parquet_scan(docs)
        else materialize(docs, "documents")
    )


def get_row_address(docs: DataFrame) -> list[Column]:
    """Return the ``ROW_ADDRESS_COLUMNS`` expressions for a DataFrame from :func:`ensure_addressable`."""
    metadata = docs.metadataColumn("_metadata")
    row_in_block = metadata["row_index"] % _ROWS_PER_BLOCK
    block = xxhash64(metadata["file_path"], metadata["row_index"] - row_in_block)
    return [block.alias("block"), row_in_block.cast("int").alias("row_in_block")]


class RowSelection(NamedTuple):
    """A handle to the row addresses written by :func:`write_row_selection`."""

    uri: str

    def marks(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a boolean mask of the selected rows in a batch with ``ROW_ADDRESS_COLUMNS``. Runs on executors."""
        fs, directory = FileSystemCache().locate(self.uri)
        if fs.get_file_info(directory).type == FileType.NotFound:
            raise FileNotFoundError(f"the chosen rows at {self.uri} have been released")
        blocks = batch["block"].to_numpy()
        rows = batch["row_in_block"].to_numpy()
        mask = np.zeros(len(batch), bool)
        for block in np.unique(blocks):
            for file in fs.get_file_info(
                FileSelector(f"{directory}/block={block}", allow_not_found=True)
            ):
                if file.extension == "parquet":
                    selected = pq.ParquetFile(file.path, filesystem=fs).read(
                        use_threads=False
                    )
                    mask[blocks == block] |= np.isin(
                        rows[blocks == block], flatten_list_array(selected["rows"])[0]
                    )
        return mask

    def holds(self, docs: DataFrame) -> Column:
        """Return a boolean column that is true for the selected rows of a DataFrame from :func:`ensure_addressable`.

        If the rows are passed to Python anyway, call :meth:`marks` there instead to avoid a second worker per task.
        """

        @arrow_udf("boolean")
        def is_selected(blocks: pa.Array, rows: pa.Array) -> pa.Array:
            return pa.array(
                self.marks(pa.record_batch([blocks, rows], ROW_ADDRESS_COLUMNS))
            )

        return is_selected(*get_row_address(docs))


def write_row_selection(selected_df: DataFrame) -> RowSelection:
    """Write row addresses to shared storage, where they have the same lifetime as a materialized table."""
    path = new_scoped_temp_path(selected_df.sparkSession, "chosen-rows")
    blocks_df = selected_df.groupBy("block").agg(
        sort_array(collect_set("row_in_block")).alias("rows")
    )
    blocks_df.write.parquet(path, partitionBy="block")
    return RowSelection(*filesystem.qualify_paths(selected_df.sparkSession, [path]))
