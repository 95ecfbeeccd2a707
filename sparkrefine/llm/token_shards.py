"""Write a corpus as token ids in compressed binary shards, and read them back.

Each shard is a single little-endian file with this layout:

    blocks        the concatenated token ids of its documents, as :mod:`sparkrefine.llm.pfor` blocks
    block index   n_blocks + 1 longs: the word offset of each block, so any token range takes a single read
    documents     per document: its id (long), its token count (long), and a flag for a null id (byte)
    footer        n_blocks and n_documents as longs, then the eight bytes of ``MAGIC``

Executors write shards in parallel under unique names. The Parquet table ``manifest`` in the same directory lists the
valid shards. Spark commits that table, so orphaned files from failed or retried tasks are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from sparkrefine import filesystem
from sparkrefine.llm.documents import (
    DOCUMENT_KEYS,
    select_keyed_texts,
    total_text_bytes,
)
from sparkrefine.llm.encoders import JsonEncoder, CachedWordEncoder, cache_per_worker
from sparkrefine.llm.pfor import BLOCK_SIZE, WORD_DTYPE, decode, encode
from sparkrefine.llm.words import (
    slice_by_size,
    flatten_list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from sparkrefine.workspace import get_task_count_for_size

MAGIC = b"PFORIDS1"
TEXT_BYTES_PER_SHARD = 256 * 2**20

_FOOTER_FORMAT = "<qq8s"
_LONG_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", _LONG_DTYPE), ("n_tokens", _LONG_DTYPE), ("lacks_id", "?")]
)
_IDS_PER_READ = 2**20


def _write_shard(
    file: pa.NativeFile,
    tokenised_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    percentile: float,
) -> np.ndarray:
    """Stream batches of (document entries, token ids) to a shard file and return all document entries."""
    entries = []
    block_lengths = []
    remainder = np.empty(0, WORD_DTYPE)

    def write_blocks(ids: np.ndarray) -> None:
        words, lengths = encode(ids, percentile)
        file.write(words.tobytes())
        block_lengths.append(lengths)

    for documents, ids in tokenised_batches:
        entries.append(documents)
        ids = np.concatenate([remainder, ids])
        full_blocks, remainder = np.split(ids, [len(ids) // BLOCK_SIZE * BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(remainder)

    index = lengths_to_offsets(np.concatenate(block_lengths))
    documents = np.concatenate(entries)
    footer = struct.pack(_FOOTER_FORMAT, len(index) - 1, len(documents), MAGIC)
    file.write(index.astype(_LONG_DTYPE).tobytes() + documents.tobytes() + footer)
    return documents


class ShardReader:
    """Random-access reader over an open shard, for data loaders. ``starts[i]`` is the token offset of ``documents[i]``."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        if (
            footer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a whole shard of token ids")
        n_blocks, n_documents, _ = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        )
        documents_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        index_offset = documents_offset - (n_blocks + 1) * _LONG_DTYPE.itemsize
        self._file = file
        self._index = np.frombuffer(
            file.read_at(documents_offset - index_offset, index_offset), _LONG_DTYPE
        )
        self.documents = np.frombuffer(
            file.read_at(footer_offset - documents_offset, documents_offset),
            _DOCUMENT_DTYPE,
        )
        self.starts = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        index = self._index[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        raw = self._file.read_at(
            (index[-1] - index[0]) * WORD_DTYPE.itemsize, index[0] * WORD_DTYPE.itemsize
        )
        return decode(np.frombuffer(raw, WORD_DTYPE), index[:-1] - index[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def _tokenise_batch(
    batch: pa.RecordBatch, encoder: JsonEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = flatten_list_array(encoder.encode(batch["text"]))
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["lacks_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_null(),
    )
    documents["n_tokens"] = lengths + 1
    return documents, np.insert(ids, np.cumsum(lengths), end_id)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    wordwise: bool = False,
    percentile: float = 97,
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``path`` must be on a filesystem that PyArrow supports and all executors can access. The write fails if it already
    holds committed output. Set ``wordwise`` for a tokenizer that discards whitespace. At the default ``percentile`` a
    block has at most three PFOR exceptions, which always cost less than the bit of width they save. The shard count is
    the session's task count, increased if a shard would exceed ``TEXT_BYTES_PER_SHARD``.

    A null or empty text produces only ``end_id``. Every row is written: rows with the same id are adjacent and ordered
    by text hash, and rows with a null id come last. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    (uri,) = filesystem.qualify_paths(spark, [path])
    get_encoder = cache_per_worker(
        spark, CachedWordEncoder if wordwise else JsonEncoder, tokenizer_path
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenised_batches = (
            _tokenise_batch(batch, get_encoder(), end_id)
            for batch in slice_text_batches(batches)
        )
        if (first_batch := next(tokenised_batches, None)) is None:
            return
        partition_id, (fs, directory) = (
            TaskContext.get().partitionId(),
            FileSystem.from_uri(uri),
        )
        file_name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}.ids"
        with fs.open_output_stream(f"{directory}/{file_name}") as file:
            lengths = _write_shard(
                file, chain([first_batch], tokenised_batches), percentile
            )["n_tokens"]
        entry = {
            "shard": partition_id,
            "file": file_name,
            "n_documents": len(lengths),
            "n_tokens": int(lengths.sum()),
        }
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [col(name).asc_nulls_last() for name in DOCUMENT_KEYS]
    n_shards = get_task_count_for_size(
        spark, total_text_bytes(docs), TEXT_BYTES_PER_SHARD
    )
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "shard long, file string, n_documents long, n_tokens long"
    )
    manifest.write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``shard, file, n_documents, n_tokens`` and add ``start``, the total token count of all preceding shards.

    The manifest has only one row per writing task, so an unpartitioned window is safe.
    """
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    return spark.read.parquet(f"{path}/manifest").withColumn("start", start)


def _read_documents(shard: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    for batch_slice in slice_by_size(shard.documents["n_tokens"], _IDS_PER_READ):
        documents = shard.documents[batch_slice]
        starts = shard.starts[batch_slice.start : batch_slice.stop + 1]
        byte_offsets = ((starts - starts[0]) * WORD_DTYPE.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(shard.read(starts[0], starts[-1])),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
                ),
                "start": shard_start + starts[:-1],
                "n_tokens": np.diff(starts),
                "ids": pa.Array.from_buffers(pa.binary(), len(documents), buffers),
            }
        )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document, using only the files under ``path``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian unsigned 32-bit integers,
    readable with ``numpy.frombuffer``.
    """
    (uri,) = filesystem.qualify_paths(spark, [path])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{directory}/{entry['file']}") as file:
                yield from _read_documents(ShardReader(file), entry["start"])

    manifest = read_manifest(spark, path)
    shards = manifest.repartition(max(manifest.count(), 1))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
