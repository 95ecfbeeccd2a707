"""Compute exact token counts, encoding very large documents as overlapping chunks across executors.

Near its edges a chunk may be tokenised differently from the full text. Adjacent chunks are therefore spliced at a
shared boundary inside their overlap that no token can span. If an overlap has no such boundary, the document is
re-chunked with wider overlaps, in the worst case until a single chunk covers the whole text.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    col,
    lead,
    length,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from sparkrefine.llm.documents import text_or_empty
from sparkrefine.llm.encoders import JsonEncoder, SentencePieceEncoder, cache_per_worker
from sparkrefine.llm.words import slice_by_text_bytes, slice_text_batches
from sparkrefine.workspace import interim_tables, materialize, get_default_task_count

EncoderFactory = Callable[[], JsonEncoder | SentencePieceEncoder]

_OVERLAP_GROWTH_FACTOR = 8

# Normalisers and split patterns depend on a few characters of context, so ignore boundaries this close to a chunk edge.
_EDGE_CHARS = 16


def _split_into_chunks(docs: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into ``row, start, text`` chunks that start ``stride`` code points apart and overlap by ``overlap``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "row": row,
                        "start": start,
                        "text": text[start : start + stride + overlap],
                    }
                    for row, text in zip(
                        batch["row"].to_pylist(), batch["text"].to_pylist()
                    )
                    for start in range(0, max(len(text) - overlap, 1), stride)
                ]
            )

    return docs.select("row", "text").mapInArrow(
        split_batches, "row long, start long, text string"
    )


def _encode_chunks(
    chunks: DataFrame, get_encoder: EncoderFactory, stride: int, overlap: int
) -> DataFrame:
    """Compute each chunk's ``n_tokens`` and, for both overlaps, a map from stable boundary to preceding token count."""
    boundary_map_type = pa.map_(pa.int64(), pa.int64())

    def encode_chunk(text: str) -> tuple[int, list, list]:
        boundaries = get_encoder().boundaries(text)

        def get_overlap_boundaries(start: int) -> list[tuple[int, int]]:
            in_overlap = (boundaries.positions >= start + _EDGE_CHARS) & (
                boundaries.positions <= start + overlap - _EDGE_CHARS
            )
            positions, first_indices = np.unique(
                boundaries.positions[in_overlap] - start, return_index=True
            )
            return list(
                zip(
                    positions.tolist(),
                    boundaries.tokens_before[in_overlap][first_indices].tolist(),
                )
            )

        return (
            boundaries.n_tokens,
            get_overlap_boundaries(0),
            get_overlap_boundaries(stride),
        )

    @arrow_udf("struct<n_tokens long, head map<long, long>, tail map<long, long>>")
    def encode(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {
                "n_tokens": pa.int64(),
                "head": boundary_map_type,
                "tail": boundary_map_type,
            }
        )
        return pa.array([encode_chunk(text.as_py()) for text in texts], result_type)

    repartitioned = chunks.repartition(
        get_default_task_count(chunks.sparkSession), "row", "start"
    )
    return repartitioned.select("row", "start", encode("text").alias("encoded")).select(
        "row", "start", "encoded.*"
    )


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into ``row, n_tokens, n_chunks``. ``n_tokens`` is null if any overlap has no shared boundary."""
    with_next_head = encoded_chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    splice_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    tokens_to_splice = try_element_at("tail", splice_point) - try_element_at(
        "next_head", splice_point
    )
    contribution = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        tokens_to_splice
    )
    return (
        with_next_head.select("row", contribution.alias("share"))
        .groupBy("row")
        .agg(
            when(F.count("share") == F.count("*"), F.sum("share")).alias("n_tokens"),
            F.count("*").alias("n_chunks"),
        )
    )


def _count_in_chunks(
    docs: DataFrame, get_encoder: EncoderFactory, chunk_chars: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield token counts for the documents whose chunks align, retrying the rest with progressively wider overlaps."""
    with interim_tables(docs.sparkSession, "huge-documents") as store:
        pending = store(docs.withColumn("row", monotonically_increasing_id()))
        while not pending.isEmpty():
            stride = max(chunk_chars, 2 * overlap)
            counts = _merge_chunk_counts(
                _encode_chunks(
                    _split_into_chunks(pending, stride, overlap),
                    get_encoder,
                    stride,
                    overlap,
                )
            )
            aligned = materialize(
                pending.drop("text").join(counts.dropna(), "row"), "token-counts"
            )
            yield aligned.drop("row")
            pending, overlap = (
                pending.join(aligned, "row", "left_anti"),
                overlap * _OVERLAP_GROWTH_FACTOR,
            )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 2**16, overlap: int = 256
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, n_chunks`` per row, matching the tokenizer library's count for the full text.

    A ``.model`` file is loaded with sentencepiece and any other with tokenizers. No special tokens are added, and nothing
    is truncated or padded. Texts longer than ``chunk_chars`` code points are counted in chunks; neither ``chunk_chars``
    nor ``overlap`` affects the token count. Null texts are treated as empty, ids may be null or duplicated, other columns
    are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunks and overlaps have at least one character")
    encoder_cls = (
        SentencePieceEncoder if tokenizer_path.endswith(".model") else JsonEncoder
    )
    get_encoder = cache_per_worker(docs.sparkSession, encoder_cls, tokenizer_path)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    get_encoder().count(texts[batch_slice])
                    for batch_slice in slice_by_text_bytes(texts)
                ]
            ),
            pa.int64(),
        )

    sized_docs = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    needs_chunking = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)
    unchunked_counts = (
        sized_docs.filter(~needs_chunking)
        .withColumns({"n_tokens": count("text"), "n_chunks": lit(1)})
        .drop("text")
    )
    return reduce(
        DataFrame.unionByName,
        _count_in_chunks(
            sized_docs.filter(needs_chunking), get_encoder, chunk_chars, overlap
        ),
        unchunked_counts,
    )
