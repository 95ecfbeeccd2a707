"""Remove passages that already occur in an earlier document, using Rabin-Karp hashes of sliding word windows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from sparkrefine.llm.census import Entries, aggregate_by_window_hash
from sparkrefine.llm.documents import (
    DOCUMENT_KEYS,
    join_document_results,
    select_keyed_texts,
)
from sparkrefine.llm.words import (
    Words,
    to_list_array,
    run_start_mask,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    slice_by_text_bytes,
)
from sparkrefine.workspace import materialize

_REPEATED_SCHEMA = "doc_id long, text_hash long, repeated array<long>"
_REMOVAL_RESULT_SCHEMA = "struct<text string, n_words long, n_removed long, removed array<struct<start long, stop long>>>"


def _collect_repeated_hashes(documents: pa.Table, entries: Entries) -> pa.Table:
    """Return the documents that repeat windows from earlier documents, each with its sorted repeated hashes."""
    counts = np.bincount(entries.rows, minlength=len(documents))
    repeated_hashes = to_list_array(
        entries.hashes[np.argsort(entries.rows, kind="stable")],
        lengths_to_offsets(counts),
    )
    return (
        documents.select(DOCUMENT_KEYS)
        .append_column("repeated", repeated_hashes)
        .filter(counts > 0)
    )


def _compute_removal_intervals(
    words: Words, repeated_hashes: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge repeated windows into maximal intervals and return their rows and batch-relative starts and stops."""
    windows = hash_windows(words, window)
    offsets = lengths_to_offsets(
        np.bincount(windows.rows, minlength=len(repeated_hashes))
    )
    is_repeat = np.zeros(len(windows.rows), bool)
    for row in np.flatnonzero(repeated_hashes.is_valid()):
        row_slice = slice(offsets[row], offsets[row + 1])
        sorted_hashes = repeated_hashes[row].values.to_numpy()
        is_repeat[row_slice] = (
            sorted_hashes.take(
                np.searchsorted(sorted_hashes, windows.hashes[row_slice]), mode="clip"
            )
            == windows.hashes[row_slice]
        )

    rows = windows.rows[is_repeat]
    starts = windows.starts[is_repeat]
    is_interval_start = run_start_mask(rows) | (np.diff(starts, prepend=0) > window)
    return (
        rows[is_interval_start],
        starts[is_interval_start],
        starts[np.roll(is_interval_start, -1)] + window,
    )


def _remove_repeated_windows(
    texts: pa.Array, repeated_hashes: pa.ListArray, window: int
) -> pa.StructArray:
    words = split_words(texts)
    rows, starts, stops = _compute_removal_intervals(words, repeated_hashes, window)
    keep_mask = np.ones(len(words.codes), bool)
    keep_mask[concat_ranges(starts, stops - starts)] = False
    kept_words = words.only(keep_mask)

    word_lists = to_list_array(
        kept_words.vocabulary.take(kept_words.codes), kept_words.offsets
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], stops - words.offsets[rows]], ["start", "stop"]
    )
    fields = {
        "text": pc.binary_join(word_lists, pa.scalar(" ", texts.type)),
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(words.offsets - kept_words.offsets),
        "removed": to_list_array(
            spans, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs in a document with a smaller id.

    Every input row is returned, with ``text`` replaced by the remaining words joined by single spaces. The columns
    ``n_words``, ``n_removed`` and ``removed`` (maximal half-open intervals of zero-based word positions) are added,
    overwriting any existing columns with those names. A null text has no words, and empty input returns no rows.

    Words are compared without normalisation, and windows are matched against the original input. Repeats within a
    document, or between rows with the same id, are kept. Rows with a null id are excluded from matching. Windows are
    compared by 64-bit hash: among n distinct windows, each has a collision probability of about n / 2 ** 64.
    """
    if window < 1:
        raise ValueError("a window has at least one word")

    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_repeats(texts: pa.Array, repeated_hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_repeated_windows(
                    texts[batch_slice], repeated_hashes[batch_slice], window
                )
                for batch_slice in slice_by_text_bytes(texts)
            ]
        )

    keyed_docs = (
        select_keyed_texts(docs)
        .filter(col("doc_id").isNotNull())
        .withColumn("tally", col("doc_id"))
    )
    repeated_df = aggregate_by_window_hash(
        keyed_docs,
        lambda texts: hash_windows(split_words(texts), window),
        np.minimum,
        _collect_repeated_hashes,
        _REPEATED_SCHEMA,
    )
    repeated_df = materialize(repeated_df, "repeated-windows").dropDuplicates(
        DOCUMENT_KEYS
    )
    return join_document_results(
        docs, repeated_df, lambda text, result: remove_repeats(text, result["repeated"])
    )
