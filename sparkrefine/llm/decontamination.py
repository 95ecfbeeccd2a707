"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are split into sliding windows, over their verbatim words and over their templates, and joined on the window
hashes. A verbatim window match needs no further check. A template window, which is a run of tokens between two names,
is an *anchor*: the item's full template is aligned with the document at that position, and the passage matches if its
slots are consistent, meaning that the document repeats a value wherever the item does. For example, "Ada" can become
"dr. zel marun", and "25" can become "twenty five".

Items are matched independently, so adding one never unflags a document. Only hashes and short excerpts around anchors
leave the task that reads a text.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkrefine.llm.addresses import (
    get_row_address,
    ensure_addressable,
    write_row_selection,
)
from sparkrefine.llm.alignment import MAX_NAME_WORDS, Alignment
from sparkrefine.llm.documents import (
    DOCUMENT_KEYS,
    join_document_results,
    select_keyed_texts,
    text_or_empty,
)
from sparkrefine.llm.templates import (
    NAME,
    TOKEN_DTYPE,
    TokenisedBatch,
    HashStream,
    Template,
)
from sparkrefine.llm.words import to_list_array, run_start_mask, slice_text_batches
from sparkrefine.operators.relational import dedupe_by_key, lookup, salted_lookup
from sparkrefine.workspace import materialize, table_lifetime

# Bounds on log2 of the Bloom filter's size in bits (8 KB to 32 MB). Within them it has 1,024 bits per benchmark window.
# A more saturated filter passes more false positives to the join, but does not change the result.
_SIEVE_BITS = (16, 28)

_JOIN_KEYS = ["is_verbatim", "hash"]
_WINDOWS_SCHEMA = "array<struct<hash long, width long, place long>>"
_ITEM_SCHEMA = f"item_id long, symbols array<long>, slots array<int>, verbatim {_WINDOWS_SCHEMA}, anchors {_WINDOWS_SCHEMA}"
_CANDIDATE_SCHEMA = f"is_verbatim boolean, windows {_WINDOWS_SCHEMA}, excerpt binary"


def _parse_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's template and hashed windows. An item shorter than ``window`` words is a single window."""
    schema = to_arrow_schema(StructType.fromDDL(_ITEM_SCHEMA))

    def hash_windows(
        symbols: np.ndarray, spans: Collection[tuple[int, int]]
    ) -> list[tuple[int, int, int]]:
        hashes = dict(
            HashStream(symbols, np.array([0, len(symbols)])).stretches(
                {width for _, width in spans}
            )
        )
        return [(hashes[width][start], width, start) for start, width in spans]

    def parse_item(tokenised: TokenisedBatch, row: int, item_id: int | None) -> dict:
        words = tokenised.words.symbols[slice(*tokenised.words.offsets[row : row + 2])]
        template = tokenised.template(row)
        width = min(len(words), window)
        return template._asdict() | {
            "item_id": item_id,
            "verbatim": hash_windows(
                words,
                [(start, width) for start in range(len(words) - width + 1) if width],
            ),
            "anchors": hash_windows(
                np.array(template.symbols, np.int64), template.anchors(window)
            ),
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokenised, items = TokenisedBatch(batch["text"]), enumerate(
                batch["item_id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [parse_item(tokenised, *item) for item in items], schema
            )

    return benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(parse_batches, _ITEM_SCHEMA)


def _build_window_index(items: DataFrame, templates: DataFrame) -> DataFrame:
    """Index the benchmark windows as ``is_verbatim, hash, width, place, owner``.

    ``owner`` is the lowest item id for a verbatim window, and the template id for an anchor.
    """
    verbatim = (
        items.select(inline("verbatim"), "item_id")
        .groupBy("hash", "width")
        .agg(F.min("item_id").alias("owner"))
    )
    anchors = templates.select(
        lit(False).alias("is_verbatim"), inline("anchors"), "owner"
    )
    return anchors.union(verbatim.select(lit(True), "hash", "width", lit(0), "owner"))


def _build_bloom_filter(item_windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: a hash's top bits select a 64-bit block, and two 6-bit fields the bits to set."""
    log2_bits = int(np.clip(n_windows.bit_length() + 10, *_SIEVE_BITS))
    block_index = shiftrightunsigned("hash", 64 - (log2_bits - 6))
    bitmask = expr(
        "shiftleft(1L, int(shiftright(hash, 20) & 63)) | shiftleft(1L, int(shiftright(hash, 26) & 63))"
    )
    bloom_filter = np.zeros(2 ** (log2_bits - 6), np.int64)
    blocks = (
        item_windows.groupBy(block_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bloom_filter[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    blocks = bloom_filter[
        hashes.view(np.uint64) >> (65 - len(bloom_filter).bit_length())
    ]
    indices = np.flatnonzero(blocks)
    blocks, hashes = blocks[indices], hashes[indices]
    return indices[
        (blocks >> (hashes >> 20 & 63)) & (blocks >> (hashes >> 26 & 63)) & 1 == 1
    ]


def _filter_windows(
    stream: HashStream, widths: Collection[int], bloom_filter: np.ndarray
) -> np.ndarray:
    """Return the hash, width, position and row index of each window that passes the filter, sorted by position."""
    candidates = [np.empty((4, 0), np.int64)]
    for width, hashes in stream.stretches(widths):
        positions = _probe_bloom_filter(bloom_filter, hashes)
        rows = stream.rows_of(positions)
        in_bounds = positions + width <= stream.offsets[rows + 1]
        candidates.append(
            np.stack(
                [hashes[positions], np.full(len(positions), width), positions, rows]
            )[:, in_bounds]
        )
    candidates = np.hstack(candidates)
    return candidates[:, np.argsort(candidates[2], kind="stable")]


def _find_candidates(
    texts: DataFrame,
    widths: dict[bool, list[int]],
    bloom_filter: np.ndarray,
    max_span: int,
) -> DataFrame:
    """Return the text windows that pass the Bloom filter, grouped by start position in buckets of ``max_span`` tokens.

    Anchor groups include an ``excerpt`` with ``max_span`` tokens of context on each side, and their positions are
    relative to the start of that excerpt.
    """
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def group_windows(
        keys: pa.RecordBatch, tokenised: TokenisedBatch, is_verbatim: bool
    ) -> pa.RecordBatch:
        stream = tokenised.words if is_verbatim else tokenised.tokens
        hashes, window_widths, positions, rows = _filter_windows(
            stream, widths[is_verbatim], bloom_broadcast.value
        )
        offsets = np.append(
            np.flatnonzero(
                run_start_mask(rows) | run_start_mask(positions // max_span)
            ),
            len(positions),
        )
        rows = rows[offsets[:-1]]
        starts, excerpts = stream.offsets[rows], [None] * len(rows)
        if not is_verbatim:
            starts = np.maximum(positions[offsets[:-1]] - max_span, starts)
            stops = np.minimum(
                positions[offsets[1:] - 1] + max_span, stream.offsets[rows + 1]
            )
            excerpts = [
                tokenised.excerpt(*span).tobytes() for span in zip(rows, starts, stops)
            ]
        windows = {
            "hash": hashes,
            "width": window_widths,
            "place": positions - np.repeat(starts, np.diff(offsets)),
        }
        candidate_cols = {
            "is_verbatim": np.full(len(rows), is_verbatim),
            "windows": to_list_array(
                pa.record_batch(windows).to_struct_array(), offsets
            ),
            "excerpt": pa.array(excerpts, pa.binary()),
        }
        return pa.record_batch(
            {name: keys[name].take(rows) for name in keys.column_names} | candidate_cols
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokenised = TokenisedBatch(batch["text"])
            yield from (
                group_windows(batch.drop_columns("text"), tokenised, is_verbatim)
                for is_verbatim in widths
            )

    return texts.mapInArrow(
        scan_batches,
        StructType(
            [*texts.drop("text").schema, *StructType.fromDDL(_CANDIDATE_SCHEMA)]
        ),
    )


def _align_candidates(seeds: DataFrame, window: int) -> DataFrame:
    """Align each template with its excerpt, returning a row with ``start, stop, consistency`` per matching passage."""
    passage_type = pa.struct(
        [("start", pa.int64()), ("stop", pa.int64()), ("consistency", pa.float64())]
    )

    def align_excerpt(
        symbols: list[int], slots: list[int], excerpt: bytes, pairs: list[list[int]]
    ) -> list[tuple]:
        return [
            *Alignment(
                Template(symbols, slots), np.frombuffer(excerpt, TOKEN_DTYPE)
            ).passages(pairs, window)
        ]

    @arrow_udf("array<struct<start long, stop long, consistency double>>")
    def align(
        symbols: pa.Array, slots: pa.Array, excerpts: pa.Array, pairs: pa.Array
    ) -> pa.Array:
        rows = zip(symbols, slots, excerpts, pairs)
        return pa.array(
            [align_excerpt(*(value.as_py() for value in row)) for row in rows],
            pa.list_(passage_type),
        )

    return seeds.select(
        "*", inline_outer(align("symbols", "slots", "excerpt", "pairs"))
    )


def _merge_overlapping_passages(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping passages of the same item, such as a copy that matches both verbatim and by template."""
    item_window = Window.partitionBy(*keys, "item_id").orderBy("start")
    max_previous_stop = F.max("stop").over(
        item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = passages.distinct().withColumn(
        "is_apart", col("start") >= max_previous_stop
    )
    numbered = flagged.withColumn("number", count_if("is_apart").over(item_window))
    merged = numbered.groupBy(*keys, "item_id", "number").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        bool_or("is_verbatim").alias("is_verbatim"),
        F.min("consistency").alias("consistency"),
    )
    return merged.drop("number")


def _find_passages(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Find and materialize the benchmark passages in ``texts``, using every column except ``text`` as the key."""
    if window < 1:
        raise ValueError("a window has at least one word")
    keys = texts.drop("text").columns
    with table_lifetime(texts.sparkSession, "passages") as retain:
        items = materialize(_parse_benchmark_items(benchmark, window), "items")
        anchored_items = items.where(size("anchors") > 0).drop("verbatim")
        templates = dedupe_by_key(
            anchored_items, ["symbols", "slots"], [asc_nulls_last("item_id")]
        )
        templates = materialize(
            templates.withColumn("owner", monotonically_increasing_id()), "templates"
        )
        window_index = materialize(
            _build_window_index(items, templates), "item-windows"
        )

        window_stats = (
            window_index.groupBy("is_verbatim")
            .agg(collect_set("width"), F.count("*"))
            .collect()
        )
        n_names = size(F.filter("symbols", lambda symbol: symbol == NAME))
        max_span = (
            templates.agg(
                F.max(size("symbols") + (MAX_NAME_WORDS - 1) * n_names)
            ).first()[0]
            or window
        )
        bloom_filter = _build_bloom_filter(
            window_index, sum(count for *_, count in window_stats)
        )
        candidates = _find_candidates(
            texts,
            {is_verbatim: widths for is_verbatim, widths, _ in window_stats},
            bloom_filter,
            max_span,
        )
        candidates = materialize(
            candidates.withColumn("suspect", monotonically_increasing_id()), "suspects"
        )

        windows = candidates.select(*keys, "suspect", "is_verbatim", inline("windows"))
        window_index = window_index.select(
            *_JOIN_KEYS, "owner", col("place").alias("item_place")
        )
        matches = materialize(
            salted_lookup(windows, window_index, _JOIN_KEYS, ["suspect"], "inner"),
            "matches",
        )
        span_cols = "place", col("place") + col("width")
        verbatim_matches = matches.where("is_verbatim").select(
            *keys, "owner", *span_cols, "is_verbatim", lit(1.0)
        )

        pairs = sort_array(collect_list(array("item_place", "place"))).alias("pairs")
        seeds = (
            matches.where(~col("is_verbatim")).groupBy("suspect", "owner").agg(pairs)
        )
        seeds = lookup(
            salted_lookup(seeds, templates, ["owner"], ["suspect"]),
            candidates,
            ["suspect"],
            "inner",
        )
        template_matches = _align_candidates(seeds, window).where(
            col("consistency") >= min_consistency
        )
        template_matches = template_matches.select(
            *keys, "item_id", "start", "stop", "is_verbatim", "consistency"
        )
        return retain(
            _merge_overlapping_passages(template_matches.union(verbatim_matches), keys)
        )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, start, stop, is_verbatim, consistency`` for each benchmark passage found.

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores case and leading or trailing punctuation, and in
    scripts without spaces each character is a word. ``start`` and ``stop`` are word offsets into the document, not
    counting punctuation-only words.

    A passage ``is_verbatim`` if it contains ``window`` (default 10) consecutive words of an item, or the whole of a
    shorter item, however short. Otherwise it must match either ``window`` non-name tokens of the item's template, half
    of them words, or all such tokens, with a slot consistency of at least ``min_consistency`` (default 0.9). A name
    slot matches up to six words, excluding function words. They must be capitalized only if the rest of the item is
    shorter than half a window, as it would otherwise match common phrases.

    Wording shared by several items, including a full template with the same pattern of equal slots, is attributed to
    the lowest item id. Overlapping passages of the same item are merged, and passages from duplicate rows are reported
    once. Null or empty texts and items match nothing, and other columns are ignored.
    """
    return _find_passages(select_keyed_texts(docs), benchmark, **options)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, ``n_passages`` and the ``passages`` found by :func:`find_benchmark_passages`.

    Each row is evaluated on its own text, so ids may be null or duplicated. Null and empty texts are never flagged. The
    added columns replace existing columns of the same name, and empty input returns no rows.
    """
    matches = find_benchmark_passages(docs, benchmark, **options)
    passage = struct("start", "stop", "item_id", "is_verbatim", "consistency")
    per_document = matches.groupBy(*DOCUMENT_KEYS).agg(
        sort_array(collect_list(passage)).alias("passages")
    )

    def build_flags(_, results) -> Column:
        passages = coalesce(results["passages"], array())
        count = size(passages).cast("long")
        return struct(
            (count > 0).alias("contaminated"),
            count.alias("n_passages"),
            passages.alias("passages"),
        )

    return join_document_results(docs, per_document, build_flags)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows with no match from :func:`find_benchmark_passages`, unchanged. No text is shuffled."""
    docs = ensure_addressable(docs)
    passages = _find_passages(
        docs.select(*get_row_address(docs), text_or_empty().alias("text")),
        benchmark,
        **options,
    )
    return docs.where(~write_row_selection(passages).holds(docs))
