"""Render conversations with a chat template, and validate that the output parses back to the source turns.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>\\n"

The parser treats every "<|" as the start of a control token and decodes three escape sequences in roles and texts.
Content is escaped only as much as is needed to round-trip unchanged. Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    length,
    lit,
    raise_error,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from sparkrefine.functions.arrays import let
from sparkrefine.operators.ordering import rank_within
from sparkrefine.operators.relational import lookup
from sparkrefine.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_CONTROL_PREFIX = "<|"
_AMPERSAND, _CONTROL_ESCAPE, _LINE_FEED = (
    ("&", "&amp;"),
    (_CONTROL_PREFIX, "&lt;|"),
    ("\n", "&#10;"),
)

# (role escapes, text escapes) per level, from no escaping to full escaping. The last level can represent any content.
_ESCAPE_LEVELS = [
    ([], []),
    ([_CONTROL_ESCAPE, _LINE_FEED], [_CONTROL_ESCAPE]),
    ([_AMPERSAND, _CONTROL_ESCAPE, _LINE_FEED], [_AMPERSAND, _CONTROL_ESCAPE]),
]


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )


def unescape(content: Column) -> Column:
    """Decode the escape sequences in a rendered role or text."""
    return _replace_all(
        content,
        [
            (escape, plain)
            for plain, escape in (_LINE_FEED, _CONTROL_ESCAPE, _AMPERSAND)
        ],
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of ``role``, ``text`` structs. Malformed turns are null."""

    def parse_segment(segment: Column) -> Column:
        content = substring_index(segment, _CONTROL_PREFIX, 1)
        role = substring_index(content, "\n", 1)
        is_valid = content.contains("\n") & (segment == concat(content, lit(TURN_END)))
        return when(
            is_valid,
            _make_turn(unescape(role), unescape(substr(content, length(role) + 2))),
        )

    segments = F.filter(
        split(formatted, rf"\Q{TURN_START}\E"),
        lambda segment, idx: (idx > 0) | (segment != ""),
    )
    has_valid_start = formatted.startswith(TURN_START)
    return transform(
        segments,
        lambda segment, idx: when((idx > 0) | has_valid_start, parse_segment(segment)),
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return transform(
        spans,
        lambda span: unescape(
            substr(formatted, span.start + 1, span.stop - span.start)
        ),
    )


def _render_header(turn: Column) -> Column:
    return concat(lit(TURN_START), turn.role, lit("\n"))


def _render_turn(turn: Column) -> Column:
    return concat(_render_header(turn), turn.text, lit(TURN_END))


def _escape_turn(source: Column) -> Column:
    """Escape a turn at the lowest level whose rendering parses back to the source."""

    def keep_if_round_trips(candidate: Column) -> Column:
        return when(
            let(_render_turn(candidate), parse_turns) == array(source), candidate
        )

    candidates = [
        _make_turn(
            _replace_all(source.role, role_escapes),
            _replace_all(source.text, text_escapes),
        )
        for role_escapes, text_escapes in _ESCAPE_LEVELS
    ]
    return coalesce(*(let(candidate, keep_if_round_trips) for candidate in candidates))


def _compute_loss_spans(
    sources: Column, escaped: Column, loss_roles: Sequence[str]
) -> Column:
    def accumulate(acc: Column, idx: Column) -> Column:
        start = acc.offset + length(_render_header(escaped[idx]))
        stop = start + length(escaped[idx].text)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(sources[idx].role.isin(*loss_roles), with_span).otherwise(
            acc.spans
        )
        return struct((stop + len(TURN_END)).alias("offset"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("offset"),
        array().cast("array<struct<start int, stop int>>").alias("spans"),
    )
    return aggregate(sequence(lit(0), size(sources) - 1), initial, accumulate).spans


def _turn_number() -> Column:
    return coalesce(col("turn").cast("long"), lit(2**63 - 1))


def _part_index(turn_number: Column, turns_per_part: int) -> Column:
    return call_function("div", turn_number, lit(turns_per_part))


def long_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Materialize the ``conv_id`` values that :func:`format_conversations` splits into multiple parts. Reads no text.

    ``is_crowded`` is true if duplicate or null turn numbers would put more than ``turns_per_part`` turns in a part.
    """
    part_counts = turns.groupBy(
        "conv_id", _part_index(_turn_number(), turns_per_part)
    ).count()
    stats_df = part_counts.groupBy("conv_id").agg(
        (F.max("count") > turns_per_part).alias("is_crowded"), count("*").alias("n")
    )
    return materialize(
        stats_df.filter(col("is_crowded") | (col("n") > 1)).drop("n"),
        "long-conversations",
    )


def _assign_parts(
    turns: DataFrame, long_ones: DataFrame, turns_per_part: int
) -> DataFrame:
    """Return ``conv_id, number, source, part``, with at most ``turns_per_part`` rows per part.

    Parts are derived from turn numbers without sorting. Conversations flagged ``is_crowded`` are first renumbered
    with a distributed sort.
    """
    source = _make_turn(coalesce("role", lit("")), coalesce("text", lit("")))
    numbered_df = turns.select(
        "conv_id", _turn_number().alias("number"), source.alias("source")
    )
    if not (overflow_ids := long_ones.filter("is_crowded")).isEmpty():
        regular_df, overflow_df = (
            lookup(numbered_df, overflow_ids, ["conv_id"], how)
            for how in ("left_anti", "left_semi")
        )
        ranked_df = rank_within(
            overflow_df, ["conv_id"], "conv_id", tie_break=["number", "source"]
        )
        numbered_df = regular_df.union(
            ranked_df.select("conv_id", col("row_num") - 1, "source")
        )
    return numbered_df.withColumn("part", _part_index(col("number"), turns_per_part))


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    long_ones: DataFrame | None = None,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as ``conv_id, part, formatted, loss_spans, n_turns, n_escaped``.

    ``loss_spans`` covers the texts of the ``loss_roles`` as zero-based, half-open code point ranges in ``formatted``.
    Each part has at most ``turns_per_part`` turns regardless of their numbering, so a very large conversation is
    spread over many rows and tasks; concatenating its parts in order gives the full rendering. Each complete part is
    parsed again, and the job fails if the result differs from the source. Pass a precomputed result of
    :func:`long_conversations` as ``long_ones`` to avoid recomputing it.

    A null role or text is treated as empty. Turns with a null number sort last, ties are broken by role and text, and
    duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    long_ones = (
        long_conversations(turns, turns_per_part) if long_ones is None else long_ones
    )
    parts_df = (
        _assign_parts(turns, long_ones, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_list(struct("number", "source"))).source.alias("sources")
        )
    )
    sources = col("sources")
    escaped = col("escaped")
    formatted = col("formatted")
    rendered_df = parts_df.withColumn("escaped", transform(sources, _escape_turn))
    rendered_df = rendered_df.withColumn(
        "formatted", array_join(transform(escaped, _render_turn), "")
    )

    round_trip_error = raise_error(
        format_string("conversation %s does not parse back to its turns", "conv_id")
    )
    changed = F.filter(
        zip_with(sources, escaped, lambda before, after: before != after),
        lambda differs: differs,
    )
    return rendered_df.select(
        "conv_id",
        "part",
        when(parse_turns(formatted) == sources, formatted)
        .otherwise(round_trip_error)
        .alias("formatted"),
        _compute_loss_spans(sources, escaped, loss_roles).alias("loss_spans"),
        size(sources).alias("n_turns"),
        size(changed).alias("n_escaped"),
    )


def _parse_parts(parts_df: DataFrame) -> DataFrame:
    """Parse each part, without a shuffle, into ``spelled`` (newline-terminated roles and texts) and ``loss`` text."""
    formatted = col("formatted")
    line_feed = lit("\n")
    serialized_turns = transform(
        "turns", lambda turn: concat(turn.role, line_feed, turn.text, line_feed)
    )
    return parts_df.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        length(formatted).cast("long").alias("formatted_chars"),
        array_join(serialized_turns, "").alias("spelled"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias("loss"),
    )


def compute_round_trip_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back and compute digests for comparison with another system's output.

    The columns are ``conv_id, n_turns, turns_sha256`` (of each role and text, followed by a line feed), ``loss_chars,
    loss_sha256`` (of all text covered by the loss mask) and ``formatted_chars``.

    SHA-256 digests of separate parts cannot be merged. For multi-part conversations only, the bytes to hash are
    therefore collected into one row, which Spark limits to 2 GB. :func:`format_conversations` has no such limit.
    """
    long_ids = long_conversations(turns)
    short_df, long_df = (
        lookup(turns, long_ids, ["conv_id"], how) for how in ("left_anti", "left_semi")
    )
    parsed_df = _parse_parts(
        format_conversations(short_df, long_ones=long_ids.limit(0))
    ).drop("part")
    if not long_ids.isEmpty():
        sums = (F.sum(name) for name in ("n_turns", "formatted_chars"))
        sorted_parts = sort_array(collect_list(struct("part", "spelled", "loss")))
        grouped_parts = _parse_parts(
            format_conversations(long_df, long_ones=long_ids)
        ).groupBy("conv_id")
        parsed_df = parsed_df.union(
            grouped_parts.agg(
                *sums,
                array_join(sorted_parts.spelled, ""),
                array_join(sorted_parts.loss, ""),
            )
        )
    return parsed_df.select(
        "conv_id",
        "n_turns",
        sha2("spelled", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
