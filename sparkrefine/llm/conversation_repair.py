"""Repair conversation structure at minimum edit cost, for conversations of any length.

Spark orders the turns, detects faults and splits each conversation into parts. The search in
:mod:`sparkrefine.llm.repair_search` sees only a part's shape (roles and faults), never its text, and runs once per
distinct shape in a batch. Each part of a long conversation is first summarized by its cheapest paths between all
states. A tree aggregation of these summaries then determines the states at the part boundaries, so that the per-part
repairs are optimal for the whole conversation.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    left,
    lit,
    posexplode,
    regexp_count,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sparkrefine.llm import repair_search as search
from sparkrefine.llm.documents import WHITE_SPACE
from sparkrefine.operators.ordering import rank_within
from sparkrefine.operators.relational import lookup, salted_lookup, adaptive_lookup
from sparkrefine.workspace import materialize, table_lifetime

TURNS_PER_PART = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_PART_KEYS = ["conv_id", "part"]
_COUNT_COLUMNS = ["gaps", *FAULT_TYPES, "illegal", "cost"]
_SOLUTION_SCHEMA = (
    "struct<cost long, audit string, turns array<struct<place int, role string>>>"
)
_DEFAULT_BOUNDARY_STATES = search.START, search.DONE


def _memoized_udf(func: Callable, result_type: str, *args: Column | str) -> Column:
    """Apply ``func`` as an Arrow UDF, calling it once per distinct set of arguments in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def search_repairs(json_args: pa.Array) -> pa.Array:
        encoded = json_args.dictionary_encode()
        results = [
            func(*json.loads(payload).values())
            for payload in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, arrow_type).take(encoded.indices)

    return search_repairs(to_json(struct(*args)))


def _deserialize_layers(outlines: list[str]) -> list[search.Layer]:
    return [
        [[search.Transition(*move) for move in moves] for moves in json.loads(outline)]
        for outline in outlines
    ]


def _serialize_layer_summary(layers: list[search.Layer]) -> str:
    return json.dumps(search.outline(search.collapse_layers(layers)))


def _split_boundary_states(
    outlines: list[str], ends: list[int]
) -> list[tuple[int, int]]:
    return [*pairwise(search.trace_states(_deserialize_layers(outlines), *ends))]


def _solve_part(shape: str, ends: list[int]) -> tuple:
    cost, audit, _ = search.find_cheapest_path(search.build_layers(shape), *ends)
    return cost, audit, [*search.replay_edits(shape, audit, ends[0])]


def _role_initial(row: Column) -> Column:
    initial = left(row.role, lit(1))
    return when(initial.isin(*"sua"), initial).otherwise("x")


def _group_into_parts(indexed: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns with a 0-based ``place``, ``first_place`` and ``n_turns`` into ``conv_id, part, rows, shape``."""
    last_char = right(btrim("text", lit(WHITE_SPACE)), lit(1))
    conditions = (
        last_char == "",
        col("place") > col("first_place"),
        ~last_char.isin(*".!?"),
    )
    fault = coalesce(
        *(when(condition, name) for condition, name in zip(conditions, FAULT_TYPES))
    ).alias("fault")
    parts = indexed.groupBy(
        "conv_id", expr(f"place div {turns_per_part}").alias("part")
    ).agg(
        sort_array(collect_list(struct("place", "turn", "role", "text", fault))).alias(
            "rows"
        ),
        bool_or(col("place") == col("n_turns") - 1).alias("is_last"),
    )

    def encode_turn(row: Column) -> Column:
        code = when(row.fault.isNull(), _role_initial(row)).when(
            row.fault == "truncated", upper(_role_initial(row))
        )
        return code.otherwise(search.MUST_GO)

    shape = concat_ws(
        "", transform("rows", encode_turn), when(col("is_last"), search.CLOSING)
    )
    return parts.select(*_PART_KEYS, "rows", shape.alias("shape"))


def _index_short_conversations(turns: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(turn_window).cast("long") - 1
    indexed = turns.withColumns(
        {"place": position, "n_turns": F.count("*").over(full_window)}
    )
    return indexed.withColumn(
        "first_place",
        F.min("place").over(Window.partitionBy("conv_id", "role", "text")),
    )


def _index_long_conversations(turns: DataFrame) -> DataFrame:
    """Index turns like :func:`_index_short_conversations`, but with a parallel sort and a salted join."""
    ranked = rank_within(
        turns, ["conv_id"], "conv_id", tie_break=["turn", "role", "text"]
    )
    indexed = ranked.withColumns(
        {"place": col("row_num") - 1, "digest": unhex(sha2("text", 256))}
    )
    first_positions = indexed.groupBy("conv_id", "role", "digest").agg(
        F.min("place").alias("first_place")
    )
    return salted_lookup(
        indexed, first_positions, ["conv_id", "role", "digest"], spread_by=["place"]
    )


def _compute_boundary_states(
    summaries: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Return each part's start and end state as ``conv_id, part, ends``, merging ``fan_in`` summaries at a time."""
    sorted_outlines = sort_array(collect_list(struct("part", "outline"))).outline.alias(
        "outlines"
    )
    groups = summaries.groupBy("conv_id", expr(f"part div {fan_in}")).agg(
        sorted_outlines
    )
    groups = materialize(groups.toDF(*_PART_KEYS, "outlines"), "outlines")
    if max_parts <= fan_in:
        groups = groups.withColumn("ends", lit([*_DEFAULT_BOUNDARY_STATES]))
    else:
        outline = _memoized_udf(
            lambda group: _serialize_layer_summary(_deserialize_layers(group)),
            "string",
            "outlines",
        )
        parent_states = _compute_boundary_states(
            groups.withColumn("outline", outline), -(-max_parts // fan_in), fan_in
        )
        groups = lookup(groups, parent_states, _PART_KEYS)
    ends = _memoized_udf(
        _split_boundary_states, "array<array<int>>", "outlines", "ends"
    )
    members = groups.select(*_PART_KEYS, posexplode(ends).alias("member", "ends"))
    return members.select(
        "conv_id", (col("part") * fan_in + col("member")).alias("part"), "ends"
    )


def _build_parts_with_boundary_states(
    turns: DataFrame, turns_per_part: int
) -> DataFrame:
    """Return the rows of :func:`_group_into_parts` with their ``ends``. Only long conversations are materialized."""

    def build_single_parts(short_turns: DataFrame) -> DataFrame:
        single_parts = _group_into_parts(
            _index_short_conversations(short_turns), turns_per_part
        )
        return single_parts.withColumns(
            {"ends": lit([*_DEFAULT_BOUNDARY_STATES]), "is_whole": lit(True)}
        )

    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    long_conversations = materialize(
        turn_counts.where(col("n_turns") > turns_per_part), "long-conversations"
    )
    if (max_turns := long_conversations.agg(F.max("n_turns")).first()[0]) is None:
        return build_single_parts(turns)

    joined = adaptive_lookup(
        turns, long_conversations, ["conv_id"], spread_by=["turn", "text"]
    )
    with table_lifetime(turns.sparkSession, "conversation-parts") as retain:
        parts = retain(
            _group_into_parts(
                _index_long_conversations(joined.where(col("n_turns").isNotNull())),
                turns_per_part,
            )
        )
        outline = _memoized_udf(
            lambda shape: _serialize_layer_summary(search.build_layers(shape)),
            "string",
            "shape",
        )
        max_parts = -(-max_turns // turns_per_part)
        ends = retain(
            _compute_boundary_states(
                parts.withColumn("outline", outline), max_parts, turns_per_part
            )
        )
    long_parts = lookup(parts, ends, _PART_KEYS).withColumn("is_whole", lit(False))
    return build_single_parts(joined.where(col("n_turns").isNull())).unionByName(
        long_parts
    )


def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Repair ``conv_id, turn, role, text`` rows into an optional system turn followed by user/assistant pairs.

    Roles are identified by their first letter. Each turn gets the first fault that applies: ``blank`` if its text is
    only whitespace, ``duplicate`` if an earlier turn has the same role and text, or ``truncated`` if it does not end in
    ".", "!" or "?". The edits are Keep (cost 0), Rerole (2), Delete (3, required for blanks and duplicates) and Insert
    an empty turn (2); retaining a truncated turn costs 1 more. Ties between minimum-cost repairs are broken by the
    lexicographic order of their edit initials.

    Returns one row per ``conv_id`` and ``part`` of at most ``turns_per_part`` turns; the part size does not affect the
    repair. Each row has ``is_whole`` (the conversation has a single part), the input turns and their ``fault`` in
    ``rows``, the ``cost``, the edit initials in ``audit``, and the ``repaired`` turns. Inserted turns have a null turn
    number.

    A null role or text is treated as empty. Null turn numbers sort first, ties are ordered by role and text, and a
    repeated row counts as a duplicate. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input returns no rows.
    """
    if turns_per_part < 2:
        raise ValueError("a part has at least two turns")
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    parts = _build_parts_with_boundary_states(
        turns.select("conv_id", col("turn").cast("long"), *filled_cols), turns_per_part
    )

    def apply_edit(edit: Column) -> Column:
        original = get("rows", edit.place)
        role = coalesce(edit.role, original.role)
        text = coalesce(original.text, lit(""))
        return struct(
            original.turn.alias("turn"), role.alias("role"), text.alias("text")
        )

    return parts.withColumn(
        "solution", _memoized_udf(_solve_part, _SOLUTION_SCHEMA, "shape", "ends")
    ).select(
        *_PART_KEYS,
        "is_whole",
        "rows",
        "solution.cost",
        "solution.audit",
        transform("solution.turns", apply_edit).alias("repaired"),
    )


def repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode the result of :func:`repair_conversations` into ``conv_id, turn, role, text`` rows, ready for formatting.

    Turns are renumbered consecutively from 0, using a parallel sort for long conversations. ``given_turn`` is the
    original turn number, or null for an inserted turn. A conversation whose turns were all deleted has no rows.
    """
    turns = parts.select(
        *_PART_KEYS, "is_whole", posexplode("repaired").alias("place", "own")
    )
    turns = materialize(turns, "repaired-turns")
    ranked = rank_within(
        turns.where(~col("is_whole")),
        ["conv_id"],
        "conv_id",
        tie_break=["part", "place"],
    )
    indexed = turns.where("is_whole").unionByName(
        ranked.withColumn("place", col("row_num") - 1).drop("row_num")
    )
    return indexed.selectExpr(
        "conv_id", "place AS turn", "own.role", "own.text", "own.turn AS given_turn"
    )


def _summarize_parts(parts: DataFrame) -> DataFrame:
    turn_numbers = array_compact("rows.turn")
    initials = array_join(transform("rows", _role_initial), "")
    first_turn = array_min(turn_numbers)
    last_turn = array_max(turn_numbers)

    def count_faults(fault: str) -> Column:
        return size(F.filter("rows.fault", lambda turn_fault: turn_fault == fault))

    counts = {
        "gaps": coalesce(
            last_turn - size(array_distinct(turn_numbers)) - first_turn + 1, lit(0)
        ),
        **{fault: count_faults(fault) for fault in FAULT_TYPES},
        "illegal": regexp_count(
            initials, lit(f"(?!{'|'.join(_VALID_ROLE_PAIRS)}).(?=.)")
        ),
    }
    lines = transform("repaired", lambda turn: concat(turn.role, lit(":"), turn.text))
    merge_cols = {
        "first_turn": first_turn,
        "last_turn": last_turn,
        "initials": initials,
        "lines": array_join(lines, "\n"),
    }
    summaries = parts.withColumns(
        {name: count.cast("long") for name, count in counts.items()} | merge_cols
    )
    return summaries.drop("rows", "repaired")


def _merge_part_summaries(parts: Iterator[dict]) -> dict:
    """Merge a conversation's ordered part summaries into one report, streaming them one at a time."""
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = ""
    previous = None
    for part in parts:
        totals.update({name: part[name] for name in _COUNT_COLUMNS})
        if previous:
            totals["illegal"] += (
                previous["initials"][-1] + part["initials"][0] not in _VALID_ROLE_PAIRS
            )
            if previous["last_turn"] is not None:
                totals["gaps"] += max(part["first_turn"] - previous["last_turn"] - 1, 0)
        if part["lines"]:
            digest.update(f"{separator}{part['lines']}".encode())
            separator = "\n"
        audits.append(part["audit"])
        previous = part
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def report_repairs(parts: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one report row per conversation from :func:`repair_conversations`, or per ``conv_id`` in ``expected``.

    Each row counts the ``gaps`` in the turn numbers, each fault type, and the ``illegal`` pairs of adjacent roles. It
    also has the total ``cost``, the full ``audit``, and ``repaired_sha256``, the digest of the repaired turns as
    "role:text" lines. An expected conversation with no turns gets zeros, an empty audit and the empty string's digest.

    SHA-256 cannot be computed in parallel, so the parts of a long conversation are streamed through a single task.
    """
    summaries = _summarize_parts(parts)
    digest = sha2("lines", 256).alias("repaired_sha256")
    short_reports = summaries.where("is_whole").select(
        "conv_id", *_COUNT_COLUMNS, "audit", digest
    )
    schema = short_reports.schema.toNullable()
    arrow_schema = pa.schema(to_arrow_type(schema))

    def merge_by_conversation(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in groupby(rows, lambda row: row["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_part_summaries(conv_parts)}],
                arrow_schema,
            )

    sorted_parts = (
        summaries.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEYS)
    )
    report = short_reports.union(sorted_parts.mapInArrow(merge_by_conversation, schema))
    if expected is None:
        return report
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return lookup(expected.select("conv_id").distinct(), report, ["conv_id"]).na.fill(
        defaults
    )
