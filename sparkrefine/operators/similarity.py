"""An exact edit-distance similarity join that avoids comparing all pairs.

Each string is split into ``N_SEGMENTS`` segments. Two edits affect at most two segments, so a string within distance 2
contains all the others unchanged: those before the first edit as its prefix, those after the second as its suffix,
and those in between shifted by at most one position. Both sides hash the unchanged segments into signatures, which
serve as the key of an equi-join. Each signature covers most of the string, so a common first name alone never
produces a candidate pair, and the number of signatures does not depend on the string length.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    levenshtein,
    right,
    substring,
    xxhash64,
)

from sparkrefine.workspace import get_default_task_count

MAX_DISTANCE = 2
N_SEGMENTS = 6


def _edit_cases(length_deltas: tuple[int, ...]) -> Column:
    """Enumerate two-segment edits as (first segment, second segment, shift between them, total length change)."""
    cases = {
        (
            first,
            second,
            first_delta if second > first + 1 else 0,
            first_delta + second_delta,
        )
        for first, second in combinations(range(N_SEGMENTS), 2)
        for first_delta, second_delta in product(length_deltas, repeat=2)
    }
    return expr(f"array({', '.join(f'struct{case}' for case in sorted(cases))})")


def _build_signatures(
    df: DataFrame, col_name: str, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Build signatures for each distinct string, assuming each edited segment changed by one of ``length_deltas``."""
    text = col(col_name)
    first = col("_first")
    second = col("_second")
    length = col("_length") - col("_growth")

    def offset_of(segment: Column) -> Column:
        return (length * segment / N_SEGMENTS).cast("int")

    prefix = substring(text, 1, offset_of(first))
    middle = substring(
        text,
        offset_of(first + 1) + col("_shift") + 1,
        offset_of(second) - offset_of(first + 1),
    )
    suffix = right(text, length - offset_of(second + 1))
    # A small input explodes into many rows here, so use a fixed partition count rather than one based on input size.
    strings = (
        df.dropna().distinct().repartition(get_default_task_count(df.sparkSession))
    )
    return (
        strings.withColumn("_length", F.length(text))
        .select(
            "*",
            inline(_edit_cases(length_deltas)).alias(
                "_first", "_second", "_shift", "_growth"
            ),
        )
        .select(
            col_name,
            xxhash64(length, first, second, prefix, middle, suffix).alias("_signature"),
        )
    )


def near_matches(probes: DataFrame, known: DataFrame) -> DataFrame:
    """Return all pairs of probe and known strings at Levenshtein distance 1 or 2, with their ``edit_distance``.

    Each table must have a single string column, and the two column names must differ. A probe has about eight times
    as many signatures as a known string, so pass the smaller table first.
    """
    (probe_col,), (known_col,) = probes.columns, known.columns
    # Force a sort-merge join: Spark's size estimate ignores the row explosion and could wrongly trigger a broadcast.
    index = _build_signatures(known, known_col, (0,)).hint("merge")
    candidates = _build_signatures(probes, probe_col, (-1, 0, 1)).join(
        index, "_signature"
    )
    distance = levenshtein(probe_col, known_col, MAX_DISTANCE).alias("edit_distance")
    return (
        candidates.select(probe_col, known_col, distance)
        .filter(col("edit_distance") > 0)
        .distinct()
    )
