"""Operators on array columns: exploding, counting, joining, filtering and unzipping."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from sparkrefine.functions.arrays import distinct_text, element_count, or_empty
from sparkrefine.operators.checks import fail_on_rows
from sparkrefine.operators.columns import array_columns, column, unique_column_name


def _unnest(
    df: DataFrame,
    values: Column,
    position: str | None,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    index_col, element_col = (
        unique_column_name(name, [*df.columns, position])
        for name in ("_index", "_element")
    )
    exploded_df = df.select("*", posexplode_outer(values).alias(index_col, element_col))
    position_columns = (
        {position: coalesce(col(index_col) + 1, lit(0))} if position else {}
    )
    return exploded_df.withColumns(
        position_columns | build_columns(col(element_col))
    ).drop(index_col, element_col)


def explode_array(df: DataFrame, name: str, position: str | None = None) -> DataFrame:
    """Explode an array column into one row per element. A null or empty array yields one row with null.

    ``position`` names an optional column for the element's 1-based position, which is 0 if there is no element.
    """
    return _unnest(df, column(name), position, lambda element: {name: element})


def array_lengths_differ(names: Sequence[str]) -> Column:
    """Return whether the named arrays differ in length within a row, treating null as empty."""
    return (
        array_size(
            array_distinct(array(*(element_count(column(name)) for name in names)))
        )
        > 1
    )


def explode_aligned(
    df: DataFrame, names: Sequence[str], position: str | None = None
) -> DataFrame:
    """Like :func:`explode_array`, for several parallel arrays. Fails the job if their lengths differ."""
    validated_df = fail_on_rows(
        df, array_lengths_differ(names), f"lists differ in length: {', '.join(names)}"
    )
    zipped = arrays_zip(*(or_empty(column(name)).alias(name) for name in names))
    return _unnest(
        validated_df,
        zipped,
        position,
        lambda element: {name: element[name] for name in names},
    )


def explode_with_position(
    df: DataFrame, values: Column, position_col: str, element_col: str
) -> DataFrame:
    """Explode ``values`` into one row per element with its 1-based position. Rows with no elements are dropped."""
    exploded_df = df.select("*", posexplode(values).alias(position_col, element_col))
    return exploded_df.withColumn(position_col, column(position_col) + 1)


def array_element_counts(df: DataFrame) -> DataFrame:
    """Return the total ``n_elements`` of each array column (``column_name``), computed in a single pass."""
    totals = [
        struct(lit(name), coalesce(F.sum(array_size(column(name))), lit(0)))
        for name in array_columns(df)
    ]
    counts = array(*totals).cast(
        "array<struct<column_name: string, n_elements: bigint>>"
    )
    return df.agg(counts.alias("counts")).select(inline("counts"))


def drop_empty_array_columns(df: DataFrame) -> DataFrame:
    """Drop array columns that have no elements in any row. A null element counts as an element.

    Each check reads a single column and stops at the first element, so only empty columns are fully scanned.
    """
    empty_columns = [
        name
        for name in array_columns(df)
        if df.filter(array_size(column(name)) > 0).isEmpty()
    ]
    return df.drop(*empty_columns)


def join_distinct(
    df: DataFrame, name: str, out: str | None = None, separator: str = ","
) -> DataFrame:
    """Concatenate an array's distinct non-null elements in first-seen order. A null array yields ''."""
    return df.withColumn(out or name, distinct_text(column(name), separator))


def filter_by_score(
    df: DataFrame, name: str, min_score: float, score_field: str = "confidence"
) -> DataFrame:
    """Filter an array of structs to those scoring at least ``min_score``. A threshold of 0 or less keeps all."""
    if min_score <= 0:
        return df
    return df.withColumn(
        name, F.filter(column(name), lambda element: element[score_field] >= min_score)
    )


def unzip_structs(df: DataFrame, name: str, out_names: Sequence[str]) -> DataFrame:
    """Replace an array of structs with one parallel array per field, named by ``out_names`` in field order."""
    fields = df.select(column(name)).schema[0].dataType.elementType.names
    field_arrays = {
        out: column(name)[field] for field, out in zip(fields, out_names, strict=True)
    }
    overwrites_input = name.lower() in map(str.lower, out_names)
    return (
        df.withColumns(field_arrays)
        if overwrites_input
        else df.withColumns(field_arrays).drop(name)
    )
