"""Projections, constants, defaults and simple filters.

Column names are treated literally, so a dot is part of the name, and are matched case-insensitively.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, StructType

from sparkrefine.functions.order_keys import order_key


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def resolve_column_names(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Resolve names to their casing in the schema. Raises ``ValueError`` listing any missing columns."""
    names = list(names)
    actual_names = {name.lower(): name for name in df.columns}
    missing = [
        name for name in names if name is None or name.lower() not in actual_names
    ]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")
    return [actual_names[name.lower()] for name in names]


def unique_column_name(base_name: str, existing_names: Iterable[str | None]) -> str:
    """Append underscores to ``base_name`` until it does not collide with ``existing_names``, ignoring case."""
    existing_lower = {name.lower() for name in existing_names if name}
    while base_name.lower() in existing_lower:
        base_name += "_"
    return base_name


def sortable_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the named columns as keys that Spark can sort and group by, even if they contain maps or variants."""
    return [
        order_key(column(name), df.schema[name].dataType)
        for name in resolve_column_names(df, names)
    ]


def array_columns(df: DataFrame) -> list[str]:
    """Return the names of the array columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def flatten_scalar_fields(value: Column, data_type: DataType) -> list[Column]:
    """Recursively flatten a struct into its leaf fields in schema order, skipping arrays. A scalar is its own leaf."""
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in flatten_scalar_fields(value[field.name], field.dataType)
        ]
    return [] if isinstance(data_type, ArrayType) else [value]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order. Raises ``ValueError`` if any are missing."""
    return df.select(*map(column, resolve_column_names(df, names)))


def drop_array_columns(df: DataFrame) -> DataFrame:
    """Drop all array columns."""
    return df.drop(*array_columns(df))


def select_keys_and_array(df: DataFrame, keys: Sequence[str], *names: str) -> DataFrame:
    """Select the key columns, plus each named column that exists and is an array."""
    array_names = {name.lower() for name in array_columns(df)}
    return select_columns(
        df, [*keys, *(name for name in names if name.lower() in array_names)]
    )


def add_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add one literal column per entry. A ``DataType`` value produces a null of that type."""
    return df.withColumns(
        {
            name: lit(None).cast(value) if isinstance(value, DataType) else lit(value)
            for name, value in values.items()
        }
    )


def reshape_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    copy: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Copy, then drop, then rename columns. ``rename`` and ``copy`` both map source names to target names."""
    rename, copy = dict(rename or {}), dict(copy or {})
    resolve_column_names(df, [*rename, *copy, *drop])
    copies = [column(source).alias(target) for source, target in copy.items()]
    return df.select("*", *copies).drop(*drop).withColumnsRenamed(rename)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill null and NaN numbers with 0 and null strings with ''. Other types keep their nulls."""
    return df.na.fill(0).na.fill("")


def filter_non_empty(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where the column is null or ''. Whitespace-only strings are kept."""
    return df.filter(column(name) != "")


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where the column is null."""
    return df.filter(column(name).isNotNull())
