"""Schema validation and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lower, raise_error, when
from pyspark.sql.types import StructType

from sparkrefine.functions.text import trimmed
from sparkrefine.operators.columns import column, resolve_column_names


def column_types(schema: StructType) -> dict[str, str]:
    """Map each lowercased column name to its data type, ignoring nullability."""
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def require_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df`` if it has every expected column with the expected type, otherwise raise ``ValueError``."""
    resolve_column_names(df, expected_schema.names)
    actual_types = column_types(df.schema)
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in column_types(expected_schema).items()
        if actual_types[name] != expected_type
    ]
    if mismatches:
        raise ValueError("wrong column types: " + "; ".join(mismatches))
    return df


def require_same_columns(left_schema: StructType, right_schema: StructType) -> None:
    """Raise ``ValueError`` unless both schemas have the same column names and types, in any order."""
    differences = column_types(left_schema).items() ^ column_types(right_schema).items()
    if differences:
        raise ValueError(f"tables differ in their columns: {sorted(differences)}")


def fail_on_rows(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Fail any job that reads a row matching the condition. The check is lazy and needs no extra pass over the data."""
    return df.filter(when(condition, raise_error(message).isNull()).otherwise(True))


def fail_on_nulls(df: DataFrame, *names: str) -> DataFrame:
    """Fail any job that reads a null in one of the named columns."""
    for name in names:
        df = fail_on_rows(df, column(name).isNull(), f"column {name} must not be null")
    return df


def differs_from_label(value: Column, expected: str) -> Column:
    """Return whether the value is null or, after trimming, differs from the expected label (case-insensitive)."""
    return ~lower(trimmed(value.cast("string"))).eqNullSafe(expected.lower())


def check_expected_value(df: DataFrame, name: str, expected: str) -> DataFrame:
    """Check that a column holds only the expected label. Return one row of ``n_rows``, ``n_violations`` and ``ok``."""
    n_violations = count_if(differs_from_label(column(name), expected))
    return df.agg(
        count("*").alias("n_rows"),
        n_violations.alias("n_violations"),
        (n_violations == 0).alias("ok"),
    )
