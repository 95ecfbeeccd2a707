"""Key hashes for record identity and payload hashes for change detection.

Columns are hashed in schema order, arrays by their distinct elements and structs by their scalar fields.
Keys missing from the DataFrame are ignored.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from sparkrefine.functions.arrays import distinct_text
from sparkrefine.functions.hashing import hash_fields
from sparkrefine.operators.columns import array_columns, column, flatten_scalar_fields


def _hash_columns(df: DataFrame, names: Iterable[str]) -> Column:
    def get_hash_inputs(name: str) -> list[Column]:
        if name in array_columns(df):
            return [distinct_text(column(name))]
        return flatten_scalar_fields(column(name), df.schema[name].dataType)

    return hash_fields(field for name in names for field in get_hash_inputs(name))


def key_hash(df: DataFrame, keys: Iterable[str], out: str = "hash_cols") -> DataFrame:
    """Add a hash of the key columns, which identifies a record regardless of changes to its payload."""
    key_names = {key.lower() for key in keys}
    return df.withColumn(
        out,
        _hash_columns(df, (name for name in df.columns if name.lower() in key_names)),
    )


def add_payload_hash(
    df: DataFrame, keys: Iterable[str], out: str = "hash_cols"
) -> DataFrame:
    """Add a hash of all non-key columns for change detection."""
    return df.withColumn(out, _hash_columns(df, df.drop(*keys).columns))
