"""Row hashes that are stable across runs, Spark versions and other engines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, sha2

FIELD_SEPARATOR = "||"


def hash_fields(fields: Iterable[Column]) -> Column:
    """Return the hex SHA-256 of the fields cast to strings and joined with '||'. Nulls are hashed as ''."""
    string_fields = [coalesce(field.cast("string"), lit("")) for field in fields]
    return sha2(concat_ws(FIELD_SEPARATOR, *string_fields), 256)
