"""Create DataFrames from in-memory Python data, such as scraper output or manually maintained lists."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Records = Mapping[str, Sequence[Any]] | Iterable[Mapping[str, Any]]

# Default to string when the type cannot be inferred from the values.
_NULL_TYPE_FALLBACKS = {
    pa.null(): pa.string(),
    pa.list_(pa.null()): pa.list_(pa.string()),
}


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from tuples, failing fast on a type mismatch or a null in a non-nullable field."""
    return spark.createDataFrame(list(rows), schema, verifySchema=True)


def _to_columnar(records: Records) -> Mapping[str, Sequence[Any]]:
    if isinstance(records, Mapping):
        return records
    records = list(records)
    names = dict.fromkeys(name for record in records for name in record)
    return {name: [record.get(name) for record in records] for name in names}


def from_records(
    spark: SparkSession, records: Records, schema: StructType | None = None
) -> DataFrame:
    """Create a DataFrame from a list of dicts (missing keys become null) or a dict of equal-length columns.

    Types are inferred from all values. A key that matches a ``schema`` field case-insensitively takes that
    field's name and type. With no records, the result is an empty DataFrame with the schema's columns.
    """
    arrow_schema = to_arrow_schema(schema or StructType())
    fields_by_name = {field.name.lower(): field for field in arrow_schema}
    columns = {}
    for name, values in _to_columnar(records).items():
        array = pa.array(values)
        field = fields_by_name.get(
            name.lower(),
            pa.field(name, _NULL_TYPE_FALLBACKS.get(array.type, array.type)),
        )
        try:
            columns[field.name] = array.cast(field.type)
        except pa.ArrowException as error:
            raise ValueError(
                f"column {name} is {array.type}, not {field.type}"
            ) from error
    return spark.createDataFrame(
        pa.table(columns) if columns else arrow_schema.empty_table()
    )
