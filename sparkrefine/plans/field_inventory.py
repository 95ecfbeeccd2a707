"""Profile the fields and value types in crawled JSON documents, to show what a declared schema would drop or reject."""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, inline

# Pickle this module by value so that executors can run the UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_FIELD_STATS_TYPE = pa.struct(
    {
        "field_path": pa.string(),
        "json_type": pa.string(),
        "n_values": pa.int64(),
        "n_records": pa.int64(),
    }
)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_records(body: str | None) -> list[dict]:
    try:
        document = json.loads(
            body or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return []
    return (
        document
        if isinstance(document, list)
        and all(isinstance(item, dict) for item in document)
        else []
    )


def _values(record: dict) -> Iterator[tuple[str, str]]:
    stack = list(record.items())
    while stack:
        path, value = stack.pop()
        yield path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]


def _count_fields(body: str | None) -> list[tuple[str, str, int, int]]:
    n_values, n_records = Counter(), Counter()
    for record in _parse_records(body):
        fields = list(_values(record))
        n_values.update(fields)
        n_records.update(set(fields))
    return [(*field, n_values[field], n_records[field]) for field in n_values]


def field_inventory(documents: DataFrame) -> DataFrame:
    """Count the occurrences of each ``field_path`` and ``json_type`` in a table of ``file_no`` and ``body``.

    Paths join keys with '.' and append '[]' for each array level. Only documents that are arrays of objects count.
    Each document is pre-aggregated before the shuffle. This needs a Python UDF, as no built-in expression can
    traverse arbitrarily nested JSON.
    """

    @arrow_udf(
        "array<struct<field_path string, json_type string, n_values long, n_records long>>"
    )
    def count_fields(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_count_fields(body.as_py()) for body in bodies],
            pa.list_(_FIELD_STATS_TYPE),
        )

    fields = documents.select(
        "file_no", inline(count_fields.asNondeterministic()("body"))
    )
    return fields.groupBy("field_path", "json_type").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_files"),
        F.min("file_no").alias("first_file_no"),
    )
