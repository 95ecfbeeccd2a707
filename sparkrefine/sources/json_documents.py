"""Strict, schema-validated parsing of JSON documents that each contain an array of records.

Spark's JSON parser is permissive: it coerces numbers to strings, accepts a single object as an array and ignores
trailing content after the first value, so a faulty crawl would go undetected. This module first parses each field
as a variant, which preserves its JSON type, and rejects the entire document on any validation error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    raise_error,
    schema_of_variant,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sparkrefine.filesystem import list_input_files
from sparkrefine.functions.arrays import let
from sparkrefine.sources.json_sections import list_documents, read_sections
from sparkrefine.workspace import new_scoped_temp_path

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failed",
}


def list_empty_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return ``file_name`` and an empty ``body`` for zero-byte files, which scans skip. Reads no file content."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if (listing_df := list_documents(spark, paths)) is not None:
        return listing_df.filter(col("size") == 0).select(
            "file_name", lit("").alias("body")
        )
    files_df = spark.read.format("binaryFile").load(paths)
    scanned_df = files_df.select(col("_metadata.file_path").alias("file_name"))
    return (
        list_input_files(files_df)
        .join(scanned_df, "file_name", "anti")
        .withColumn("body", lit(""))
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace every type with a variant, preserving only the nesting of structs and arrays of structs."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if (
        isinstance(data_type, ArrayType)
        and (element := _to_variant_schema(data_type.elementType)) != VariantType()
    ):
        return ArrayType(element)
    return VariantType()


def _variant_type_pattern(data_type: DataType) -> str:
    """Return a regex matching the variant types accepted for ``data_type``. JSON null is always accepted."""
    if isinstance(data_type, ArrayType):
        return f"VOID|ARRAY<(?:{_variant_type_pattern(data_type.elementType)})>"
    if isinstance(data_type, IntegralType):
        return "VOID|BIGINT"
    if isinstance(data_type, NumericType):
        return r"VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
    return "VOID|BOOLEAN" if isinstance(data_type, BooleanType) else "VOID|STRING"


def _matches_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return array_min(
            array(
                *(
                    _matches_type(value[field.name], field.dataType)
                    for field in data_type
                )
            )
        )
    if _to_variant_schema(data_type) != VariantType():
        return value.isNull() | forall(
            value, lambda element: _matches_type(element, data_type.elementType)
        )
    has_valid_type = schema_of_variant(value).rlike(
        rf"\A(?:{_variant_type_pattern(data_type)})\z"
    )
    is_castable = is_variant_null(value) | value.try_cast(data_type).isNotNull()
    return value.isNull() | (has_valid_type & is_castable)


def _parse_single_value(body: Column, data_type: DataType) -> Column:
    """Parse ``body`` as ``data_type``. Return null unless it is one complete JSON value with no trailing content."""
    envelope_schema = (
        StructType()
        .add("values", ArrayType(data_type))
        .add("seal", "string")
        .add("failed", "string")
    )
    # Append a sentinel field, which the parser only reaches if the body is complete and well-formed.
    sentinel = xxhash64(body).cast("string")
    envelope_json = concat(
        lit('{"values":['), body, lit('],"seal":"'), sentinel, lit('"}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["failed"].isNull()
            & (parsed["seal"] == sentinel)
            & (array_size(parsed["values"]) == 1)
        )
        return when(is_valid, get(parsed["values"], 0))

    return let(
        from_json(envelope_json, envelope_schema, _JSON_OPTIONS), unwrap_if_valid
    )


def parse_records_strict(body: Column, schema: StructType) -> Column:
    """Parse a document into an array of records. Return null unless it is an array of objects matching the schema.

    At any depth, unknown keys are ignored and missing keys become null.
    """

    def cast_if_valid(records: Column) -> Column:
        all_valid = forall(
            records, lambda record: record.isNotNull() & _matches_type(record, schema)
        )
        return when(all_valid, records.cast(ArrayType(schema)))

    return let(
        _parse_single_value(body, ArrayType(_to_variant_schema(schema))), cast_if_valid
    )


def scan_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    **limits: int,
) -> DataFrame:
    """Read records from JSON documents of any size or formatting. Invalid input fails the job, naming the file.

    Large files are split across tasks by :func:`sparkrefine.sources.json_sections.read_sections`, which receives the
    ``limits``. An empty file raises ``ValueError`` immediately.

    Without a schema, documents only need to be well-formed JSON. Their sections are then staged as JSON Lines, and
    Spark infers the schema using its own, more permissive rules.
    """
    if empty_file := list_empty_documents(spark, paths).first():
        raise ValueError(f"empty JSON document: {empty_file.file_name}")
    sections_df = read_sections(spark, paths, **limits)
    body = col("body")
    parse_error = raise_error(
        format_string(
            "unreadable JSON document: %s, from byte %d on", "file_name", "offset"
        )
    )
    if schema is not None:
        return sections_df.select(
            inline(coalesce(parse_records_strict(body, schema), parse_error))
        )
    temp_path = new_scoped_temp_path(spark, "json-lines")
    is_json = _parse_single_value(body, StringType()).isNotNull()
    sections_df.select(
        when(is_json, translate(body, "\r\n", "  ")).otherwise(parse_error)
    ).write.text(temp_path)
    return spark.read.json(temp_path, mode="FAILFAST")
