"""Profile job: build the raw, header and location tables from crawled JSON documents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sparkrefine.functions.dates import to_naive_utc
from sparkrefine.operators.arrays import explode_array
from sparkrefine.operators.columns import (
    array_columns,
    column,
    drop_array_columns,
    flatten_scalar_fields,
    select_keys_and_array,
)
from sparkrefine.operators.dates import stamp_sync_time
from sparkrefine.operators.hashing import add_payload_hash
from sparkrefine.operators.relational import dedupe_by_key, lookup, union_evolving
from sparkrefine.operators.text import id_from_path, normalize_label
from sparkrefine.sources.json_documents import (
    list_empty_documents,
    parse_records_strict,
)
from sparkrefine.sources.json_sections import read_sections
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.schemas import PROFILE_SCHEMA
from sparkrefine.workspace import materialize, table_lifetime

# These columns identify a profile rather than describe its content, so they are excluded from the payload hash.
IDENTITY_COLUMNS = ("id", "url")


def parse_documents(
    documents: DataFrame, schema: StructType = PROFILE_SCHEMA
) -> DataFrame:
    """Parse each ``body`` into ``records`` and materialize the result so parsing runs only once.

    Malformed documents get null ``records`` and keep their ``body``; valid documents get a null ``body``.
    """
    parsed = documents.withColumn("records", parse_records_strict(col("body"), schema))
    return materialize(
        parsed.withColumn("body", when(col("records").isNull(), col("body"))),
        "profiles",
    )


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the malformed documents in their original form."""
    return parsed.filter(col("records").isNull()).drop("records")


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Explode the valid documents into one row per JSON object."""
    return parsed.select(inline("records"))


def _numbered_records(sections: DataFrame) -> DataFrame:
    records = sections.select(
        "file_name", "first_record", posexplode("records").alias("place", "record")
    )
    return records.select(
        "file_name", (col("first_record") + col("place")).alias("record_no"), "record.*"
    )


def profile_records(
    documents: DataFrame, schema: StructType = PROFILE_SCHEMA
) -> DataFrame:
    """Like :func:`accepted_records`, but parse the documents directly, for jobs that do not need the rejects."""
    return documents.select(inline(parse_records_strict(col("body"), schema)))


def profiles_raw(records: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the load time to the otherwise unchanged records."""
    return stamp_sync_time(records, at)


def profiles_header(records: DataFrame, at: datetime | None = None) -> DataFrame:
    """Deduplicate records by short id, drop array columns, and add the payload hash and load time.

    Keeps the first record per id when sorted by all scalar fields, including nested ones, ascending with nulls last.
    """
    df = drop_array_columns(id_from_path(records, "id"))
    scalars = [
        leaf
        for field in df.drop("id").schema
        for leaf in flatten_scalar_fields(column(field.name), field.dataType)
    ]
    structs = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StructType)
    ]
    header = dedupe_by_key(
        df, ["id"], [sort_col.asc_nulls_last() for sort_col in [*scalars, *structs]]
    )
    return stamp_sync_time(add_payload_hash(header, IDENTITY_COLUMNS), at)


def profile_locations(records: DataFrame) -> DataFrame:
    """Explode ``locations`` into raw and normalized values. A record with none produces one row with null values."""
    df = select_keys_and_array(id_from_path(records, "id"), ["id"], "locations")
    if not array_columns(df):
        df = df.withColumn("locations", lit(None).cast("array<string>"))
    return normalize_label(explode_array(df, "locations"), "locations")


def explode_list_columns(
    records: DataFrame, keys: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Unpivot and explode array columns into rows of ``list_name``, ``pos``, ``value_raw`` and ``value_norm``.

    Missing and non-array columns are skipped. An array with no elements produces one row at position 0.
    """
    df = select_keys_and_array(records, keys, *column_names)
    pairs = [struct(lit(name), column(name)) for name in array_columns(df.drop(*keys))]
    pair_type = "struct<list_name: string, value: array<string>>"
    unpivoted = df.select(
        *map(column, keys),
        inline(
            array(*(pair.cast(pair_type) for pair in pairs)).cast(f"array<{pair_type}>")
        ),
    )
    return normalize_label(
        explode_array(unpivoted, "value", position="pos"), "value"
    ).drop("value")


def run_profiles_job(
    spark: SparkSession,
    source: str | Sequence[str],
    destination: str,
    at: datetime | None = None,
    run_id: str | None = None,
    schema: StructType = PROFILE_SCHEMA,
    numbered: bool = False,
    **limits: int,
) -> DataFrame:
    """Publish ``raw``, ``header``, ``locations`` and ``rejected`` from JSON files of any size, and summarize each.

    ``schema`` is the record schema and must include a string ``id``; it determines the header columns and hash. If
    ``numbered`` is set, each raw row starts with its ``file_name`` and its 1-based ``record_no`` within that file.

    Large files are read in sections by :func:`sparkrefine.sources.json_sections.read_sections`, which receives
    ``limits``. If any section is malformed, the whole file is rejected. ``rejected`` holds the ``file_name`` and the
    ``offset`` and ``body`` of the first malformed section, which for a small file is the entire file.

    Pass the ``run_id`` and load time of an interrupted run to resume it; only the missing outputs are written.
    """
    at = to_naive_utc(at)
    outputs = VersionedOutputs(spark, destination, run_id and f"{run_id} {at}")

    def publish(name: str, table: DataFrame, *metrics: Column) -> DataFrame:
        written = outputs.table(name, table)
        return written.agg(
            lit(name).alias("output_name"), count("*").alias("n_rows"), *metrics
        )

    with table_lifetime(spark):
        parsed = parse_documents(read_sections(spark, source, **limits), schema)
        malformed = dedupe_by_key(
            rejected_documents(parsed).drop("first_record"),
            ["file_name"],
            [col("offset")],
        )
        malformed = materialize(malformed, "flawed-documents")
        valid = lookup(parsed, malformed.select("file_name"), ["file_name"], "anti")
        records = accepted_records(valid)
        tables = {
            "raw": profiles_raw(_numbered_records(valid) if numbered else records, at),
            "header": profiles_header(records, at),
            "locations": profile_locations(records),
        }
        summaries = [
            publish(name, table, count_distinct("id").alias("n_ids"))
            for name, table in tables.items()
        ]
        rejected = malformed.unionByName(
            list_empty_documents(spark, source).withColumn("offset", lit(0))
        )
        return union_evolving([*summaries, publish("rejected", rejected)])
