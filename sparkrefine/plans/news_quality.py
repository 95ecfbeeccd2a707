"""Data quality checks for scrapes: invalid dates, mismatched credit arrays, empty array columns and key collisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from sparkrefine.operators.arrays import (
    array_element_counts,
    drop_empty_array_columns,
    explode_aligned,
    array_lengths_differ,
)
from sparkrefine.operators.dates import parse_date_as
from sparkrefine.operators.relational import union_strict
from sparkrefine.sources.outputs import VersionedOutputs

CREDIT_COLUMNS = ("lawyer_names", "lawyer_link")


def date_report(scrapes: DataFrame) -> DataFrame:
    """Parse ``datepublished`` into ``published_on`` and add a ``status`` of 'ok', 'missing' or 'invalid'."""
    status = (
        when(col("datepublished").isNull(), "missing")
        .when(col("published_on").isNull(), "invalid")
        .otherwise("ok")
    )
    return parse_date_as(
        scrapes, "datepublished", "published_on", strict=False
    ).withColumn("status", status)


def uneven_credits(scrapes: DataFrame) -> DataFrame:
    """Return the records whose name and link arrays differ in length and so cannot be paired by position."""
    return scrapes.filter(array_lengths_differ(CREDIT_COLUMNS))


def credit_pairs(scrapes: DataFrame, strict: bool = False) -> DataFrame:
    """Explode each record's names and links into one row per position, with a ``status`` of 'paired'.

    A record without credits produces one row with status 'empty'. A record with mismatched array lengths
    produces one row with status 'uneven', or fails the job if ``strict`` is set.
    """
    records = scrapes.select(
        "scrape_id",
        *CREDIT_COLUMNS,
        array_lengths_differ(CREDIT_COLUMNS).alias("uneven")
    )
    if not strict:
        records = records.withColumns(
            {name: when(~col("uneven"), col(name)) for name in CREDIT_COLUMNS}
        )
    status = (
        when(col("uneven"), "uneven").when(col("pos") == 0, "empty").otherwise("paired")
    )
    return explode_aligned(records, CREDIT_COLUMNS, position="pos").select(
        "scrape_id",
        "pos",
        col("lawyer_names").alias("lawyer_name"),
        "lawyer_link",
        status.alias("status"),
    )


def export_without_empty_lists(
    tables: Mapping[str, DataFrame], destination: str
) -> DataFrame:
    """Write each table without its always-empty array columns, and return element counts for every array column."""
    for name, table in tables.items():
        VersionedOutputs(table.sparkSession, destination).table(
            name, drop_empty_array_columns(table)
        )
    counts = [
        array_element_counts(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return union_strict(counts).withColumn("dropped", col("n_elements") == 0)


def find_key_collisions(articles: DataFrame) -> DataFrame:
    """Return the ``id`` and ``hash_cols`` values shared by more than one clean article."""
    keys = articles.unpivot(
        ["scrape_id", "url"], ["id", "hash_cols"], "key_name", "key_value"
    )
    return (
        keys.groupBy("key_name", "key_value")
        .agg(
            count("key_value").alias("n_articles"),
            count_distinct("url").alias("n_urls"),
            F.min("scrape_id").alias("first_scrape_id"),
            F.max("scrape_id").alias("last_scrape_id"),
        )
        .filter(col("n_articles") > 1)
    )
