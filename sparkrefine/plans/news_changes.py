"""Article change tracking: merge incremental loads into the stored table and detect edits between scrapes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from sparkrefine.functions.decoding import web_text, web_texts
from sparkrefine.operators.columns import filter_not_null, unique_column_name
from sparkrefine.operators.ordering import with_previous
from sparkrefine.operators.relational import latest_by_key
from sparkrefine.plans.news import LIST_COLUMNS, decode_articles
from sparkrefine.sources.keyed_table import KeyedTable

ARTICLE_KEY = ["hash_cols"]
CONTENT_COLUMNS = ("headline", "datepublished", "text", *LIST_COLUMNS)


def merge_scrapes(
    table: KeyedTable, scrapes: DataFrame, site: str, at: datetime | None = None
) -> None:
    """Upsert the latest scrape per key as a clean article, unless the table has the same scrape or a later one.

    Within a site the decoded URL determines the key, so a single shuffle on it deduplicates both repeated
    URLs and different encodings of the same URL.
    """
    decoded_url_col = unique_column_name("_address", scrapes.columns)
    keyed = scrapes.withColumn(decoded_url_col, coalesce(web_text(col("url")), lit("")))
    latest = latest_by_key(keyed, [decoded_url_col], "scrape_id").drop(decoded_url_col)
    table.upsert(
        table.newer_than_stored(decode_articles(latest, site, at), "scrape_id")
    )


def with_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``merge_action`` of 'inserted', 'updated' or 'kept' to each article in the merged table."""
    stored = before.select(*ARTICLE_KEY, col("scrape_id").alias("stored_scrape_id"))
    action = (
        when(col("stored_scrape_id").isNull(), "inserted")
        .when(col("stored_scrape_id") != col("scrape_id"), "updated")
        .otherwise("kept")
    )
    return (
        after.join(stored, ARTICLE_KEY, "left")
        .withColumn("merge_action", action)
        .drop("stored_scrape_id")
    )


def _digest(name: str) -> Column:
    if name in LIST_COLUMNS:
        content = to_json(web_texts(col(name)))
    else:
        content = coalesce(web_text(col(name)), lit(""))
    return unhex(sha2(content, 256)).alias(name)


def edit_history(scrapes: DataFrame) -> DataFrame:
    """Return scrapes whose decoded content differs from the previous scrape of that URL, with ``changed_columns``.

    Columns are compared by digest to avoid shuffling the full text.
    """
    digests = filter_not_null(scrapes, "url").select(
        "url", "scrape_id", *map(_digest, CONTENT_COLUMNS)
    )
    lagged = with_previous(
        digests, ["url"], "scrape_id", ["scrape_id", *CONTENT_COLUMNS]
    )
    changed_cols = (
        when(col(name) != col("previous")[name], name) for name in CONTENT_COLUMNS
    )
    return lagged.select(
        "scrape_id",
        col("previous.scrape_id").alias("previous_scrape_id"),
        "url",
        array_compact(array(*changed_cols)).alias("changed_columns"),
    ).filter(array_size("changed_columns") > 0)
