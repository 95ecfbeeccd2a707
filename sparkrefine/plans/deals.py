"""Validate and load the deal feed of a second site, and union it with the news feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sparkrefine.functions.dates import dashed_date
from sparkrefine.operators.checks import check_expected_value, differs_from_label
from sparkrefine.operators.columns import reshape_columns
from sparkrefine.operators.dates import parse_date_as
from sparkrefine.operators.relational import latest_by_key, union_strict
from sparkrefine.operators.text import decode_string_array, decode_web_text
from sparkrefine.plans.news import LIST_COLUMNS
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.workspace import materialize

EXPECTED_TYPE = "deal brief"

FEED_COLUMNS = (
    "site_page",
    "record_no",
    "article_id",
    "url",
    "headline",
    "datepublished",
    "capabilities",
    "lawyer_link",
    "hash_cols",
)


def has_wrong_type() -> Column:
    """Return a condition that is true for records that are not deal briefs."""
    return differs_from_label(col("type"), EXPECTED_TYPE)


def check_deal_types(briefs: DataFrame) -> DataFrame:
    """Return a single-row report counting the records that are not deal briefs. Mismatches never fail the job."""
    return check_expected_value(briefs, "type", EXPECTED_TYPE)


def classify_briefs(briefs: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id`` and add a ``status``: the first validation error, 'superseded' or 'loaded'."""
    published = col("datepublished")
    validation_error = (
        when(has_wrong_type(), "bad_type")
        .when(coalesce("url", lit("")) == "", "no_url")
        .when(published.isNotNull() & dashed_date(published).isNull(), "bad_date")
    )
    latest_valid_df = (
        briefs.filter(validation_error.isNull())
        .groupBy("url")
        .agg(F.max("fetch_id").alias("fetch_id"))
    )
    # Join on fetch_id rather than url to avoid skew from frequently fetched URLs.
    loaded_df = latest_valid_df.select("fetch_id", lit("loaded").alias("status"))
    fetches_df = latest_by_key(briefs, ["fetch_id"], "fetched_at").join(
        loaded_df, "fetch_id", "left"
    )
    return fetches_df.withColumn(
        "status", coalesce(validation_error, "status", lit("superseded"))
    )


def load_briefs(briefs: DataFrame, destination: str) -> DataFrame:
    """Write the latest valid fetch of each URL to ``briefs``, decoded, and invalid fetches to ``quarantine``.

    Returns every fetch with its status.
    """
    outputs = VersionedOutputs(briefs.sparkSession, destination)
    classified_df = materialize(classify_briefs(briefs), "briefs")
    invalid_df = classified_df.filter(~col("status").isin("loaded", "superseded"))
    outputs.table("quarantine", invalid_df.withColumnRenamed("status", "reason"))

    decoded_df = (
        classified_df.transform(
            parse_date_as, "datepublished", "published_on", strict=False
        )
        .transform(decode_web_text, "headline", "text")
        .transform(decode_string_array, *LIST_COLUMNS)
    )
    outputs.table("briefs", decoded_df.filter(col("status") == "loaded").drop("status"))
    return decoded_df.select("fetch_id", "status", "url", "headline", "published_on")


def to_feed_schema(articles: DataFrame, record_no_col: str) -> DataFrame:
    """Map one site's cleaned articles to the common feed schema, using ``record_no_col`` as the record number."""
    return reshape_columns(
        articles, {record_no_col: "record_no", "id": "article_id"}
    ).select(*FEED_COLUMNS)


def union_feeds(news: DataFrame, briefs: DataFrame) -> DataFrame:
    """Union cleaned news and briefs without deduplicating. Mismatched column types raise an error."""
    return union_strict(
        [to_feed_schema(news, "scrape_id"), to_feed_schema(briefs, "fetch_id")]
    )
