"""News job: build the raw, clean and article-person tables from scraped records."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    transform,
    zip_with,
)

from sparkrefine.functions.arrays import prevent_recomputation, or_empty
from sparkrefine.functions.dates import utc_literal, to_naive_utc
from sparkrefine.functions.spans import Tagger
from sparkrefine.operators.arrays import drop_empty_array_columns
from sparkrefine.operators.checks import require_schema
from sparkrefine.operators.columns import add_constants, select_columns
from sparkrefine.operators.dates import LOAD_TIME_COLUMN, stamp_sync_time
from sparkrefine.operators.hashing import key_hash
from sparkrefine.operators.people import extract_people
from sparkrefine.operators.relational import dedupe_by_key, latest_by_key, union_strict
from sparkrefine.operators.text import (
    decode_string_array,
    decode_string_columns,
    id_from_path,
    person_name_key,
    prepare_text,
)
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.records import Records, from_records
from sparkrefine.sources.schemas import ARTICLE_SCHEMA
from sparkrefine.workspace import (
    materialize,
    limit_arrow_batch_size,
    repartition_if_small,
)

RAW_COLUMNS = (
    "headline",
    "datepublished",
    "lawyer_names",
    "lawyer_link",
    "text",
    "url",
)
LIST_COLUMNS = ("capabilities", "lawyer_link", "lawyer_names")
IDENTITY_COLUMNS = ("url", "site_page", "id")

# Values of match_source: a profile link on the page, or a name extracted from the text.
MATCH_SOURCE_LINK = "link_html"
MATCH_SOURCE_TEXT = "body_ml"


class NewsTables(NamedTuple):
    """The three output tables of a single load."""

    clean: DataFrame
    raw: DataFrame
    people: DataFrame


def news_raw(scrapes: DataFrame, at: datetime | None = None) -> DataFrame:
    """Select the six source columns unchanged, drop array columns with no elements, and add the load time."""
    return stamp_sync_time(
        drop_empty_array_columns(select_columns(scrapes, RAW_COLUMNS)), at
    )


def decode_articles(
    scrapes: DataFrame,
    site: str,
    at: datetime | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode all text except the ``keep`` columns, and add the site, id, key hash and load time."""
    return (
        scrapes.transform(decode_string_columns, exclude=keep)
        .transform(decode_string_array, *LIST_COLUMNS)
        .transform(add_constants, {"site_page": site})
        .transform(id_from_path, "url")
        .transform(key_hash, IDENTITY_COLUMNS)
        .transform(stamp_sync_time, at)
    )


def news_clean(
    scrapes: DataFrame,
    site: str,
    at: datetime | None = None,
    version: str | None = "scrape_id",
) -> DataFrame:
    """Deduplicate scrapes by raw URL, keeping the highest ``version``, and decode them.

    Without a version column the choice is arbitrary but deterministic. Deduplication runs before decoding,
    so different encodings of the same URL remain separate rows.
    """
    deduped = (
        latest_by_key(scrapes, ["url"], version)
        if version
        else dedupe_by_key(scrapes, ["url"])
    )
    return decode_articles(deduped, site, at)


def with_clean_text(articles: DataFrame) -> DataFrame:
    """Add ``clean_text`` to clean articles, repartitioning small inputs for the expensive person extraction step."""
    return prepare_text(repartition_if_small(articles), "text")


def _person_line_struct(
    link: Column | None, source: str, score: Column, person: Column | None
) -> Column:
    return struct(
        lit(link).cast("string").alias("lawyer_link"),
        lit(source).alias("match_source"),
        score.alias("score_ml"),
        lit(person).cast("string").alias("persons_ml"),
    )


def with_people_lines(
    articles: DataFrame, tagger: Tagger | None = None, min_confidence: float = 0.0
) -> DataFrame:
    """Replace the text and array columns with ``lines``: one struct per profile link and one per person mentioned."""
    extracted = extract_people(
        with_clean_text(articles),
        "clean_text",
        ("names", "scores"),
        min_confidence,
        tagger,
    )
    links = array_compact(or_empty(col("lawyer_link")))
    lines = concat(
        transform(
            links,
            lambda link: _person_line_struct(link, MATCH_SOURCE_LINK, lit(1.0), None),
        ),
        zip_with(
            "names",
            "scores",
            lambda name, score: _person_line_struct(
                None, MATCH_SOURCE_TEXT, score, name
            ),
        ),
    )
    return extracted.withColumn("lines", lines).drop(
        "text", "clean_text", "names", "scores", *LIST_COLUMNS
    )


def unnest_people_lines(articles: DataFrame) -> DataFrame:
    """Explode the output of :func:`with_people_lines` into the article-person table."""
    article_cols = (
        col("id").alias("article_id"),
        "site_page",
        "datepublished",
        "headline",
        "url",
        LOAD_TIME_COLUMN,
    )
    return person_name_key(
        articles.select(*article_cols, inline(prevent_recomputation("lines"))),
        "persons_ml",
    )


def news_people(
    articles: DataFrame, tagger: Tagger | None = None, min_confidence: float = 0.0
) -> DataFrame:
    """Return one row per profile link and one per person mentioned in the text, for each clean article.

    The two sources are not reconciled, so a person may appear in both. Without a tagger, extraction from
    the text is rule-based only.
    """
    return unnest_people_lines(with_people_lines(articles, tagger, min_confidence))


def _validate_scrapes(
    spark: SparkSession, scrapes: DataFrame | Records
) -> tuple[DataFrame, str | None]:
    """Validate scrapes against the article schema and return the DataFrame and its version column name, if any."""
    df = (
        scrapes
        if isinstance(scrapes, DataFrame)
        else from_records(spark, scrapes, ARTICLE_SCHEMA)
    )
    return require_schema(df, ARTICLE_SCHEMA), (
        "scrape_id" if "scrape_id" in df.columns else None
    )


def build_news_tables(
    spark: SparkSession,
    scrapes: DataFrame | Records,
    site: str,
    at: datetime | None = None,
    tagger: Tagger | None = None,
) -> NewsTables:
    """Build the clean, raw and people tables with a shared load time.

    The clean table is materialized so the people table can reuse it. To release it afterwards, call this function
    and write the tables inside :func:`sparkrefine.workspace.table_lifetime`. :func:`run_news_job` does not need this.
    """
    at = to_naive_utc(at)
    scrapes_df, version_col = _validate_scrapes(spark, scrapes)
    with limit_arrow_batch_size(spark):
        clean = materialize(news_clean(scrapes_df, site, at, version_col), "news-clean")
    return NewsTables(clean, news_raw(scrapes_df, at), news_people(clean, tagger))


def describe_news_tables(tables: NewsTables, at: datetime) -> DataFrame:
    """Summarize each table's row count, distinct URL count and load time (``at`` for an empty table)."""
    return union_strict(
        [
            table.agg(
                lit(name).alias("output_name"),
                count("*").alias("n_rows"),
                count_distinct("url").alias("n_urls"),
                coalesce(F.max(LOAD_TIME_COLUMN), utc_literal(at)).alias(
                    LOAD_TIME_COLUMN
                ),
            )
            for name, table in tables._asdict().items()
        ]
    )


def run_news_job(
    spark: SparkSession,
    scrapes: DataFrame | Records,
    destination: str,
    site: str,
    at: datetime | None = None,
    tagger: Tagger | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish ``clean``, ``raw`` and ``people`` from a DataFrame or records of scrapes, and return a summary of each.

    Pass the ``run_id`` and load time of an interrupted run to resume it; only the missing outputs are written.
    """
    at = to_naive_utc(at)
    scrapes_df, version_col = _validate_scrapes(spark, scrapes)
    outputs = VersionedOutputs(spark, destination, run_id and f"{run_id} {at}")
    with limit_arrow_batch_size(spark):
        clean = outputs.table("clean", news_clean(scrapes_df, site, at, version_col))
        raw = outputs.table("raw", news_raw(scrapes_df, at))
        people = outputs.table("people", news_people(clean, tagger))
    return describe_news_tables(NewsTables(clean, raw, people), at)
