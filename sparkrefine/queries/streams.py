"""Streaming queries that process all available files of a raw table and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from sparkrefine.plans.sales import row_count, total_revenue, total_units
from sparkrefine.queries import inputs, sql_parts
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.schemas import TABLE_SCHEMAS
from sparkrefine.sources.sinks import read_parquet
from sparkrefine.sources.tables import read_table, table_path
from sparkrefine.streaming import deals, news, profiles, sales
from sparkrefine.streaming.files import read_parquet_stream, run_available_now
from sparkrefine.workspace import new_scratch_path


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update seller totals from the sales stream and return the ranking."""
    table = KeyedTable(
        spark, new_scratch_path(spark, "seller-totals"), sales.SELLER_KEY
    )
    writer = sales.maintain_seller_totals(
        _read_table_stream(spark, data_dir, "listing_rows"), table
    )
    run_available_now(writer, new_scratch_path(spark, "stream"))
    return sales.compute_current_ranking(table)


STREAM_SELLER_RANKING_SQL = (
    f"SELECT id, n_rows, revenue, row_num FROM {sql_parts.SELLER_RANKS}"
)


def stream_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed sales rows to a fact table exactly once and return its daily totals."""
    rows = _read_table_stream(spark, data_dir, "listing_rows")
    files = read_table(spark, data_dir, "listing_files")
    facts = sales.build_monthly_facts(rows, files)
    path = new_scratch_path(spark, "sales-facts")
    run_available_now(
        sales.append_facts(facts, path), new_scratch_path(spark, "stream")
    )
    by_date = read_parquet(spark, path, facts.schema).groupBy("batch_date")
    return by_date.agg(
        row_count(),
        count_distinct("id").alias("n_sellers"),
        total_units(),
        total_revenue(),
    )


STREAM_SALES_EXPORT_SQL = f"""
SELECT batch_date, count(*) AS n_rows, count(DISTINCT id) AS n_sellers, sum(sales)::BIGINT AS units,
       sum(revenue) AS revenue
FROM {sql_parts.FACTS} GROUP BY batch_date
"""


def stream_news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cleaned article table from the scrape stream."""
    scrapes = _read_table_stream(spark, data_dir, "news_scrapes")
    table = KeyedTable(spark, new_scratch_path(spark, "articles"), news.SOURCE_KEY)
    writer = news.maintain_clean_articles(
        scrapes, table, inputs.NEWS_SITE, inputs.LOAD_TIME
    )
    run_available_now(writer, new_scratch_path(spark, "stream"))
    return news.read_current_articles(table)


def stream_news_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the article-person table from the scrape stream."""
    scrapes = _read_table_stream(spark, data_dir, "news_scrapes")
    table = KeyedTable(
        spark, new_scratch_path(spark, "article-people"), news.SOURCE_KEY
    )
    writer = news.maintain_people_lines(
        scrapes, table, inputs.NEWS_SITE, inputs.LOAD_TIME
    )
    run_available_now(writer, new_scratch_path(spark, "stream"))
    return news.read_current_people_lines(table)


def stream_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each profile's latest hash and change count from the crawl stream."""
    table = KeyedTable(
        spark, new_scratch_path(spark, "profile-changes"), profiles.PROFILE_KEY
    )
    writer = profiles.maintain_profile_changes(
        _read_table_stream(spark, data_dir, "profile_crawls"), table
    )
    run_available_now(writer, new_scratch_path(spark, "stream"))
    return profiles.read_current_profile_changes(table)


STREAM_PROFILE_CHANGES_SQL = f"""
SELECT id, min(crawl_date) AS first_seen, max(crawl_date) AS last_seen,
       arg_max(hash_cols, crawl_date) AS hash_cols, (count(*) FILTER (changed))::INTEGER AS n_changes,
       max(crawl_date) FILTER (changed) AS last_changed
FROM (SELECT *, hash_cols <> lag(hash_cols) OVER (PARTITION BY id ORDER BY crawl_date) AS changed
      FROM {sql_parts.PROFILE_SNAPSHOTS})
GROUP BY id
"""


def stream_deal_type_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the deal feed and flag days with any record whose type is not 'deal brief'."""
    table = KeyedTable(spark, new_scratch_path(spark, "deal-types"), deals.DAY_KEY)
    writer = deals.maintain_type_counts(
        _read_table_stream(spark, data_dir, "deal_briefs"), table
    )
    run_available_now(writer, new_scratch_path(spark, "stream"))
    return table.read()


STREAM_DEAL_TYPE_MONITOR_SQL = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_records,
       count(*) FILTER ({sql_parts.WRONG_DEAL_TYPE}) AS n_violations, n_violations = 0 AS ok
FROM (SELECT DISTINCT fetch_id, fetched_at, type FROM deal_briefs) GROUP BY fetch_date
"""
