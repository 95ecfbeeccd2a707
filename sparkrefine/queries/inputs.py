"""Parameters and inputs shared by the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.plans.news import news_clean
from sparkrefine.plans.profile_crawls import current_profiles
from sparkrefine.plans.profiles import profile_records
from sparkrefine.plans.sales import sales_facts, with_batch_date
from sparkrefine.sources.tables import read_repartitioned, read_table

NEWS_SITE = "newsroom"
DEAL_SITE = "dealdesk"

# Fixed load times keep results reproducible. Queries that load twice use the earlier one for the first load.
LOAD_TIME = datetime(2024, 7, 8)
EARLIER_LOAD_TIME = datetime(2024, 6, 24)


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales rows with their batch date, preserving nulls."""
    rows, files = (
        read_table(spark, data_dir, name) for name in ("listing_rows", "listing_files")
    )
    return with_batch_date(rows, files).drop("file_id")


def dated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table."""
    return sales_facts(dated_rows(spark, data_dir))


def undated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales facts without a batch date, avoiding the join with the files table."""
    return sales_facts(read_table(spark, data_dir, "listing_rows"))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned news articles."""
    return news_clean(read_table(spark, data_dir, "news_scrapes"), NEWS_SITE, LOAD_TIME)


def briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal briefs, cleaned the same way as the news articles."""
    return news_clean(
        read_table(spark, data_dir, "deal_briefs"),
        DEAL_SITE,
        LOAD_TIME,
        version="fetch_id",
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profile for each short id in the historical crawls."""
    return current_profiles(read_table(spark, data_dir, "profile_crawls"))


def latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the valid documents of the latest crawl."""
    return profile_records(read_repartitioned(spark, data_dir, "profile_files"))
