"""Queries that build, merge and validate the news and deal tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkrefine.functions.dates import utc_literal
from sparkrefine.operators.arrays import join_distinct
from sparkrefine.operators.columns import add_constants
from sparkrefine.operators.dates import LOAD_TIME_COLUMN
from sparkrefine.operators.hashing import key_hash
from sparkrefine.plans import deals, news, news_changes, news_quality
from sparkrefine.queries import inputs, sql_parts
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.sinks import write_parquet
from sparkrefine.sources.tables import read_with_inferred_schema, read_table
from sparkrefine.workspace import new_scratch_path, table_lifetime


def news_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw scrapes with a load time. Array columns dropped from the raw table are returned as null."""
    scrapes = read_with_inferred_schema(spark, data_dir, "news_scrapes")
    raw = news.news_raw(scrapes, inputs.LOAD_TIME)
    dropped_fields = scrapes.select(*news.RAW_COLUMNS).drop(*raw.columns).schema
    padded = add_constants(
        raw, {field.name: field.dataType for field in dropped_fields}
    )
    return padded.select(*news.RAW_COLUMNS, LOAD_TIME_COLUMN)


NEWS_RAW_SQL = f"""
SELECT headline, datepublished, if(sum(len(lawyer_names)) OVER () > 0, lawyer_names, NULL) AS lawyer_names,
       if(sum(len(lawyer_link)) OVER () > 0, lawyer_link, NULL) AS lawyer_link, text, url,
       {sql_parts.LOAD_TIME} AS syncstartdatetime
FROM news_scrapes
"""


def news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scrape for each URL, decoded, with site, id, key hash and load time."""
    return inputs.articles(spark, data_dir)


def news_people_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article-person table using only profile links and the name rules."""
    return news.news_people(inputs.articles(spark, data_dir))


def news_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean, raw and people tables without publishing them, and summarize each."""
    scrapes = read_table(spark, data_dir, "news_scrapes")
    with table_lifetime(spark, "news-summary") as retain:
        tables = news.build_news_tables(
            spark, scrapes, inputs.NEWS_SITE, inputs.LOAD_TIME
        )
        return retain(news.describe_news_tables(tables, inputs.LOAD_TIME))


def news_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the news job end to end and summarize its clean, raw and people tables."""
    scrapes = read_with_inferred_schema(spark, data_dir, "news_scrapes")
    return news.run_news_job(
        spark,
        scrapes,
        new_scratch_path(spark, "news-job"),
        inputs.NEWS_SITE,
        inputs.LOAD_TIME,
    )


def news_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scrapes from before the earlier load time, upsert the rest, and report each article's merge action."""
    scrapes = read_table(spark, data_dir, "news_scrapes")
    is_initial_load = col("scraped_at") < utc_literal(inputs.EARLIER_LOAD_TIME)
    table = KeyedTable(
        spark, new_scratch_path(spark, "articles"), news_changes.ARTICLE_KEY
    )
    news_changes.merge_scrapes(
        table,
        scrapes.filter(is_initial_load),
        inputs.NEWS_SITE,
        inputs.EARLIER_LOAD_TIME,
    )
    before = table.read()
    news_changes.merge_scrapes(
        table, scrapes.filter(~is_initial_load), inputs.NEWS_SITE, inputs.LOAD_TIME
    )
    return news_changes.with_merge_actions(before, table.read()).select(
        "hash_cols",
        "scrape_id",
        "url",
        "id",
        "headline",
        "lawyer_link",
        LOAD_TIME_COLUMN,
        "merge_action",
    )


def news_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits between consecutive scrapes of an article, which its key hash does not capture."""
    return news_changes.edit_history(read_table(spark, data_dir, "news_scrapes"))


def news_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids and key hashes shared by multiple cleaned articles. Check these before using either as a join key."""
    return news_quality.find_key_collisions(inputs.articles(spark, data_dir))


def parse_published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scrape's publication date and report the parse status."""
    scrapes = read_table(spark, data_dir, "news_scrapes")
    return news_quality.date_report(scrapes.select("scrape_id", "datepublished"))


PARSE_PUBLISHED_DATES_SQL = f"""
SELECT scrape_id, datepublished, {sql_parts.parse_dashed_date("datepublished")} AS published_on,
       CASE WHEN datepublished IS NULL THEN 'missing' WHEN published_on IS NULL THEN 'invalid' ELSE 'ok' END
           AS status
FROM news_scrapes
"""

SCRAPED_LIST_COLUMNS = {
    "news_scrapes": news.LIST_COLUMNS,
    "deal_briefs": news.LIST_COLUMNS,
    "profile_crawls": ("locations", "practices", "awards"),
}


def drop_empty_list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped tables without their always-empty array columns, and report element counts per array column."""
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in SCRAPED_LIST_COLUMNS
    }
    return news_quality.export_without_empty_lists(
        tables, new_scratch_path(spark, "without-empty-lists")
    )


DROP_EMPTY_LIST_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               coalesce(sum(len({name})), 0)::BIGINT AS n_elements, n_elements = 0 AS dropped FROM {table}"""
    for table, names in SCRAPED_LIST_COLUMNS.items()
    for name in names
)


def article_list_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a key hash of each scrape's URL, capabilities and lawyer links, with both arrays as strings."""
    return (
        read_table(spark, data_dir, "news_scrapes")
        .transform(key_hash, ["url", "capabilities", "lawyer_link"])
        .transform(join_distinct, "capabilities", "capabilities_text")
        .transform(join_distinct, "lawyer_link", "links_text")
        .select("scrape_id", "capabilities_text", "links_text", "hash_cols")
    )


ARTICLE_LIST_HASH_SQL = f"""
SELECT * EXCLUDE (url), {sql_parts.fields_hash("url", "capabilities_text", "links_text")} AS hash_cols
FROM (SELECT scrape_id, url, {sql_parts.distinct_text("capabilities")} AS capabilities_text,
             {sql_parts.distinct_text("lawyer_link")} AS links_text
      FROM news_scrapes)
"""


def article_credit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each scrape's credited names with their links, and quarantine scrapes with mismatched array lengths."""
    scrapes = read_table(spark, data_dir, "news_scrapes")
    write_parquet(
        news_quality.uneven_credits(scrapes), new_scratch_path(spark, "uneven-credits")
    )
    return news_quality.credit_pairs(scrapes)


ARTICLE_CREDIT_PAIRS_SQL = """
WITH classified AS (
    SELECT *, coalesce(len(lawyer_names), 0) AS n,
           CASE WHEN n <> coalesce(len(lawyer_link), 0) THEN 'uneven' WHEN n = 0 THEN 'empty' ELSE 'paired' END
               AS status
    FROM news_scrapes)
SELECT scrape_id, pos, lawyer_names[pos] AS lawyer_name, lawyer_link[pos] AS lawyer_link, status
FROM (SELECT *, unnest(if(status = 'paired', generate_series(1, n), [0]))::INTEGER AS pos FROM classified)
"""


def stack_site_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned articles from both sites."""
    return deals.union_feeds(
        inputs.articles(spark, data_dir), inputs.briefs(spark, data_dir)
    )


def deal_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the deal feed contains only deal briefs."""
    return deals.check_deal_types(read_table(spark, data_dir, "deal_briefs"))


DEAL_TYPE_CHECK_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({sql_parts.WRONG_DEAL_TYPE}) AS n_violations, n_violations = 0 AS ok
FROM deal_briefs
"""


def deal_briefs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each brief's latest valid fetch, quarantine invalid records, and return the status of every fetch."""
    return deals.load_briefs(
        read_table(spark, data_dir, "deal_briefs"), new_scratch_path(spark, "deal-load")
    )
