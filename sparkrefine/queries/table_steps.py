"""Queries that run individual table operators on full raw tables, for debugging or benchmarking in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    map_filter,
    map_from_arrays,
)
from pyspark.sql.types import StringType

from sparkrefine.operators import arrays, columns, dates, hashing, ordering, relational
from sparkrefine.plans.news import MATCH_SOURCE_LINK, RAW_COLUMNS
from sparkrefine.queries import inputs, sql_parts
from sparkrefine.sources import sinks
from sparkrefine.sources.tables import read_table
from sparkrefine.workspace import new_scratch_path


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as CSV and read it back."""
    return sinks.write_csv(
        read_table(spark, data_dir, "ledger_entries"),
        new_scratch_path(spark, "ledger-csv"),
    )


WRITE_CSV_SQL = "SELECT * FROM ledger_entries"


def add_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the posting year and month to each ledger entry."""
    return dates.add_year_month(
        read_table(spark, data_dir, "ledger_entries"), "posted_on"
    )


ADD_YEAR_MONTH_SQL = """
SELECT * REPLACE (posted_on::TIMESTAMP AS posted_on),
       strftime(posted_on, '%Y') AS year, strftime(posted_on, '%m') AS month
FROM ledger_entries
"""


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger partitioned by year and month and read it back."""
    ledger = add_year_month(spark, data_dir)
    path = new_scratch_path(spark, "ledger-months")
    sinks.write_partitioned(ledger, path, ["year", "month"])
    return sinks.read_parquet(spark, path, ledger.schema)


WRITE_PARTITIONED_SQL = ADD_YEAR_MONTH_SQL


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ledger's amount and document number columns case-insensitively."""
    return columns.select_columns(
        read_table(spark, data_dir, "ledger_entries"), ["Amount", "BELNR"]
    )


SELECT_COLUMNS_SQL = "SELECT amount, belnr FROM ledger_entries"


def drop_array_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the array columns from the crawl records."""
    return columns.drop_array_columns(read_table(spark, data_dir, "profile_crawls"))


DROP_ARRAY_COLUMNS_SQL = (
    "SELECT * EXCLUDE (locations, practices, awards) FROM profile_crawls"
)


def select_keys_and_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns and the practices array from the crawl records."""
    records = read_table(spark, data_dir, "profile_crawls")
    return columns.select_keys_and_array(records, ["record_id", "id"], "practices")


SELECT_KEYS_AND_ARRAY_SQL = "SELECT record_id, id, practices FROM profile_crawls"


def add_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the constant columns of a link match to each deal brief."""
    values = {
        "site_page": inputs.DEAL_SITE,
        "match_source": MATCH_SOURCE_LINK,
        "score_ml": 1.0,
        "persons_ml": StringType(),
    }
    return columns.add_constants(
        read_table(spark, data_dir, "deal_briefs").select("fetch_id"), values
    )


ADD_CONSTANTS_SQL = """
SELECT fetch_id, 'dealdesk' AS site_page, 'link_html' AS match_source, 1.0::DOUBLE AS score_ml,
       NULL::VARCHAR AS persons_ml
FROM deal_briefs
"""


def reshape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ledger's document number column, copy its memo and drop its internal flag."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    return columns.reshape_columns(
        ledger, {"belnr": "document_no"}, copy={"memo": "memo_raw"}, drop=["not_show"]
    )


RESHAPE_COLUMNS_SQL = """
SELECT belnr AS document_no, number, amount, posted_on, memo, memo AS memo_raw FROM ledger_entries
"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill ledger nulls with 0 in numeric columns and '' in string columns; dates stay null."""
    return columns.fill_defaults(read_table(spark, data_dir, "ledger_entries"))


FILL_DEFAULTS_SQL = """
SELECT belnr, coalesce(number, 0) AS number, coalesce(not_show, 0) AS not_show,
       coalesce(amount, 0)::DECIMAL(12,2) AS amount, posted_on, coalesce(memo, '') AS memo
FROM ledger_entries
"""


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows with a non-empty title."""
    rows = read_table(spark, data_dir, "listing_rows")
    return columns.filter_non_empty(rows.select("id", "title", "sales"), "title")


FILTER_NON_EMPTY_SQL = "SELECT id, title, sales FROM listing_rows WHERE title <> ''"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scrapes with a non-null URL."""
    return columns.filter_not_null(
        read_table(spark, data_dir, "news_scrapes").select("scrape_id", "url"), "url"
    )


FILTER_NOT_NULL_SQL = "SELECT scrape_id, url FROM news_scrapes WHERE url IS NOT NULL"


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each crawl record's practices; a null or empty array yields one row with a null practice."""
    return arrays.explode_array(select_keys_and_array(spark, data_dir), "practices")


EXPLODE_ARRAY_SQL = """
SELECT record_id, id, unnest(if(len(practices) > 0, practices, [NULL])) AS practices FROM profile_crawls
"""


def unzip_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each passage's array of span structs into three parallel arrays."""
    passages = read_table(spark, data_dir, "annotated_passages").select(
        "passage_id", "spans"
    )
    return arrays.unzip_structs(passages, "spans", ["starts", "ends", "labels"])


UNZIP_STRUCTS_SQL = """
SELECT passage_id, [s.start_char FOR s IN spans] AS starts, [s.end_char FOR s IN spans] AS ends,
       [s.label FOR s IN spans] AS labels
FROM annotated_passages
"""


def explode_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the three parallel arrays from :func:`unzip_structs` into one row per position."""
    return arrays.explode_aligned(
        unzip_structs(spark, data_dir), ["starts", "ends", "labels"]
    )


EXPLODE_ALIGNED_SQL = """
SELECT passage_id, span.start_char AS starts, span.end_char AS ends, span.label AS labels
FROM (SELECT passage_id, unnest(if(len(spans) > 0, spans, [NULL])) AS span FROM annotated_passages)
"""


def join_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each crawl record's distinct practices into a comma-separated string."""
    return arrays.join_distinct(select_keys_and_array(spark, data_dir), "practices")


JOIN_DISTINCT_SQL = f"SELECT record_id, id, {sql_parts.distinct_text('practices')} AS practices FROM profile_crawls"


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger by document number, keeping the first row ordered by the non-key columns."""
    return relational.dedupe_by_key(
        read_table(spark, data_dir, "ledger_entries"), ["belnr"]
    )


DEDUPE_BY_KEY_SQL = """
SELECT * FROM ledger_entries
QUALIFY row_number() OVER (PARTITION BY belnr ORDER BY number, not_show, amount, posted_on, memo) = 1
"""


def dedupe_with_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack non-null ledger fields into a map, keep each document's first row by map order, and explode the map."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    value_cols = ledger.drop("belnr").columns
    field_map = map_from_arrays(
        lit(value_cols), array(*(col(name).cast("string") for name in value_cols))
    )
    entries = ledger.select(
        "belnr",
        map_filter(field_map, lambda _, value: value.isNotNull()).alias("fields"),
    )
    deduplicated = relational.dedupe_by_key(entries, ["belnr"])
    return deduplicated.select(
        "belnr", explode_outer("fields").alias("field", "content")
    )


DEDUPE_WITH_MAPS_SQL = """
WITH lines AS (
    SELECT belnr, list_filter([['amount', amount::VARCHAR], ['memo', memo], ['not_show', not_show::VARCHAR],
                               ['number', number::VARCHAR], ['posted_on', posted_on::VARCHAR]],
                              lambda entry: entry[2] IS NOT NULL) AS entries
    FROM ledger_entries
), firsts AS (SELECT belnr, min(entries) AS entries FROM lines GROUP BY belnr)
SELECT belnr, entry[1] AS field, entry[2] AS content
FROM (SELECT belnr, unnest(if(len(entries) > 0, entries, [NULL])) AS entry FROM firsts)
"""


def rank_globally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ledger documents by total amount."""
    documents = (
        read_table(spark, data_dir, "ledger_entries")
        .groupBy("belnr")
        .agg(F.sum("amount").alias("amount"))
    )
    return ordering.rank_globally(documents, "amount", ["belnr"])


RANK_GLOBALLY_SQL = """
SELECT belnr, sum(amount)::DECIMAL(22,2) AS amount, row_number() OVER (ORDER BY sum(amount) DESC, belnr) AS row_num
FROM ledger_entries GROUP BY belnr
"""


def union_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sites' raw records by column name, filling missing columns with nulls."""
    return relational.union_evolving(
        [read_table(spark, data_dir, name) for name in ("news_scrapes", "deal_briefs")]
    )


UNION_EVOLVING_SQL = (
    "SELECT * FROM news_scrapes UNION ALL BY NAME SELECT * FROM deal_briefs"
)


def union_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both sites' raw records on their six shared source columns."""
    site_dfs = (
        read_table(spark, data_dir, name) for name in ("news_scrapes", "deal_briefs")
    )
    return relational.union_strict([df.select(*RAW_COLUMNS) for df in site_dfs])


UNION_STRICT_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM news_scrapes UNION ALL SELECT {", ".join(RAW_COLUMNS)} FROM deal_briefs
"""


def key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each crawl record's ID path and URL."""
    hashed = hashing.key_hash(
        read_table(spark, data_dir, "profile_crawls"), ["url", "id"]
    )
    return hashed.select("record_id", "hash_cols")


KEY_HASH_SQL = f"SELECT record_id, {sql_parts.fields_hash('id', 'url')} AS hash_cols FROM profile_crawls"


def payload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a hash of all columns except the document number to each ledger entry."""
    return hashing.add_payload_hash(
        read_table(spark, data_dir, "ledger_entries"), ["belnr"]
    )


PAYLOAD_HASH_SQL = f"""
SELECT *, {sql_parts.fields_hash("number", "not_show", "amount", "posted_on", "memo")} AS hash_cols
FROM ledger_entries
"""


def stamp_batch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source file's batch date to each sales row."""
    return inputs.dated_rows(spark, data_dir).select("id", "sales", "batch_date")


STAMP_BATCH_DATE_SQL = f"SELECT id, sales, batch_date FROM {sql_parts.DATED_ROWS}"


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each deal brief's publication date in place; unparseable values become null."""
    briefs = read_table(spark, data_dir, "deal_briefs").select(
        "fetch_id", "datepublished"
    )
    return dates.parse_date(briefs, "datepublished", strict=False)


PARSE_DATE_SQL = f"SELECT fetch_id, {sql_parts.parse_dashed_date('datepublished')} AS datepublished FROM deal_briefs"


def stamp_sync_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to each ledger entry."""
    return dates.stamp_sync_time(
        read_table(spark, data_dir, "ledger_entries"), inputs.LOAD_TIME
    )


STAMP_SYNC_TIME_SQL = (
    f"SELECT *, {sql_parts.LOAD_TIME} AS syncstartdatetime FROM ledger_entries"
)
