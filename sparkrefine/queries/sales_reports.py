"""Reporting queries for sellers, titles, prices and source data quality."""

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.plans import sales, sales_estimates, sales_quality, sales_reports
from sparkrefine.queries import inputs, sql_parts
from sparkrefine.sources.tables import read_table
from sparkrefine.workspace import new_scratch_path


def listing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and missing value counts for each source file."""
    rows, files = (
        read_table(spark, data_dir, name) for name in ("listing_rows", "listing_files")
    )
    return sales_quality.schema_drift(rows, files)


LISTING_SCHEMA_DRIFT_SQL = """
WITH counts AS (
    SELECT file_id, count(*) AS n_rows,
           [count(id), count(title), count(price), count(sales), count(free_shipping),
            count(*) FILTER (NOT isnan(rating))] AS n_filled
    FROM listing_rows GROUP BY file_id),
cells AS (
    SELECT *, unnest(['id', 'title', 'price', 'sales', 'free_shipping', 'rating']) AS column_name,
           unnest(range(1, 7)) AS place
    FROM listing_files LEFT JOIN counts USING (file_id))
SELECT file_id, column_name, list_contains([lower(c) FOR c IN file_columns], column_name) IS TRUE AS present,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_rows - n_filled[place], 0) AS n_missing
FROM cells
"""


def batch_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and late-arriving files per calendar day, including days with no files."""
    rows, files = (
        read_table(spark, data_dir, name) for name in ("listing_rows", "listing_files")
    )
    return sales_quality.delivery_calendar(rows, files)


BATCH_CALENDAR_GAPS_SQL = f"""
WITH files AS (
    SELECT batch_date, count(*) AS n_files, count(*) FILTER (arrived_at::DATE > batch_date) AS n_late_files
    FROM {sql_parts.DATED_FILES} GROUP BY batch_date),
totals AS (SELECT batch_date, count(*) AS n_rows, sum(revenue) AS revenue FROM {sql_parts.FACTS} GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM files)
SELECT batch_date, coalesce(n_files, 0) AS n_files, coalesce(n_late_files, 0) AS n_late_files,
       coalesce(n_rows, 0) AS n_rows, coalesce(revenue, 0) AS revenue
FROM calendar LEFT JOIN files USING (batch_date) LEFT JOIN totals USING (batch_date)
"""


def listing_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts and revenue before and after deduplication."""
    return sales_quality.duplicate_row_report(inputs.dated_rows(spark, data_dir))


LISTING_REPEATED_ROWS_SQL = f"""
SELECT batch_date, sum(copies)::BIGINT AS n_rows, count(*) AS n_distinct,
       coalesce(sum(amount * copies), 0) AS revenue, coalesce(sum(amount), 0) AS revenue_distinct
FROM (SELECT batch_date, price::DECIMAL(23,2) * sales AS amount, count(*) AS copies
      FROM {sql_parts.DATED_ROWS} GROUP BY batch_date, id, title, price, sales)
GROUP BY batch_date
"""


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a seller changed the price of a title."""
    return sales_reports.price_changes(inputs.dated_rows(spark, data_dir))


LISTING_PRICE_CHANGES_SQL = f"""
SELECT *, lag(batch_date) OVER listing AS previous_date, lag(price) OVER listing AS previous_price
FROM (SELECT id, title, batch_date, min(price) AS price FROM {sql_parts.DATED_ROWS}
      WHERE id IS NOT NULL AND price IS NOT NULL AND batch_date IS NOT NULL AND title <> '' GROUP BY ALL)
WINDOW listing AS (PARTITION BY id, title ORDER BY batch_date)
QUALIFY price <> previous_price
"""


def title_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by revenue, grouping spelling variants together."""
    return sales_reports.title_ranking(read_table(spark, data_dir, "listing_rows"))


def top_titles_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's top five titles by revenue."""
    return sales_reports.top_titles(inputs.undated_facts(spark, data_dir), count=5)


TOP_TITLES_PER_SELLER_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY id ORDER BY revenue DESC, title))::INTEGER AS row_num
FROM (SELECT id, title, sum(sales)::BIGINT AS units, sum(revenue) AS revenue
      FROM {sql_parts.FACTS} WHERE title <> '' GROUP BY id, title)
QUALIFY row_num <= 5
"""

_DAILY_REVENUE = f"""(
    SELECT batch_date, id, sum(revenue) AS revenue FROM {sql_parts.FACTS}
    WHERE batch_date IS NOT NULL GROUP BY batch_date, id)"""


def seller_daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers per batch date and compute the rank change since the previous batch date."""
    return sales_reports.daily_rank_changes(inputs.dated_facts(spark, data_dir))


SELLER_DAILY_RANK_MOVES_SQL = f"""
WITH ranks AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY revenue DESC, id) AS row_num,
           dense_rank() OVER (ORDER BY batch_date) AS day_no
    FROM {_DAILY_REVENUE})
SELECT today.batch_date, today.id, today.revenue, today.row_num, earlier.row_num AS previous_row_num,
       earlier.row_num - today.row_num AS places_gained
FROM ranks today LEFT JOIN ranks earlier ON earlier.id = today.id AND earlier.day_no = today.day_no - 1
"""


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue and cumulative revenue share in seller rank order."""
    return sales_reports.revenue_concentration(inputs.undated_facts(spark, data_dir))


SELLER_REVENUE_CONCENTRATION_SQL = f"""
SELECT id, revenue, row_num, sum(revenue) OVER (ORDER BY row_num) AS running_revenue,
       running_revenue / nullif(sum(revenue) OVER (), 0) AS running_share
FROM {sql_parts.SELLER_RANKS}
"""


def seller_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's rolling seven-day and month-to-date revenue."""
    return sales_reports.rolling_revenue(inputs.dated_facts(spark, data_dir))


SELLER_ROLLING_REVENUE_SQL = f"""
SELECT id, batch_date, revenue, sum(revenue) OVER seven_days AS revenue_7d,
       (count(*) OVER seven_days)::INTEGER AS active_days_7d,
       sum(revenue) OVER (PARTITION BY id, date_trunc('month', batch_date) ORDER BY batch_date)
           AS revenue_month_to_date
FROM {_DAILY_REVENUE}
WINDOW seven_days AS (PARTITION BY id ORDER BY batch_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def sales_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts, then roll them up by year, month and seller, including a grand total."""
    export_path = new_scratch_path(spark, "sales-export")
    sales.sales_export(inputs.dated_facts(spark, data_dir), export_path)
    return sales_reports.period_rollup(
        sales.read_export(spark, export_path, columns=sales.MEASURE_COLUMNS)
    )


SALES_PERIOD_ROLLUP_SQL = f"""
SELECT ['seller', 'month', 'year', 'all'][bit_count(grouping(year, month, id)) + 1] AS grain, year, month, id,
       count(*) AS n_rows, count(DISTINCT id) AS n_sellers, coalesce(sum(sales), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0) AS revenue
FROM {sql_parts.FACTS} GROUP BY ROLLUP (year, month, id)
"""


def approx_titles_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles per seller."""
    return sales_estimates.titles_per_seller(inputs.undated_facts(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of row revenue per batch date to detect anomalous batches."""
    return sales_estimates.revenue_quantiles(inputs.dated_facts(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that appear in at least 0.5% of sales rows, with approximate counts."""
    return sales_estimates.frequent_titles(
        read_table(spark, data_dir, "listing_rows"), min_share=0.005
    )
