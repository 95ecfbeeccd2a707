"""Queries that rank, export, load and reconcile the sales facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparkrefine.functions.dates import utc_literal
from sparkrefine.plans import sales, sales_loads
from sparkrefine.queries import inputs, sql_parts
from sparkrefine.sources.sinks import write_csv
from sparkrefine.sources.tables import read_table
from sparkrefine.workspace import new_scratch_path, table_lifetime


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by total revenue."""
    return sales.seller_ranking(inputs.undated_facts(spark, data_dir))


SELLER_RANKING_SQL = f"SELECT id, revenue, row_num FROM {sql_parts.SELLER_RANKS}"


def seller_ranking_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seller ranking to a new directory as headerless CSV and read it back."""
    with table_lifetime(spark):
        return write_csv(
            seller_ranking(spark, data_dir), new_scratch_path(spark, "seller-ranking")
        )


SELLER_RANKING_CSV_SQL = SELLER_RANKING_SQL


def revenue_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per seller without filling nulls, so a seller with no prices has null revenue."""
    return sales.revenue_by_seller(
        sales.sales_facts(read_table(spark, data_dir, "listing_rows"), fill=False)
    )


REVENUE_BY_SELLER_SQL = "SELECT id, sum(price::DECIMAL(23,2) * sales) AS revenue FROM listing_rows GROUP BY id"


def add_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue to each raw sales row; it is null if the price or unit count is null."""
    return sales.add_revenue(
        read_table(spark, data_dir, "listing_rows").select("id", "price", "sales")
    )


ADD_REVENUE_SQL = """
SELECT id, price, sales, (price::DECIMAL(23,2) * sales)::DECIMAL(23,2) AS revenue FROM listing_rows
"""


def units_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per product title."""
    return sales.units_by_title(read_table(spark, data_dir, "listing_rows"))


UNITS_BY_TITLE_SQL = """
SELECT title, coalesce(sum(sales), 0)::BIGINT AS units FROM listing_rows WHERE title <> '' GROUP BY title
"""


def sales_export_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts partitioned by year, month and seller, and return totals per partition."""
    export_path = new_scratch_path(spark, "sales-export")
    sales.sales_export(inputs.dated_facts(spark, data_dir), export_path)
    date_range_aggs = F.min("batch_date").alias("first_batch"), F.max(
        "batch_date"
    ).alias("last_batch")
    return sales.partition_totals(
        spark, export_path, *date_range_aggs, using=["batch_date"]
    )


SALES_EXPORT_PARTITIONED_SQL = f"""
SELECT year, month, id, count(*) AS n_rows, sum(sales)::BIGINT AS units, sum(revenue) AS revenue,
       min(batch_date)::TIMESTAMP AS first_batch, max(batch_date)::TIMESTAMP AS last_batch
FROM {sql_parts.FACTS} GROUP BY year, month, id
"""


def sales_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that arrived before ``EARLIER_LOAD_TIME``, then the rest, and return a per-file report."""
    rows, files = (
        read_table(spark, data_dir, name) for name in ("listing_rows", "listing_files")
    )
    facts_path = new_scratch_path(spark, "sales-facts")
    for available_files in (
        files.filter(col("arrived_at") < utc_literal(inputs.EARLIER_LOAD_TIME)),
        files,
    ):
        sales_loads.load_new_files(rows, available_files, facts_path)
    return sales_loads.load_report(spark, facts_path)


SALES_INCREMENTAL_LOAD_SQL = f"""
SELECT file_id, f.batch_date, if(arrived_at < {sql_parts.EARLIER_LOAD_TIME}, 1, 2) AS load_run,
       count(r.id) AS n_rows, coalesce(sum(revenue), 0) AS revenue
FROM {sql_parts.DATED_FILES} f LEFT JOIN {sql_parts.FACTS} r USING (file_id) GROUP BY ALL
"""


def sales_resent_files_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each file's earliest version, reconcile with the latest, and return totals per partition."""
    rows, files = (
        read_table(spark, data_dir, name) for name in ("listing_rows", "listing_files")
    )
    export_path = new_scratch_path(spark, "sales-export")
    exported_files = sales_loads.earliest_file_versions(files)
    sales.sales_export(
        sales_loads.facts_for_files(rows, exported_files).drop("file_id"), export_path
    )
    sales_loads.reconcile_export(
        rows, exported_files, sales_loads.latest_file_versions(files), export_path
    )
    return sales.partition_totals(spark, export_path)


SALES_RESENT_FILES_OVERWRITE_SQL = f"""
SELECT year, month, id, count(*) AS n_rows, sum(sales)::BIGINT AS units, sum(revenue) AS revenue
FROM {sql_parts.FACTS}
WHERE file_id IN (
    SELECT file_id FROM listing_files
    QUALIFY row_number() OVER (PARTITION BY batch_day, file_name ORDER BY arrived_at DESC, file_id DESC) = 1)
GROUP BY year, month, id
"""


def sales_export_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts, expire months before July 2024, restore June, and return totals per partition."""
    export_path = new_scratch_path(spark, "sales-export")
    sales.sales_export(inputs.dated_facts(spark, data_dir), export_path)
    sales_loads.maintain_export(
        spark, export_path, first_month="2024-07", rows_per_file=5_000_000
    )
    sales_loads.restore_export(spark, export_path, first_month="2024-06")
    return sales.partition_totals(spark, export_path)


SALES_EXPORT_RESTORED_SQL = f"""
SELECT year, month, id, count(*) AS n_rows, sum(sales)::BIGINT AS units, sum(revenue) AS revenue
FROM {sql_parts.FACTS} WHERE batch_date IS NULL OR batch_date >= DATE '2024-06-01' GROUP BY year, month, id
"""
