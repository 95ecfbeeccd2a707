"""Incrementally update seller totals and the fact table as sales files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from sparkrefine.functions.dates import format_month, format_year
from sparkrefine.operators.ordering import rank_globally
from sparkrefine.plans.sales import (
    row_count,
    sales_facts,
    total_revenue,
    with_batch_date,
)
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.streaming.files import upsert_into

SELLER_KEY = ["id"]


def maintain_seller_totals(rows: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each seller's row count and revenue into a table. A micro-batch writes only the sellers it contains."""
    return upsert_into(
        table, sales_facts(rows).groupBy(*SELLER_KEY).agg(row_count(), total_revenue())
    )


def compute_current_ranking(table: KeyedTable) -> DataFrame:
    """Rank sellers by their stored revenue. Ranks are computed on read because one sale can change all of them."""
    return rank_globally(table.read(), "revenue", SELLER_KEY)


def build_monthly_facts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Build dated sales facts from streaming or batch rows, with ``year`` and ``month`` partition columns."""
    batch_date = col("batch_date")
    facts = sales_facts(with_batch_date(rows, files)).drop("file_id")
    return facts.withColumns(
        {"year": format_year(batch_date), "month": format_month(batch_date)}
    )


def append_facts(facts: DataFrame, path: str) -> DataStreamWriter:
    """Append the output of :func:`build_monthly_facts` to a dataset partitioned by year and month.

    The file sink's metadata log provides exactly-once semantics.
    """
    return (
        facts.writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("path", path)
    )
