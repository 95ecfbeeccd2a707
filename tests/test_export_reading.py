"""Test column pruning when aggregating an export."""

from datetime import date
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sparkrefine.plans import sales
from sparkrefine.queries.sales_reports import (
    SALES_PERIOD_ROLLUP_SQL,
    sales_period_rollup,
)
from sparkrefine.sources import sinks
from tests.support.frames import assert_matches_sql, assert_rows


def spy_on_read_files():
    return patch.object(sinks, "read_files", wraps=sinks.read_files)


def test_rollup_reads_only_sales_and_revenue_columns(spark, odd_dir):
    with spy_on_read_files() as read_spy:
        assert_matches_sql(
            sales_period_rollup(spark, odd_dir), SALES_PERIOD_ROLLUP_SQL, odd_dir
        )
    assert read_spy.call_args.args[1].names == ["sales", "revenue"]


def test_extra_aggregates_read_declared_columns_or_default_to_all(spark, tmp_path):
    df = spark.sql(
        "SELECT 1L AS id, 'mug' AS title, 2::decimal(12,2) AS price, 3 AS sales"
    )
    sales.sales_export(
        sales.sales_facts(df.withColumn("batch_date", lit(date(2024, 7, 1)))),
        str(tmp_path),
    )
    with spy_on_read_files() as read_spy:
        for columns in None, ["title", "sales", "id"]:
            totals_df = sales.partition_totals(
                spark, str(tmp_path), F.max("title"), using=columns
            )
            assert_rows(totals_df, [("2024", "07", 1, 1, 3, 6, "mug")])
    assert read_spy.call_args.args[1].names == ["sales", "revenue", "title"]
