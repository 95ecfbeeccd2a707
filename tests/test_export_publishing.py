"""Test that publishing an export skips unnecessary Parquet encoding and decoding."""

from unittest.mock import patch

import pyarrow.parquet as pq

from sparkrefine.queries.sales import (
    SALES_EXPORT_PARTITIONED_SQL,
    sales_export_partitioned,
)
from sparkrefine.sources import sinks
from tests.support.frames import assert_matches_sql, assert_rows


def test_only_large_files_use_dictionary_encoding(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id", "'mug' AS title", "if(id < 10, 'small', 'large') AS key"
    )
    sinks.write_partitioned(df, str(tmp_path), ["key"])
    title_chunks = {
        file.parent.name: pq.read_metadata(file).row_group(0).column(1)
        for file in tmp_path.rglob("*.parquet")
    }
    assert {key: chunk.has_dictionary_page for key, chunk in title_chunks.items()} == {
        "key=small": False,
        "key=large": True,
    }
    assert_rows(sinks.read_parquet(spark, str(tmp_path), df.schema), df.collect())


def test_export_summary_reads_only_reported_columns(spark, odd_dir):
    with patch.object(sinks, "read_files", wraps=sinks.read_files) as read_spy:
        assert_matches_sql(
            sales_export_partitioned(spark, odd_dir),
            SALES_EXPORT_PARTITIONED_SQL,
            odd_dir,
        )
    assert read_spy.call_args.args[1].names == ["sales", "revenue", "batch_date"]
