"""Test that Python worker memory in the article stream stays bounded regardless of micro-batch size."""

from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.streaming import news
from sparkrefine.streaming.files import read_parquet_stream, run_available_now
from tests.support.batches import enforce_max_batch_bytes, make_large_scrapes
from tests.support.frames import assert_rows


def test_stream_limits_arrow_batch_size_for_long_articles(spark, tmp_path):
    scrapes_df = make_large_scrapes(spark)
    table = KeyedTable(spark, str(tmp_path / "articles"), news.SOURCE_KEY)
    scrapes_df.write.parquet(input_dir := str(tmp_path / "inbox"))
    writer = news.maintain_clean_articles(
        read_parquet_stream(spark, input_dir, scrapes_df.schema), table, "newsroom"
    )
    with enforce_max_batch_bytes(2 * 2**20):
        run_available_now(writer, str(tmp_path / "checkpoint"))
    assert_rows(
        news.read_current_articles(table).groupBy("text").count(),
        [("&" + " word" * 10000, 100)],
    )
