"""Test that the audited article stream reads each micro-batch once but merges its deliveries sequentially."""

import pytest
from pyspark.errors import StreamingQueryException

from sparkrefine import filesystem
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.tables import read_table
from sparkrefine.streaming import news
from sparkrefine.streaming.files import read_parquet_stream
from sparkrefine.workspace import get_shared_dir
from tests.support.frames import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "articles"), news.SOURCE_KEY)


@pytest.fixture
def deliver(spark, odd_dir, table, tmp_path):
    """Return a function that merges synthetic scrapes as one micro-batch and returns the stream's input row count."""

    def run_batch(*scrapes):
        overrides_df = spark.createDataFrame(
            list(scrapes), "delivery_no int, url string, scrape_id long, text string"
        )
        batch_df = overrides_df.crossJoin(
            read_table(spark, odd_dir, "news_scrapes")
            .limit(1)
            .drop(*overrides_df.columns)
        )
        batch_df.write.parquet(input_dir := str(tmp_path / "inbox"), mode="append")
        writer = news.maintain_audited_articles(
            read_parquet_stream(spark, input_dir, batch_df.schema), table, "newsroom"
        )
        query = (
            writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    return run_batch


def audit(table):
    return news.read_current_articles(table).select(
        "url", "scrape_id", "text", "delivery_no", "n_writes"
    )


def test_batch_with_multiple_deliveries_is_read_once(spark, deliver, table):
    scrapes = [
        (delivery_no, url, delivery_no, "text")
        for delivery_no in (1, 2, 3)
        for url in "ab"
    ]
    assert deliver(*scrapes) == len(scrapes)
    assert_rows(audit(table), [("a", 3, "text", 3, 3), ("b", 3, "text", 3, 3)])
    assert not [
        name
        for name in filesystem.list_directory(spark, get_shared_dir(spark))
        if name.startswith("batch-")
    ]


def test_merges_deliveries_with_nulls_and_duplicates_in_numeric_order(deliver, table):
    deliver(
        *[(9, None, 1, "old"), (9, None, 2, "old"), (10, None, 3, None)],
        *[(9, "", 4, "twice"), (9, "", 4, "twice"), (10, "", 4, "twice")],
        *[
            (9, "a", None, "no id"),
            (10, "a", 5, "id"),
            (9, "b", 6, "id"),
            (10, "b", None, "no id"),
        ],
    )
    expected = [
        (None, 3, None, 10, 2),
        ("", 4, "twice", 9, 1),
        ("a", 5, "id", 10, 2),
        ("b", 6, "id", 9, 1),
    ]
    assert_rows(audit(table), expected)


def test_empty_batch_creates_empty_table(deliver, table):
    deliver()
    assert_rows(audit(table), [])


def test_null_delivery_number_fails_batch_before_any_merge(deliver, table):
    with pytest.raises(StreamingQueryException):
        deliver((1, "a", 1, "text"), (None, "b", 2, "text"))
    assert not table.exists()
