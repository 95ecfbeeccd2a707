"""Each stream must produce the same final table regardless of arrival order, batching or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from sparkrefine.queries import inputs, streams
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.schemas import TABLE_SCHEMAS
from sparkrefine.sources.sinks import read_parquet
from sparkrefine.sources.tables import read_table
from sparkrefine.streaming import deals, news, profiles, sales
from sparkrefine.streaming.files import read_parquet_stream, run_available_now
from tests.support import odd_tables, plain_results
from tests.support.frames import assert_matches_sql, assert_rows
from tests.support.stops import Stopped


class FailOnceAfterCommitTable(KeyedTable):
    """Raise after committing the second upsert but before the stream checkpoints it, forcing a batch replay."""

    n_changes = 0

    def upsert(self, rows, removed_keys=None):
        super().upsert(rows, removed_keys)
        self.n_changes += 1
        if self.n_changes == 2:
            raise Stopped


def write_micro_batches(table_name, input_dir):
    """Shuffle a table's rows into three Parquet files, yielding the batch index after each write."""
    rows = random.Random(7).sample(
        odd_tables.EDGE_CASE_ROWS[table_name],
        len(odd_tables.EDGE_CASE_ROWS[table_name]),
    )
    input_dir.mkdir()
    for batch_index in range(3):
        odd_tables.write_file(
            input_dir / f"{batch_index}.parquet", table_name, rows[batch_index::3]
        )
        yield batch_index


@pytest.fixture
def replayed(spark, tmp_path):
    """Return a function that streams a table in micro-batches, restarting from the checkpoint for each one."""

    def run_stream(table_name, key_columns, build_writer, *args):
        table = FailOnceAfterCommitTable(spark, str(tmp_path / "table"), key_columns)

        def resume_stream():
            stream_df = read_parquet_stream(
                spark, str(tmp_path / "in"), TABLE_SCHEMAS[table_name], batch_bytes=1
            )
            run_available_now(
                build_writer(stream_df, table, *args), str(tmp_path / "checkpoint")
            )

        for batch_index in write_micro_batches(table_name, tmp_path / "in"):
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    resume_stream()
            else:
                resume_stream()
        assert table.n_changes == 4
        return table

    return run_stream


def test_seller_totals_match_reference_after_replay(replayed, odd_dir):
    table = replayed("listing_rows", sales.SELLER_KEY, sales.maintain_seller_totals)
    assert_matches_sql(
        sales.compute_current_ranking(table), streams.STREAM_SELLER_RANKING_SQL, odd_dir
    )


def test_clean_articles_match_reference_after_replay(replayed, odd_dir):
    table = replayed(
        "news_scrapes",
        news.SOURCE_KEY,
        news.maintain_clean_articles,
        "newsroom",
        inputs.LOAD_TIME,
    )
    assert_rows(news.read_current_articles(table), plain_results.news_clean(odd_dir))


def test_writes_are_counted_once_across_mid_batch_failure_and_split_delivery(
    spark, odd_dir, tmp_path
):
    table = FailOnceAfterCommitTable(spark, str(tmp_path / "table"), news.SOURCE_KEY)
    template_df = read_table(spark, odd_dir, "news_scrapes").limit(1)
    schema = template_df.withColumn("delivery_no", lit(0)).schema

    def ingest_scrapes(*scrapes):
        for delivery_no, url, scrape_id in scrapes:
            overrides = {
                "url": lit(url),
                "scrape_id": lit(scrape_id).cast("long"),
                "delivery_no": lit(delivery_no),
            }
            template_df.withColumns(overrides).write.parquet(
                str(tmp_path / "in"), mode="append"
            )
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), schema)
        run_available_now(
            news.maintain_audited_articles(stream_df, table, "newsroom"),
            str(tmp_path / "checkpoint"),
        )

    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_scrapes((1, "a", 2), (1, "b", 9), (2, "a", 3), (2, "b", 1), (3, "a", 4))
    ingest_scrapes((3, "a", 5), (4, "a", 2))
    actual_df = news.read_current_articles(table).select(
        "url", "scrape_id", "delivery_no", "n_writes"
    )
    assert_rows(actual_df, [("a", 5, 3, 3), ("b", 9, 1, 1)])


def test_people_lines_match_reference_after_replay(replayed, odd_dir):
    table = replayed(
        "news_scrapes",
        news.SOURCE_KEY,
        news.maintain_people_lines,
        "newsroom",
        inputs.LOAD_TIME,
    )
    assert_rows(
        news.read_current_people_lines(table), plain_results.news_people_rules(odd_dir)
    )


def test_profile_changes_match_reference_after_replay(replayed, odd_dir):
    table = replayed(
        "profile_crawls", profiles.PROFILE_KEY, profiles.maintain_profile_changes
    )
    assert_matches_sql(
        profiles.read_current_profile_changes(table),
        streams.STREAM_PROFILE_CHANGES_SQL,
        odd_dir,
    )


def test_deal_type_counts_match_reference_after_replay(replayed, odd_dir):
    table = replayed("deal_briefs", deals.DAY_KEY, deals.maintain_type_counts)
    assert_matches_sql(table.read(), streams.STREAM_DEAL_TYPE_MONITOR_SQL, odd_dir)


def test_stream_reads_raw_table_from_directory(spark, odd_dir, tmp_path):
    list(write_micro_batches("deal_briefs", tmp_path / "deal_briefs.parquet"))
    daily_counts_df = streams.stream_deal_type_monitor(spark, str(tmp_path))
    assert_matches_sql(daily_counts_df, streams.STREAM_DEAL_TYPE_MONITOR_SQL, odd_dir)


def test_facts_are_appended_exactly_once(spark, odd_dir, tmp_path):
    listings_df, files_df = (
        read_table(spark, odd_dir, name) for name in ("listing_rows", "listing_files")
    )
    for _ in write_micro_batches("listing_rows", tmp_path / "in"):
        facts_df = sales.build_monthly_facts(
            read_parquet_stream(spark, str(tmp_path / "in"), listings_df.schema),
            files_df,
        )
        for _ in range(2):
            run_available_now(
                sales.append_facts(facts_df, str(tmp_path / "facts")),
                str(tmp_path / "checkpoint"),
            )
    assert_rows(
        read_parquet(spark, str(tmp_path / "facts"), facts_df.schema),
        sales.build_monthly_facts(listings_df, files_df).collect(),
    )
    assert (tmp_path / "facts/year=2024/month=07").is_dir()
