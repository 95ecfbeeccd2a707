"""Test the outputs, failure recovery and idempotency of the profile, news, deal and config jobs."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from sparkrefine.cli import main
from sparkrefine.plans import (
    deals,
    news,
    news_changes,
    news_quality,
    profile_merges,
    profiles,
)
from sparkrefine.plans.column_config import export_configured_tables
from sparkrefine.plans.field_inventory import field_inventory
from sparkrefine.queries import inputs
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.tables import read_table, table_path
from tests.support import odd_tables, plain_results, plain_text
from tests.support.frames import assert_rows
from tests.support.stops import Stopped, get_file_mtimes, inject_failure

LOAD_TIME = inputs.LOAD_TIME
TOUCH_PATCH_TARGET = "sparkrefine.filesystem.touch"

# A synthetic scraped record.
RECORD = {
    "url": "https://firm.example/news/deal-1",
    "headline": "A &amp;amp; B",
    "datePublished": "2024-07-01",
    "text": odd_tables.TEXTS[0],
    "capabilities": ["M&amp;A"],
    "lawyer_link": ["/people/ana"],
    "lawyer_names": [],
}


@pytest.fixture
def odd(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


@pytest.fixture
def written(spark, tmp_path):
    return VersionedOutputs(spark, str(tmp_path)).read


@pytest.fixture
def crawl(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("crawl")
    for _, name, _, body in odd_tables.PROFILE_FILES:
        (crawl_dir / name).write_text(body or "", encoding="utf-8")
    return str(crawl_dir)


def test_profiles_job_quarantines_malformed_and_empty_files_and_resumes(
    spark, crawl, tmp_path, written
):
    with pytest.raises(Stopped), inject_failure(TOUCH_PATCH_TARGET, call=2):
        profiles.run_profiles_job(
            spark, crawl, str(tmp_path), LOAD_TIME, run_id="weekly"
        )
    committed_mtimes = get_file_mtimes(tmp_path / "raw")
    summary_df = profiles.run_profiles_job(
        spark, crawl, str(tmp_path), LOAD_TIME, run_id="weekly"
    )

    invalid_files = odd_tables.PROFILE_FILES[len(odd_tables.VALID_BODIES) :]
    assert_rows(
        summary_df,
        [
            ("raw", 7, 5),
            ("header", 5, 4),
            ("locations", 11, 4),
            ("rejected", len(invalid_files), None),
        ],
    )
    rejected_df = written("rejected").selectExpr(
        "substring_index(file_name, '/', -1)", "body"
    )
    assert_rows(rejected_df, [(name, body or "") for _, name, _, body in invalid_files])
    assert get_file_mtimes(tmp_path / "raw") == committed_mtimes


def test_profiles_job_derives_columns_and_hash_from_explicit_schema(
    spark, tmp_path, written
):
    (tmp_path / "in.json").write_text(
        '[{"id": "p/ana", "photo": {"width": null, "tags": ["a"]}},'
        ' {"id": "ana", "photo": {"width": 9, "tags": ["z"]}}]'
    )
    schema = "id string, desk string, photo struct<tags: array<string>, width: int>"
    main(
        [
            "profiles",
            str(tmp_path / "in.json"),
            "--schema",
            schema,
            "--destination",
            str(tmp_path),
        ]
    )
    assert_rows(
        written("header").drop("syncstartdatetime"),
        [("ana", None, (["z"], 9), plain_text.hash_fields(None, 9))],
    )


def test_field_inventory_traverses_nested_fields_and_keeps_last_duplicate_key(spark):
    bodies = [
        '[{"a": 1, "\\u0061": [[true, true], {"b": null}]}, {"a[].b": null}]',
        '[{"a": NaN}]',
        '[{"a": 1}, 2]',
    ]
    inventory_df = field_inventory(
        spark.createDataFrame(enumerate(bodies), "file_no long, body string")
    )
    counts = [
        ("a", "array", 1, 1),
        ("a[]", "array", 1, 1),
        ("a[]", "object", 1, 1),
        ("a[][]", "boolean", 2, 1),
    ]
    assert_rows(
        inventory_df, [(*row, 1, 0) for row in [*counts, ("a[].b", "null", 2, 2)]]
    )


def test_profiles_job_uses_single_load_timestamp(spark, crawl, tmp_path, written):
    main(["profiles", crawl, "--destination", str(tmp_path)])
    assert (
        len(
            {
                row.syncstartdatetime
                for name in ("raw", "header")
                for row in written(name).collect()
            }
        )
        == 1
    )


def test_merge_headers_writes_only_changes_and_is_idempotent(
    spark, odd, odd_dir, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), profile_merges.HEADER_KEY)
    table.replace_all(profile_merges.headers_from_crawls(odd("profile_crawls")))
    rows_before = table.read().collect()
    crawl_df = inputs.latest_crawl(spark, odd_dir)
    with pytest.raises(Stopped), inject_failure(TOUCH_PATCH_TARGET):
        profile_merges.merge_headers(
            table, profiles.profiles_header(crawl_df, LOAD_TIME)
        )
    assert_rows(table.read(), rows_before)

    merged_rows = (
        profile_merges.merge_headers(
            table, profiles.profiles_header(crawl_df, LOAD_TIME)
        )
        .drop("merge_action")
        .collect()
    )
    assert_rows(
        spark.read.parquet(str(max(tmp_path.glob("*.delta")))).select("id"),
        [("cy",), ("new",)],
    )
    rerun_df = profile_merges.merge_headers(
        table, profiles.profiles_header(crawl_df, datetime(2025, 1, 1))
    )
    assert {row.merge_action for row in rerun_df.collect()} == {"unchanged", "absent"}
    assert_rows(table.read(), merged_rows)


def test_sync_locations_applies_changes_and_is_idempotent(
    spark, odd, odd_dir, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), profile_merges.LOCATION_KEY)
    table.replace_all(profile_merges.locations_from_crawls(odd("profile_crawls")))
    locations_df = profiles.profile_locations(inputs.latest_crawl(spark, odd_dir))
    actions = profile_merges.sync_locations(table, locations_df).collect()
    assert {row.merge_action for row in actions} == {
        "added",
        "kept",
        "removed",
        "untouched",
    }
    assert {
        row.merge_action
        for row in profile_merges.sync_locations(table, locations_df).collect()
    } == {"kept", "untouched"}
    assert_rows(
        table.read(), [row[:2] for row in actions if row.merge_action != "removed"]
    )


def test_builds_news_tables_from_scraped_records(spark):
    url_only_record = dict.fromkeys(RECORD) | {
        "url": "https://firm.example/news/caf%C3%A9"
    }
    clean_df, raw_df, people_df = news.build_news_tables(
        spark, [RECORD, RECORD, url_only_record], "site", LOAD_TIME
    )
    assert raw_df.columns == [
        "headline",
        "datepublished",
        "lawyer_link",
        "text",
        "url",
        "syncstartdatetime",
    ]
    assert raw_df.count() == 3
    assert_rows(
        clean_df.select("id", "headline", "capabilities"),
        [("deal-1", "A & B", ["M&A"]), ("café", None, [])],
    )
    assert_rows(
        people_df.select("article_id", *people_df.columns[-5:]),
        [
            ("deal-1", "/people/ana", "link_html", 1.0, None, None),
            ("deal-1", None, "body_ml", 0.895, "Robert (rj) Vale", "robert rj vale"),
            ("deal-1", None, "body_ml", 0.845, "AB Okafor", "ab okafor"),
        ],
    )
    assert news.news_people(clean_df, min_confidence=0.85).count() == 2


def test_news_job_validates_input_schema_before_writing(spark, odd, tmp_path):
    scrapes_df = odd("news_scrapes")
    record_without_text = {
        name: value for name, value in RECORD.items() if name != "text"
    }
    for invalid_input in (
        scrapes_df.drop("text"),
        scrapes_df.withColumn("text", scrapes_df.scrape_id),
        [record_without_text],
    ):
        with pytest.raises(ValueError, match="text"):
            news.run_news_job(spark, invalid_input, str(tmp_path), "site")
    assert not get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="headline"):
        news.news_raw(scrapes_df.drop("headline"))


def test_news_job_rerun_after_failure_writes_no_duplicates(
    spark, odd, odd_dir, tmp_path
):
    with pytest.raises(Stopped), inject_failure(TOUCH_PATCH_TARGET, call=3):
        main(
            [
                "news",
                table_path(odd_dir, "news_scrapes"),
                "--site",
                "newsroom",
                "--destination",
                str(tmp_path),
            ]
        )
    summary_df = news.run_news_job(
        spark, odd("news_scrapes"), str(tmp_path), "newsroom", LOAD_TIME
    )
    assert_rows(summary_df, plain_results.news_full_run(odd_dir))


def test_merging_stale_or_duplicate_articles_is_a_noop(spark, odd, tmp_path):
    table = KeyedTable(spark, str(tmp_path), news_changes.ARTICLE_KEY)
    scrapes_df = odd("news_scrapes")
    news_changes.merge_scrapes(table, scrapes_df, "site", LOAD_TIME)
    rows_before = table.read().collect()
    for batch_df in scrapes_df, scrapes_df.filter("scrape_id < 5"):
        news_changes.merge_scrapes(table, batch_df, "site", datetime(2025, 1, 1))
    assert_rows(table.read(), rows_before)


def test_rows_with_mismatched_credit_arrays_are_quarantined_or_raise_in_strict_mode(
    odd,
):
    scrapes_df = odd("news_scrapes")
    assert_rows(
        news_quality.uneven_credits(scrapes_df),
        scrapes_df.filter("scrape_id IN (2, 6, 13, 14)").collect(),
    )
    with pytest.raises(PySparkException, match="differ in length"):
        news_quality.credit_pairs(scrapes_df, strict=True).collect()


def test_export_drops_empty_array_columns(odd, tmp_path, written):
    news_quality.export_without_empty_lists(
        {"briefs": odd("deal_briefs")}, str(tmp_path)
    )
    assert_rows(written("briefs"), odd("deal_briefs").drop("lawyer_names").collect())


def test_invalid_fetch_is_quarantined_unchanged_and_does_not_replace_valid_fetch(
    spark, odd, odd_dir, tmp_path, written
):
    main(["deals", table_path(odd_dir, "deal_briefs"), "--destination", str(tmp_path)])
    assert_rows(written("briefs").select("fetch_id"), [(2,)])
    reasons = {3: "bad_type", 4: "bad_type", 5: "no_url", 6: "no_url", 7: "bad_date"}
    invalid_rows = [
        (*row, reasons[row.fetch_id])
        for row in odd("deal_briefs").collect()
        if row.fetch_id in reasons
    ]
    assert_rows(written("quarantine"), invalid_rows)


def test_union_feeds_rejects_mismatched_column_types(spark, odd_dir):
    briefs_df = inputs.briefs(spark, odd_dir)
    with pytest.raises(ValueError, match="record_no"):
        deals.union_feeds(
            inputs.articles(spark, odd_dir),
            briefs_df.withColumn("fetch_id", briefs_df.url),
        )


def test_export_skips_invalid_config_entries_and_deduplicates_columns(
    odd, tmp_path, written
):
    tables = {
        name: odd(name)
        for name in ("listing_rows", "listing_files", "news_scrapes", "deal_briefs")
    }
    export_configured_tables(odd("column_config"), tables, str(tmp_path))
    assert [table_dir.name for table_dir in tmp_path.iterdir()] == ["listing_rows"]
    assert written("listing_rows").columns == ["id", "sales"]
