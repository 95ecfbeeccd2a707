"""Test the physical plan properties that the jobs need to scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, replace, spark_partition_id

from sparkrefine.operators.people import extract_people
from sparkrefine.operators.relational import lookup, salted_lookup
from sparkrefine.plans.lawyers import links_to_profiles, office_coverage
from sparkrefine.plans.name_matching import reconcile_sources
from sparkrefine.plans.sales_loads import facts_for_files
from sparkrefine.queries import inputs
from sparkrefine.sources.sinks import write_partitioned
from sparkrefine.sources.tables import read_table
from sparkrefine.workspace import materialize
from tests.support.catalogue import QUERIES
from tests.support.frames import get_physical_plan


@pytest.fixture
def plan(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return lambda name: get_physical_plan(QUERIES[name](spark, odd_dir))


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame skewed on one key, with size thresholds set so that only that key's partition exceeds them."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    return materialize(
        spark.range(0, 100_000, 1, 8).selectExpr(
            "id", "if(id % 5 = 0, id % 101, 0) AS key"
        ),
        "hot",
    )


def test_filters_and_projections_are_pushed_down(plan):
    assert "Not(EqualTo(title,))" in plan("units_by_title")
    assert "ReadSchema: struct<title:string,sales:int>" in plan("units_by_title")


def test_file_id_filter_is_pushed_down_when_loading_few_files(spark, odd_dir):
    rows_df, files_df = (
        read_table(spark, odd_dir, name) for name in ("listing_rows", "listing_files")
    )
    assert "In(file_id, [1,2])" in get_physical_plan(
        facts_for_files(rows_df, files_df.filter("batch_day = '20240603'"))
    )


@pytest.mark.parametrize(
    "name",
    ["article_links_to_profiles", "capability_monthly_trend", "news_key_collisions"],
)
def test_clean_article_reports_prune_text_column(plan, name):
    assert "text:string" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["news_clean", "profiles_header", "top_titles_per_seller", "profile_history"],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "n_calls"),
    [
        ("profiles_header", 0),
        ("extract_people_lists", 0),
        ("prepare_article_text", 1),
        ("article_links_to_profiles", 1),
        ("news_key_collisions", 1),
        ("office_capability_coverage", 2),
        ("capability_monthly_trend", 3),
        ("credited_names_to_profiles", 3),
        ("people_source_reconcile", 5),
        ("news_edit_history", 6),
        ("news_clean", 7),
        ("news_people_rules", 7),
    ],
)
def test_decode_udfs_run_at_most_once_per_value_per_step(plan, name, n_calls):
    assert len(re.findall(r"decode_(?:texts|lists)\(", plan(name))) == n_calls


@pytest.mark.parametrize(
    "name",
    ["news_people_rules", "resolve_aliases", "extract_people_lists", "score_mentions"],
)
def test_name_rules_are_evaluated_once(plan, name):
    assert plan(name).count("[A-Za-z.]{1,10}") == 1


@pytest.mark.parametrize(
    "name", ["news_people_rules", "people_source_reconcile", "prepare_article_text"]
)
def test_text_is_normalized_once(plan, name):
    assert plan(name).count(r"\n\n+") == 1


@pytest.mark.parametrize("name", ["profiles_header", "profile_location_lines"])
def test_documents_are_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_extract_people_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(
        extract_people(read_table(spark, odd_dir, "news_scrapes"), "text")
    )


def test_lookup_against_aggregate_uses_skew_join(hot_rows):
    joined_df = (
        lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_salted_lookup_distributes_hot_key_without_aqe(hot_rows, configure):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    joined_df = salted_lookup(
        hot_rows, hot_rows.groupBy("key").count(), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        n_rows
        for _, n_rows in joined_df.groupBy(spark_partition_id())
        .agg(count("count"))
        .collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 15_000


@pytest.mark.parametrize(
    "report", [links_to_profiles, office_coverage, reconcile_sources]
)
def test_hot_lawyer_key_uses_skew_join_unless_profiles_can_be_broadcast(
    spark, data_root, hot_rows, configure, report
):
    articles_df = hot_rows.selectExpr(
        "id AS scrape_id",
        "array(string(key)) AS lawyer_link",
        "array('Tax') AS capabilities",
        "'' AS text",
    )
    profiles_df = inputs.profiles(spark, f"{data_root}/sf0.001")
    profiles_df = profiles_df.withColumn(
        "id", replace("id", lit(profiles_df.first().id), lit("0"))
    )

    def get_executed_plan():
        result_df = report(articles_df, profiles_df)
        assert result_df.collect()
        return get_physical_plan(result_df)

    assert "skew=true" in get_executed_plan()
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "100k"})
    assert "BroadcastHashJoin" in get_executed_plan()


def test_partitioned_write_splits_only_the_skewed_shuffle_partition(hot_rows, tmp_path):
    write_partitioned(hot_rows, str(tmp_path), ["key"])
    assert len(list(tmp_path.glob("key=0/*.parquet"))) > 1
    other_partition_keys = (
        hot_rows.select("key")
        .distinct()
        .filter("pmod(hash(key), 8) <> pmod(hash(0L), 8)")
        .collect()
    )
    assert {
        len(list(tmp_path.glob(f"key={key}/*.parquet")))
        for (key,) in other_partition_keys
    } == {1}
