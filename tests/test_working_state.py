"""Tests that operators preserve user columns regardless of name and that intermediate tables are cleaned up."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import create_map, lit

import sparkrefine
from sparkrefine.operators import arrays, ordering, people, relational, text
from sparkrefine.operators.columns import column
from sparkrefine.operators.components import component_roots
from sparkrefine.plans.news import build_news_tables
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.tables import read_table
from sparkrefine.workspace import materialize, get_shared_dir, table_lifetime
from tests.support.frames import assert_rows
from tests.support.stops import Stopped, get_file_mtimes

PACKAGE_SOURCE_CODE = "".join(
    file.read_text() for file in Path(sparkrefine.__file__).parent.rglob("*.py")
)
INTERNAL_COLUMN_NAMES = sorted(
    {
        *re.findall(r'"(_[a-z_]*[a-z])"', PACKAGE_SOURCE_CODE),
        "_other_key_0",
        "flat_text",
    }
)
COLLIDING_COLUMN_NAMES = [
    *(name.upper() for name in INTERNAL_COLUMN_NAMES),
    *(f"{name}_" for name in INTERNAL_COLUMN_NAMES),
]

OPERATORS = {
    "dedupe_by_key": lambda df: relational.dedupe_by_key(df, ["key"]),
    "lookup": lambda df: relational.lookup(df, df.groupBy("key").count(), ["key"]),
    "salted_lookup": lambda df: relational.salted_lookup(
        df, df.groupBy("key").count(), ["key"], ["id"]
    ),
    "rank_globally": lambda df: ordering.rank_globally(
        df, "key", ["id"], running_total="total"
    ),
    "rank_within": lambda df: ordering.rank_within(df, ["key"], "id", []),
    "with_previous": lambda df: ordering.with_previous(df, ["key"], "id", ["id"]),
    "explode_array": lambda df: arrays.explode_array(df, "tags", position="n"),
    "explode_aligned": lambda df: arrays.explode_aligned(
        df, ["tags", "spans"], position="n"
    ),
    "prepare_text": lambda df: text.prepare_text(df, "text"),
    "nickname_mentions": lambda df: people.nickname_mentions(df, "text"),
    "flag_role_context": lambda df: people.flag_role_context(df, "text", "spans"),
    "extract_people": lambda df: people.extract_people(df, "text"),
}


@pytest.fixture
def stored_files(spark):
    return lambda: get_file_mtimes(
        Path(get_shared_dir(spark).removeprefix("file:"))
    ).keys()


@pytest.mark.parametrize("name", OPERATORS)
def test_colliding_and_map_columns_pass_through_without_affecting_results(spark, name):
    base_df = spark.range(0, 3, 1, 1).selectExpr(
        "id",
        "id % 2 AS key",
        "array('a') AS tags",
        "'Partner Ana (AV) Vorn &amp;\nteam.' AS text",
        "array(named_struct('start_char', 8, 'end_char', 11)) AS spans",
    )
    extra_cols = {col_name: lit(col_name) for col_name in COLLIDING_COLUMN_NAMES} | {
        "a.map": create_map(lit("k"), "id")
    }
    actual_df = OPERATORS[name](base_df.withColumns(extra_cols))
    expected_df = OPERATORS[name](base_df)
    assert sorted(actual_df.columns) == sorted([*expected_df.columns, *extra_cols])
    expected_rows = [
        (*row, row.id, *COLLIDING_COLUMN_NAMES) for row in expected_df.collect()
    ]
    assert expected_rows
    assert_rows(
        actual_df.select(
            *expected_df.columns, column("a.map")["k"], *COLLIDING_COLUMN_NAMES
        ),
        expected_rows,
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_dedupe_is_deterministic_across_types_and_partitioning(spark, n_partitions):
    value_exprs = [
        "if(id % 2 = 0, map('b', -id, 'a', id), map('a', id, 'b', -id))",
        "array(named_struct('inner', map(1, map('deep', id))))",
        'parse_json(format_string(if(id % 2 = 0, \'{"b": 0, "a": %d}\', \'{"a": %d, "b": 0}\'), id))',
        "make_interval(0, 0, 0, int(id))",
    ]
    ids_df = (
        spark.range(3 * 4, 9 * 4)
        .selectExpr("id % 4 AS kind", "id div 4 AS id")
        .repartition(n_partitions)
    )
    key_expr = "if(id % 3 = 0, map('x', kind, 'y', 0), map('y', 0, 'x', kind)) AS key"
    per_kind_exprs = (
        f"if(kind = {kind} AND id > 3, {expr}, NULL) AS v{kind}"
        for kind, expr in enumerate(value_exprs)
    )
    df = ids_df.selectExpr(key_expr, *per_kind_exprs, "*")
    deduped_df = relational.dedupe_by_key(df, ["KEY"])
    assert deduped_df.schema == df.schema
    assert_rows(deduped_df.select("kind", "id"), [(kind, 4) for kind in range(4)])
    assert relational.dedupe_by_key(df.select("key"), ["key"]).count() == 4


def test_keyed_table_rejects_reserved_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="_removed"):
        KeyedTable(spark, str(tmp_path), ["id"]).upsert(
            spark.sql("SELECT 1 AS id, true AS _Removed")
        )


def test_table_lifetime_deletes_intermediate_tables_on_exit(
    spark, odd_dir, stored_files
):
    files_before = stored_files()
    scrapes_df = read_table(spark, odd_dir, "news_scrapes")
    with table_lifetime(spark):
        ranked_df = ordering.rank_globally(spark.range(3), "id", [])
        assert_rows(ranked_df, [(2, 1), (1, 2), (0, 3)])
        assert (
            build_news_tables(
                spark, scrapes_df, "site", datetime(2024, 7, 8)
            ).clean.count()
            > 0
        )
        assert stored_files() > files_before
    assert stored_files() == files_before
    with pytest.raises((PySparkException, Py4JJavaError), match="FILE_NOT_EXIST"):
        ranked_df.collect()


def test_retained_table_outlives_inner_scope_and_is_deleted_on_outer_scope_error(
    spark, stored_files
):
    files_before = stored_files()
    with pytest.raises(Stopped), table_lifetime(spark):
        with table_lifetime(spark) as retain:
            retained_df = retain(materialize(spark.range(2), "numbers"))
        assert_rows(retained_df, [(0,), (1,)])
        raise Stopped
    assert stored_files() == files_before


def test_component_roots_retains_only_final_table(spark, stored_files):
    files_before = stored_files()
    assert_rows(
        component_roots(spark.range(8).selectExpr("id", "id + 1")),
        [(node, 0) for node in range(1, 9)],
    )
    assert len({file.parent for file in stored_files() - files_before}) == 1
