from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from sparkrefine.operators import arrays, checks, columns, dates, hashing, relational
from sparkrefine.operators.text import decode_string_columns
from sparkrefine.plans.column_config import check_config, select_from_config
from sparkrefine.plans.profiles import explode_list_columns
from sparkrefine.sources.schemas import TABLE_SCHEMAS
from tests.support.frames import assert_rows
from tests.support.plain_text import hash_fields


def test_operators_support_dots_in_column_names(spark):
    df = spark.createDataFrame(
        [("%41", None, ["x"])], "`desk.phone` string, `a.n` int, `a.list` array<string>"
    )
    assert_rows(columns.select_columns(df, ["Desk.Phone"]), [("%41",)])
    assert_rows(decode_string_columns(columns.fill_defaults(df)), [("A", 0, ["x"])])
    assert_rows(arrays.explode_array(df, "a.list"), [("%41", None, "x")])
    assert columns.drop_array_columns(df).columns == ["desk.phone", "a.n"]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="fax"):
        columns.select_columns(spark.range(1), ["id", "fax"])
    with pytest.raises(ValueError, match="fax"):
        columns.reshape_columns(spark.range(1), rename={"fax": "phone"})


def test_missing_and_non_array_columns_are_skipped(spark):
    df = spark.createDataFrame(
        [(1, "x", ["A!"])], "id int, name string, tags array<string>"
    )
    assert columns.select_keys_and_array(df, ["id"], "name", "gone").columns == ["id"]
    assert_rows(
        explode_list_columns(df, ["id"], ["name", "gone", "tags"]),
        [(1, "tags", 1, "A!", "a")],
    )
    assert_rows(explode_list_columns(df, ["id"], ["gone"]), [])


def test_drop_empty_array_columns_keeps_arrays_with_null_elements(spark):
    df = spark.createDataFrame(
        [(1, [None], []), (2, None, None)], "id int, a array<int>, b array<int>"
    )
    assert arrays.drop_empty_array_columns(df).columns == ["id", "a"]
    assert arrays.drop_empty_array_columns(df.limit(0)).columns == ["id"]
    assert_rows(arrays.array_element_counts(df), [("a", 1), ("b", 0)])
    assert_rows(arrays.array_element_counts(df.select("id")), [])


def test_explode_aligned_rejects_mismatched_array_lengths(spark):
    df = spark.createDataFrame([([1, 2], ["x"])], "a array<int>, b array<string>")
    with pytest.raises(PySparkException, match="differ in length"):
        arrays.explode_aligned(df, ["a", "b"]).collect()


def test_filter_by_score_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [([(0.845,), (0.844,), (None,)],)], "people array<struct<confidence: double>>"
    )
    assert_rows(arrays.filter_by_score(df, "people", 0.845), [([(0.845,)],)])
    assert arrays.filter_by_score(df, "people", 0) is df


def test_strict_date_parsing_accepts_null_and_rejects_invalid_dates(spark):
    df = spark.createDataFrame([("2024-2-29",), (None,), ("2024-02-30",)], "day string")
    valid_df = df.filter(~col("day").eqNullSafe("2024-02-30"))
    assert_rows(dates.parse_date(valid_df, "day"), [(date(2024, 2, 29),), (None,)])
    assert_rows(
        dates.parse_date_as(valid_df, "day", "on"),
        [("2024-2-29", date(2024, 2, 29)), (None, None)],
    )
    with pytest.raises(PySparkException, match="2024-02-30"):
        dates.parse_date(df, "day").collect()


def test_stamp_sync_time_adds_single_utc_timestamp(spark):
    tokyo_time = datetime(2024, 7, 8, 9, tzinfo=timezone(timedelta(hours=9)))
    assert_rows(
        dates.stamp_sync_time(spark.range(1), tokyo_time), [(0, datetime(2024, 7, 8))]
    )
    (sync_time,) = {
        row.syncstartdatetime
        for row in dates.stamp_sync_time(spark.range(100)).collect()
    }
    assert abs(sync_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_key_and_payload_hashes_cover_complementary_columns_in_schema_order(spark):
    schema = "url string, name string, tags array<string>, id int"
    df = spark.createDataFrame([("u", None, ["b", "a", "b"], 7)], schema)
    assert hashing.key_hash(
        df, ["ID", "url", "absent"]
    ).first().hash_cols == hash_fields("u", 7)
    assert hashing.add_payload_hash(
        df, ["ID", "url", "absent"]
    ).first().hash_cols == hash_fields("", "b,a")


@pytest.mark.parametrize("partitions", [1, 7])
def test_dedupe_by_key_keeps_same_row_regardless_of_partitioning(spark, partitions):
    rows = [
        ("k", None, 0),
        ("k", "b", 1),
        ("k", "a", 9),
        (None, "z", 1),
        (None, "y", 2),
    ]
    df = spark.createDataFrame(rows, "key string, a string, b int").repartition(
        partitions
    )
    assert_rows(relational.dedupe_by_key(df, ["key"]), [("k", "a", 9), (None, "y", 2)])
    assert_rows(relational.dedupe_by_key(df.select("key"), ["key"]), [("k",), (None,)])


def test_union_evolving_aligns_columns_by_name_and_widens_numeric_types(spark):
    dfs = [
        spark.sql(f"SELECT {row}")
        for row in ("1 AS Id, 'x' AS a", "2 AS b, 2L AS id", "3 AS ID")
    ]
    assert_rows(
        relational.union_evolving(dfs), [(1, "x", None), (2, None, 2), (3, None, None)]
    )
    with pytest.raises(ValueError, match="id"):
        relational.union_evolving([*dfs, spark.sql("SELECT 'four' AS id")])


@pytest.mark.parametrize("other", ["1L AS id", "1 AS key", "1 AS id, 2 AS more"])
def test_union_strict_rejects_schema_mismatch(spark, other):
    with pytest.raises(ValueError, match="differ"):
        relational.union_strict(
            [spark.sql("SELECT 1 AS id"), spark.sql(f"SELECT {other}")]
        )


def test_fail_on_nulls_raises_even_if_column_is_not_selected(spark):
    df = spark.createDataFrame([(None, 1)], "belnr string, number int")
    with pytest.raises(PySparkException, match="belnr must not be null"):
        checks.fail_on_nulls(df, "belnr").select("number").collect()


@pytest.mark.parametrize(
    ("entries", "message"),
    [
        ([("other", ["id"])], "no entry for table ledger"),
        (
            [("ledger", ["id"]), ("ledger", ["ID"])],
            "differing entries for table ledger",
        ),
        ([("ledger", [])], "no columns for table ledger"),
        ([("ledger", None)], "no columns for table ledger"),
        ([("ledger", ["id", "fax"])], "fax"),
        ([("ledger", [None])], "None"),
        ([("ledger", ["id"]), (None, ["id"])], "table_name is null"),
    ],
)
def test_invalid_config_entry_raises_descriptive_error(spark, entries, message):
    with pytest.raises(ValueError, match=message):
        select_from_config(
            spark.range(1),
            spark.createDataFrame(entries, TABLE_SCHEMAS["column_config"]),
            "ledger",
        )


def test_check_config_rejects_null_table_name(spark):
    config_df = spark.createDataFrame([(None, ["id"])], TABLE_SCHEMAS["column_config"])
    with pytest.raises(PySparkException, match="table_name must not be null"):
        check_config(config_df, {"ledger": spark.range(1)}).collect()
