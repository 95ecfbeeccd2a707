import hashlib
import json
import random
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import StructType

from sparkrefine.sources.json_documents import (
    list_empty_documents,
    scan_json,
    parse_records_strict,
)
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.sources.parquet import scan_dated_files, scan_parquet
from sparkrefine.sources.records import from_records, from_rows
from sparkrefine.sources.sinks import read_parquet, write_csv, write_partitioned
from sparkrefine.workspace import materialize, get_shared_dir
from tests.support.frames import assert_rows, evaluate_expression
from tests.support.stops import Stopped, get_file_mtimes, inject_failure


@pytest.fixture
def drifting_files(tmp_path):
    (tmp_path / "parts").mkdir()
    paths = [tmp_path / "día 1+%.parquet", tmp_path / "parts" / "one.parquet"]
    pq.write_table(pa.table({"Id": [1], "title": ["lamp"]}), paths[0])
    pq.write_table(pa.table({"sales": [4], "id": [2]}), paths[1])
    return str(paths[0]), str(paths[1].parent)


def test_scan_parquet_merges_schemas_by_column_name(spark, drifting_files):
    assert_rows(
        scan_parquet(spark, drifting_files).select("id", "title", "sales"),
        [(1, "lamp", None), (2, None, 4)],
    )


def test_scan_dated_files_assigns_supplied_dates_to_files_and_directories(
    spark, drifting_files
):
    file_path, dir_path = drifting_files
    schema = StructType.fromDDL("id bigint, rating double")
    dated_df = scan_dated_files(
        spark, {file_path: "20240701", f"file://{dir_path}/": "20240802"}, schema
    )
    assert_rows(dated_df, [(1, None, date(2024, 7, 1)), (2, None, date(2024, 8, 2))])
    assert_rows(scan_dated_files(spark, {}, schema), [])


def test_scan_json_reads_multiline_documents(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[\n {"tags": ["x", null], "id": 1, "rate": 2, "open": true},\n {"other": 0}\n]'
    )
    schema = StructType.fromDDL("id int, tags array<string>, rate double, open boolean")
    assert_rows(
        scan_json(spark, str(tmp_path), schema),
        [(1, ["x", None], 2.0, True), (None,) * 4],
    )
    assert_rows(
        scan_json(spark, str(tmp_path)).select("id", "other"), [(1, None), (None, 0)]
    )


def test_malformed_json_error_includes_file_name(spark, tmp_path):
    (tmp_path / "flawed.json").write_text('[{"id": "one"}]')
    with pytest.raises(PySparkException, match="flawed.json"):
        scan_json(spark, str(tmp_path), StructType.fromDDL("id int")).collect()


@pytest.mark.parametrize("fields", ["id int", None])
def test_empty_json_error_includes_file_name(spark, tmp_path, fields):
    (tmp_path / "día 1+%.json").write_text('[{"id": 1}]')
    (tmp_path / "void.json").touch()
    with pytest.raises(ValueError, match="void.json"):
        scan_json(spark, str(tmp_path), fields and StructType.fromDDL(fields))
    assert list_empty_documents(spark, str(tmp_path)).count() == 1


def test_strict_parsing_validates_nested_fields(spark):
    schema = StructType.fromDDL(
        "photo struct<width int, formats array<string>>, posts array<struct<year int>>"
    )
    valid_cases = {
        '[{"photo": {"width": 3, "formats": ["png", null], "other": {"width": "x"}}}]': [
            ((3, ["png", None]), None)
        ],
        '[{"photo": {}, "posts": [{"year": 1}, null]}, {"photo": null}]': [
            ((None, None), [(1,), None]),
            (None, None),
        ],
    }
    photos = [
        '"x"',
        '""',
        "[]",
        "3",
        '{"width": "3"}',
        '{"width": 3.5}',
        '{"width": 3000000000}',
        '{"formats": [1]}',
    ]
    invalid_bodies = [f'[{{"photo": {photo}}}]' for photo in photos] + [
        '[{"posts": [{"year": "1"}]}]',
        '[{"posts": {}}]',
    ]
    actual = evaluate_expression(
        spark,
        lambda body: parse_records_strict(body, schema),
        [*valid_cases, *invalid_bodies],
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_bodies)]


def expected_records(body):
    def is_nullable_string(value):
        return value is None or isinstance(value, str)

    def matches_schema(name, year, tags):
        is_valid_year = year is None or (type(year) is int and -(2**31) <= year < 2**31)
        return (
            is_nullable_string(name)
            and is_valid_year
            and (
                tags is None
                or (type(tags) is list and all(map(is_nullable_string, tags)))
            )
        )

    try:
        document = json.loads(body)
        records = [(item.get("a"), item.get("n"), item.get("t")) for item in document]
    except (ValueError, TypeError, AttributeError):
        return None
    return (
        records
        if type(document) is list and all(matches_schema(*record) for record in records)
        else None
    )


def test_strict_parsing_matches_reference_on_fuzzed_documents(spark):
    rng = random.Random(8)
    tokens = '[ { "a" : "x" , "n" : 7 , "t" : [ "y" , null ] } , { "other" : { "a" : 1 } } ]'.split()
    replacements = [
        *tokens,
        "",
        "",
        " ",
        "\n",
        '""',
        "[]",
        "{}",
        "true",
        "1.0",
        "1e2",
        "-",
        "0",
        "99999999999",
        "//",
    ]

    def mutate_document():
        parts = list(tokens)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(parts) + 1)
            parts[index : index + rng.choice([0, 1, 1, 1, 5])] = [
                rng.choice(replacements)
            ]
        return "".join(parts)

    bodies = sorted({mutate_document() for _ in range(8000)})
    schema = StructType.fromDDL("a string, n int, t array<string>")
    actual = evaluate_expression(
        spark, lambda body: parse_records_strict(body, schema), bodies
    )
    assert [
        body
        for body, records in zip(bodies, actual)
        if records != expected_records(body)
    ] == []


def test_from_records_accepts_row_or_column_oriented_input(spark):
    row_oriented_df = from_records(
        spark, [{"url": "a", "tags": []}, {"n": 2, "url": None, "note": None}]
    )
    column_oriented_df = from_records(
        spark,
        {"url": ["a", None], "tags": [[], None], "n": [None, 2], "note": [None, None]},
    )
    for df in row_oriented_df, column_oriented_df:
        assert df.dtypes == [
            ("url", "string"),
            ("tags", "array<string>"),
            ("n", "bigint"),
            ("note", "string"),
        ]
        assert_rows(df, [("a", [], None, None), (None, None, 2, None)])


def test_from_records_applies_explicit_schema(spark):
    schema = StructType.fromDDL("datepublished string, tags array<string>")
    assert (
        from_records(spark, [{"datePublished": "x", "tags": None}], schema).schema
        == schema
    )
    assert from_records(spark, [], schema).schema == schema
    with pytest.raises(ValueError, match="tags"):
        from_records(spark, [{"tags": "no list"}], schema)


def test_from_rows_enforces_schema(spark):
    schema = StructType.fromDDL("belnr string not null, number int")
    assert_rows(from_rows(spark, [("007", None)], schema), [("007", None)])
    with pytest.raises(ValueError, match="belnr"):
        from_rows(spark, [(None, 1)], schema)


def test_write_csv_omits_header_and_does_not_overwrite(spark, tmp_path):
    write_csv(spark.sql("SELECT 7 AS id, 1.50 AS revenue"), str(tmp_path / "out"))
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == ["7,1.50\n"]
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path / "out"))
    assert get_file_mtimes(tmp_path) == mtimes_before


CSV_TEXTS = st.none() | st.lists(
    st.sampled_from([*'\r\n"\\, #Né\0', "\r\n", '""', r"\N"]), max_size=5
).map("".join)


@pytest.mark.parametrize("schema", ["memo string", "memo string, n int, note string"])
@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@given(memos=st.lists(CSV_TEXTS, min_size=30, max_size=100), header=st.booleans())
@example(
    memos=[
        "a\r\nb",
        "x",
        "\r",
        "\n",
        '"',
        "\\",
        '\\"',
        "",
        None,
        None,
        " ",
        r"\N",
        r"\\N",
        "\0",
    ],
    header=False,
)
def test_csv_round_trip_preserves_all_rows(
    spark, tmp_path_factory, schema, memos, header
):
    n_columns = len(schema.split(","))
    rows = [
        (memo, index % 3 or None, memos[-index])[:n_columns]
        for index, memo in enumerate(memos)
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    assert_rows(
        write_csv(df, str(tmp_path_factory.mktemp("csv") / "out"), header), rows
    )


def test_csv_round_trip_preserves_nulls_in_single_numeric_column(spark, tmp_path):
    assert_rows(
        write_csv(
            spark.sql("SELECT explode(array(1, NULL, 2))"), str(tmp_path / "out")
        ),
        zip([1, None, 2]),
    )


def test_write_partitioned_supports_static_and_dynamic_overwrite(spark, tmp_path):
    def write_and_read(rows, **options):
        df = spark.createDataFrame(rows, "month string, n int")
        write_partitioned(df, str(tmp_path), ["month"], **options)
        return read_parquet(spark, str(tmp_path), df.schema)

    assert_rows(write_and_read([("07", 1), (None, 2)]), [("07", 1), (None, 2)])
    assert_rows(write_and_read([("07", 3)], only_present=True), [("07", 3), (None, 2)])
    assert_rows(write_and_read([("08", 4)]), [("08", 4)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], check_every=3), {}
    changes = [
        ({"a": 1, None: 1}, []),
        ({"b": 2}, ["a"]),
        ({"a": 3, None: 3}, []),
        ({}, ["b"]),
        ({"b": 5}, [None]),
    ]
    for upserts, deleted_keys in changes:
        table.upsert(
            spark.createDataFrame(upserts.items(), "key string, n int"),
            spark.createDataFrame(zip(deleted_keys), "key string"),
        )
        expected = {
            key: n for key, n in (expected | upserts).items() if key not in deleted_keys
        }
        assert_rows(table.read(), expected.items())
    assert len(list(tmp_path.glob("*.snapshot"))) == 2


def test_keyed_table_prunes_buckets_and_compacts_small_deltas(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], check_every=3, bucket_bytes=100_000
    )
    table.upsert(spark.range(50_000).selectExpr("id", "md5(string(id)) AS value"))
    for i in range(14):
        updates_df = spark.sql(f"SELECT {i % 10}L AS id, '{i}' AS value")
        table.upsert(updates_df, removed_keys=spark.range(100 + i, 101 + i))

    def get_input_dirs(df):
        return {
            file.removeprefix(tmp_path.as_uri()).split("/")[1]
            for file in df.inputFiles()
        }

    def get_input_buckets(df):
        return {file.split("/")[-2] for file in df.inputFiles() if "_bucket=" in file}

    matched_df = table.stored_for(spark.sql("SELECT explode(array(3, 100, 777)) AS id"))
    assert_rows(matched_df, [(3, "13"), (777, hashlib.md5(b"777").hexdigest())])
    assert (
        len(get_input_buckets(matched_df)) <= 3
        and len(get_input_buckets(table.read())) >= 16
    )
    assert (
        len(get_input_dirs(table.read())) == 5 and table.read().count() == 50_000 - 14
    )


def test_uncommitted_upsert_is_invisible_and_does_not_block_later_writes(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(spark.range(1))
    with pytest.raises(Stopped), inject_failure("sparkrefine.filesystem.touch"):
        table.upsert(spark.range(5, 7))
    assert_rows(table.read(), [(0,)])
    table.upsert(spark.range(2))
    assert_rows(table.read(), [(0,), (1,)])


def test_keyed_table_rejects_schema_mismatch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.sql("SELECT 1 AS id, 'x' AS name"))
    with pytest.raises(ValueError, match="name"):
        table.upsert(spark.sql("SELECT 2 AS id, 7 AS name"))
    assert_rows(table.read(), [(1, "x")])


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert (spark.conf.get("spark.checkpoint.dir", None) or "").removeprefix(
        "file:"
    ).lstrip("/") in shared_dir
    assert all(
        shared_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
