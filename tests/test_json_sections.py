"""Test splitting large JSON arrays across tasks. All documents are synthetic, and some are deliberately malformed."""

import gzip
import json
import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import octet_length, spark_partition_id, substring_index
from pyspark.sql.types import StructType

from sparkrefine.plans.profiles import run_profiles_job
from sparkrefine.sources.json_documents import scan_json
from sparkrefine.sources.json_sections import read_sections
from sparkrefine.sources.outputs import VersionedOutputs
from tests.support.frames import assert_rows

SCHEMA = StructType().add("id", "string").add("n", "integer")
SPECIAL_JSON_FRAGMENTS = [
    '"',
    "\\",
    "\\" * 40,
    '\\"',
    ",",
    "},{",
    "]",
    "[",
    "{",
    "}",
    "é",
    "李",
    "📎",
    "\n",
    "a",
]


def generate_json_array(seed, n_records):
    """Generate a JSON array with mixed formatting, nested unknown fields and JSON delimiters inside strings."""
    rng = random.Random(seed)

    def random_string():
        return "".join(rng.choices(SPECIAL_JSON_FRAGMENTS, k=rng.randrange(6)))

    def make_record(n):
        fields = {
            "id": random_string(),
            "n": n,
            f"other {random_string()}": [{"deep": [[random_string(), 1], {}]}]
            * rng.randrange(3),
        }
        return json.dumps(
            fields, ensure_ascii=rng.random() < 0.3, indent=rng.choice([None, None, 1])
        )

    padding = " " * rng.choice([0, 50])
    separator = rng.choice([",", " ,\r\n"])
    return f"{padding}[{separator.join(map(make_record, range(n_records)))}]\n"


def records_of(text):
    """Parse a JSON array into (id, n) rows, or return None if it is malformed or does not match the schema."""
    try:
        document = json.loads(text)
        rows = [(record.get("id"), record.get("n")) for record in document]
    except (ValueError, TypeError, AttributeError):
        return None
    matches_schema = all(
        type(key) in (str, type(None)) and type(n) in (int, type(None))
        for key, n in rows
    )
    return rows if matches_schema and type(document) is list else None


@pytest.mark.parametrize("schema", [SCHEMA, None], ids=["declared", "inferred"])
def test_large_file_is_split_across_tasks_and_fails_on_late_malformed_record(
    spark, tmp_path, schema
):
    text = generate_json_array(1, 6000)
    file = tmp_path / "día 1+%.json"
    file.write_bytes(text.encode())
    assert_rows(scan_json(spark, str(file), schema).select("id", "n"), records_of(text))
    sections = (
        read_sections(spark, str(file))
        .select(spark_partition_id(), octet_length("body"))
        .collect()
    )
    assert (
        len(dict(sections)) >= 4 and max(size for _, size in sections) < len(text) / 4
    )

    (tmp_path / "late.json").write_bytes(
        text.replace('"n": 5990', '"n": 59 90').encode()
    )
    with pytest.raises(PySparkException, match="late.json, from byte [1-9]"):
        scan_json(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize("section_bytes", [1, 37])
def test_document_is_fully_loaded_in_order_or_rejected_for_any_split_boundary(
    spark, tmp_path, section_bytes
):
    rng = random.Random(section_bytes)

    def corrupt(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos] + rng.choice(["", *'",[]{}\\']) + text[pos + rng.randrange(2) :]
        )

    edge_cases = [
        "[]",
        "[ ,]",
        "[{},]",
        "[,{}]",
        "[{},,{}]",
        "[{},{}",
        "[{},{}],",
        "[{},{}] [{},{}]",
        '{"n":1,"id":""}',
    ]
    valid_texts = [
        generate_json_array(seed, seed % 7) for seed in range(4 + section_bytes)
    ]
    texts = [*edge_cases, *valid_texts, *map(corrupt, valid_texts * 3)]
    (tmp_path / "in").mkdir()
    for file_id, text in enumerate(texts):
        (tmp_path / "in" / str(file_id)).write_bytes(text.encode())
    options = {"schema": SCHEMA, "numbered": True, "section_bytes": section_bytes}
    run_profiles_job(spark, str(tmp_path / "in"), str(tmp_path), **options)

    read_output = VersionedOutputs(spark, str(tmp_path)).read
    file_id = substring_index("file_name", "/", -1).cast("int")
    expected = dict(enumerate(map(records_of, texts)))
    raw_rows = [
        (file, record_no, *row)
        for file, rows in expected.items()
        for record_no, row in enumerate(rows or [], 1)
    ]
    assert_rows(read_output("raw").select(file_id, "record_no", "id", "n"), raw_rows)
    assert_rows(
        read_output("rejected").select(file_id),
        [(file,) for file, rows in expected.items() if rows is None],
    )


def test_missing_quote_rejects_whole_file_without_unbounded_read(spark, tmp_path):
    def make_profiles_json(prefix):
        return json.dumps(
            [{"id": f"{prefix}{i}", "locations": ["Oskholm"]} for i in range(2000)]
        )

    (tmp_path / "in").mkdir()
    (tmp_path / "in/sound.json").write_text(make_profiles_json("sound"))
    (tmp_path / "in/packed.json.gz").write_bytes(
        gzip.compress(make_profiles_json("packed").encode())
    )
    (tmp_path / "in/flawed.json").write_text(
        make_profiles_json("flawed").replace('"flawed500"', '"flawed500')
    )
    limits = {"section_bytes": 1000, "max_record_bytes": 1000}
    summary_df = run_profiles_job(
        spark, str(tmp_path / "in"), str(tmp_path), datetime(2024, 7, 8), **limits
    )
    assert_rows(
        summary_df,
        [
            *((name, 4000, 4000) for name in ("raw", "header", "locations")),
            ("rejected", 1, None),
        ],
    )
    (rejected,) = VersionedOutputs(spark, str(tmp_path)).read("rejected").collect()
    assert rejected.file_name.endswith("flawed.json") and rejected.body is None
    assert (
        0 <= make_profiles_json("flawed").index("flawed500") - rejected.offset <= 1100
    )


def test_compressed_files_are_split_into_sections(spark, tmp_path):
    texts = {
        "large.json.bz2": generate_json_array(2, 900),
        "large.zst": generate_json_array(3, 900),
        "small.json.gz": '[{"n": 1}]',
    }
    for name, text in texts.items():
        with pa.output_stream(tmp_path / name) as file:
            file.write(text.encode())
    expected = [row for text in texts.values() for row in records_of(text)]
    assert_rows(scan_json(spark, str(tmp_path), SCHEMA, section_bytes=2000), expected)
    assert (
        read_sections(spark, str(tmp_path), section_bytes=2000)
        .selectExpr("max(length(body))")
        .first()[0]
        < 3000
    )


def test_file_exceeding_max_string_size_is_not_read_whole(spark, tmp_path):
    with open(tmp_path / "huge.json", "wb") as file:
        file.write(b'[{"n": 1}, ')
        file.truncate(2**31 + 1)
    assert_rows(
        read_sections(spark, str(tmp_path)).drop("file_name"),
        [(0, 1, '[{"n": 1}]'), (10, 2, None)],
    )
