"""Test SparkSession setup and helpers for comparing and inspecting DataFrames."""

import math
import uuid
from collections import Counter

import duckdb

from sparkrefine.session import build_session
from sparkrefine.sources.schemas import TABLE_SCHEMAS


def build_local_session():
    """Build a local SparkSession with a time zone far from UTC to catch time-zone-dependent results."""
    spark = build_session(
        "sparkrefine-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    return value


def to_multiset(rows):
    """Convert rows to a multiset, rounding doubles to 11 significant digits."""
    return Counter(map(_normalize_value, rows))


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_counts = to_multiset(df.collect())
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns and rows match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Apply a column function to each input value and return the results as a list."""
    df = spark.createDataFrame(
        [(value,) for value in inputs], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression(df.value)).collect()]


def get_physical_plan(df):
    """Return the physical plan as a string. After ``collect``, this is the final adaptive execution plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_jobs(spark, action):
    """Return the number of Spark jobs triggered by calling ``action``."""
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
