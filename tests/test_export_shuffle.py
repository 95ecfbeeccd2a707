"""Test that the export shuffles and sorts rows before formatting the year and month partition columns."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from sparkrefine.plans import sales
from sparkrefine.sources import partition_folders
from sparkrefine.sources.sinks import read_parquet
from tests.support.frames import assert_rows

DAYS = [date(2024, 7, 1), date(2023, 7, 1), None, date(2024, 6, 30), date(2024, 7, 31)]


@pytest.fixture
def facts(spark):
    """Return duplicated synthetic fact rows with null sellers and dates, and revenue not derivable from other columns."""
    rows = [
        (*values, Decimal("1.25"), 7)
        for values in product([1, None], ["a", "", None], DAYS)
    ]
    return spark.createDataFrame(
        rows * 2,
        "id long, title string, batch_date date, revenue decimal(23,2), _month int",
    )


def test_year_and_month_are_formatted_after_shuffle_and_sort(
    facts, tmp_path, monkeypatch
):
    plans = []
    write_files = partition_folders.write_files

    def write_and_capture_plan(*args):
        moves_df = write_files(*args)
        plans.append(moves_df._jdf.queryExecution().optimizedPlan().toString())
        return moves_df

    monkeypatch.setattr(partition_folders, "write_files", write_and_capture_plan)
    sales.sales_export(facts, str(tmp_path / "export"))
    (plan,) = plans
    assert plan.count("RebalancePartitions") == plan.count("Sort [") == 1
    assert "lpad" not in plan.partition("Sort [")[2]


@pytest.mark.parametrize(
    "rows_per_file", [0, 1000], ids=["tasks write", "Spark writes"]
)
def test_writes_one_file_per_partition_with_all_rows(
    spark, facts, tmp_path, configure, as_if_large, rows_per_file
):
    configure({"spark.sql.files.maxRecordsPerFile": rows_per_file})
    sales.sales_export(facts, path := str(tmp_path / "export"))
    expected_df = sales.to_export_rows(facts)
    assert_rows(read_parquet(spark, path, expected_df.schema), expected_df.collect())
    partition_dirs = [file.parent for file in tmp_path.glob("export/*/*/*/*.parquet")]
    assert len(partition_dirs) == len(set(partition_dirs)) == 8


def test_empty_input_produces_empty_export(spark, facts, tmp_path):
    sales.sales_export(facts.limit(0), path := str(tmp_path / "export"))
    assert_rows(read_parquet(spark, path, sales.to_export_rows(facts).schema), [])
