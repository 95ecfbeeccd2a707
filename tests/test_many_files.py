"""Test that jobs over many small files list, read and write them in tasks, with no per-file work on the driver."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, count_if, explode, expr, lit
from pyspark.sql.types import StructType

from sparkrefine.plans import growing_export, sales, sales_loads, sales_reports
from sparkrefine.plans.profiles import run_profiles_job
from sparkrefine.sources.json_documents import scan_json
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.sinks import read_parquet, read_partitioned, write_partitioned
from tests.support.frames import assert_rows
from tests.support.stops import get_file_mtimes

N_SELLERS = 300


@pytest.fixture
def files_stay_in_tasks(monkeypatch):
    """Fail if Spark's built-in readers or writers, which list and commit on the driver, get N_SELLERS or more files."""

    def patch_with_file_limit(cls, method_name):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            result = original(self, *args, **kwargs)
            paths = [
                path
                for arg in args
                for path in (arg if isinstance(arg, list) else [arg])
                if "/" in str(path)
            ]
            assert (
                sum(
                    len(list(Path(urlsplit(path).path).rglob("[!._]*.*")))
                    for path in paths
                )
                < N_SELLERS
            )
            return result

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in "parquet", "text", "load":
        patch_with_file_limit(DataFrameReader, method_name)
    patch_with_file_limit(DataFrameWriter, "parquet")


def make_sales_df(spark):
    return spark.range(N_SELLERS).selectExpr(
        "id", "2::decimal(12,2) AS price", "3 AS sales"
    )


def facts(spark, month):
    return sales.sales_facts(
        make_sales_df(spark).withColumn("batch_date", lit(date(2024, month, 1)))
    )


def write_input_batch(path, **extra_columns):
    row = {"price": Decimal("2.00"), "sales": 3, **extra_columns}
    pq.write_table(
        pa.Table.from_pylist([row | {"id": seller} for seller in range(N_SELLERS)]),
        path,
    )
    return {str(path): "20240701"}


def totals(month, *values):
    return [("2024", month, seller, *values) for seller in range(N_SELLERS)]


def test_appends_to_and_compacts_many_partitions(spark, tmp_path, files_stay_in_tasks):
    path = str(tmp_path / "export")
    for month in 6, 7, 7, 7:
        sales.append_to_export(facts(spark, month), path)
    sales_loads.maintain_export(spark, path, "2024-07", rows_per_file=2)
    assert_rows(
        sales.partition_totals(spark, path, count_if(col("row_index") == 0)),
        totals("07", 3, 9, 18, 2),
    )


def test_partitioned_io_is_compatible_with_native_spark_reader_and_writer(
    spark, tmp_path
):
    keys_df = spark.createDataFrame(
        zip([None, "07", "a/b=c", "50% + ü", "[x]*{y}?#"]), "`the key` string"
    )
    timestamp_exprs = (
        "timestamp'2024-07-01 12:00:00.000001' AS at",
        "timestamp_ntz'2024-07-01' AS day",
    )
    nested_exprs = (
        "map('k', array(1.5, NULL)) AS counts",
        "named_struct('a', 1Y, 'b', x'00ff') AS `in.side`",
    )
    df = keys_df.selectExpr(
        "*", *timestamp_exprs, *nested_exprs, "NULL::string AS _origin"
    )
    custom_path = str(tmp_path / "día 1+%")
    native_path = str(tmp_path / "theirs")
    write_partitioned(df, custom_path, ["the key"])
    df.write.parquet(native_path, partitionBy="the key")
    assert {p.name for p in Path(custom_path).glob("[!.]*")} == {
        p.name for p in Path(native_path).glob("[!.]*")
    }
    for result_df in read_parquet(spark, custom_path, df.schema), read_partitioned(
        spark, native_path, df.schema, ["the key"]
    ):
        assert sorted(map(str, result_df.collect())) == sorted(map(str, df.collect()))


def test_incremental_export_evolves_schema_across_many_partitions(
    spark, tmp_path, files_stay_in_tasks
):
    path = str(tmp_path / "export")
    for batch_days in write_input_batch(tmp_path / "early"), write_input_batch(
        tmp_path / "late", channel="web"
    ):
        growing_export.export_new_files(spark, batch_days, path)
    result_df = growing_export.read(spark, path).select(
        "year", "month", "id", "channel"
    )
    assert_rows(result_df, totals("07", "") + totals("07", "web"))


def test_reconciling_many_partitions_archives_replaced_files(
    spark, tmp_path, files_stay_in_tasks
):
    path = str(tmp_path / "export")
    archive_dir = tmp_path / "elsewhere"
    sales_df = (
        make_sales_df(spark)
        .withColumn("file_id", explode(lit([1, 2])))
        .withColumn("sales", col("file_id"))
    )
    old_files_df, new_files_df = (
        spark.sql(f"SELECT {file_id} AS file_id, '20240701' AS batch_day")
        for file_id in (1, 2)
    )
    sales.sales_export(
        sales_loads.facts_for_files(sales_df, old_files_df).drop("file_id"), path
    )
    sales_loads.reconcile_export(
        sales_df, old_files_df, new_files_df, path, str(archive_dir)
    )
    assert_rows(sales.partition_totals(spark, path), totals("07", 1, 2, 4))
    assert len(list(archive_dir.rglob("*.parquet"))) == N_SELLERS


def test_restores_many_archived_partitions(spark, tmp_path, files_stay_in_tasks):
    path = str(tmp_path / "export")
    sales.sales_export(facts(spark, 5).union(facts(spark, 6)), path)
    sales_loads.maintain_export(spark, path, "2024-07", rows_per_file=10)
    assert_rows(
        sales_loads.restore_export(spark, path, "2024-06"),
        [("restored", N_SELLERS, N_SELLERS, N_SELLERS)],
    )
    assert_rows(sales.partition_totals(spark, path), totals("06", 1, 3, 6))


def test_sales_job_summarizes_export_with_many_partitions(
    spark, tmp_path, files_stay_in_tasks
):
    summary_df = sales.run_sales_job(
        spark, write_input_batch(tmp_path / "day"), str(tmp_path / "out")
    )
    assert_rows(
        summary_df.filter("output_name = 'export'"),
        [("export", N_SELLERS, 6 * N_SELLERS, 3 * N_SELLERS)],
    )


def test_single_month_report_prunes_other_partitions(
    spark, tmp_path, files_stay_in_tasks
):
    sales.sales_export(facts(spark, 6).union(facts(spark, 7)), str(tmp_path))
    # This corrupt file is synthetic test data.
    (tmp_path / "year=2024/month=06/id=1/damaged.parquet").write_text("no table")
    report_df = sales_reports.period_rollup(
        sales.read_export(spark, str(tmp_path), where="month = '07'")
    )
    assert_rows(
        report_df.filter("grain = 'month'").select("month", "n_sellers"),
        [("07", N_SELLERS)],
    )
    with pytest.raises(PySparkException, match="not a Parquet.*damaged"):
        sales.read_export(spark, str(tmp_path)).count()


def test_export_is_replaced_only_after_successful_write(
    spark, tmp_path, files_stay_in_tasks
):
    root = tmp_path / "export"
    sales.sales_export(facts(spark, 6), str(root))
    mtimes_before = get_file_mtimes(root)
    with pytest.raises(PySparkException):
        sales.sales_export(
            facts(spark, 7).withColumn("sales", expr("1 DIV (id - 5)")), str(root)
        )
    assert get_file_mtimes(root) == mtimes_before
    sales.sales_export(facts(spark, 7), str(root))
    assert_rows(sales.partition_totals(spark, str(root)), totals("07", 1, 3, 6))
    assert sorted(entry.name for entry in root.glob("[!.]*")) == [
        "_SUCCESS",
        "year=2024",
    ]


def test_profiles_job_reads_many_documents_and_reports_malformed_files(
    spark, tmp_path, files_stay_in_tasks
):
    # These profiles and malformed documents are synthetic test data.
    bodies = {f"{n}.json": f'[{{"id": "/people/{n}"}}]' for n in range(N_SELLERS)} | {
        "cut ü%.json": "[{",
        "empty": "",
    }
    (source := tmp_path / "crawl").mkdir()
    for name, body in bodies.items():
        (source / name).write_text(body)
    summary_df = run_profiles_job(
        spark, str(source), str(tmp_path / "out"), datetime(2024, 7, 8)
    )
    assert_rows(
        summary_df.filter("output_name = 'header'"), [("header", N_SELLERS, N_SELLERS)]
    )
    rejected_df = (
        VersionedOutputs(spark, str(tmp_path / "out"))
        .read("rejected")
        .select("file_name", "body")
    )
    assert_rows(
        rejected_df,
        [(f"file:{source}/cut%20ü%25.json", "[{"), (f"file:{source}/empty", "")],
    )


def test_scan_of_many_documents_skips_hidden_files_and_non_partition_directories(
    spark, tmp_path, files_stay_in_tasks
):
    data_files = [f"crawl=1/{n}.json" for n in range(N_SELLERS)]
    for n, name in enumerate(
        [*data_files, "crawl=1/.draft.json", "crawl=1/_log", "notes/a.json"]
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f'[{{"n": {n}}}]')
    assert_rows(
        scan_json(spark, str(tmp_path), StructType().add("n", "integer")),
        zip(range(N_SELLERS)),
    )
