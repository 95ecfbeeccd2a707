from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkrefine.cli import main
from sparkrefine.plans import growing_export, sales, sales_loads
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.schemas import SALES_FILE_SCHEMA
from sparkrefine.sources.tables import read_table
from tests.support.frames import assert_rows
from tests.support.stops import Stopped, get_file_mtimes, inject_failure

BATCHES = {
    "20240701": {
        "Id": [1, 2, 3],
        "title": ["lamp", "", "lamp"],
        "price": [10, 5, None],
        "sales": [3, 4, 2],
    },
    "20240802": {"sales": [1, 4, 1], "id": [1, 2, 4], "price": [10, 5, -2]},
}
ARROW_TYPES = {
    "id": pa.int64(),
    "title": pa.string(),
    "price": pa.decimal128(12, 2),
    "sales": pa.int32(),
}
EXPECTED_SUMMARY = [
    ("ranking", 4, Decimal(78), None),
    ("titles", 1, None, 5),
    ("export", 6, Decimal(78), 15),
]


def to_arrow_table(batch):
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[name.lower()])
            for name, values in batch.items()
        }
    )


@pytest.fixture
def days(tmp_path):
    for day, batch in BATCHES.items():
        pq.write_table(to_arrow_table(batch), tmp_path / f"{day}.parquet")
    return {str(tmp_path / f"{day}.parquet"): day for day in BATCHES}


@pytest.fixture
def rows(spark, odd_dir):
    return read_table(spark, odd_dir, "listing_rows")


@pytest.fixture
def files(spark, odd_dir):
    return read_table(spark, odd_dir, "listing_files")


def test_seller_without_prices_ranks_last_unless_nulls_are_filled(spark):
    batches = [
        (day, spark.createDataFrame(to_arrow_table(batch)))
        for day, batch in BATCHES.items()
    ]
    filled_df, unfilled_df = (
        sales.seller_ranking(sales.consolidate_batches(batches, fill))
        for fill in (True, False)
    )
    assert_rows(filled_df, [(1, 40, 1), (2, 40, 2), (3, 0, 3), (4, -2, 4)])
    assert_rows(unfilled_df, [(1, 40, 1), (2, 40, 2), (4, -2, 3), (3, None, 4)])


def test_rerun_after_failure_writes_only_missing_outputs(spark, days, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(Stopped), inject_failure("sparkrefine.filesystem.touch", call=3):
        sales.run_sales_job(spark, days, str(output_dir))
    committed_mtimes = get_file_mtimes(output_dir / "ranking") | get_file_mtimes(
        output_dir / "titles"
    )
    assert_rows(sales.run_sales_job(spark, days, str(output_dir)), EXPECTED_SUMMARY)
    assert committed_mtimes.items() <= get_file_mtimes(output_dir).items()
    export_dir = Path(VersionedOutputs(spark, str(output_dir)).latest("export"))
    assert len(list(export_dir.glob("year=2024/month=0[78]/id=*/*.parquet"))) == 6


def test_different_input_files_create_new_output_versions(spark, days, tmp_path):
    sales.run_sales_job(spark, days, str(tmp_path / "out"))
    mtimes_before = get_file_mtimes(tmp_path)
    summary_df = sales.run_sales_job(
        spark, dict(list(days.items())[1:]), str(tmp_path / "out")
    )
    assert_rows(
        summary_df,
        [("ranking", 3, 28, None), ("titles", 0, None, 0), ("export", 3, 28, 6)],
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_overwritten_input_file_is_reprocessed(spark, days, tmp_path):
    sales.run_sales_job(spark, days, str(tmp_path / "out"))
    pq.write_table(
        to_arrow_table(BATCHES["20240701"]).slice(0, 0), tmp_path / "20240701.parquet"
    )
    summary_df = sales.run_sales_job(spark, days, str(tmp_path / "out"))
    assert_rows(
        summary_df,
        [("ranking", 3, 28, None), ("titles", 0, None, 0), ("export", 3, 28, 6)],
    )


def test_cli_writes_query_result(spark, odd_dir, rows, tmp_path):
    main(
        [
            "query",
            odd_dir,
            "sales.units_by_title",
            "--destination",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")), sales.units_by_title(rows).collect()
    )
    with pytest.raises(SystemExit):
        main(
            [
                "query",
                odd_dir,
                "sales.no_such_query",
                "--destination",
                str(tmp_path / "other"),
            ]
        )


def test_cli_runs_sales_job(spark, days, tmp_path, capsys):
    main(
        [
            "sales",
            *(f"{day}={path}" for path, day in days.items()),
            "--destination",
            str(tmp_path / "out"),
        ]
    )
    assert "78.00" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["sales", "20240230=somewhere", "--destination", str(tmp_path / "out")])


def test_files_are_loaded_exactly_once_across_failures_and_reruns(
    spark, rows, files, tmp_path
):
    sales_loads.load_new_files(rows, files.filter("file_id < 4"), str(tmp_path))
    with pytest.raises(Stopped), inject_failure("sparkrefine.filesystem.touch"):
        sales_loads.load_new_files(rows, files, str(tmp_path))
    assert sales_loads.read_loaded_files(spark, str(tmp_path)).count() == 3

    sales_loads.load_new_files(rows, files, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    sales_loads.load_new_files(rows, files, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_rows(
        sales_loads.read_loaded_facts(spark, str(tmp_path)),
        sales_loads.facts_for_files(rows, files).collect(),
    )
    assert_rows(
        sales_loads.read_loaded_files(spark, str(tmp_path)).groupBy("load_run").count(),
        [(1, 3), (2, 10)],
    )


def test_reconcile_export_skips_unaffected_partitions_and_recovers_from_failure(
    spark, rows, files, tmp_path
):
    earliest_df = sales_loads.earliest_file_versions(files)
    latest_df = sales_loads.latest_file_versions(files)
    sales.sales_export(
        sales_loads.facts_for_files(rows, earliest_df).drop("file_id"), str(tmp_path)
    )
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "year=2024/month=07"
    ) | get_file_mtimes(tmp_path / "year=2024/month=06/id=2")

    with pytest.raises(Stopped), inject_failure(
        "sparkrefine.sources.partitions.PartitionedDataset.retire"
    ):
        sales_loads.reconcile_export(rows, earliest_df, latest_df, str(tmp_path))
    sales_loads.reconcile_export(rows, earliest_df, latest_df, str(tmp_path))

    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    reconciled_df = sales.read_export(spark, str(tmp_path))
    expected_df = sales.to_export_rows(sales_loads.facts_for_files(rows, latest_df))
    assert_rows(reconciled_df, expected_df.select(reconciled_df.columns).collect())


@pytest.fixture
def wider_day(tmp_path):
    path = tmp_path / "wider.parquet"
    pq.write_table(
        to_arrow_table(BATCHES["20240701"]).append_column(
            "channel", [["web", None, "shop"]]
        ),
        path,
    )
    return {str(path): "20240703"}


def test_extra_column_is_exported_unless_excluded_by_schema(
    spark, days, wider_day, tmp_path
):
    sales.run_sales_job(spark, days | wider_day, str(tmp_path / "out"))
    path = VersionedOutputs(spark, str(tmp_path / "out")).latest("export")
    export_df = sales.read_export(
        spark, path, sales.infer_sales_schema(spark, list(wider_day))
    )
    assert_rows(
        export_df.groupBy("channel").count(), [("web", 1), ("shop", 1), ("", 7)]
    )
    assert (
        "channel"
        not in sales.consolidate_files(
            spark, wider_day, schema=SALES_FILE_SCHEMA
        ).columns
    )


def test_incremental_export_evolves_schema_and_loads_each_file_once(
    spark, days, wider_day, tmp_path
):
    path = str(tmp_path / "out")
    growing_export.export_new_files(spark, days, path)
    assert "channel" not in growing_export.read(spark, path).columns
    with pytest.raises(Stopped), inject_failure("sparkrefine.filesystem.touch"):
        growing_export.export_new_files(spark, wider_day, path)
    growing_export.export_new_files(spark, days | wider_day, path)

    mtimes_before = get_file_mtimes(tmp_path)
    growing_export.export_new_files(spark, wider_day, path)
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected_df = sales.to_export_rows(sales.consolidate_files(spark, days | wider_day))
    assert_rows(
        growing_export.read(spark, path).select(expected_df.columns),
        expected_df.collect(),
    )
