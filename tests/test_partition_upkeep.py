"""Test partition archiving and file compaction by reading the results with Spark, PyArrow and DuckDB."""

from decimal import Decimal
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from sparkrefine.cli import main
from sparkrefine.plans import sales, sales_loads
from sparkrefine.sources.partitions import PartitionedDataset
from sparkrefine.sources.sinks import (
    append_partitioned,
    read_parquet,
    write_partitioned,
)
from tests.support.frames import assert_rows, to_multiset, count_jobs
from tests.support.stops import Stopped, get_file_mtimes, inject_failure

TOUCH_PATCH_TARGET = "sparkrefine.filesystem.touch"
MOVE_PATCH_TARGET = "sparkrefine.sources.partitions.PartitionedDataset._in_tasks"
NULL_DATE_PARTITION = (
    "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__/id=1"
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "export"


def fill(root, sizes_by_partition):
    """Write files with the given row counts and return the rows by partition. Values are unique across partitions."""
    counter, rows = count(), {}
    for partition, sizes in sizes_by_partition.items():
        (root / partition).mkdir(parents=True, exist_ok=True)
        for size in sizes:
            values = [next(counter) for _ in range(size)]
            pq.write_table(
                pa.table({"n": pa.array(values, pa.int64())}),
                root / partition / f"{next(counter)}.parquet",
            )
            rows.setdefault(partition, []).extend(zip(values))
    return rows


def file_sizes_by_partition(root):
    dirs = {file.parent for file in root.rglob("*.parquet")}
    sizes_by_dir = {
        path: sorted(pq.read_metadata(file).num_rows for file in path.glob("*.parquet"))
        for path in dirs
    }
    return {str(path.relative_to(root)): sizes for path, sizes in sizes_by_dir.items()}


def assert_all_readers_match(spark, root, column, expected):
    assert_rows(spark.read.parquet(str(root)).select(column), expected)
    assert to_multiset(
        zip(ds.dataset(root, partitioning="hive").to_table()[column].to_pylist())
    ) == to_multiset(expected)
    assert to_multiset(
        duckdb.sql(f"SELECT {column} FROM '{root}/**/*.parquet'").fetchall()
    ) == to_multiset(expected)


def test_maintenance_archives_expired_months_and_rewrites_only_badly_sized_partitions(
    spark, root, capsys
):
    expired = {
        "year=2022/month=03/id=1": [2],
        "year=2022/month=12/id=2": [1, 1],
        "year=2024/month=06/id=1": [3],
    }
    to_keep = {
        "year=2024/month=07/id=1": [10],
        "year=2024/month=07/id=2": [5, 6],
        NULL_DATE_PARTITION: [4],
    }
    to_rewrite = {"year=2024/month=07/id=3": [3, 0, 4], "year=2024/month=10/id=1": [11]}
    to_rewrite["year=2025/month=01/id=1"] = [7] * 33
    rows = fill(root, expired | to_keep | to_rewrite | {"year=2024/month=07/id=4": [0]})
    (root / "year=2024/month=07/id=3/left-behind.csv").touch()
    kept_mtimes = {
        item
        for partition in to_keep
        for item in get_file_mtimes(root / partition).items()
    }

    report_df = sales_loads.maintain_export(
        spark, str(root), "2024-07", rows_per_file=10
    )
    assert_rows(
        report_df, [("retired", 4, 7, 5), ("kept", 3, 25, 4), ("rewritten", 3, 249, 38)]
    )
    assert file_sizes_by_partition(root) == to_keep | dict(
        zip(to_rewrite, [[7], [1, 10], [1, *[10] * 23]])
    )
    assert kept_mtimes <= get_file_mtimes(root).items()
    assert not any(
        (root / removed).exists()
        for removed in ("year=2022", "year=2024/month=06", "year=2024/month=07/id=4")
    )
    assert_all_readers_match(
        spark,
        root,
        "n",
        [row for partition in to_keep | to_rewrite for row in rows[partition]],
    )
    assert all(
        to_multiset(zip(pq.read_table(root / p)["n"].to_pylist()))
        == to_multiset(rows[p])
        for p in to_rewrite
    )
    assert (
        expired.items()
        <= file_sizes_by_partition(
            next(root.parent.glob("export.archive/*.retirement/old"))
        ).items()
    )

    mtimes_before = get_file_mtimes(root.parent)
    main(
        [
            "maintain-export",
            "--destination",
            str(root),
            "--first-month",
            "2024-07",
            "--rows-per-file",
            "10",
        ]
    )
    assert (
        get_file_mtimes(root.parent) == mtimes_before
        and "rewritten" not in capsys.readouterr().out
    )


@pytest.mark.parametrize("meanwhile", ["uncommitted", "half moved", "overwritten"])
def test_rerun_after_failure_does_not_lose_or_duplicate_rows(spark, root, meanwhile):
    dataset = PartitionedDataset(spark, str(root), ["key"])
    rows = fill(root, {"key=1": [2, 2], "key=2": [1, 1, 1], "key=3": [1, 1]})
    with pytest.raises(Stopped), inject_failure(
        TOUCH_PATCH_TARGET if meanwhile == "uncommitted" else MOVE_PATCH_TARGET
    ):
        dataset.maintain(rows_per_file=5)

    if meanwhile == "half moved":
        (run_dir,) = root.parent.glob("export.archive/*")
        for file in [*root.glob("key=1/*"), next(root.glob("key=2/*"))]:
            (run_dir / "old" / file.parent.name).mkdir(parents=True, exist_ok=True)
            file.rename(run_dir / "old" / file.relative_to(root))
        pq.write_table(pa.table({"n": [100]}), root / "key=1/later.parquet")
        rows["key=1"].append((100,))
        with pytest.raises(Stopped), inject_failure(TOUCH_PATCH_TARGET):
            dataset.finish_swaps()
    if meanwhile == "overwritten":
        write_partitioned(
            spark.sql("SELECT 200L AS n, 2 AS key"),
            str(root),
            ["key"],
            only_present=True,
        )
        rows["key=2"] = [(200,)]

    dataset.maintain(rows_per_file=5)
    assert file_sizes_by_partition(root) == {
        partition: [len(partition_rows)] for partition, partition_rows in rows.items()
    }
    assert_all_readers_match(
        spark,
        root,
        "n",
        [row for partition_rows in rows.values() for row in partition_rows],
    )


def test_compaction_and_archiving_handle_special_partition_values_and_schema_drift(
    spark, tmp_path
):
    path, keys = str(tmp_path / "día 1+%"), [
        None,
        "07",
        "a/b=c",
        "50% + ü",
        "[x]*{y}?",
        "q'\"#:^\\",
    ]
    old_df = spark.createDataFrame(
        [(key, 1, "kept") for key in keys], "`the key` string, n int, _file string"
    )
    new_df = old_df.selectExpr("`the key`", "5000000000 AS n", "map('k', 1) AS counts")
    for batch_df in old_df, new_df:
        append_partitioned(batch_df, path, ["the key"])
    dataset = PartitionedDataset(spark, path, ["the key"])
    expected_df = old_df.unionByName(new_df, allowMissingColumns=True)
    assert_rows(dataset.maintain(rows_per_file=2), [("rewritten", 6, 12, 12)])
    stored_df = read_parquet(spark, path, expected_df.schema)
    assert (
        sorted(map(str, stored_df.collect())) == sorted(map(str, expected_df.collect()))
        and len(stored_df.inputFiles()) == 6
    )

    dataset.retire(
        spark.createDataFrame(zip([None, "absent", *keys[2:]]), "`the key` string")
    )
    assert [
        partition.name for partition in (tmp_path / "día 1+%").glob("the key=*")
    ] == ["the key=07"]


@pytest.mark.parametrize(
    ("name", "message"),
    [("key=1/notes.txt", "not a Parquet"), ("stray", "not in a partition")],
)
def test_unexpected_file_fails_maintenance_before_any_file_is_moved(
    spark, root, name, message
):
    fill(root, {"key=1": [1, 1]})
    (root / name).write_bytes(
        b"no table" if "." in name else next(root.rglob("*.parquet")).read_bytes()
    )
    mtimes_before = get_file_mtimes(root.parent)
    with pytest.raises(PySparkException, match=f"{message}.*{name}"):
        PartitionedDataset(spark, str(root), ["key"]).maintain(rows_per_file=5)
    assert get_file_mtimes(root.parent) == mtimes_before


def test_restore_recovers_archived_files_unchanged_and_skips_repopulated_partitions(
    spark, root, capsys
):
    too_old = "year=2022/month=03/id=1"
    repopulated = "year=2024/month=06/id=2"
    to_restore = {"year=2022/month=12/id=1": [2, 1], "year=2024/month=06/id=1": [3]}
    rows = fill(
        root, {too_old: [2], repopulated: [4], **to_restore, NULL_DATE_PARTITION: [1]}
    )
    mtimes_before = {
        item
        for partition in to_restore
        for item in get_file_mtimes(root / partition).items()
    }
    assert_rows(sales_loads.restore_export(spark, str(root), "2022-12"), [])
    sales_loads.maintain_export(spark, str(root), "2024-07", rows_per_file=10)
    rows |= fill(root, {repopulated: [1]})

    assert_rows(
        sales_loads.restore_export(spark, str(root), "2022-12"),
        [("restored", 2, 6, 3), ("occupied", 1, 4, 1)],
    )
    assert mtimes_before <= get_file_mtimes(root).items()
    assert_all_readers_match(
        spark,
        root,
        "n",
        [row for partition in rows.keys() - {too_old} for row in rows[partition]],
    )

    mtimes_before = get_file_mtimes(root.parent)
    main(["restore-export", "--destination", str(root), "--first-month", "2022-12"])
    assert (
        get_file_mtimes(root.parent) == mtimes_before
        and "restored" not in capsys.readouterr().out
    )


def test_restore_undoes_earlier_interrupted_archive_run_and_resumes_partial_restore(
    spark, root
):
    dataset = PartitionedDataset(spark, str(root), ["key"])
    rows = fill(root, {"key=1": [2], "key=a%2Fb": [1], "key=3": [1]})
    with pytest.raises(Stopped), inject_failure(TOUCH_PATCH_TARGET):
        dataset.retire(spark.sql("VALUES ('1'), ('a/b') AS retired(key)"))
    dataset.retire(spark.sql("SELECT 3 AS key"))
    interrupted_run, _ = dataset.retirements()
    (root.parent / "export.archive" / interrupted_run / "old/key=1").rename(
        root / "key=1"
    )

    assert_rows(dataset.restore(retirement=interrupted_run), [("restored", 1, 1, 1)])
    assert_all_readers_match(spark, root, "n", rows["key=1"] + rows["key=a%2Fb"])
    with pytest.raises(ValueError, match="no retirement"):
        dataset.restore(retirement="../export")


def test_rejects_archive_path_inside_dataset(spark, root):
    with pytest.raises(ValueError, match="outside"):
        PartitionedDataset(spark, str(root), ["key"], str(root / "old"))


def test_reconcile_leaves_plain_parquet_and_job_count_is_independent_of_partition_count(
    spark, tmp_path
):
    def count_reconcile_jobs(n_sellers):
        root = tmp_path / str(n_sellers)
        file_id_expr = f"bigint(id < {n_sellers}) AS file_id"
        sales_df = spark.range(n_sellers + 1).selectExpr(
            "id", "id::decimal(12,2) AS price", "1 AS sales", file_id_expr
        )
        old_files_df, new_files_df = (
            spark.sql(f"SELECT {file_id}L AS file_id, '20240701' AS batch_day")
            for file_id in (1, 0)
        )
        sales.sales_export(
            sales_loads.facts_for_files(sales_df, old_files_df).drop("file_id"),
            str(root),
        )
        n_jobs = count_jobs(
            spark,
            lambda: sales_loads.reconcile_export(
                sales_df, old_files_df, new_files_df, str(root)
            ),
        )
        assert_all_readers_match(spark, root, "revenue", [(Decimal(n_sellers),)])
        assert [partition.name for partition in root.glob("*/*/*")] == [
            f"id={n_sellers}"
        ]
        return n_jobs

    assert count_reconcile_jobs(4) == count_reconcile_jobs(400)


def test_restore_moves_whole_month_in_one_rename_without_reading_excluded_files(
    spark, root
):
    june = {f"year=2024/month=06/id={n}": [2] for n in range(3)}
    excluded = "year=2024/month=05/id=1"
    fill(root, june | {excluded: [1], "year=2024/month=07/id=1": [1]})
    sales_loads.maintain_export(spark, str(root), "2024-07", rows_per_file=10)
    (archive_dir,) = root.parent.glob("export.archive/*.retirement/old")
    month_inode = (archive_dir / "year=2024/month=06").stat().st_ino
    # This corrupt file is synthetic test data.
    (archive_dir / excluded / "damaged.parquet").write_text("no table")

    assert_rows(
        sales_loads.restore_export(spark, str(root), "2024-06"), [("restored", 3, 6, 3)]
    )
    assert (root / "year=2024/month=06").stat().st_ino == month_inode
    assert file_sizes_by_partition(root) == june | {"year=2024/month=07/id=1": [1]}
