"""Maintenance for partitioned Parquet datasets: archive and restore partitions, and compact or split files.

The dataset remains plain Parquet in plain directories, readable without an external schema or transaction log. Nothing
is deleted: removed data is moved to an archive under the same relative path, so mistakes can be rolled back. The moves
run on executors in a single job.

Rewritten files are first staged in the archive and committed together with a move plan. The moves are idempotent, so a
failed task or an interrupted job can replay the plan. Between an interruption and the replay, readers may miss rows
from the partitions that were being swapped. Concurrent writers are not supported.
"""

import posixpath
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from sparkrefine import filesystem
from sparkrefine.operators.checks import fail_on_rows
from sparkrefine.operators.columns import column, unique_column_name
from sparkrefine.operators.relational import lookup
from sparkrefine.sources import commits
from sparkrefine.sources.footers import escape_glob_path, read_footers
from sparkrefine.sources.parquet import infer_layout_schemas, scan_with_origin
from sparkrefine.sources.partition_folders import (
    default_archive_path,
    build_partition_path,
    staged_files,
    parse_partition_values,
    add_partition_folder,
)
from sparkrefine.sources.small_files import (
    repartition_files,
    is_arrow_compatible,
    list_files,
    move_files,
    read_files,
)
from sparkrefine.task_files import FileSystemCache
from sparkrefine.workspace import materialize, table_lifetime, get_task_count_for_size

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_APPLIED = "_APPLIED"
_ROWS_PER_TASK = 4_000_000


def _aggregate_by_action(partitions: DataFrame) -> pa.Table:
    sums = (F.sum(name).alias(name) for name in ("n_rows", "n_files"))
    return (
        partitions.groupBy("action")
        .agg(count("*").alias("n_partitions"), *sums)
        .toArrow()
    )


class _ArchiveMover:
    """Moves files and directories, by relative path, between a dataset and a run directory in its archive."""

    def __init__(self, fs: FileSystem, dataset_dir: str, run_dir: str):
        self._store = fs
        self._live = dataset_dir
        self._old = f"{run_dir}/old"
        self._new = f"{run_dir}/new"

    def _exists(self, path: str) -> bool:
        return self._store.get_file_info(path).type != FileType.NotFound

    def _move(self, path: str, source_root: str, target_root: str) -> None:
        """Move a path along with the ``.crc`` checksum file that Hadoop writes next to each file on local disks."""
        parent_dir, name = posixpath.split(path)
        for relative_path in posixpath.join(parent_dir, f".{name}.crc"), path:
            if self._exists(f"{source_root}/{relative_path}"):
                self._store.create_dir(f"{target_root}/{parent_dir}")
                # Another attempt of the same task may have already moved it.
                with suppress(FileNotFoundError):
                    self._store.move(
                        f"{source_root}/{relative_path}",
                        f"{target_root}/{relative_path}",
                    )

    def retire(self, folder: str) -> None:
        self._move(folder, self._live, self._old)

    def restore(self, folder: str) -> None:
        if not self._exists(f"{self._live}/{folder}"):
            self._move(folder, self._old, self._live)

    def swap(self, old_paths: list[str], new_paths: list[str]) -> None:
        """Archive the old files and move the new files into the dataset.

        The swap is skipped if an old file is in neither the dataset nor the run directory: the partition has since
        been overwritten, so the new files are stale.
        """
        if all(
            self._exists(f"{self._live}/{path}") or self._exists(f"{self._old}/{path}")
            for path in old_paths
        ):
            for path in old_paths:
                self._move(path, self._live, self._old)
            for path in new_paths:
                self._move(path, self._new, self._live)


class PartitionedDataset:
    """A Parquet dataset at ``path``, partitioned by the ``by`` columns.

    ``archive`` defaults to ``path`` with ".archive" appended. It must be outside the dataset and on the same
    filesystem, which must be accessible to PyArrow and support directory renames, such as HDFS or a shared disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Sequence[str],
        archive: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.by = list(by)
        self.archive = archive or default_archive_path(path)
        self._uri, archive_uri = filesystem.qualify_paths(spark, [path, self.archive])
        if not self.by or f"{archive_uri}/".startswith(f"{self._uri}/"):
            raise ValueError(
                "a dataset has at least one partition column, and its archive lies outside it"
            )

    def _in_tasks(
        self, df: DataFrame, run_dir: str, move_fn: Callable[..., None]
    ) -> None:
        """Call ``move_fn`` on the executors for each row, passing an :class:`_ArchiveMover` and the row's values."""
        uris = filesystem.qualify_paths(self.spark, [self.path, run_dir])

        def apply_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (fs, dataset_path), (_, run_path) = map(FileSystemCache().locate, uris)
            for batch in batches:
                for row in batch.to_pylist():
                    move_fn(_ArchiveMover(fs, dataset_path, run_path), *row.values())
                yield batch

        # Limit the task count: launching a task takes as long as hundreds of moves.
        df.repartition(self.spark.sparkContext.defaultParallelism).mapInArrow(
            apply_moves, df.schema
        ).count()

    def _files_under(self, root: str) -> DataFrame:
        """List the files under ``root`` with their name, footer, relative ``path`` and partition ``folder``."""
        return add_partition_folder(
            read_footers(list_files(self.spark, [root], len(self.by))), self.by
        )

    def finish_swaps(self) -> None:
        """Apply the move plan of a pending or interrupted rewrite, if there is one."""
        run_dir = next(commits.iter_commits_newest_first(self.spark, self.archive), "")
        if run_dir.endswith(".rewrite") and not filesystem.exists(
            self.spark, f"{run_dir}/{_APPLIED}"
        ):
            self._in_tasks(
                self.spark.read.parquet(f"{run_dir}/plan"), run_dir, _ArchiveMover.swap
            )
            filesystem.touch(self.spark, f"{run_dir}/{_APPLIED}")

    def retire(self, partitions: DataFrame) -> None:
        """Archive the partitions whose values are listed in ``partitions``, skipping any that do not exist.

        No file listing is needed, so the cost depends only on the partitions being retired.
        """
        partition_names = self.by

        def retire_partition(mover: _ArchiveMover, values: list[str | None]) -> None:
            mover.retire(build_partition_path(partition_names, values))

        self.finish_swaps()
        if not partitions.isEmpty():
            values = partitions.select(
                array(*(column(name).cast("string") for name in self.by)).alias(
                    "values"
                )
            )
            with commits.commit(self.spark, self.archive, "retirement") as run_dir:
                self._in_tasks(values.distinct(), run_dir, retire_partition)

    def _whole_folders(self, partitions: DataFrame, is_selected: Column) -> DataFrame:
        """Return each ``folder``, at any depth, whose partitions all satisfy ``is_selected``."""
        ancestors = (
            substring_index("folder", "/", depth + 1) for depth in range(len(self.by))
        )
        flagged = partitions.select(
            "folder", is_selected.eqNullSafe(True).alias("goes")
        )
        by_folder = flagged.withColumn("folder", explode(array(*ancestors))).groupBy(
            "folder"
        )
        return materialize(
            by_folder.agg(bool_and("goes").alias("goes")).filter("goes").drop("goes"),
            "whole-folders",
        )

    def _retire_folders(self, partitions: DataFrame) -> None:
        """Archive the retired partitions, moving a fully retired directory, such as a whole year, in one rename."""
        retired_dirs = self._whole_folders(partitions, col("action") == "retired")
        with_parent = retired_dirs.withColumn(
            "parent", regexp_extract("folder", "^(.*)/", 1)
        )
        with commits.commit(self.spark, self.archive, "retirement") as run_dir:
            self._in_tasks(
                with_parent.join(retired_dirs.toDF("parent"), "parent", "anti").drop(
                    "parent"
                ),
                run_dir,
                _ArchiveMover.retire,
            )

    def _numbered_rows(self, files: DataFrame) -> DataFrame:
        """Read the files and append a struct column with the partition ``values``, ``first_row`` and ``row_index``.

        The driver lists the files only if their schemas differ or contain types that PyArrow does not support.
        """
        values = parse_partition_values(col("folder"), self.by).alias("values")
        file_metadata = files.filter(col("n_rows") > 0).select(
            "file_name", values, "first_row"
        )
        schema, *other_schemas = {
            schema for _, schema in infer_layout_schemas(self.spark, files)
        }
        if not other_schemas and is_arrow_compatible(schema):
            data_schema = StructType(
                [field for field in schema if field.name not in self.by]
            )
            return read_files(
                file_metadata,
                data_schema,
                unique_column_name("_known", [*schema.names, *self.by]),
            )
        folders = (
            files.select(regexp_extract("file_name", "^(.*)/", 1)).distinct().collect()
        )
        df = scan_with_origin(self.spark, [escape_glob_path(uri) for (uri,) in folders])
        *data_cols, origin = map(column, df.columns)
        file_col, metadata_col = (
            unique_column_name(name, [*df.columns, *self.by])
            for name in ("_file", "_known")
        )
        file_metadata = file_metadata.select(
            "file_name", struct("values", "first_row")
        ).toDF(file_col, metadata_col)
        joined = lookup(
            df.withColumn(file_col, origin["file_path"]), file_metadata, [file_col]
        )
        return joined.select(
            *data_cols,
            col(metadata_col)
            .withField("row_index", origin["row_index"])
            .alias(metadata_col),
        )

    def _write_pieces(
        self, df: DataFrame, chunk_col: str, path: str, rows_per_file: int
    ) -> None:
        """Write one file per partition and ``chunk_col`` value. Each chunk's rows must be in a single task."""
        if is_arrow_compatible(df.schema):
            with staged_files(df, path, self.by, [chunk_col]) as (moves, staging_dir):
                move_files(moves, staging_dir, path)
        else:
            df.drop(chunk_col).write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, partitionBy=self.by
            )

    def _prepare_rewrite(
        self, files: DataFrame, n_rows: int, rows_per_file: int
    ) -> None:
        """Stage and commit replacements for the partitions in ``files``, along with the plan to swap them in.

        A row's index in its partition is its index in its file plus the row count of the preceding files. That index
        determines its output file, so a skewed partition can be written by as many tasks as it has output files.
        """
        preceding_files = (
            Window.partitionBy("folder")
            .orderBy("path")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = self._numbered_rows(
            files.withColumn(
                "first_row", coalesce(F.sum("n_rows").over(preceding_files), lit(0))
            )
        )
        *data_cols, metadata = map(column, df.columns)
        chunk_col = unique_column_name("_piece", [*df.columns, *self.by])
        row_number = metadata["first_row"] + metadata["row_index"]
        partition_values = (metadata["values"][name].alias(name) for name in self.by)
        chunked = df.select(
            *data_cols,
            *partition_values,
            (row_number - row_number % rows_per_file).alias(chunk_col),
        )
        n_tasks = get_task_count_for_size(
            self.spark, n_rows, max(rows_per_file, _ROWS_PER_TASK)
        )
        repartitioned = chunked.repartition(n_tasks, *map(column, self.by), chunk_col)
        with commits.commit(self.spark, self.archive, "rewrite") as run_dir:
            self._write_pieces(
                repartitioned, chunk_col, f"{run_dir}/new", rows_per_file
            )
            old_files, new_files = (
                listing.groupBy("folder").agg(
                    collect_list("path").alias(name), F.sum("n_rows").alias(f"n_{name}")
                )
                for listing, name in (
                    (files, "leaving"),
                    (self._files_under(f"{run_dir}/new"), "arriving"),
                )
            )
            count_mismatch = ~col("n_leaving").eqNullSafe(col("n_arriving"))
            plan = fail_on_rows(
                old_files.join(new_files, "folder", "full"),
                count_mismatch,
                concat(lit("rows changed in "), "folder"),
            )
            plan.select("leaving", "arriving").write.parquet(f"{run_dir}/plan")

    def maintain(
        self, rows_per_file: int, is_expired: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Retire expired and empty partitions; compact the rest to the fewest files of up to ``rows_per_file`` rows.

        ``is_expired`` maps a struct of string partition values to a predicate; a null result keeps the partition.
        Only partitions with too many or oversized files are read and rewritten, so a second call is a no-op.
        Returns one row per ``action`` (retired, rewritten or kept) with ``n_partitions``, ``n_rows`` and the original
        ``n_files``.
        """
        if rows_per_file < 1:
            raise ValueError("a file holds at least one row")
        self.finish_swaps()
        n_rows = col("n_rows")
        n_files = col("n_files")
        should_retire = (n_rows == 0) | (
            is_expired(parse_partition_values(col("folder"), self.by))
            if is_expired
            else lit(False)
        )
        needs_rewrite = ((n_files - 1) * rows_per_file >= n_rows) | (
            col("largest") > rows_per_file
        )
        action = (
            when(should_retire, "retired")
            .when(needs_rewrite, "rewritten")
            .otherwise("kept")
        )
        with table_lifetime(self.spark):
            files = materialize(self._files_under(self.path), "files")
            size_aggs = (
                F.sum(n_rows).alias("n_rows"),
                count("*").alias("n_files"),
                F.max(n_rows).alias("largest"),
            )
            partitions = materialize(
                files.groupBy("folder").agg(*size_aggs).withColumn("action", action),
                "partitions",
            )
            report = _aggregate_by_action(partitions)
            rows_by_action = dict(
                zip(report["action"].to_pylist(), report["n_rows"].to_pylist())
            )
            if "retired" in rows_by_action:
                self._retire_folders(partitions)
            if "rewritten" in rows_by_action:
                files_to_rewrite = files.join(
                    partitions.filter(col("action") == "rewritten"), "folder", "semi"
                )
                self._prepare_rewrite(
                    materialize(files_to_rewrite, "untidy-files"),
                    rows_by_action["rewritten"],
                    rows_per_file,
                )
                self.finish_swaps()
        return self.spark.createDataFrame(report)

    def retirements(self) -> list[str]:
        """Return the names of the archive runs that retired partitions, oldest first, including interrupted runs."""
        names = (
            name
            for name in filesystem.list_directory(self.spark, self.archive)
            if name.endswith(".retirement")
        )
        return [
            name
            for name in names
            if filesystem.exists(self.spark, f"{self.archive}/{name}/old")
        ]

    def restore(
        self,
        should_restore: Callable[[Column], Column] | None = None,
        retirement: str | None = None,
    ) -> DataFrame:
        """Roll back one of the :meth:`retirements`, by default the latest, optionally filtered by ``should_restore``.

        Partitions are restored unchanged. One that already exists in the dataset stays archived, to avoid duplicate
        rows. Only that retirement's files are listed, and repeating an interrupted call resumes it. Returns one row
        per ``action`` (restored or occupied) with ``n_partitions``, ``n_rows`` and ``n_files``, or an empty DataFrame
        if there was nothing left to restore.

        A directory that is fully selected and absent from the dataset, such as a whole month, is restored in one
        rename. Files in unselected partitions are never opened.
        """
        available_runs = self.retirements()
        if retirement is not None and retirement not in available_runs:
            raise ValueError(
                f"{self.archive} has no retirement {retirement}; its last are {available_runs[-5:]}"
            )
        if not available_runs:
            return self.spark.createDataFrame(
                [], "action string, n_partitions long, n_rows long, n_files long"
            )
        self.finish_swaps()
        run_dir = f"{self.archive}/{retirement or available_runs[-1]}"
        retired_files = add_partition_folder(
            list_files(self.spark, [f"{run_dir}/old"], len(self.by)), self.by
        )
        is_selected = (
            should_restore(parse_partition_values(col("folder"), self.by))
            if should_restore
            else lit(True)
        )
        with table_lifetime(self.spark):
            flagged_files = materialize(
                retired_files.withColumn("is_wanted", is_selected), "retired-files"
            )
            size_aggs = F.sum("n_rows").alias("n_rows"), count("*").alias("n_files")
            footers = read_footers(
                repartition_files(
                    flagged_files.filter("is_wanted").select("file_name", "folder")
                )
            )
            selected_partitions = materialize(
                footers.groupBy("folder").agg(*size_aggs), "wanted"
            )
            dirs_to_restore = self._whole_folders(flagged_files, col("is_wanted"))
            for depth in range(len(self.by)):
                self._in_tasks(
                    dirs_to_restore.filter(regexp_count("folder", lit("/")) == depth),
                    run_dir,
                    _ArchiveMover.restore,
                )
            still_archived = retired_files.select(
                "folder", lit("occupied").alias("action")
            ).distinct()
            report = _aggregate_by_action(
                lookup(selected_partitions, still_archived, ["folder"]).na.fill(
                    {"action": "restored"}
                )
            )
        return self.spark.createDataFrame(report)
