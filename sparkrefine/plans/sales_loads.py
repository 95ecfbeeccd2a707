"""Incremental loads for the sales tables: append new files, reconcile re-sent ones, and run retention and compaction."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit

from sparkrefine.operators.relational import dedupe_by_key, lookup
from sparkrefine.plans.sales import (
    EXPORT_PARTITIONS,
    parse_file_dates,
    to_export_rows,
    row_count,
    sales_facts,
    total_revenue,
)
from sparkrefine.sources import commits
from sparkrefine.sources.partitions import PartitionedDataset
from sparkrefine.sources.sinks import write_parquet, write_partitioned
from sparkrefine.workspace import materialize, table_lifetime

_MAX_IDS_IN_FILTER = 1000


def facts_for_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the facts for the given files, including ``batch_date`` and ``file_id``.

    The file ids (or their range, if there are too many) are pushed down so the scan can skip the rest of the history.
    """
    file_ids = [
        file.file_id for file in files.select("file_id").take(_MAX_IDS_IN_FILTER + 1)
    ]
    if len(file_ids) <= _MAX_IDS_IN_FILTER:
        rows = rows.filter(col("file_id").isin(file_ids))
    else:
        rows = rows.filter(
            col("file_id").between(
                *files.agg(F.min("file_id"), F.max("file_id")).first()
            )
        )
    return sales_facts(
        rows.join(parse_file_dates(files).select("file_id", "batch_date"), "file_id")
    )


def _read_committed_loads(spark: SparkSession, path: str, subdir: str) -> DataFrame:
    return spark.read.parquet(
        *(
            f"{load_dir}/{subdir}"
            for load_dir in commits.iter_commits_newest_first(spark, path)
        )
    )


def read_loaded_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table written by :func:`load_new_files`."""
    return _read_committed_loads(spark, path, "facts")


def read_loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of loaded files: ``file_id``, ``batch_date`` and the ``load_run`` that ingested each."""
    return parse_file_dates(_read_committed_loads(spark, path, "files")).select(
        "file_id", "batch_date", "load_run"
    )


def load_new_files(rows: DataFrame, candidate_files: DataFrame, path: str) -> None:
    """Append the facts of any candidate files not yet loaded into the table at ``path``.

    The facts and their file manifest are committed atomically, so an interrupted load neither loses nor
    duplicates rows.
    """
    spark = rows.sparkSession
    n_previous_runs = len(list(commits.iter_commits_newest_first(spark, path)))
    pending = candidate_files.select(
        "file_id", "batch_day", lit(n_previous_runs + 1).alias("load_run")
    )
    if n_previous_runs:
        pending = pending.join(read_loaded_files(spark, path), "file_id", "anti")
        if pending.isEmpty():
            return
    with commits.commit(spark, path, "load") as commit_dir:
        manifest = write_parquet(pending, f"{commit_dir}/files")
        write_parquet(facts_for_files(rows, manifest), f"{commit_dir}/facts")


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """Return the stored row count and total revenue for each loaded file."""
    totals = (
        read_loaded_facts(spark, path)
        .groupBy("file_id")
        .agg(row_count(), total_revenue())
    )
    return read_loaded_files(spark, path).join(totals, "file_id", "left").na.fill(0)


def earliest_file_versions(files: DataFrame) -> DataFrame:
    """Deduplicate files by batch day and file name, keeping the earliest arrival."""
    return dedupe_by_key(
        files, ["batch_day", "file_name"], [asc("arrived_at"), asc("file_id")]
    )


def latest_file_versions(files: DataFrame) -> DataFrame:
    """Deduplicate files by batch day and file name, keeping the latest arrival."""
    return dedupe_by_key(
        files, ["batch_day", "file_name"], [desc("arrived_at"), desc("file_id")]
    )


def reconcile_export(
    rows: DataFrame,
    published_files: DataFrame,
    target_files: DataFrame,
    path: str,
    archive: str | None = None,
) -> None:
    """Update an export of ``published_files`` to match ``target_files``, rewriting as little as possible.

    Only partitions with rows from an added or removed file are written. They are rebuilt from the source
    rows rather than from the export, so an interrupted run can safely be retried. Replaced or emptied
    partitions are moved to ``archive``, which defaults to ``path`` with ".archive" appended.
    """
    export = PartitionedDataset(rows.sparkSession, path, EXPORT_PARTITIONS, archive)
    export.finish_swaps()
    published, target = (
        files.select("file_id", "batch_day")
        for files in (published_files, target_files)
    )
    changed = published.join(target, "file_id", "anti").union(
        target.join(published, "file_id", "anti")
    )
    with table_lifetime(rows.sparkSession):
        affected = (
            to_export_rows(facts_for_files(rows, changed))
            .select(*EXPORT_PARTITIONS)
            .distinct()
        )
        affected = materialize(affected, "touched-partitions")

        month_keys = ["year", "month"]
        files_to_scan = lookup(
            to_export_rows(parse_file_dates(target)),
            affected.select(*month_keys).distinct(),
            month_keys,
            "semi",
        )
        rebuilt = lookup(
            to_export_rows(facts_for_files(rows, files_to_scan)),
            affected,
            EXPORT_PARTITIONS,
            "semi",
        )
        rebuilt = materialize(rebuilt.drop("file_id"), "rebuilt-partitions")
        write_partitioned(
            rebuilt, path, EXPORT_PARTITIONS, only_present=True, archive=archive
        )
        non_empty = rebuilt.select(*EXPORT_PARTITIONS).distinct()
        export.retire(
            materialize(
                lookup(affected, non_empty, EXPORT_PARTITIONS, "anti"),
                "emptied-partitions",
            )
        )


def _is_before_month(month: str) -> Callable[[Column], Column]:
    """Build a predicate matching partitions before ``month`` (yyyy-MM). Undated partitions never match."""
    cutoff = datetime.strptime(month, "%Y-%m")

    def is_before(partition: Column) -> Column:
        month_index = 12 * partition["year"].cast("int") + partition["month"].cast(
            "int"
        )
        return coalesce(month_index < 12 * cutoff.year + cutoff.month, lit(False))

    return is_before


def maintain_export(
    spark: SparkSession,
    path: str,
    first_month: str,
    rows_per_file: int,
    archive: str | None = None,
) -> DataFrame:
    """Archive the export's partitions before ``first_month`` (yyyy-MM), and compact or split the remaining files.

    Undated rows are retained. See :meth:`PartitionedDataset.maintain` for the result and failure recovery.
    """
    return PartitionedDataset(spark, path, EXPORT_PARTITIONS, archive).maintain(
        rows_per_file, _is_before_month(first_month)
    )


def restore_export(
    spark: SparkSession,
    path: str,
    first_month: str,
    retirement: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Restore partitions from ``first_month`` (yyyy-MM) onwards after too many months were archived.

    See :meth:`PartitionedDataset.restore` for the result and for which ``retirement`` is rolled back.
    """
    export = PartitionedDataset(spark, path, EXPORT_PARTITIONS, archive)
    is_expired = _is_before_month(first_month)
    return export.restore(lambda partition: ~is_expired(partition), retirement)
