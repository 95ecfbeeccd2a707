"""An incremental sales export with schema evolution: each run ingests new files, which may add new columns.

Each run is one commit containing its facts (partitioned by year, month and seller), their schema, and the list of
ingested files. The export is append-only: earlier runs are never rewritten.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, nullif

from sparkrefine import filesystem
from sparkrefine.operators.columns import fill_defaults
from sparkrefine.operators.relational import union_evolving
from sparkrefine.plans.sales import (
    EXPORT_PARTITIONS,
    consolidate_files,
    to_export_rows,
    sales_export,
)
from sparkrefine.sources import commits
from sparkrefine.sources.sinks import read_partitioned


def export_new_files(
    spark: SparkSession, file_dates: Mapping[str, str | None], path: str
) -> None:
    """Export the files not ingested by an earlier run; ``file_dates`` maps each file path to its yyyyMMdd date.

    Runs are atomic and idempotent: an interrupted run commits nothing, and a repeated run is a no-op.
    """
    path_by_uri = dict(
        zip(filesystem.qualify_paths(spark, list(file_dates)), file_dates)
    )
    pending_df = spark.range(1).select(
        explode(lit(list(path_by_uri)).cast("array<string>")).alias("uri")
    )
    if runs := list(commits.iter_commits_newest_first(spark, path)):
        pending_df = pending_df.join(
            spark.read.parquet(*(f"{run}/files" for run in runs)), "uri", "anti"
        )
    new_file_dates = {
        path_by_uri[uri]: file_dates[path_by_uri[uri]]
        for (uri,) in pending_df.collect()
    }
    if runs and not new_file_dates:
        return
    facts = consolidate_files(spark, new_file_dates)
    with commits.commit(spark, path, "run") as commit_dir:
        sales_export(facts, f"{commit_dir}/facts")
        to_export_rows(facts).limit(0).write.parquet(f"{commit_dir}/columns")
        pending_df.write.parquet(f"{commit_dir}/files")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all runs with their schemas merged. Missing string columns default to '' and numeric columns to 0."""
    runs = reversed(list(commits.iter_commits_newest_first(spark, path)))
    schemas = {run: spark.read.parquet(f"{run}/columns").schema for run in runs}
    tables = [
        read_partitioned(spark, f"{run}/facts", schema, EXPORT_PARTITIONS)
        for run, schema in schemas.items()
    ]
    filled_df = fill_defaults(union_evolving(tables))
    return filled_df.withColumns(
        {name: nullif(name, lit("")) for name in ("year", "month")}
    )
