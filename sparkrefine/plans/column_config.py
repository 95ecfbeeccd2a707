"""Project tables onto the columns listed in a manually maintained config.

Each config row has a ``table_name`` and, in ``column_name0``, the ordered list of columns to select. Duplicate rows
are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    col,
    count,
    lit,
    lower,
    when,
)

from sparkrefine.functions.arrays import element_count
from sparkrefine.operators.checks import fail_on_nulls
from sparkrefine.operators.columns import resolve_column_names, select_columns
from sparkrefine.sources.outputs import VersionedOutputs


def get_configured_columns(config: DataFrame, table_name: str) -> list[str]:
    """Return a table's configured columns. Raises ``ValueError`` unless it has exactly one entry, which is non-empty."""
    name = col("table_name")
    entries = (
        config.filter((name == table_name) | name.isNull())
        .select(name, "column_name0")
        .distinct()
        .take(2)
    )
    if any(entry.table_name is None for entry in entries):
        raise ValueError("the column config has a row whose table_name is null")
    if not entries:
        raise ValueError(f"the column config has no entry for table {table_name}")
    if len(entries) > 1:
        raise ValueError(
            f"the column config has differing entries for table {table_name}"
        )
    if not entries[0].column_name0:
        raise ValueError(f"the column config lists no columns for table {table_name}")
    return entries[0].column_name0


def select_from_config(df: DataFrame, config: DataFrame, table_name: str) -> DataFrame:
    """Select a table's configured columns, raising an error if any is missing."""
    return select_columns(df, get_configured_columns(config, table_name))


def check_config(config: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the config, returning each ``table_name`` with its ``columns``, ``status`` and ``unknown_columns``."""
    entries = (
        fail_on_nulls(config, "table_name")
        .select("table_name", "column_name0")
        .distinct()
        .groupBy("table_name")
        .agg(count("*").alias("n_entries"), F.max("column_name0").alias("columns"))
    )
    actual_cols = lit(None).cast("array<string>")
    for name, table in tables.items():
        actual_cols = when(
            col("table_name") == name, lit([c.lower() for c in table.columns])
        ).otherwise(actual_cols)

    unknown_cols = F.filter(
        "columns", lambda c: ~array_contains(actual_cols, lower(c)).eqNullSafe(True)
    )
    status = (
        when(actual_cols.isNull(), "unknown_table")
        .when(col("n_entries") > 1, "ambiguous")
        .when(element_count(col("columns")) == 0, "no_columns")
        .when(array_size(unknown_cols) > 0, "unknown_column")
        .otherwise("ok")
    )
    reported_cols = when(col("status") == "unknown_column", unknown_cols).otherwise(
        array()
    )
    return (
        entries.withColumn("status", status)
        .withColumn("unknown_columns", reported_cols)
        .drop("n_entries")
    )


def export_configured_tables(
    config: DataFrame, tables: Mapping[str, DataFrame], destination: str
) -> DataFrame:
    """Write the configured columns of each table with a valid entry, and return a status report for all entries.

    Invalid entries are skipped without affecting the others. Only valid entries are collected to the driver, and
    there is at most one per input table.
    """
    report_df = check_config(config, tables)
    outputs = VersionedOutputs(config.sparkSession, destination)
    n_rows = lit(None).cast("bigint")
    for name, col_names in (
        report_df.filter(col("status") == "ok")
        .select("table_name", "columns")
        .collect()
    ):
        projected_df = select_columns(
            tables[name], dict.fromkeys(resolve_column_names(tables[name], col_names))
        )
        written_df = outputs.table(name, projected_df)
        n_rows = when(
            col("table_name") == name, written_df.agg(count("*")).scalar()
        ).otherwise(n_rows)
    return report_df.select(
        "table_name", "status", "unknown_columns", n_rows.alias("n_rows")
    )
