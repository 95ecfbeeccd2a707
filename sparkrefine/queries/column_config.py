"""Queries that project tables to the columns listed in the column config."""

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.operators.checks import fail_on_nulls
from sparkrefine.plans.column_config import export_configured_tables, select_from_config
from sparkrefine.sources.tables import read_with_inferred_schema, read_table
from sparkrefine.workspace import new_scratch_path

CONFIGURABLE_TABLES = (
    "ledger_entries",
    "listing_rows",
    "listing_files",
    "news_scrapes",
    "deal_briefs",
    "profile_crawls",
)


def config_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the configured columns from the ledger."""
    ledger = fail_on_nulls(read_table(spark, data_dir, "ledger_entries"), "belnr")
    return select_from_config(
        ledger, read_table(spark, data_dir, "column_config"), "ledger_entries"
    )


def config_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each config entry against the table schemas, and write the projected table for each valid entry."""
    tables = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in CONFIGURABLE_TABLES
    }
    config = read_table(spark, data_dir, "column_config")
    return export_configured_tables(
        config, tables, new_scratch_path(spark, "trimmed-tables")
    )


_TABLE_METADATA_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows,
               (SELECT list(lower(column_name)) FROM (DESCRIBE {name})) AS real_columns"""
    for name in CONFIGURABLE_TABLES
)

CONFIG_EXPORT_TABLES_SQL = f"""
WITH entries AS (
    SELECT table_name, count(*) AS n_entries, any_value(column_name0) AS listed
    FROM (SELECT DISTINCT * FROM column_config) GROUP BY table_name),
classified AS (
    SELECT *, [c FOR c IN listed IF list_contains(real_columns, lower(c)) IS NOT TRUE] AS strange,
           CASE WHEN real_columns IS NULL THEN 'unknown_table' WHEN n_entries > 1 THEN 'ambiguous'
                WHEN coalesce(len(listed), 0) = 0 THEN 'no_columns' WHEN len(strange) > 0 THEN 'unknown_column'
                ELSE 'ok' END AS status
    FROM entries LEFT JOIN ({_TABLE_METADATA_SQL}) USING (table_name))
SELECT table_name, status, if(status = 'unknown_column', strange, []) AS unknown_columns,
       if(status = 'ok', n_rows, NULL) AS n_rows
FROM classified
"""
