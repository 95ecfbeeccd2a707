"""Readers for the raw tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.sources.schemas import TABLE_SCHEMAS
from sparkrefine.workspace import repartition_if_small

# Below this size per core, a table has fewer Parquet row groups than there are cores.
_ROW_GROUP_MEGABYTES = 64


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a raw table with the schema inferred from its files, for jobs that validate its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small tables to parallelize costly per-row work before any shuffle."""
    return repartition_if_small(read_table(spark, data_dir, name), _ROW_GROUP_MEGABYTES)
