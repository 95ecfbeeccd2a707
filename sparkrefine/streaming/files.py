"""Read incoming Parquet files as a stream, and run streaming queries over the available data."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sparkrefine.sources.keyed_table import KeyedTable

# By default the file source ignores files last modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema.

    A backlog is processed in micro-batches of ``batch_bytes``, so an interruption loses little work. The default is
    1 GiB per core.
    """
    reader = (
        spark.readStream.schema(schema)
        .option(
            "maxBytesPerTrigger",
            batch_bytes or spark.sparkContext.defaultParallelism * 2**30,
        )
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(re.sub(r"\.parquet$", "[.]parquet", path))


def upsert_into(table: KeyedTable, totals: DataFrame) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table. Rows hold totals rather than increments, so replays are idempotent."""
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(updates)
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
