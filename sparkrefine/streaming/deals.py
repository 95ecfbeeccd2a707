"""Monitor the deal feed for days with records that are not deal briefs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from sparkrefine.plans.deals import has_wrong_type
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.streaming.files import upsert_into

DAY_KEY = ["fetch_date"]


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, because streaming deduplication only happens after the shuffle."""

    def distinct_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(distinct_per_batch, df.schema)


def maintain_type_counts(briefs: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert daily record and violation counts into a table.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every ``fetch_id``.
    """
    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    records = briefs.select("fetch_id", fetch_date, has_wrong_type().alias("wrong"))
    fetches = _deduplicate_locally(records).dropDuplicates(["fetch_id"])
    counts = fetches.groupBy(*DAY_KEY).agg(
        count("*").alias("n_records"), count_if("wrong").alias("n_violations")
    )
    return upsert_into(table, counts.withColumn("ok", col("n_violations") == 0))
