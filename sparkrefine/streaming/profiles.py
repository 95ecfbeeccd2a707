"""Track how often each profile has changed, allowing for out-of-order crawl records.

A late record can fall between two crawls and alter the number of changes. The state for each profile is therefore
its ``timeline``: one hash per crawl date, regardless of how many records the profile has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from sparkrefine.plans.profile_crawls import profile_snapshots
from sparkrefine.sources.keyed_table import KeyedTable

PROFILE_KEY = ["id"]


def _summarise_timelines(timelines: DataFrame) -> DataFrame:
    timeline = col("timeline")
    changes = F.filter(
        timeline,
        lambda snapshot, i: snapshot["hash_cols"] != get(timeline, i - 1)["hash_cols"],
    )
    return timelines.select(
        "id",
        element_at(timeline, 1)["crawl_date"].alias("first_seen"),
        element_at(timeline, -1)["crawl_date"].alias("last_seen"),
        element_at(timeline, -1)["hash_cols"].alias("hash_cols"),
        array_size(changes).alias("n_changes"),
        array_max(changes["crawl_date"]).alias("last_changed"),
        timeline,
    )


def maintain_profile_changes(records: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each profile's timeline and summary into a table. A micro-batch writes only the profiles it contains."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        snapshot = struct("crawl_date", "record_id", "hash_cols")
        updates = (
            profile_snapshots(batch)
            .groupBy("id")
            .agg(collect_list(snapshot).alias("seen"))
        )
        if table.exists():
            updates = updates.join(
                table.stored_for(updates).select("id", "timeline"), "id", "left"
            )
            updates = updates.withColumn(
                "seen", coalesce(concat("seen", "timeline"), "seen")
            )
        snapshots = col("seen")
        latest_per_date = F.filter(
            snapshots,
            lambda x, i: ~x["crawl_date"].eqNullSafe(
                get(snapshots, i + 1)["crawl_date"]
            ),
        )
        sorted_updates = updates.withColumn("seen", sort_array(snapshots))
        table.upsert(
            _summarise_timelines(sorted_updates.withColumn("timeline", latest_per_date))
        )

    return records.writeStream.foreachBatch(upsert_batch)


def read_current_profile_changes(table: KeyedTable) -> DataFrame:
    """Read each profile's first and last seen dates, current hash, change count and last change date."""
    return table.read().drop("timeline")
