"""Merge a new crawl into the stored header and location tables, writing only the changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from sparkrefine.operators.columns import drop_array_columns, filter_non_empty
from sparkrefine.operators.dates import LOAD_TIME_COLUMN
from sparkrefine.operators.hashing import add_payload_hash
from sparkrefine.operators.relational import lookup
from sparkrefine.plans.profile_crawls import current_profiles
from sparkrefine.plans.profiles import IDENTITY_COLUMNS, profile_locations
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.workspace import materialize

HEADER_KEY = ["id"]
LOCATION_KEY = ["id", "locations_norm"]


def headers_from_crawls(crawls: DataFrame) -> DataFrame:
    """Build the initial header table from each profile's latest record, with crawl-date midnight as the load time."""
    latest = drop_array_columns(current_profiles(crawls)).drop("record_id")
    hashed = add_payload_hash(latest, [*IDENTITY_COLUMNS, "crawl_date"])
    return hashed.withColumn(
        LOAD_TIME_COLUMN, col("crawl_date").cast("timestamp_ntz")
    ).drop("crawl_date")


def merge_headers(table: KeyedTable, headers: DataFrame) -> DataFrame:
    """Upsert headers that are new or whose hash changed, and return the table with each row's ``merge_action``."""
    incoming = filter_non_empty(headers, "id")
    stored = table.read().select("id", col("hash_cols").alias("stored_hash"))
    action = (
        when(col("stored_hash").isNull(), "inserted")
        .when(col("stored_hash") != col("hash_cols"), "updated")
        .otherwise("unchanged")
    )
    compared = (
        incoming.join(stored, "id", "left")
        .withColumn("merge_action", action)
        .drop("stored_hash")
    )
    classified = materialize(compared, "header-merge")
    table.upsert(
        classified.filter(col("merge_action") != "unchanged").drop("merge_action")
    )
    return (
        table.read()
        .join(classified.select("id", "merge_action"), "id", "left")
        .na.fill("absent", ["merge_action"])
    )


def _distinct_office_pairs(locations: DataFrame) -> DataFrame:
    """Return distinct (short id, office) pairs, with a null office for rows that have none."""
    office = nullif("locations_norm", lit("")).alias("locations_norm")
    return filter_non_empty(locations, "id").select("id", office).distinct()


def locations_from_crawls(crawls: DataFrame) -> DataFrame:
    """Build the initial location table from the offices in each profile's latest record."""
    return _distinct_office_pairs(profile_locations(current_profiles(crawls))).dropna()


def sync_locations(table: KeyedTable, locations: DataFrame) -> DataFrame:
    """Replace each crawled profile's stored offices with those in ``locations``, leaving other profiles unchanged.

    Returns every stored or incoming (id, office) pair with its ``merge_action``.
    """
    incoming = materialize(_distinct_office_pairs(locations), "crawled-offices")
    pairs = table.read().withColumn("is_stored", lit(True))
    pairs = pairs.join(
        incoming.dropna().withColumn("came_in", lit(True)), LOCATION_KEY, "full"
    )
    action = (
        when(col("is_stored").isNull(), "added")
        .when(col("came_in"), "kept")
        .when(col("was_crawled"), "removed")
        .otherwise("untouched")
    )
    crawled_ids = incoming.select("id", lit(True).alias("was_crawled")).distinct()
    compared = lookup(pairs, crawled_ids, ["id"]).select(
        *LOCATION_KEY, action.alias("merge_action")
    )
    classified = materialize(compared, "location-sync")

    def get_keys_for_action(merge_action: str) -> DataFrame:
        return classified.filter(col("merge_action") == merge_action).select(
            *LOCATION_KEY
        )

    table.upsert(
        get_keys_for_action("added"), removed_keys=get_keys_for_action("removed")
    )
    return classified
