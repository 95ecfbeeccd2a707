"""Analyze profiles across crawls: current state, version history, churn, office headcount and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    lag,
    lead,
    lower,
    row_number,
    struct,
    transform,
    when,
)

from sparkrefine.functions.text import label_key, trimmed
from sparkrefine.operators.columns import filter_non_empty
from sparkrefine.operators.components import connected_components, edges_by_shared_value
from sparkrefine.operators.hashing import key_hash
from sparkrefine.operators.relational import latest_by_key
from sparkrefine.operators.text import id_from_path

CONTENT_COLUMNS = ("name", "job_title", "email", "admitted", "bio")


def records_with_id(crawls: DataFrame) -> DataFrame:
    """Shorten ``id`` to its last path segment and drop records where the result is null or empty."""
    return filter_non_empty(id_from_path(crawls, "id"), "id")


def current_profiles(crawls: DataFrame) -> DataFrame:
    """Return the latest record for each short id."""
    return latest_by_key(records_with_id(crawls), ["id"], "record_id")


def profile_snapshots(crawls: DataFrame) -> DataFrame:
    """Return the latest record per short id and crawl date, with its content hash in ``hash_cols``."""
    records = records_with_id(crawls).select(
        "id", "crawl_date", "record_id", *CONTENT_COLUMNS, "locations"
    )
    return latest_by_key(
        key_hash(records, CONTENT_COLUMNS), ["id", "crawl_date"], "record_id"
    )


def version_history(crawls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of profiles, each version valid from its first crawl until the next version's."""
    profile_window = Window.partitionBy("id").orderBy("crawl_date")
    is_new = ~col("hash_cols").eqNullSafe(lag("hash_cols").over(profile_window))
    return (
        profile_snapshots(crawls)
        .withColumn("is_new", is_new)
        .filter("is_new")
        .select(
            "id",
            row_number().over(profile_window).alias("version_no"),
            col("crawl_date").alias("valid_from"),
            lead("crawl_date").over(profile_window).alias("valid_to"),
            "name",
            "job_title",
            "email",
            "hash_cols",
        )
    )


def crawl_churn(crawls: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged profiles in each crawl relative to the previous crawl."""
    profile_window = Window.partitionBy("id").orderBy("crawl_date")
    transitions = profile_snapshots(crawls).select(
        "crawl_date",
        lag("crawl_date").over(profile_window).alias("last_seen"),
        (col("hash_cols") != lag("hash_cols").over(profile_window)).alias("changed"),
    )
    counts_by_last_seen = transitions.groupBy("crawl_date", "last_seen").agg(
        count("*").alias("n"), count_if("changed").alias("n_changed")
    )
    per_crawl = counts_by_last_seen.groupBy("crawl_date").agg(
        F.sum("n").alias("n_profiles"),
        F.max(struct("last_seen", "n", "n_changed")).alias("recent"),
    )

    # Only one row per crawl date remains, so an unpartitioned window is safe.
    crawl_window = Window.orderBy("crawl_date")
    overlaps_previous = col("recent.last_seen") == lag("crawl_date").over(crawl_window)
    n_retained = when(overlaps_previous, col("recent.n")).otherwise(0)
    n_changed = when(overlaps_previous, col("recent.n_changed")).otherwise(0)
    return per_crawl.select(
        "crawl_date",
        "n_profiles",
        (col("n_profiles") - n_retained).alias("n_added"),
        (lag("n_profiles", default=0).over(crawl_window) - n_retained).alias(
            "n_removed"
        ),
        n_changed.alias("n_changed"),
        (n_retained - n_changed).alias("n_unchanged"),
    )


def office_headcount(crawls: DataFrame) -> DataFrame:
    """Count distinct profiles and raw spellings per crawl and office. Profiles with no office group under null."""
    spellings = transform(
        "locations", lambda raw: struct(raw.alias("raw"), label_key(raw).alias("norm"))
    )
    offices = inline_outer(F.filter(spellings, lambda office: office["norm"] != ""))
    return (
        profile_snapshots(crawls)
        .select("crawl_date", "id", offices)
        .groupBy("crawl_date", col("norm").alias("locations_norm"))
        .agg(
            count_distinct("id").alias("n_profiles"),
            count_distinct("raw").alias("n_spellings"),
        )
    )


def identity_clusters(crawls: DataFrame) -> DataFrame:
    """Cluster short ids by person across renames, using connected components over shared email addresses."""
    records = records_with_id(crawls).select(
        "id", lower(trimmed(col("email"))).alias("email")
    )
    edges = edges_by_shared_value(
        filter_non_empty(records, "email").distinct(), "id", ["email"]
    )
    return connected_components(records.select("id").distinct(), edges).toDF(
        "id", "cluster_id", "cluster_size"
    )
