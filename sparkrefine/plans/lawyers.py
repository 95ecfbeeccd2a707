"""Join cleaned articles to current profiles through their links, and report on lawyer activity and practice areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode_outer,
    trunc,
)

from sparkrefine.functions.arrays import prevent_recomputation, distinct_keys
from sparkrefine.functions.dates import dashed_date
from sparkrefine.functions.text import label_key, last_segment
from sparkrefine.operators.ordering import rank_globally
from sparkrefine.operators.relational import lookup

ALL_SITES = "all"


def linked_profile_ids() -> Column:
    """Return the distinct profile ids that an article links to, taken from the last path segment of each link."""
    return distinct_keys(col("lawyer_link"), last_segment)


def normalized_labels(col_name: str) -> Column:
    """Return the distinct normalised elements of an array column such as ``capabilities`` or ``locations``."""
    return distinct_keys(col(col_name), label_key)


def links_to_profiles(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each article's linked ids to the profile name and job title. ``matched`` is false for dead links."""
    links = articles.select(
        "scrape_id", explode(linked_profile_ids()).alias("profile_id")
    )
    lookup_df = profiles.select(
        col("id").alias("profile_id"), lit(True).alias("matched"), "name", "job_title"
    )
    return lookup(links, lookup_df, ["profile_id"]).na.fill(False, ["matched"])


def activity_ranking(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank all profiles by the number of articles linking to them, with the first and last publication dates."""
    dated_df = articles.withColumn("day", dashed_date(col("datepublished")))
    activity = (
        dated_df.select("day", explode(linked_profile_ids()).alias("profile_id"))
        .groupBy("profile_id")
        .agg(
            count("*").alias("n_articles"),
            F.min("day").alias("first_published"),
            F.max("day").alias("last_published"),
        )
    )
    profile_activity = profiles.select(col("id").alias("profile_id"), "name").join(
        activity, "profile_id", "left"
    )
    return rank_globally(profile_activity.na.fill(0), "n_articles", ["profile_id"])


def capability_trend(articles: DataFrame) -> DataFrame:
    """Count articles and distinct linked lawyers per practice area and month. Undated articles have a null month."""
    month = trunc(dashed_date(col("datepublished")), "month")
    return (
        articles.select(
            month.alias("month_start"),
            linked_profile_ids().alias("ids"),
            "capabilities",
        )
        .withColumn("capability", explode(normalized_labels("capabilities")))
        .select(
            "capability",
            "month_start",
            posexplode_outer("ids").alias("index", "profile_id"),
        )
        .groupBy("capability", "month_start")
        .agg(
            count_if(coalesce("index", lit(0)) == 0).alias("n_articles"),
            count_distinct("profile_id").alias("n_lawyers"),
        )
    )


def office_coverage(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count distinct articles and lawyers per office and practice area."""
    links = articles.withColumn("areas", normalized_labels("capabilities")).select(
        "scrape_id", "areas", explode(linked_profile_ids()).alias("id")
    )
    return (
        lookup(
            links,
            profiles.select("id", normalized_labels("locations").alias("offices")),
            ["id"],
        )
        .withColumn("office", explode(prevent_recomputation("offices")))
        .withColumn("capability", explode(prevent_recomputation("areas")))
        .groupBy("office", "capability")
        .agg(
            count_distinct("scrape_id").alias("n_articles"),
            count_distinct("id").alias("n_lawyers"),
        )
    )


def lawyer_sketches(feeds: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the linked lawyers per practice area and site, to be stored and merged."""
    return (
        feeds.withColumn("capability", explode(normalized_labels("capabilities")))
        .withColumn("profile_id", explode(linked_profile_ids()))
        .groupBy("capability", "site_page")
        .agg(hll_sketch_agg("profile_id", precision).alias("sketch"))
    )


def estimate_distinct_lawyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate distinct lawyers per practice area, by site and overall."""
    return (
        sketches.withColumn("site_page", explode(array("site_page", lit(ALL_SITES))))
        .groupBy("capability", "site_page")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_lawyers"))
    )
