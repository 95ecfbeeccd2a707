"""Match names in clean articles to current profiles, and reconcile names across sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from sparkrefine.functions.aliases import extract_alias_definitions
from sparkrefine.functions.arrays import prevent_recomputation, distinct_keys
from sparkrefine.functions.decoding import name_key, name_keys
from sparkrefine.functions.name_rules import nickname_matches
from sparkrefine.functions.sentences import sentences_with_role
from sparkrefine.operators.columns import filter_non_empty
from sparkrefine.operators.people import find_people
from sparkrefine.operators.relational import lookup
from sparkrefine.operators.similarity import near_matches
from sparkrefine.operators.text import person_name_key
from sparkrefine.plans.lawyers import linked_profile_ids
from sparkrefine.plans.news import MATCH_SOURCE_LINK, MATCH_SOURCE_TEXT, with_clean_text
from sparkrefine.workspace import materialize


def initial_and_surname(key: Column) -> Column:
    """Reduce a name key to its first letter and last word, so that 'Orvia Kelvorn' matches 'OT Kelvorn'.

    Returns '' for a single-word key.
    """
    return regexp_replace(regexp_extract(key, "^.* .*", 0), "^(.).* ", "$1 ")


def _credited_name_keys(articles: DataFrame) -> DataFrame:
    keys = distinct_keys(name_keys(col("lawyer_names")), lambda key: key)
    return articles.select("scrape_id", explode(keys).alias("name_key"))


def _profile_name_keys(profiles: DataFrame) -> DataFrame:
    keyed = filter_non_empty(person_name_key(profiles, "name", "name_key"), "name_key")
    return keyed.select("name_key", col("id").alias("profile_id"))


def match_credits_to_profiles(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each credited name key with its number of matching profiles, and the profile id if the match is unique."""
    unique_id = when(count("*") == 1, F.min("profile_id")).alias("profile_id")
    profile_counts = (
        _profile_name_keys(profiles)
        .groupBy("name_key")
        .agg(count("*").alias("n_profiles"), unique_id)
    )
    return lookup(_credited_name_keys(articles), profile_counts, ["name_key"]).na.fill(
        0, ["n_profiles"]
    )


def suggest_profiles(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched credited name to all profiles at an edit distance of 1 or 2."""
    profile_keys = materialize(_profile_name_keys(profiles), "profile-keys")
    unmatched = _credited_name_keys(articles).select("name_key").distinct()
    unmatched = unmatched.join(
        profile_keys.select("name_key").distinct(), "name_key", "anti"
    )
    profile_keys = profile_keys.withColumnRenamed("name_key", "profile_key")
    matches = lookup(
        profile_keys,
        near_matches(unmatched, profile_keys.select("profile_key")),
        ["profile_key"],
        "inner",
    )
    return matches.select("name_key", "profile_id", "profile_key", "edit_distance")


def reconcile_sources(articles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report, per article and person, whether the person appears in the links, the text or both."""
    person_key = initial_and_surname(name_key(col("name"))).alias("person_key")
    profile_keys = profiles.select("id", person_key)
    links = articles.select("scrape_id", explode(linked_profile_ids()).alias("id"))
    link_matches = lookup(links, profile_keys, ["id"]).select(
        "scrape_id", "person_key", lit(True).alias("linked")
    )

    people = find_people(with_clean_text(articles), "clean_text")
    mentions = people.select(
        "scrape_id", explode(prevent_recomputation("people")).alias("name")
    )
    text_matches = mentions.select("scrape_id", person_key, lit(False).alias("linked"))
    # Drop unmatched links only after aggregating, so the lookup can still broadcast a small table of profile keys.
    has_key = col("person_key") != ""
    is_linked = col("linked")
    counts = (
        link_matches.unionByName(text_matches)
        .groupBy("scrape_id", "person_key")
        .agg(
            count_if(has_key & is_linked).alias("n_linked"),
            count_if(has_key & ~is_linked).alias("n_text"),
        )
        .filter(col("n_linked") + col("n_text") > 0)
    )
    found_in = (
        when(col("n_text") == 0, MATCH_SOURCE_LINK)
        .when(col("n_linked") == 0, MATCH_SOURCE_TEXT)
        .otherwise("both")
    )
    return counts.withColumn("found_in", found_in)


def alias_dictionary(articles: DataFrame) -> DataFrame:
    """Return the (alias, canonical name) pairs defined in article text, with the canonical name count per alias."""
    nicknames = flatten(
        transform(sentences_with_role(col("clean_text")), nickname_matches)
    )
    aliases = with_clean_text(articles).select(
        inline(array_distinct(extract_alias_definitions(nicknames)))
    )
    entries = materialize(
        aliases.groupBy("alias_name", "canonical").agg(count("*").alias("n_articles")),
        "aliases",
    )
    return lookup(
        entries,
        entries.groupBy("alias_name").agg(count("*").alias("n_canonicals")),
        ["alias_name"],
    )
