"""Queries that link articles to lawyer profiles."""

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.plans import lawyer_network, lawyers, name_matching
from sparkrefine.plans.deals import union_feeds
from sparkrefine.plans.disambiguation import disambiguate_mentions
from sparkrefine.queries.inputs import articles, briefs, profiles
from sparkrefine.sources.sinks import write_parquet
from sparkrefine.workspace import new_scratch_path


def article_links_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article's profile links to the matching profile, if any."""
    return lawyers.links_to_profiles(
        articles(spark, data_dir), profiles(spark, data_dir)
    )


def lawyer_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lawyers with a profile by the number of articles that link to them."""
    return lawyers.activity_ranking(
        articles(spark, data_dir), profiles(spark, data_dir)
    )


def capability_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles and linked lawyers per practice area and publication month."""
    return lawyers.capability_trend(articles(spark, data_dir))


def office_capability_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report practice area coverage by office, based on the locations of the lawyers that articles link to."""
    return lawyers.office_coverage(articles(spark, data_dir), profiles(spark, data_dir))


def approx_lawyers_per_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of the lawyers per practice area and site, and estimate distinct counts from the sketches."""
    sketches = lawyers.lawyer_sketches(
        union_feeds(articles(spark, data_dir), briefs(spark, data_dir))
    )
    return lawyers.estimate_distinct_lawyers(
        write_parquet(sketches, new_scratch_path(spark, "lawyer-sketches"))
    )


def credited_names_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credited name's match key and whether it matches zero, one or multiple profiles."""
    return name_matching.match_credits_to_profiles(
        articles(spark, data_dir), profiles(spark, data_dir)
    )


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest profiles for credited names that have no exact match."""
    return name_matching.suggest_profiles(
        articles(spark, data_dir), profiles(spark, data_dir)
    )


def people_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the people an article links to with the people mentioned in its text."""
    return name_matching.reconcile_sources(
        articles(spark, data_dir), profiles(spark, data_dir)
    )


def alias_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aliases defined across all articles and the number of names each maps to."""
    return name_matching.alias_dictionary(articles(spark, data_dir))


def mention_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each mention to a person, using article context to disambiguate people with the same name."""
    return disambiguate_mentions(articles(spark, data_dir), profiles(spark, data_dir))


def lawyer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of lawyers credited together and how much their articles overlap."""
    return lawyer_network.pairs(
        lawyer_network.lawyers_by_article(articles(spark, data_dir))
    )


def lawyer_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect teams of lawyers who collaborate closely and repeatedly."""
    return lawyer_network.detect_teams(
        lawyer_network.lawyers_by_article(articles(spark, data_dir))
    )


def lawyer_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lawyer's centrality in the article co-occurrence graph."""
    return lawyer_network.influence(
        lawyer_network.lawyers_by_article(articles(spark, data_dir))
    )
