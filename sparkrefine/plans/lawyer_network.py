"""The co-occurrence graph of lawyers credited on the same articles: pairs, teams and influence."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from sparkrefine.operators.components import connected_components
from sparkrefine.operators.cooccurrence import find_similar_pairs, cooccurrence_pairs
from sparkrefine.operators.pagerank import shared_group_pagerank
from sparkrefine.plans.lawyers import linked_profile_ids
from sparkrefine.workspace import materialize

# Two lawyers are close collaborators if their sets of articles meet both of these thresholds.
MIN_SHARED_ARTICLES = 2
MIN_JACCARD_SIMILARITY = Fraction(1, 5)


def lawyers_by_article(articles: DataFrame) -> DataFrame:
    """Materialize the lawyers linked from each cleaned article, as input for the other functions in this module."""
    return materialize(
        articles.select(
            col("scrape_id").alias("group"), linked_profile_ids().alias("members")
        ),
        "rosters",
    )


def pairs(article_lawyers: DataFrame) -> DataFrame:
    """Return each pair of lawyers who share an article, with the number of articles crediting both and either."""
    return cooccurrence_pairs(article_lawyers).toDF(
        "profile_a", "profile_b", "n_shared", "n_either"
    )


def detect_teams(
    article_lawyers: DataFrame,
    min_shared: int = MIN_SHARED_ARTICLES,
    min_jaccard: Fraction = MIN_JACCARD_SIMILARITY,
) -> DataFrame:
    """Assign each linked lawyer to a team: a connected component of the graph of close collaborators."""
    lawyers = article_lawyers.select(explode("members").alias("profile_id")).distinct()
    edges = find_similar_pairs(
        article_lawyers, min_shared, min_jaccard, only_connecting=True
    )
    return connected_components(lawyers, edges).toDF(
        "profile_id", "team_id", "team_size"
    )


def influence(article_lawyers: DataFrame) -> DataFrame:
    """Compute the PageRank of each lawyer who shares an article, weighting edges by the number of shared articles."""
    return shared_group_pagerank(article_lawyers).toDF(
        "profile_id", "strength", "influence"
    )
