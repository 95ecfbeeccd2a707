"""Queries that train a model on the tables and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, inline

from sparkrefine.models.mention_confidence import MentionConfidence
from sparkrefine.models.person_tagger import PersonTagger
from sparkrefine.models.topic_classifier import TopicClassifier
from sparkrefine.plans import news
from sparkrefine.plans.lawyers import normalized_labels
from sparkrefine.queries import inputs
from sparkrefine.sources.tables import read_repartitioned
from sparkrefine.workspace import materialize, new_scratch_path

# One in this many tagged articles is held out from training to evaluate the classifier.
HOLDOUT_MODULUS = 5


def _train_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the annotated passages into a training set and a holdout set without its labeled spans."""
    passages = read_repartitioned(spark, data_dir, "annotated_passages")
    return passages.filter(~col("holdout")), passages.filter("holdout").select(
        "passage_id", "text"
    )


def person_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a person tagger on the annotated passages, save and reload it, and tag the holdout set."""
    training, holdout = _train_holdout_split(spark, data_dir)
    path = new_scratch_path(spark, "person-tagger")
    PersonTagger.fit(training).save(spark, path)
    tagger = PersonTagger.load(spark, path)
    return holdout.select("passage_id", inline(tagger(col("text")))).drop("label")


def news_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article-person table from profile links, a tagger trained on the passages, and the name rules."""
    training, _ = _train_holdout_split(spark, data_dir)
    return news.news_people(
        inputs.articles(spark, data_dir), PersonTagger.fit(training)
    )


def mention_confidence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the probability that an initials match is a person, and score the holdout set."""
    training, holdout = _train_holdout_split(spark, data_dir)
    return MentionConfidence.fit(training).score(holdout, "text")


def capability_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a practice area classifier on tagged articles, and predict for the holdout and untagged articles."""
    content = concat_ws(" ", "headline", "text").alias("content")
    articles = inputs.articles(spark, data_dir).select(
        "scrape_id", content, normalized_labels("capabilities").alias("tags")
    )
    articles = materialize(articles, "tagged-articles")
    has_tags = array_size("tags") > 0
    is_training = has_tags & (col("scrape_id") % HOLDOUT_MODULUS != 0)
    classifier = TopicClassifier.fit(articles.filter(is_training), "content", "tags")
    predictions = classifier.predict(
        articles.filter(~is_training), "content", "capability"
    )
    return predictions.select("scrape_id", has_tags.alias("held_out"), "capability")
