"""Queries for each stage of person extraction, from scraped text to scored names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from sparkrefine.functions.arrays import prevent_recomputation
from sparkrefine.functions.decoding import web_text
from sparkrefine.functions.scoring import confidence
from sparkrefine.functions.spans import person_spans_to_entities
from sparkrefine.functions.text import trimmed
from sparkrefine.operators import people, text
from sparkrefine.operators.arrays import explode_with_position
from sparkrefine.plans.rule_quality import evaluate_rules
from sparkrefine.sources.tables import read_repartitioned, read_table

# Confidence score of a plain two-word name.
PLAIN_NAME_CONFIDENCE = 0.845


def _read_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "news_scrapes").select(
        "scrape_id", "text"
    )


def _ground_truth_tagger(passage: Column) -> Column:
    """Return the manually annotated person spans as tagger output."""
    return person_spans_to_entities(passage, col("spans"))


def decode_web_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode escapes and normalize Unicode in each scrape's URL, headline, text and credited names."""
    scrapes = read_repartitioned(spark, data_dir, "news_scrapes")
    decoded = text.decode_string_columns(
        scrapes.select("scrape_id", "url", "headline", "text", "lawyer_names")
    )
    return text.decode_string_array(decoded, "lawyer_names")


def prepare_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's text flattened to a single line, before and after decoding HTML entities."""
    return text.prepare_text(
        _read_article_texts(spark, data_dir), "text", keep_flat=True
    ).drop("text")


def person_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase ASCII match key for each credited name."""
    keyed = text.person_name_keys(
        read_table(spark, data_dir, "news_scrapes"), "lawyer_names", "name_keys"
    )
    return keyed.select("scrape_id", "name_keys")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article into sentences."""
    return people.split_sentences(_read_article_texts(spark, data_dir), "text")


def role_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences that mention a professional role."""
    return people.role_sentences(_read_article_texts(spark, data_dir), "text")


def nickname_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names of the form 'First (Nick) Last' from role sentences, with their two aliases."""
    return people.nickname_mentions(role_sentences(spark, data_dir))


def initials_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names written as initials and a surname from role sentences."""
    return people.initials_mentions(role_sentences(spark, data_dir))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passage's people using annotated spans and the name rules, resolving aliases and deduplicating."""
    extracted = people.find_people(
        read_repartitioned(spark, data_dir, "annotated_passages"),
        "text",
        _ground_truth_tagger,
    )
    exploded = explode_with_position(
        extracted, prevent_recomputation("people"), "person_no", "person"
    )
    return exploded.select("passage_id", "person_no", "person")


def role_context_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each annotated span is within 120 characters of a role keyword."""
    flagged = people.flag_role_context(
        read_repartitioned(spark, data_dir, "annotated_passages"), "text", "spans"
    )
    return flagged.select("passage_id", "span_no", "mention", "near_role")


def name_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each distinct credited name resembles a person name. Names are deduplicated before decoding."""
    raw_names = read_table(spark, data_dir, "news_scrapes").select(
        explode("lawyer_names").alias("name")
    )
    names = (
        raw_names.dropna()
        .distinct()
        .select(trimmed(web_text(col("name"))).alias("name"))
        .distinct()
    )
    return people.add_name_shape_score(names, "name").withColumn(
        "confidence", confidence(col("name"))
    )


def extract_people_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage's people and scores as parallel arrays, dropping scores below ``PLAIN_NAME_CONFIDENCE``."""
    passages = read_repartitioned(spark, data_dir, "annotated_passages")
    extracted = people.extract_people(
        passages,
        "text",
        min_confidence=PLAIN_NAME_CONFIDENCE,
        tagger=_ground_truth_tagger,
    )
    return extracted.select("passage_id", "persons_ml", "score_ml")


def extraction_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the two name rules on the annotated passages."""
    return evaluate_rules(read_repartitioned(spark, data_dir, "annotated_passages"))
