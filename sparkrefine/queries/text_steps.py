"""Queries that run individual text operators on deals and profiles, for debugging or benchmarking in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from sparkrefine.functions.arrays import prevent_recomputation
from sparkrefine.models.rule_tagger import tag_capitalised_runs
from sparkrefine.operators import arrays, people, text
from sparkrefine.queries import sql_parts
from sparkrefine.sources.tables import read_repartitioned, read_table

# Only names with a parenthesised nickname score above this confidence threshold.
NICKNAME_CONFIDENCE = 0.85


def _read_brief_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "deal_briefs").select("fetch_id", "text")


def id_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each crawl record's short ID from its path."""
    return text.id_from_path(
        read_table(spark, data_dir, "profile_crawls").select("record_id", "id"), "id"
    )


ID_FROM_PATH_SQL = (
    f"SELECT record_id, {sql_parts.last_segment('id')} AS id FROM profile_crawls"
)


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl record's raw and normalised job title."""
    records = read_table(spark, data_dir, "profile_crawls").select(
        "record_id", "job_title"
    )
    return text.normalize_label(records, "job_title")


NORMALIZE_LABEL_SQL = f"""
SELECT record_id, job_title, job_title AS job_title_raw, {sql_parts.label_key("job_title")} AS job_title_norm
FROM profile_crawls
"""


def person_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a match key from each crawl record's name."""
    return text.person_name_key(
        read_table(spark, data_dir, "profile_crawls").select("record_id", "name"),
        "name",
    )


def name_shape_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each crawl record's name matches the format of a person name."""
    return people.add_name_shape_score(
        read_table(spark, data_dir, "profile_crawls").select("record_id", "name"),
        "name",
    )


NAME_SHAPE_SCORE_SQL = rf"""
SELECT record_id, name,
       CASE WHEN n_tokens < 2 THEN 0 ELSE if(n_tokens > 4, 0.45, 0.70)
            - 0.20 * regexp_matches(name, '\p{{Nd}}')::INTEGER - 0.20 * contains(name, '&')::INTEGER
       END::DOUBLE AS shape
FROM (SELECT *, len(regexp_extract_all(name, '[^{sql_parts.WHITESPACE}]+')) AS n_tokens FROM profile_crawls)
"""


def decode_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the deal briefs' string columns, except the URL, whose escapes are intentional."""
    briefs = read_repartitioned(spark, data_dir, "deal_briefs").select(
        "fetch_id", "type", "url", "headline", "text"
    )
    return text.decode_string_columns(briefs, exclude=["url"])


def decode_string_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each deal brief's practice areas."""
    briefs = read_table(spark, data_dir, "deal_briefs").select(
        "fetch_id", "capabilities"
    )
    return text.decode_string_array(briefs, "capabilities")


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each deal brief's text into a single line."""
    return text.flatten_text(_read_brief_texts(spark, data_dir), "text")


FLATTEN_TEXT_SQL = rf"""
WITH rejoined AS (
    SELECT fetch_id, regexp_replace(text, '-[{sql_parts.WHITESPACE}]*\n[{sql_parts.WHITESPACE}]*', '', 'g') AS text
    FROM deal_briefs),
folded AS (
    SELECT fetch_id, regexp_replace(regexp_replace(text, '(\r?\n){{2,}}', '. ', 'g'), '[ \t\n\xA0]+', ' ', 'g') AS text
    FROM rejoined)
SELECT fetch_id, {sql_parts.trimmed("text")} AS text FROM folded
"""


def prepare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each deal brief's text for person name extraction."""
    return text.prepare_text(_read_brief_texts(spark, data_dir), "text").drop("text")


def tag_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag sequences of capitalised words in each deal brief using the rule-based tagger."""
    return people.tag_people(
        prepare_text(spark, data_dir), "clean_text", tag_capitalised_runs
    ).drop("clean_text")


def _extract_scored_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.score_mentions(
        people.find_people(prepare_text(spark, data_dir), "clean_text"), "people"
    )


def score_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person found in a deal brief by rule-based extraction, with a confidence score."""
    return _extract_scored_people(spark, data_dir).select(
        "fetch_id", inline(prevent_recomputation("people"))
    )


def filter_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each deal brief's highest-confidence person mentions: those that include a nickname."""
    high_confidence = arrays.filter_by_score(
        _extract_scored_people(spark, data_dir), "people", NICKNAME_CONFIDENCE
    )
    return high_confidence.select("fetch_id", col("people.person").alias("people"))


def extract_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rule-based extraction on each deal brief, returning names and confidence scores as parallel arrays."""
    return people.extract_people(prepare_text(spark, data_dir), "clean_text").drop(
        "clean_text"
    )
