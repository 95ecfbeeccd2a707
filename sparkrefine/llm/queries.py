"""Queries that run the operators with production parameters on a folder of input tables.

The folder contains ``documents``, ``benchmark`` and ``labels``. Tokenizer files are loaded from the directory set in
the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
)

from sparkrefine.llm import (
    decontamination,
    filter_audit,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    quality_classifier,
    quality_rules,
    substring_dedup,
    token_counts,
    token_shards,
)
from sparkrefine.llm.documents import WORD_PATTERN, text_or_empty
from sparkrefine.sources.tables import read_with_inferred_schema
from sparkrefine.workspace import new_scratch_path, repartition_if_small

MIX_OPTIONS = {
    "weigh": mixing.weight_round_robin([3, 1, 2]),
    "total_share": 1.5,
    "max_epochs": 2,
}
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 4096


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is small."""
    return repartition_if_small(read_with_inferred_schema(spark, folder, "documents"))


def export_token_ids(docs: DataFrame, path: str) -> DataFrame:
    """Write the documents as token shards, then read them back and return each document's offset and checksum."""
    token_shards.write_token_shards(
        docs, path, _tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID, wordwise=True
    )
    stored_tokens = token_shards.read_token_shards(docs.sparkSession, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    mix_plan = mixing.plan_mix(read_documents(spark, folder), **MIX_OPTIONS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the number of benchmark passages it contains."""
    benchmark = read_with_inferred_schema(spark, folder, "benchmark")
    flagged = decontamination.flag_contaminated(
        read_documents(spark, folder), benchmark
    )
    return flagged.select("doc_id", "contaminated", "n_passages")


def token_id_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export token shards to the shared scratch directory and return each document's offset and checksum."""
    return export_token_ids(
        read_with_inferred_schema(spark, folder, "documents"),
        new_scratch_path(spark, "token-shards"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(
        read_documents(spark, folder), _tokenizer_path("piece_bpe_32k.model")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning the removed word count and a hash of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_documents(spark, folder), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines seen in earlier documents, returning the dropped line count and a hash of the remaining text."""
    deduplicated = line_dedup.dedupe_lines(read_documents(spark, folder), min_chars=10)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return jaccard_join.find_near_duplicate_groups(
        read_with_inferred_schema(spark, folder, "documents")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics and whether it passes the weakly supervised quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality_rules.apply_quality_rules(read_documents(spark, folder))
    return scored.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities from classifiers co-trained on ``labels``."""
    labels = read_with_inferred_schema(spark, folder, "labels")
    return quality_classifier.classify_quality(
        read_documents(spark, folder), labels, further_labels=["toxic"]
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, good and toxic documents removed per source by five filters, for every filter order.

    The filters target short texts (A), few distinct words (B), many capitals (C), symbols (D) and exact duplicates (E).
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    filters = {
        "A": size(words) < 50,
        "B": 100 * size(array_distinct(words)).cast("long")
        < 65 * size(words).cast("long"),
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 5 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": filter_audit.DuplicateFilter(text),
    }
    docs = read_documents(spark, folder)
    labels = read_with_inferred_schema(spark, folder, "labels")
    label_conditions = {
        "good_lost": col("quality") == 1,
        "toxic_lost": col("toxic") == 1,
    }
    return filter_audit.audit_filter_orders(
        filter_audit.count_failures(docs, filters, "source", labels, label_conditions),
        [*filters],
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 90% of the documents."""
    is_holdout = crc32(col("doc_id").cast("string")) % 10 == 0
    return lm_scoring.score_documents(
        read_documents(spark, folder), is_holdout, order=3, pseudo_count=0.1
    )


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter), orders AS (
    SELECT letter AS filter_order FROM letters
    UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
           if(len(words) < 50, 'A', '') || if(100 * len(list_distinct(words)) < 65 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', '')
           || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed
    FROM texts
), steps AS (
    SELECT *, contains(failed, filter_order[step]) AS fails_here,
           translate(failed, filter_order[:step - 1], '') <> failed AS is_gone
    FROM judged, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails_here AND NOT is_gone) AS kept,
           count(*) FILTER (fails_here AND NOT is_gone) AS removed,
           count(*) FILTER (fails_here AND is_gone) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (fails_here AND NOT is_gone AND is_good) AS good_lost,
           count(*) FILTER (fails_here AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM counted
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no) GROUP BY row_no, texts.doc_id
"""

REPEATED_LINES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, coalesce(length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key), false) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
