import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, pmod, xxhash64

from sparkrefine.llm import queries
from sparkrefine.llm.quality_classifier import (
    VIEWS,
    select_keywords,
    classify_quality,
    co_train,
    extract_features,
)
from sparkrefine.llm.quality_rules import (
    BAD,
    LabelModel,
    QualityRule,
    apply_quality_rules,
    keep_good_documents,
)
from sparkrefine.llm.views import extract_content_features, extract_metadata_features
from sparkrefine.workspace import materialize
from tests.llm import corpus, plain, plain_cotraining
from tests.support.frames import assert_rows, to_multiset

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"

# Every fifth document is low quality.
MIXED_QUALITY_DOCS = [
    (
        doc_id,
        (
            corpus.prose(doc_id)
            if doc_id % 5
            else corpus.make_low_quality_text(doc_id // 5)
        ),
    )
    for doc_id in range(600)
]


def test_base_metrics_match_reference_on_edge_cases(docs, rows):
    scored_df = apply_quality_rules(docs)
    assert_rows(
        scored_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *plain.compute_base_metrics(text)) for doc_id, text in rows],
    )
    assert scored_df.where("kept IS NULL OR kept AND base_failed").isEmpty()

    kept_rows = keep_good_documents(docs).collect()
    assert to_multiset(row[:1] for row in kept_rows) == to_multiset(
        scored_df.where("kept").select("doc_id").collect()
    )
    assert not to_multiset(kept_rows) - to_multiset(docs.collect())


def test_rules_drop_low_quality_docs_but_keep_prose_failing_one_noisy_rule(spark):
    def make_foreign_text(doc_id):
        return re.sub(r"\b(the|of|and|to|in|is)\b", r"\1ek", corpus.prose(doc_id))

    foreign_docs = [
        (doc_id, make_foreign_text(doc_id)) for doc_id in range(601, 900, 5)
    ]
    scored_rows = apply_quality_rules(
        corpus.documents(spark, MIXED_QUALITY_DOCS + foreign_docs)
    ).collect()
    assert all(row.kept == bool(row.doc_id % 5) for row in scored_rows)
    assert all(row.votes.count(BAD) == 1 for row in scored_rows if row.doc_id > 600)


def test_rules_keep_all_documents_in_clean_corpus(spark):
    clean_df = corpus.documents(
        spark, [(doc_id, corpus.prose(doc_id, 50 + doc_id)) for doc_id in range(300)]
    )
    assert apply_quality_rules(clean_df).where("NOT kept").isEmpty()


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(4)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.55]
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(votes.tolist(), list("abcde"))
    model = LabelModel.fit(
        votes_df, [QualityRule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"]
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02) and model.has_converged
    with pytest.warns(RuntimeWarning, match="not converged"):
        assert not LabelModel.fit(votes_df, model.rules, max_passes=2).has_converged


def test_classifier_scores_all_edge_case_rows_with_dirty_labels(spark, docs, rows):
    labels = spark.createDataFrame(
        [(5, 1), (5, 1), (6, 1), (6, 0), (13, 0), (None, 1), (7, None), (77, 0)],
        LABELS_SCHEMA,
    )
    scored_rows = classify_quality(docs, labels, exchanges=1).collect()
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in rows
    )
    assert all(
        0 <= row.quality_score <= 1 and row.kept == (row.quality_score >= 0.5)
        for row in scored_rows
    )


def test_classifier_keeps_all_documents_without_labels(spark):
    scored_df = classify_quality(
        corpus.documents(spark, MIXED_QUALITY_DOCS[:10]),
        spark.createDataFrame([], LABELS_SCHEMA),
        (),
        exchanges=1,
    )
    assert_rows(scored_df.select("quality_score", "kept").distinct(), [(0.5, True)])


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_assign_all_documents_to_that_class(spark, label):
    labels = spark.createDataFrame(
        [(doc_id, label) for doc_id in range(30)], LABELS_SCHEMA
    )
    scored_df = classify_quality(
        corpus.documents(spark, MIXED_QUALITY_DOCS[:60]), labels, exchanges=1
    )
    assert_rows(scored_df.groupBy("kept").count(), [(bool(label), 60)])


def test_metadata_features_ignore_content_and_content_features_accept_many_keyword_groups():
    texts = pa.array([text for _, text in MIXED_QUALITY_DOCS[:20]])
    masked_texts = pa.array(
        [re.sub(b".", b"x", text.as_py().encode()).decode() for text in texts]
    )
    tags = np.ones((20, 2), int)
    assert np.array_equal(
        extract_metadata_features(texts, tags),
        extract_metadata_features(masked_texts, tags),
    )
    assert extract_content_features(texts, [["the"]] * 70)[1, -70:].all()


def test_quality_scores_query_matches_in_memory_co_training(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    keyword_groups = [
        group
        for label in ("quality", "toxic")
        for group in select_keywords(docs, labels, label)
    ]
    features_df = extract_features(docs, cues=keyword_groups).withColumn(
        "lot", pmod(xxhash64("doc_id"), lit(5))
    )
    features_pdf = (
        features_df.join(labels, "doc_id", "left").toPandas().sort_values("doc_id")
    )
    views = {
        view: np.array([[*vector] for vector in features_pdf[view]]) for view in VIEWS
    }
    actual = (
        queries.quality_scores(spark, f"{data_root}/sf0.01")
        .toPandas()
        .sort_values("doc_id")
    )
    for score_names in ["quality", *VIEWS], ["toxic"]:
        targets = (2 * features_pdf[score_names[0]] - 1).fillna(0).to_numpy()
        expected = plain_cotraining.scores(
            views, targets, (features_pdf["lot"].to_numpy() == 0) & (targets != 0)
        )
        assert np.allclose(
            actual[[f"{name}_score" for name in score_names]],
            expected[:, : len(score_names)],
            atol=1e-5,
        )


def test_co_training_learns_spam_pattern_missing_from_labels(spark):
    def make_text(doc_id):
        spam_words = ["buy", "now"] if doc_id >= 300 else ["zap", "fix"]
        return " ".join(
            [
                corpus.prose(doc_id),
                *(corpus.words(doc_id, 2) if doc_id % 3 else spam_words) * 20,
            ]
        )

    rows = [
        (doc_id, make_text(doc_id), "site" if doc_id % 3 else "farm")
        for doc_id in range(900)
    ]
    features_df = materialize(
        extract_features(corpus.documents(spark, rows), ["source"]), "test-views"
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    baseline, co_trained = (
        co_train(features_df, labels, exchanges=n, confidence=0.6) for n in (0, 3)
    )

    def score_unlabeled_spam(model):
        return (
            model.score(features_df)
            .where("doc_id >= 300 AND doc_id % 3 = 0")
            .agg(avg("content_score"))
            .first()[0]
        )

    assert (
        min(co_trained.n_pseudo_labels.values()) > 300
        and max(baseline.n_pseudo_labels.values()) == 0
    )
    assert score_unlabeled_spam(co_trained) < 0.5 < score_unlabeled_spam(baseline)


def test_classifier_and_rules_agree_with_holdout_labels(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    holdout_df = labels.where("doc_id % 2 = 0")
    classified_df = classify_quality(docs, labels.subtract(holdout_df))
    for predictions_df in classified_df, apply_quality_rules(docs).where(
        "n_words >= 50"
    ):
        keep_rates_df = (
            predictions_df.join(holdout_df, "doc_id")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
        keep_rates = dict(keep_rates_df.collect())
        assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_classifier_learns_toxicity_when_labels_cover_its_vocabulary(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    holdout_df = labels.where("doc_id % 4 = 0")
    scored_df = classify_quality(
        docs, labels.subtract(holdout_df), further_labels=["toxic"]
    )
    flag_rates_df = (
        scored_df.join(holdout_df, "doc_id")
        .groupBy("toxic")
        .agg(expr("avg(int(toxic_score >= 0.5))"))
    )
    assert dict(flag_rates_df.collect()) == {
        0: pytest.approx(0, abs=0.02),
        1: pytest.approx(1, abs=0.2),
    }
