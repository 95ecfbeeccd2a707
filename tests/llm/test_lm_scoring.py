import random
import zlib
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from sparkrefine.llm import queries
from sparkrefine.llm.lm_scoring import score_documents
from tests.llm import corpus, plain_lm
from tests.support.frames import assert_rows
from tests.support.plain_results import table


def assert_scores(actual, rows, order):
    def sort_results(results):
        return sorted((str(row[:5]), *row[5:7]) for row in results)

    approx = partial(pytest.approx, rel=1e-8, abs=1e-8)
    expected = sort_results(plain_lm.scores(rows, order))
    assert sort_results(actual) == [
        (counts, approx(base), approx(score)) for counts, base, score in expected
    ]


def make_markov_text(seed, count):
    """Generate text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(count):
        words.append(
            (3 * words[-2] + words[-1] + 1) % 17
            if rng.random() < 0.8
            else rng.randrange(20)
        )
    return " ".join(f"w{word}" for word in words[2:])


MARKOV_DOCS = [(doc_id, make_markov_text(doc_id, doc_id % 90)) for doc_id in range(400)]


def test_edge_case_rows_match_recursive_reference(docs, rows):
    actual = score_documents(docs, col("doc_id") % 3 == 2).collect()
    assert_scores(
        actual,
        [
            (doc_id, text, doc_id is None or doc_id > 0 and doc_id % 3 == 2)
            for doc_id, text in rows
        ],
        3,
    )


@pytest.mark.parametrize("order", [1, 5])
def test_any_ngram_order_matches_recursive_reference(spark, order):
    actual = score_documents(
        corpus.documents(spark, MARKOV_DOCS), col("doc_id") >= 300, order
    ).collect()
    assert_scores(
        actual, [(doc_id, text, doc_id >= 300) for doc_id, text in MARKOV_DOCS], order
    )
    base, score = (
        sum(row[name] for row in actual if row.held_out)
        for name in ("base_score", "score")
    )
    assert score > 0.55 * base if order > 1 else score == pytest.approx(base)


def test_scores_are_unchanged_when_counts_need_multiple_stages(spark, monkeypatch):
    monkeypatch.setattr("sparkrefine.llm.words.SLICE_BYTES", 2000)
    monkeypatch.setattr("sparkrefine.llm.totals._KEYS_PER_BUCKET", 700)
    monkeypatch.setattr("sparkrefine.llm.totals._MAX_FAN_OUT", 3)
    actual = score_documents(
        corpus.documents(spark, MARKOV_DOCS), col("doc_id") >= 300, order=2
    ).collect()
    assert_scores(
        actual, [(doc_id, text, doc_id >= 300) for doc_id, text in MARKOV_DOCS], 2
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    training_rows = [
        (-1, text) for text in ["", "", "", "", "a", "a", "b", "a b", "b a"] * 5
    ]
    held_out_rows = [
        (length, " ".join(words))
        for length in range(9)
        for words in product(["a", "b", "other"], repeat=length)
    ]
    scored_df = score_documents(
        corpus.documents(spark, training_rows + held_out_rows), col("doc_id") >= 0
    )
    assert (
        0.999
        < scored_df.filter("held_out").selectExpr("sum(pow(10, score))").first()[0]
        <= 1
    )


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(
        corpus.documents(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert_rows(
        scored_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_builtin_query_matches_reference_and_beats_unigram_model_on_held_out_texts(
    spark, data_root
):
    actual = queries.language_model_scores(spark, f"{data_root}/sf0.01").collect()
    documents = table(f"{data_root}/sf0.01", "documents")
    assert_scores(
        actual,
        [
            (row.doc_id, row.text, zlib.crc32(b"%d" % row.doc_id) % 10 == 0)
            for row in documents
        ],
        3,
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
