import random

import numpy as np
import pyarrow as pa
import pytest

from sparkrefine.llm import census
from sparkrefine.llm.substring_dedup import remove_repeated_passages
from sparkrefine.llm.words import hash_windows, split_words
from tests.llm import corpus, plain
from tests.support.frames import assert_rows

RESULT_COLUMNS = ["doc_id", "text", "n_words", "n_removed", "removed"]


def test_matches_reference_on_edge_cases_and_preserves_extra_columns(docs, rows):
    actual = remove_repeated_passages(docs).select(*RESULT_COLUMNS, "row", "`a.b`")
    assert_rows(
        actual,
        [(*row, "row", "a.b") for row in plain.remove_duplicate_passages(rows, 13)],
    )


@pytest.mark.parametrize(("window", "most_direct"), [(1, 1000), (6, 1000), (6, 0)])
def test_removes_overlapping_and_adjacent_repeats_across_slices(
    spark, monkeypatch, as_if_large, window, most_direct
):
    monkeypatch.setattr(census, "_MAX_BUCKETS_WITHOUT_RELAYS", most_direct)
    monkeypatch.setattr("sparkrefine.llm.words.SLICE_BYTES", 300)
    rng = random.Random(window)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abcd", k=rng.randrange(50))))
        for _ in range(100)
    ]
    actual = remove_repeated_passages(corpus.documents(spark, rows), window)
    assert_rows(
        actual.select(*RESULT_COLUMNS), plain.remove_duplicate_passages(rows, window)
    )


def test_window_hashes_match_iff_words_match():
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "A"], k=rng.randrange(30)))
        for _ in range(300)
    ]
    windows = [
        window for text in texts for window in plain.word_ngrams(text.split(), 5)
    ]
    hashes = hash_windows(split_words(pa.array(texts)), 5).hashes.tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_passage_shared_by_all_documents_is_sent_once_per_slice():
    batch = pa.record_batch(
        {"text": [" ".join(corpus.words(1, 20))] * 1000, "tally": np.arange(1000)}
    )
    windows = hash_windows(split_words(batch["text"]), 13)
    requests, _ = census._build_requests(
        batch, windows, np.minimum, census._RoutingPlan(4, 0), address=-1
    )
    assert requests["tallies"].flatten().to_pylist() == [0] * 8


def test_requests_per_slice_are_bounded_regardless_of_bucket_count():
    batch = pa.record_batch(
        {"text": [" ".join(corpus.words(1, 100_000))], "tally": [1]}
    )
    windows = hash_windows(split_words(batch["text"]), 13)
    requests, _ = census._build_requests(
        batch, windows, np.add, census._RoutingPlan(16_000_000, 4000), address=-1
    )
    assert len(requests) == 4000
