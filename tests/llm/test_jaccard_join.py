import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from sparkrefine.llm import jaccard_join
from sparkrefine.llm.jaccard_join import (
    count_near_duplicates,
    drop_near_duplicates,
    find_exact_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from sparkrefine.llm.voronoi import Region
from tests.llm import corpus, plain
from tests.support.frames import assert_rows


def make_noisy_sets(seed, count):
    """Generate integer ranges with random gaps, so Jaccard distances vary widely and many are near the threshold."""
    rng = random.Random(seed)
    starts = [rng.randrange(rng.choice([30, 1500])) for _ in range(count)]
    return [
        {start, *(x for x in range(start, start + 40) if rng.random() < 0.9)}
        for start in starts
    ]


def brute_force_similar_pairs(sets, percent):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def make_region(sets, percent):
    nodes = np.arange(len(sets))
    members = {
        "node": nodes,
        "label": nodes,
        "size": [*map(len, sets)],
        "shingles": [*map(list, sets)],
    }
    return Region(pa.table(members), percent)


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize("seed", range(4))
def test_region_join_finds_exact_connected_components(seed, percent):
    sets = make_noisy_sets(seed, 300)
    region = make_region(sets, percent)
    region.join()
    assert [
        set(np.flatnonzero(region.labels == label)) for label in region.labels
    ] == plain.find_connected_components(sets, percent)


@pytest.mark.parametrize("percent", [60, 75, 90])
def test_every_similar_pair_shares_a_cell(percent):
    sets = make_noisy_sets(9, 600)
    cells = make_region(sets, percent).split(np.arange(16), np.arange(600)).cells
    pairs = brute_force_similar_pairs(sets, percent)
    assert pairs and all((cells[a] & cells[b]).any() for a, b in pairs)


def test_groups_of_edge_case_rows_match_brute_force(docs, rows):
    assert_rows(find_near_duplicate_groups(docs), plain.near_duplicate_groups(rows))


def test_near_duplicate_counts_of_edge_case_rows_match_brute_force(docs, rows):
    assert_rows(count_near_duplicates(docs), plain.link_counts(rows))


def test_keeps_first_row_of_each_group_once_and_unchanged(spark):
    rows = corpus.make_edge_case_rows()
    first_rows = {
        row
        for row, (doc_id, _, first_id) in zip(rows, plain.near_duplicate_groups(rows))
        if doc_id == first_id
    }
    assert_rows(
        drop_near_duplicates(corpus.documents(spark, rows)),
        corpus.documents(spark, first_rows).collect(),
    )


def test_keeps_one_row_of_near_duplicates_with_same_or_null_id(spark):
    rows = [
        (doc_id, corpus.prose(doc_id or 0) + suffix)
        for doc_id in (1, None)
        for suffix in ("", " more")
    ]
    assert_rows(
        drop_near_duplicates(corpus.documents(spark, rows)).select("doc_id"),
        [(1,), (None,)],
    )


def test_75_percent_threshold_is_inclusive_and_groups_are_transitive(spark):
    words = corpus.words(5, 100)
    rows = [
        (doc_id, " ".join(words[: 4 + size]))
        for doc_id, size in [(4, 64), (3, 48), (2, 36), (1, 26)]
    ]
    assert_rows(
        find_near_duplicate_groups(corpus.documents(spark, rows)),
        [(4, 64, 2), (3, 48, 2), (2, 36, 2), (1, 26, 1)],
    )


def test_oversized_regions_are_split_again_or_tiled_without_losing_pairs(spark):
    rng = random.Random(6)
    chain = [
        set(range(start, start + 40))
        for start in (rng.randrange(700) for _ in range(260))
    ]
    equidistant = [set(rng.sample(range(5000, 5050), 36)) for _ in range(150)]
    rows = list(enumerate(" ".join(map(str, tokens)) for tokens in chain + equidistant))
    with (
        patch.object(jaccard_join, "_tiles", wraps=jaccard_join._tiles) as tiles_spy,
        patch.object(
            jaccard_join, "_join_in_tasks", wraps=jaccard_join._join_in_tasks
        ) as join_spy,
    ):
        actual = find_near_duplicate_groups(
            corpus.documents(spark, rows), shingle_words=1, task_load=9000
        )
    assert_rows(actual, plain.near_duplicate_groups(rows, width=1))
    assert tiles_spy.called and join_spy.call_count - tiles_spy.call_count > 1


def test_pivots_resolve_large_groups_of_near_duplicates_and_templated_pages_without_tiling(
    spark,
):
    original, template = (" ".join(corpus.words(seed, 64)) for seed in (7, 8))
    copies = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{original} ', if(id % 3 = 0, 0, id)) AS text"
    )

    # Each page adds 3 to 20 unique words. With 18 or more, it is below the threshold even against the shortest page.
    unique_words = (
        "array_join(transform(sequence(0, 2 + id % 18), n -> id || '-' || n), ' ')"
    )
    pages = spark.range(36_000, 54_000).selectExpr(
        "id", f"concat('{template} ', {unique_words})"
    )
    with patch.object(jaccard_join, "_tiles") as tiles_mock:
        group_sizes = (
            find_near_duplicate_groups(copies.union(pages))
            .groupBy("component_id")
            .count()
        )
    assert_rows(group_sizes.filter("count > 1"), [(0, 20_000), (36_000, 15_000)])
    assert not tiles_mock.called


def test_group_that_fits_one_task_is_still_parallelized(spark):
    original = " ".join(corpus.words(9, 64))
    copies = spark.range(1500).selectExpr(
        "id AS doc_id", f"concat('{original} ', id) AS text"
    )
    with patch.object(
        jaccard_join,
        "_measure_against_pivots",
        wraps=jaccard_join._measure_against_pivots,
    ) as measure_spy:
        assert_rows(
            find_near_duplicate_groups(copies).groupBy("component_id").count(),
            [(0, 1500)],
        )
    assert (
        measure_spy.call_args.args[2] < 1500 * (60 + 256) / 4 < jaccard_join.TASK_LOAD
    )


def test_lists_each_similar_pair_of_distinct_texts_once(spark):
    sets = sorted({frozenset(tokens) for tokens in make_noisy_sets(8, 200)}, key=sorted)
    texts = [" ".join(map(str, sorted(tokens))) for tokens in sets]
    docs = corpus.documents(
        spark, [*enumerate(texts), (900, texts[3]), (901, None), (902, "")]
    )
    assert_rows(
        similar_pairs(docs, shingle_words=1, task_load=20_000),
        brute_force_similar_pairs(sets, 75),
    )
    assert_rows(
        find_exact_duplicates(docs).filter("doc_id <> first_copy_id"),
        [(900, 3), (902, 901)],
    )
