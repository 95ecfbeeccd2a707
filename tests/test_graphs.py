"""Test the graph and similarity operators against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from sparkrefine.operators.components import connected_components, edges_by_overlap
from sparkrefine.operators.cooccurrence import find_similar_pairs, cooccurrence_pairs
from sparkrefine.operators.pagerank import shared_group_pagerank
from sparkrefine.operators.relational import (
    find_hot_keys,
    salt,
    shared_values,
    hot_key_lookup,
)
from sparkrefine.operators.similarity import near_matches
from sparkrefine.plans.lawyer_network import detect_teams
from sparkrefine.queries.lawyers import lawyer_influence_rank
from tests.support import plain_results
from tests.support.frames import assert_rows
from tests.support.plain_text import edit_distance


def make_groups_df(spark, groups):
    return spark.createDataFrame(
        list(enumerate(groups)), "group bigint, members array<string>"
    )


def random_neighbor_groups(seed):
    """Generate small groups of neighboring members and a few large groups, with duplicates and one hot member."""
    rng = random.Random(seed)
    members = [f"m{i:02d}" for i in range(60)]
    small = [
        rng.sample(members[start : start + 5], rng.randrange(4))
        for start in rng.choices(range(40), k=90)
    ]
    large = [rng.sample(members[20:], rng.randrange(5, 25)) for _ in range(6)]
    return [
        group + ["hot"] * (rng.random() < 0.3)
        for group in small + large + small[:5] + large[:1]
    ]


def compute_expected_ranks(groups):
    edges = plain_results.count_cooccurrences(groups)
    index = {
        member: i
        for i, member in enumerate({member for edge in edges for member in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, n_shared, _ in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = n_shared
    strengths = weights.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / strengths, np.full(len(index), 0.15)
    )
    return {
        member: (strengths[i], ranks[i] / len(index)) for member, i in index.items()
    }


def assert_ranks_match(ranks_df, groups):
    rows = ranks_df.collect()
    expected = compute_expected_ranks(groups)
    assert sorted(row[:2] for row in rows) == sorted(
        (member, strength) for member, (strength, _) in expected.items()
    )
    assert all(
        rank == pytest.approx(expected[member][1], rel=1e-3) for member, _, rank in rows
    )
    assert sum(rank for *_, rank in rows) == pytest.approx(1 if rows else 0)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((499, leaf) for leaf in range(400, 499)),
        (350, 350),
        (351, 352),
        (352, 351),
    ]
    result_df = connected_components(
        spark.range(500), spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_rows(result_df, plain_results.components(range(500), edges))


@pytest.fixture
def spread_by(monkeypatch, as_if_large):
    """Lower the hot-key minimum to one row and yield a function that returns the columns used to compute salts."""
    monkeypatch.setattr("sparkrefine.operators.relational._MIN_HOT_ROWS", 1)
    with patch("sparkrefine.operators.relational.salt", wraps=salt) as salt_spy:
        yield lambda: {
            column for call in salt_spy.call_args_list for column in call.args[1]
        }


def test_hot_key_lookup_balances_partitions_and_preserves_rows(
    spark, spread_by, configure
):
    configure({"spark.sql.shuffle.partitions": 32})
    skewed_df = spark.range(6000).selectExpr(
        "id AS _salt", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("nullif(id, 0) AS key", "-id AS value")
    hot_keys = find_hot_keys(skewed_df, ["key"], 6000)
    result_df = hot_key_lookup(skewed_df, lookup_df, ["key"], hot_keys, ["_salt"])
    value_by_key = dict(lookup_df.collect())
    assert_rows(
        result_df,
        [(row_id, key, value_by_key.get(key)) for row_id, key in skewed_df.collect()],
    )
    assert (
        len(hot_keys) == 2
        and max(n for _, n in result_df.groupBy(spark_partition_id()).count().collect())
        < 600
    )
    with pytest.raises(ValueError, match="differ"):
        hot_key_lookup(
            skewed_df,
            lookup_df.selectExpr("int(key) AS key"),
            ["key"],
            hot_keys,
            ["_salt"],
        )


def test_giant_component_is_correct_with_salted_hubs(spark, spread_by):
    edges = [
        *((299, leaf) for leaf in range(100, 200)),
        *((5, leaf) for leaf in range(190, 280)),
        (5, 2),
        (40, 41),
    ]
    result_df = connected_components(
        spark.range(300), spark.createDataFrame(edges, "a int, b int")
    )
    assert_rows(result_df, plain_results.components(range(300), edges))
    assert spread_by() == {"high", "low", "node"}


def test_pagerank_is_correct_with_salted_hot_member_and_large_group(
    spark, spread_by, monkeypatch
):
    monkeypatch.setattr("sparkrefine.operators.pagerank.MAX_BROADCAST_SEATS", 0)
    large_group = [f"m{i}" for i in range(60)]
    groups = [large_group, *(["hub", member] for member in large_group[10:])]
    assert_ranks_match(shared_group_pagerank(make_groups_df(spark, groups)), groups)
    assert spread_by() == {"group", "node"}


def random_value_sets(rng, n_sets, n_values):
    return [
        set(rng.sample(range(n_values), rng.choice([0, 1, 2, 3, 12])))
        for _ in range(n_sets)
    ]


def value_sets_to_df(spark, value_sets, key_col):
    rows = [(key, value) for key, values in enumerate(value_sets) for value in values]
    return spark.createDataFrame(rows, f"{key_col} bigint, value bigint").coalesce(2)


def test_shared_values_is_correct_and_avoids_join_explosion_with_skew_on_either_side(
    spark,
):
    rng = random.Random(5)
    ids_df = spark.range(100, 100_100)
    left_sets = random_value_sets(rng, 20, 15)
    right_sets = random_value_sets(rng, 20, 15)
    pairs = rng.sample(list(product(range(20), repeat=2)), 150)
    # On each side, key -1 has 100,000 values and is paired with 100,000 keys that each have one of those values.
    skewed_values_df = ids_df.selectExpr("-1", "id").union(ids_df.select("id", "id"))
    skewed_pairs_df = ids_df.selectExpr("-1", "id").union(ids_df.selectExpr("id", "-1"))
    result_df = shared_values(
        spark.createDataFrame(pairs, "a bigint, b bigint")
        .coalesce(2)
        .union(skewed_pairs_df),
        value_sets_to_df(spark, left_sets, "a").union(skewed_values_df),
        value_sets_to_df(spark, right_sets, "b").union(skewed_values_df),
        ["value"],
    )
    expected = [
        (a, b, value) for a, b in pairs for value in left_sets[a] & right_sets[b]
    ]
    assert_rows(
        result_df,
        expected
        + [row for n in range(100, 100_100) for row in ((-1, n, n), (n, -1, n))],
    )


@pytest.mark.parametrize("n_searched", [1, 8])
def test_edges_by_overlap_connects_nodes_only_within_a_group(
    spark, monkeypatch, n_searched
):
    monkeypatch.setattr("sparkrefine.operators.components._N_SEARCHED", n_searched)
    rng = random.Random(6)
    value_sets = random_value_sets(rng, 30, 40) * 2
    nodes = [
        (node, *keys)
        for node, keys in enumerate(
            rng.sample(list(product(range(40), range(60))), 250)
        )
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(nodes, 2)
        if a[1] == b[1] and value_sets[a[2]] & value_sets[b[2]]
    ]
    df = spark.createDataFrame(nodes, "id bigint, name bigint, page bigint").coalesce(2)
    result_df = connected_components(
        df.select("id"),
        edges_by_overlap(df, value_sets_to_df(spark, value_sets, "page")),
    )
    assert_rows(result_df, plain_results.components(range(250), edges))


def test_edges_by_overlap_emits_one_edge_per_node_for_large_duplicate_sets(spark):
    nodes_df = spark.range(200_000).selectExpr(
        "id", "id div 2 AS name", "id % 2 AS page"
    )
    edges_df = edges_by_overlap(nodes_df, nodes_df.select("page", "name"))
    assert_rows(edges_df, [(node, node - node % 2) for node in range(200_000)])


def test_edges_by_overlap_avoids_join_explosion_when_large_sets_share_many_groups(
    spark,
):
    nodes_df = spark.range(300_000).selectExpr(
        "id", "id div 3 AS name", "id % 3 AS page"
    )
    # The first two pages share exactly one value; the third shares none with either.
    edges_df = edges_by_overlap(
        nodes_df, nodes_df.selectExpr("page", "name + 99999 * page * page")
    ).toDF("one", "other")
    group_cols = expr("one % 3 + other % 3"), expr("one div 3 = other div 3")
    assert_rows(
        edges_df.filter("one <> other").groupBy(*group_cols).count(),
        [(1, True, 100_000)],
    )


def test_cooccurrence_pairs_are_complete_when_groups_span_many_tiles(
    spark, as_if_large
):
    groups = random_neighbor_groups(4)
    assert_rows(
        cooccurrence_pairs(make_groups_df(spark, groups), tile=3),
        plain_results.count_cooccurrences(groups),
    )


@pytest.mark.parametrize(
    ("tile", "min_shared", "share"),
    [(3, 2, Fraction(1, 5)), (1, 1, Fraction(1, 3)), (10, 3, Fraction(1, 9))],
)
def test_similar_pairs_are_correct_for_any_large_group_threshold(
    spark, tile, min_shared, share
):
    groups = random_neighbor_groups(tile)
    pairs = plain_results.count_cooccurrences(groups)
    expected = [
        (a, b, n)
        for a, b, n, union_size in pairs
        if n >= min_shared and n >= share * union_size
    ]
    assert expected
    assert_rows(
        find_similar_pairs(make_groups_df(spark, groups), min_shared, share, tile),
        expected,
    )

    connecting = find_similar_pairs(
        make_groups_df(spark, groups), min_shared, share, tile, only_connecting=True
    ).collect()
    members = sorted({member for group in groups for member in group})
    actual, reference = (
        plain_results.components(members, [edge[:2] for edge in edges])
        for edges in (connecting, expected)
    )
    assert set(connecting) <= set(expected) and sorted(actual) == sorted(reference)


def test_duplicate_large_group_forms_one_team_without_pair_expansion(spark):
    # Each member also has up to nine solo articles; nine puts them below the similarity threshold.
    large_df = spark.range(-2, 0).selectExpr(
        "id AS group", "sequence(0L, 99999L) AS members"
    )
    solo_df = (
        spark.range(1_000_000)
        .filter("id % 10 < id div 10 % 10")
        .selectExpr("id", "array(id div 10)")
    )
    assert (
        find_similar_pairs(
            large_df.union(solo_df), 2, Fraction(1, 5), only_connecting=True
        ).count()
        == 89_999
    )
    assert_rows(
        detect_teams(large_df.union(solo_df)).groupBy("team_size").count(),
        [(90_000, 90_000), (1, 10_000)],
    )


def test_overlapping_large_groups_are_not_expanded_when_members_differ_in_smaller_groups(
    spark,
):
    large_df = spark.range(2).selectExpr(
        "-1 - id AS group", "sequence(20000 * id, 20000 * id + 99999) AS members"
    )
    small_df = spark.range(59_999).selectExpr("id", "sequence(2 * id, 2 * id + 3)")
    edges_df = find_similar_pairs(
        large_df.union(small_df), 3, Fraction(1, 5), tile=3, only_connecting=True
    )
    # Each even member n shares all groups with n + 1. Those in both large groups also share three with n + 2.
    assert_rows(
        edges_df.groupBy(col("member_b") - col("member_a")).count(),
        [(1, 59_998), (2, 39_999)],
    )


def test_large_group_is_not_expanded_into_pairs(spark):
    large_group = [f"m{i}" for i in range(100_000)]
    groups_df = make_groups_df(spark, [large_group, ["m1", "m2"]])
    assert_rows(find_similar_pairs(groups_df, 2, Fraction(1, 5)), [("m1", "m2", 2)])
    assert shared_group_pagerank(groups_df).filter(
        "abs(rank * 100000 - 1) < 0.001"
    ).count() == len(large_group)


def test_duplicate_groups_are_expanded_once(spark):
    groups_df = spark.range(30_000).selectExpr(
        "id AS group", "sequence(1, 200) AS members"
    )
    assert_rows(
        find_similar_pairs(groups_df, 2, Fraction(1, 5)).groupBy("n_shared").count(),
        [(30_000, 200 * 199 // 2)],
    )


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_pagerank_converges_on_star_and_path_where_power_iteration_oscillates(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(
        "sparkrefine.operators.pagerank.MAX_BROADCAST_SEATS", max_broadcast
    )
    star = [["hub", f"leaf{i}"] for i in range(40)]
    path = [[f"p{i}", f"p{i + 1}"] for i in range(20)]
    groups = random_neighbor_groups(5) + star + path
    assert_ranks_match(shared_group_pagerank(make_groups_df(spark, groups)), groups)


def test_lawyer_influence_rank_matches_reference(spark, data_dir):
    groups = [
        plain_results.linked(article) for article in plain_results.articles(data_dir)
    ]
    assert_ranks_match(lawyer_influence_rank(spark, data_dir), groups)


def test_near_matches_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(6)

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "a", "b", "é"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    vocabulary = {
        "".join(rng.choices("ab c", k=length)) for length in [*range(1, 20)] * 5
    }
    probes = {add_typos(word) for word in sorted(vocabulary) * 5}
    expected = [
        (a, b, distance)
        for a, b in product(probes, vocabulary)
        if 1 <= (distance := edit_distance(a, b)) <= 2
    ]
    dfs = spark.createDataFrame(
        zip([*probes, None]), "a string"
    ), spark.createDataFrame(zip(vocabulary), "b string")
    assert_rows(near_matches(*dfs), expected)
