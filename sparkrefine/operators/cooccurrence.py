"""Co-occurrence counts and Jaccard similarity for members of shared groups.

The input has one row per unique ``group``, with its distinct, non-null ``members`` in an array. It is
scanned more than once, so pass a materialized DataFrame.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from sparkrefine.operators.relational import dedupe_by_key, lookup, shared_values
from sparkrefine.workspace import materialize

# No row is exploded into more than TILE_SIZE x TILE_SIZE pairs. A group with more than TILE_SIZE members
# is a large group ("crowd" in column names).
TILE_SIZE = 64

_PAIR_COLUMNS = ["member_a", "member_b"]


def _count_shared_groups(groups: DataFrame, tile: int) -> DataFrame:
    """Compute ``n_shared`` for each pair that shares a group, with ``member_a < member_b``.

    Each group's pair matrix is split into tiles. Aggregating by tile deduplicates the tiles of identical groups
    and distributes those of a very large group across the cluster before any pairs are generated.
    """
    n_blocks = ceil(array_size("members") / tile).cast("int")
    tile_indices = (
        groups.filter(array_size("members") > 1)
        .select(sort_array("members").alias("members"))
        .withColumn("row", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("col", explode(sequence(col("row"), n_blocks - 1)))
    )
    tiles = tile_indices.groupBy(
        F.slice("members", col("row") * tile + 1, tile).alias("block_a"),
        F.slice("members", col("col") * tile + 1, tile).alias("block_b"),
    ).count()
    return (
        tiles.withColumn("member_a", explode("block_a"))
        .withColumn("member_b", explode("block_b"))
        .filter(col("member_a") < col("member_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("n_shared"))
    )


def _join_member_attributes(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join all columns of ``members`` to each side of a pair, suffixed with _a and _b."""
    for side in "ab":
        pairs = lookup(
            pairs,
            members.toDF(*(f"{name}_{side}" for name in members.columns)),
            [f"member_{side}"],
        )
    return pairs


def cooccurrence_pairs(groups: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Return all co-occurring pairs with the number of groups containing both (``n_shared``) or either (``n_either``)."""
    members = (
        groups.select(explode("members").alias("member")).groupBy("member").count()
    )
    pairs = _join_member_attributes(_count_shared_groups(groups, tile), members)
    n_either = col("count_a") + col("count_b") - col("n_shared")
    return pairs.select(*_PAIR_COLUMNS, "n_shared", n_either.alias("n_either"))


def _shared_large_groups(pairs: DataFrame, large_memberships: DataFrame) -> DataFrame:
    """Return one row per pair and shared large group, probing from the member with fewer large groups."""
    a_has_fewer = col("n_crowds_a") <= col("n_crowds_b")
    probes = pairs.filter(least("n_crowds_a", "n_crowds_b") > 0).select(
        *_PAIR_COLUMNS,
        when(a_has_fewer, col("member_a")).otherwise(col("member_b")).alias("member"),
        when(a_has_fewer, col("member_b")).otherwise(col("member_a")).alias("partner"),
    )
    candidate_groups = lookup(
        probes, large_memberships, ["member"], "inner"
    ).withColumn("member", col("partner"))
    return lookup(
        candidate_groups, large_memberships.hint("merge"), ["group", "member"], "semi"
    ).select(*_PAIR_COLUMNS)


def _collect_group_members(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("group").agg(
        sort_array(collect_list("member")).alias("members")
    )


def _large_group_pairs(
    large_memberships: DataFrame,
    eligible: DataFrame,
    meets_thresholds: Callable[[Column, Column], Column],
    tile: int,
) -> DataFrame:
    """Count shared large groups (``n_shared``) for eligible pairs that could be similar through large groups alone.

    Uses prefix filtering, with each member's large groups ordered by ascending size. At the first group a similar pair
    shares, both members must have enough groups remaining to meet the thresholds. Pairs are therefore generated only
    from that prefix, and the largest groups are checked by lookup. Groups with the same eligible members are
    deduplicated.
    """
    groups = _collect_group_members(
        lookup(large_memberships, eligible, ["member"], "semi")
    )
    distinct_groups = groups.groupBy("members").agg(
        F.min("group").alias("group"), count("*").alias("n_copies")
    )
    memberships = distinct_groups.withColumn("size", array_size("members")).withColumn(
        "member", explode("members")
    )
    n_remaining = F.sum("n_copies").over(
        Window.partitionBy("member").orderBy(desc("size"), "group")
    )
    memberships = lookup(memberships, eligible, ["member"]).withColumn(
        "is_rare", meets_thresholds(n_remaining, col("n_groups"))
    )
    memberships = materialize(
        memberships.select("member", "group", "n_copies", "is_rare"), "crowd-seats"
    )

    pairs = _count_shared_groups(
        _collect_group_members(memberships.filter("is_rare")), tile
    ).select(*_PAIR_COLUMNS)
    groups_a, groups_b = (
        memberships.drop("is_rare").withColumnRenamed("member", side)
        for side in _PAIR_COLUMNS
    )
    shared = shared_values(pairs, groups_a, groups_b.drop("n_copies"), ["group"])
    return shared.groupBy(*_PAIR_COLUMNS).agg(F.sum("n_copies").alias("n_shared"))


def _select_representatives(eligible: DataFrame) -> DataFrame:
    """Among members with an identical set of large groups, keep the one with the fewest groups overall."""
    return dedupe_by_key(eligible, ["crowds"], [col("n_groups"), col("member")])


def _best_representatives(
    representatives: DataFrame, large_pairs: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """For each set of large groups, pick the representative with the most slack against the Jaccard threshold.

    More slack lets a member with that set belong to more unshared groups and still be similar to the representative.
    """
    self_pairs = representatives.select("member", "member", "n_crowds")
    candidates = _join_member_attributes(
        large_pairs.union(large_pairs.select("member_b", "member_a", "n_shared")).union(
            self_pairs
        ),
        representatives,
    )
    slack = (
        col("n_shared") * (min_jaccard.denominator + min_jaccard.numerator)
        - col("n_groups_b") * min_jaccard.numerator
    )
    best = dedupe_by_key(candidates, ["crowds_a"], [slack.desc(), col("member_b")])
    return best.select(
        col("crowds_a").alias("crowds"), "member_b", "n_groups_b", "n_shared"
    )


def find_similar_pairs(
    groups: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    tile: int = TILE_SIZE,
    only_connecting: bool = False,
) -> DataFrame:
    """Return pairs with at least ``min_shared`` common groups and a Jaccard similarity of at least ``min_jaccard``.

    Two members who share only large groups can be similar only if large groups make up at least ``min_jaccard`` of each
    one's groups. Only these eligible members are paired within large groups, using prefix filtering. All other
    candidates come from small groups, and their shared large groups are then counted by lookup.

    With ``only_connecting``, return a subset of the pairs that yields the same connected components. Eligible members
    with identical large groups are collapsed into one representative, the member with the fewest groups: anyone similar
    to one of them through large groups alone is also similar to the representative. A repeated large group therefore
    costs one edge per member.
    """

    def meets_thresholds(n_shared: Column, n_groups: Column) -> Column:
        return (n_shared >= min_shared) & (
            n_shared * min_jaccard.denominator >= n_groups * min_jaccard.numerator
        )

    def is_similar(n_shared: Column) -> Column:
        return meets_thresholds(
            n_shared, col("n_groups_a") + col("n_groups_b") - n_shared
        )

    is_large = array_size("members") > tile
    memberships = groups.select(
        when(is_large, col("group")).alias("crowd"), explode("members").alias("member")
    )
    digest_parts = (
        bit_xor(when(col("crowd").isNotNull(), xxhash64(lit(seed), "crowd")))
        for seed in (0, 1)
    )
    aggregations = (
        count("*").alias("n_groups"),
        count("crowd").alias("n_crowds"),
        array(*digest_parts).alias("crowds"),
    )
    members = materialize(memberships.groupBy("member").agg(*aggregations), "members")
    large_memberships = groups.filter(is_large).select(
        "group", explode("members").alias("member")
    )

    eligible = members.filter(meets_thresholds(col("n_crowds"), col("n_groups")))
    members_to_pair = _select_representatives(eligible) if only_connecting else eligible
    large_pairs = _large_group_pairs(
        large_memberships, members_to_pair, meets_thresholds, tile
    ).filter(col("n_shared") >= min_shared)
    large_pairs = materialize(large_pairs, "crowd-ties")

    candidates = (
        _count_shared_groups(groups.filter(~is_large), tile)
        .unionByName(
            large_pairs.withColumnRenamed("n_shared", "in_crowds"),
            allowMissingColumns=True,
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            coalesce(F.sum("n_shared"), lit(0)).alias("in_small"),
            F.sum("in_crowds").alias("in_crowds"),
        )
    )
    upper_bound = col("in_small") + coalesce(
        "in_crowds", least("n_crowds_a", "n_crowds_b")
    )
    viable_pairs = materialize(
        _join_member_attributes(candidates, members.drop("crowds")).filter(
            is_similar(upper_bound)
        ),
        "candidates",
    )

    large_counts = (
        _shared_large_groups(
            viable_pairs.filter(col("in_crowds").isNull()), large_memberships
        )
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    n_shared = col("in_small") + coalesce("in_crowds", "count", lit(0))
    edges = (
        viable_pairs.join(large_counts, _PAIR_COLUMNS, "left")
        .filter(is_similar(n_shared))
        .select(*_PAIR_COLUMNS, n_shared.alias("n_shared"))
    )
    if not only_connecting:
        return edges

    eligible_a = eligible.select(
        col("member").alias("member_a"), col("n_groups").alias("n_groups_a"), "crowds"
    )
    rep_edges = lookup(
        eligible_a,
        _best_representatives(members_to_pair, large_pairs, min_jaccard),
        ["crowds"],
    )
    rep_edges = rep_edges.filter(
        is_similar(col("n_shared")) & (col("member_a") != col("member_b"))
    )
    return edges.union(
        rep_edges.select(least(*_PAIR_COLUMNS), greatest(*_PAIR_COLUMNS), "n_shared")
    )
