"""Weighted PageRank over members connected by shared groups, without building the edge list.

A group of k members implies k (k - 1) / 2 edges. Instead of traversing each one, every member contributes its
rank divided by its strength (weighted degree) to each of its groups, and receives the group totals minus its own
contributions. A step therefore costs one row per membership, regardless of group size. A member or group with
more than one task's share of the memberships is salted across all tasks.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
)

from sparkrefine.operators.relational import find_hot_keys, hot_key_lookup
from sparkrefine.workspace import materialize, make_rolling_materializer

STEPS_PER_PASS = 6
MAX_PASSES = 50

# A membership row is four numbers, so a hash table of this many takes about 100 MB. Larger tables are shuffled instead.
MAX_BROADCAST_SEATS = 1_000_000

# Shared groups have strength 0, which distinguishes them from private groups with the same ID.
_AGGREGATION_KEYS = ["group", "strength"]


class _MembershipTable(NamedTuple):
    """Membership rows that are joined twice per step, with the hot keys for each join."""

    rows: DataFrame
    hot_nodes: list[int]
    hot_pools: list[int]


def _explode_memberships(groups: DataFrame) -> DataFrame:
    n_others = (array_size("members") - 1).alias("n_others")
    return groups.filter(n_others > 0).select(
        "group", n_others, explode("members").alias("member")
    )


def _index_members(groups: DataFrame) -> DataFrame:
    """Compute each member's ``strength``, ``n_groups`` and numeric ``node`` ID, a cheaper join key than a name."""
    aggregations = F.sum("n_others").alias("strength"), count("*").alias("n_groups")
    members = _explode_memberships(groups).groupBy("member").agg(*aggregations)
    return materialize(
        members.withColumn("node", monotonically_increasing_id()), "members"
    )


def _build_membership_table(
    groups: DataFrame, members: DataFrame, n_rows: int
) -> _MembershipTable:
    """Build one row per node and shared group, plus a private group row that holds the node's ``strength``.

    The private group has a negative ``weight``, which cancels the member's own contributions. It also
    carries the member's state through a step, so that each step scans the ranks only once.
    """
    memberships = _explode_memberships(groups)
    hot_members = find_hot_keys(memberships, ["member"], n_rows)
    shared = hot_key_lookup(
        memberships, members, ["member"], hot_members, ["group"], "inner"
    )
    private = members.select(
        "node",
        col("node").alias("group"),
        "strength",
        (-col("n_groups")).alias("weight"),
    )
    rows = materialize(
        private.union(shared.select("node", "group", lit(0), lit(1))), "seats"
    )
    if n_rows <= MAX_BROADCAST_SEATS:
        return _MembershipTable(broadcast(rows), [], [])
    return _MembershipTable(
        rows,
        find_hot_keys(rows, ["node"], n_rows),
        find_hot_keys(rows, _AGGREGATION_KEYS, n_rows),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights, which converge in about a third of the steps of plain power iteration.

    This is valid because the graph is undirected, so a step's eigenvalues are real and bounded by the damping factor.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _step(
    ranks: DataFrame,
    memberships: _MembershipTable,
    base_rank: float,
    damping: float,
    extrapolation: float,
) -> DataFrame:
    contributions = ranks.selectExpr("node", "rank / strength AS payment", "previous")
    group_totals = (
        hot_key_lookup(
            memberships.rows,
            contributions,
            ["node"],
            memberships.hot_nodes,
            ["group"],
            "inner",
        )
        .groupBy(*_AGGREGATION_KEYS)
        .agg(F.sum("payment").alias("pool"), F.max("previous").alias("previous"))
    )
    node_totals = (
        hot_key_lookup(
            memberships.rows,
            group_totals,
            _AGGREGATION_KEYS,
            memberships.hot_pools,
            ["node"],
            "inner",
        )
        .groupBy("node")
        .agg(
            expr("max(strength) AS strength"),
            expr(f"{base_rank}D + {damping}D * sum(weight * pool) AS target"),
            expr("sum(strength * pool) AS current"),
            expr("sum(sign(strength) * previous) AS previous"),
        )
    )
    return node_totals.selectExpr(
        "node",
        "strength",
        f"previous + {extrapolation}D * (target - previous) AS rank",
        "current AS previous",
        "abs(target - current) AS residual",
    )


def _relative_error_bound(ranks: DataFrame, base_rank: float, damping: float) -> float:
    """Bound the relative error of every ``previous`` rank using the residuals of the PageRank equation.

    A uniform residual of ``base_rank`` causes an error equal to each member's rank, and a residual proportional to
    strength causes an error proportional to strength. The error budget is split evenly between the two.
    """
    min_ratio = ranks.agg(F.min(col("previous") / col("strength"))).scalar()
    error_budget = (
        base_rank + (1 - damping) * greatest(min_ratio, lit(0.0)) * col("strength")
    ) / 2
    return (
        ranks.select((col("residual") / error_budget).alias("error"))
        .agg(F.max("error"))
        .first()[0]
    )


def shared_group_pagerank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the ``strength`` and ``rank`` of each ``member`` who shares a group with another member.

    ``groups`` has one row per unique integer ``group`` with its distinct ``members``. An edge's weight is the
    number of groups its two members share, and strength is the sum of a member's edge weights. Ranks sum to
    1, and iteration stops once the relative error of every rank is guaranteed to be within ``tolerance``.
    """
    members = _index_members(groups)
    n_members, n_memberships, total_strength = members.agg(
        count("*"), F.sum("n_groups"), F.sum("strength")
    ).first()
    if n_members == 0:
        return members.select("member", "strength", lit(0.0).alias("rank"))

    memberships = _build_membership_table(groups, members, n_members + n_memberships)
    base_rank = (1 - damping) / n_members
    initial_rank = base_rank + damping * col("strength") / total_strength
    ranks = members.withColumns({"rank": initial_rank, "previous": initial_rank})
    weights = _chebyshev_weights(damping)
    checkpoint = make_rolling_materializer(groups.sparkSession, "ranks")
    for _ in range(MAX_PASSES):
        for extrapolation in islice(weights, STEPS_PER_PASS):
            ranks = _step(ranks, memberships, base_rank, damping, extrapolation)
        ranks = checkpoint(ranks)
        if _relative_error_bound(ranks, base_rank, damping) <= tolerance:
            converged_ranks = ranks.select("node", col("previous").alias("rank"))
            return members.join(converged_ranks, "node").select(
                "member", "strength", "rank"
            )
    raise RuntimeError(
        f"ranks are not within {tolerance} after {MAX_PASSES * STEPS_PER_PASS} steps"
    )
