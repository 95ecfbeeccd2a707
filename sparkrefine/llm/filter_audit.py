"""Audit how document filters interact: what each removes in every order, and its Shapley share of all removals.

What a filter removes depends only on the *set* of filters applied before it. These sets form a lattice in which each
edge adds one filter, and a filter order is a path through the lattice. Documents are therefore counted once, grouped by
the set of filters they fail, and each edge's metrics are derived from those counts. A forward pass counts the paths
into each state, and a backward pass counts the paths out of it. Their product is the number of orders that use an edge,
which is its weight in the Shapley value. The steps of a given order are the edges on its path.
"""

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from sparkrefine.operators.columns import column
from sparkrefine.operators.relational import lookup, salted_lookup
from sparkrefine.workspace import materialize, table_lifetime

_EDGES_SCHEMA = "array<struct<before int, bit int, name string, n_orders long>>"


class DuplicateFilter(NamedTuple):
    """A filter that fails a document if one with a smaller id, in any part, has the same string ``value``."""

    value: Column


Filters = Mapping[str, Column | DuplicateFilter]
"""Mapping from filter name to the condition under which a document fails that filter."""


class LatticeEdge(NamedTuple):
    """A step that applies filter ``bit`` after the filters in bitmask ``before``, used by ``n_orders`` orders."""

    before: int
    bit: int
    name: str
    n_orders: int


def build_lattice_edges(
    names: Sequence[str], precedences: Sequence[tuple[str, str]] = ()
) -> list[LatticeEdge]:
    """Return the edges of all filter orders that satisfy ``precedences``, given as ``(earlier, later)`` pairs."""
    bits = {name: 1 << i for i, name in enumerate(names)}
    full_mask = 2 ** len(names) - 1
    prerequisites = dict.fromkeys(names, 0)
    for earlier, later in precedences:
        prerequisites[later] |= bits[earlier]
    steps = [
        (state, bit, name)
        for state in range(full_mask)
        for name, bit in bits.items()
        if not state & bit and not prerequisites[name] & ~state
    ]
    paths_to = Counter({0: 1})
    paths_from = Counter({full_mask: 1})
    for state, bit, _ in steps:
        paths_to[state | bit] += paths_to[state]
    for state, bit, _ in reversed(steps):
        paths_from[state] += paths_from[state | bit]
    if not steps or not paths_to[full_mask]:
        raise ValueError(
            "an audit needs at least one filter, and precedences without a cycle"
        )
    edges = (
        LatticeEdge(state, bit, name, paths_to[state] * paths_from[state | bit])
        for state, bit, name in steps
    )
    return [edge for edge in edges if edge.n_orders]


def _enumerate_paths(
    edges: Sequence[LatticeEdge], state: int = 0
) -> Iterator[tuple[LatticeEdge, ...]]:
    outgoing = [edge for edge in edges if edge.before == state]
    if not outgoing:
        yield ()
    for edge in outgoing:
        yield from ((edge, *rest) for rest in _enumerate_paths(edges, state | edge.bit))


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _compute_failure_masks(docs: DataFrame, filters: Filters, part: str) -> DataFrame:
    """Return ``doc_id, part`` and ``failed``, a bitmask of the filters each row fails. The texts are scanned once."""
    filter_exprs = [
        unhex(sha2(rule.value, 256)) if isinstance(rule, DuplicateFilter) else rule
        for rule in filters.values()
    ]
    names = [f"finding_{i}" for i in range(len(filters))]
    results = docs.select(
        col("doc_id").cast("long"),
        coalesce(column(part).cast("string"), lit("")),
        *filter_exprs,
    )
    flagged = results = materialize(
        results.toDF("doc_id", "part", *names), "filter-findings"
    )
    for name, rule in zip(names, filters.values()):
        if isinstance(rule, DuplicateFilter):
            value_counts = results.groupBy(name).agg(
                F.min("doc_id").alias("first"), count("*").alias("n_holders")
            )
            duplicates = (
                value_counts.filter(col("n_holders") > 1).drop("n_holders").dropna()
            )
            flagged = salted_lookup(flagged, duplicates, [name], spread_by=["doc_id"])
            flagged = flagged.withColumn(name, col("doc_id") > col("first")).drop(
                "first"
            )
    failure_mask = sum(
        when(col(name), 1 << i).otherwise(0) for i, name in enumerate(names)
    )
    return flagged.select("doc_id", "part", failure_mask.alias("failed"))


def count_failures(
    docs: DataFrame,
    filters: Filters,
    part: str = "source",
    labels: DataFrame | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return a materialized table of ``n_documents`` per ``part`` and ``failed`` bitmask (bit 0 is the first filter).

    Each entry in ``losses`` adds a count of the documents that have a row in ``labels`` matching its condition.

    A null condition counts as a pass, and a null value is never a duplicate. A null part becomes ''. Every row is
    counted, including repeated rows. Rows that share an id are not duplicates of each other, and a row with a null id
    has no label, is not a duplicate and does not make another row one. Other columns are ignored, and empty input
    returns no rows.
    """
    losses = losses or {}
    with table_lifetime(docs.sparkSession, "failure-counts") as retain:
        masks = _compute_failure_masks(docs, filters, part)
        if losses:
            labels_by_doc = labels.dropna(subset="doc_id").groupBy(
                col("doc_id").cast("long").alias("doc_id")
            )
            masks = lookup(
                masks,
                labels_by_doc.agg(array(*map(bool_or, losses.values())).alias("marks")),
                ["doc_id"],
            )
        loss_counts = (
            count_if(col("marks")[i]).alias(name) for i, name in enumerate(losses)
        )
        return retain(
            masks.groupBy("part", "failed").agg(
                count("*").alias("n_documents"), *loss_counts
            )
        )


def _aggregate_by_edge(failures: DataFrame, edges: Sequence[LatticeEdge]) -> DataFrame:
    """Compute the metrics for each part and edge. A part has at most one row in ``failures`` per lattice state."""
    loss_cols = failures.drop("part", "failed", "n_documents").columns
    parts = failures.groupBy("part").agg(
        collect_list(struct("*").dropFields("part")).alias("cells")
    )
    edge_array = _json_literal([edge._asdict() for edge in edges], _EDGES_SCHEMA)
    part_edges = parts.select(
        "*", posexplode(edge_array).alias("number", "edge")
    ).select("part", "cells", "number", "edge.*")

    def sum_counts(
        mask: Column, failed: Column, count_col: str = "n_documents"
    ) -> Column:
        """Sum ``count_col`` over the cells whose failure bits, restricted to ``mask``, equal ``failed``."""
        matching = F.filter(
            "cells", lambda cell: cell.failed.bitwiseAND(mask) == failed
        )
        return aggregate(
            matching[count_col], lit(0).cast("long"), lambda acc, n: acc + n
        )

    bit = col("bit")
    applied = col("before") + col("bit")
    metrics = part_edges.select(
        "part",
        "number",
        "name",
        bit_count(applied).alias("step"),
        sum_counts(applied, lit(0)).alias("kept"),
        sum_counts(applied, bit).alias("removed"),
        (sum_counts(bit, bit) - sum_counts(applied, bit)).alias("redundant"),
        sum_counts(lit(-1), bit).alias("unique_fails"),
        *(sum_counts(applied, bit, name).alias(name) for name in loss_cols),
        "n_orders",
    )
    shapley = F.sum(col("removed") * col("n_orders")).over(
        Window.partitionBy("part", "name")
    )
    return metrics.withColumn("shapley", shapley).drop("n_orders")


def compute_shapley_values(
    failures: DataFrame,
    names: Sequence[str],
    precedences: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return ``part, name, unique_fails, shapley, share``. ``names`` must be ordered as in :func:`count_failures`.

    ``shapley`` is the sum of a filter's removals over all orders and ``share`` is their mean, so a part's shares add up
    to its total removals. Orders are never enumerated: ten filters have 5,120 edges, but 3.6 million orders.
    """
    edges = build_lattice_edges(names, precedences)
    n_orders = sum(edge.n_orders for edge in edges if edge.before == 0)
    shares = (
        _aggregate_by_edge(failures, edges)
        .select("part", "name", "unique_fails", "shapley")
        .distinct()
    )
    return shares.withColumn("share", col("shapley") / n_orders)


def audit_filter_orders(
    failures: DataFrame,
    names: Sequence[str],
    precedences: Sequence[tuple[str, str]] = (),
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step`` for the filters of :func:`count_failures`.

    Each row counts the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed earlier) and ``unique_fails`` (failing only its filter). It also has each loss count among the removed
    documents, and ``shapley``, the filter's removals summed over all orders. Rows with zero counts are included.
    """
    edges = build_lattice_edges(names, precedences)
    orders_by_edge = {edge: [] for edge in edges}
    for path in _enumerate_paths(edges):
        for edge in path:
            orders_by_edge[edge].append(separator.join(step.name for step in path))
    metrics = _aggregate_by_edge(failures, edges)
    edge_orders = _json_literal(list(orders_by_edge.values()), "array<array<string>>")
    metric_cols = map(column, metrics.drop("part", "number", "name").columns)
    return metrics.select(
        "part", explode(edge_orders[col("number")]).alias("filter_order"), *metric_cols
    )


def find_cheapest_order(
    failures: DataFrame,
    names: Sequence[str],
    costs: Mapping[str, float],
    precedences: Sequence[tuple[str, str]] = (),
) -> tuple[float, tuple[str, ...]]:
    """Return the minimum cost of applying the filters of :func:`count_failures` to all parts, and that order.

    ``costs`` gives each filter's cost per document that reaches it. Every order keeps the same documents, so the
    optimum is the shortest path through the lattice. Ties are broken lexicographically by filter name; for empty input
    all orders tie. One count per set of failed filters is collected to the driver.
    """
    edges = build_lattice_edges(names, precedences)
    counts = failures.groupBy("failed").agg(F.sum("n_documents")).collect()
    n_remaining = {
        state: sum(n for failed, n in counts if not failed & state)
        for state in {edge.before for edge in edges}
    }
    best = {0: (0, ())}
    for state, bit, name, _ in edges:
        cost, order = best[state]
        candidate = cost + costs[name] * n_remaining[state], (*order, name)
        best[state | bit] = min(best.get(state | bit, candidate), candidate)
    return best[max(best)]
