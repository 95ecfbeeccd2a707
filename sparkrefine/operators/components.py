"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never
grows, and the number of iterations scales with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from sparkrefine.functions.arrays import or_empty
from sparkrefine.operators.relational import (
    lookup,
    salted_lookup,
    hot_key_lookup,
    hot_key_threshold,
)
from sparkrefine.workspace import materialize, make_rolling_materializer

# Per group, the _N_SEARCHED largest value sets with more than _FEW_VALUES values are probed instead of expanded.
_FEW_VALUES, _N_SEARCHED = 8, 8


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = hot_key_lookup(
        edges, _min_neighbours(edges, "low"), ["low"], hot_keys, spread_by=["high"]
    )
    return with_min.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them.

    The previous step may have turned all edges of a hot node into duplicates. Salting cannot spread identical
    rows, so they are deduplicated first.
    """
    edges = edges.distinct() if hot_keys else edges
    with_min = hot_key_lookup(
        edges, _min_neighbours(edges, "high"), ["high"], hot_keys, spread_by=["low"]
    )
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return with_min.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _compute_graph_stats(edges: DataFrame, threshold: int) -> Row:
    """Check for convergence and detect hot nodes.

    ``is_star_forest`` is true if every node with an outgoing edge has no other edge. ``high_hubs`` and ``low_hubs``
    are the hashes of the nodes that appear at that endpoint of more than ``threshold`` edges.
    """
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum(1 - col("end")).alias("high"), F.sum("end").alias("low")
    )
    is_unconverged = (col("high") > 0) & (col("high") + col("low") > 1)
    hot_keys = (
        collect_list(when(col(end) > threshold, xxhash64("node")))
        for end in ("high", "low")
    )
    return (
        degrees.agg(count_if(is_unconverged) == 0, *hot_keys)
        .toDF("is_star_forest", "high_hubs", "low_hubs")
        .first()
    )


def _build_star_forest(edges: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the result of :func:`component_roots` and the hashes of its giant components."""
    src, dst = edges.columns[:2]
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    checkpoint = make_rolling_materializer(edges.sparkSession, "components")
    stars = checkpoint(oriented.filter(col("high") != col("low")).distinct())
    threshold = hot_key_threshold(edges.sparkSession, stars.count())
    while not (stats := _compute_graph_stats(stars, threshold)).is_star_forest:
        stars = checkpoint(
            _small_star(_large_star(stars, stats.low_hubs), stats.high_hubs)
        )
    return stars.toDF("node", "component"), stats.low_hubs


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows that map each non-root node to the smallest node in its component.

    The first two columns of ``edges`` are the endpoints, in either order; duplicates and self-loops are allowed. Only
    the last iteration's result stays materialized. In each iteration, a node with more than one task's share of the
    edges, such as the root of a giant component, is salted across all tasks.
    """
    return _build_star_forest(edges)[0]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest connected node, and ``component_size`` to a DataFrame of distinct nodes.

    The first column of ``nodes`` is the node ID. See :func:`component_roots` for the format of ``edges``.
    """
    node_col, (roots, hot_components) = nodes.columns[0], _build_star_forest(edges)
    sizes = roots.groupBy("component").agg((count("*") + 1).alias("component_size"))
    leaves = hot_key_lookup(
        roots, sizes, ["component"], hot_components, spread_by=["node"]
    )
    members = leaves.union(sizes.select(col("component").alias("node"), "*"))
    labelled = lookup(nodes, members.toDF(node_col, *sizes.columns), [node_col])
    return labelled.withColumn("component", coalesce("component", node_col)).na.fill(
        1, ["component_size"]
    )


def edges_by_shared_value(
    df: DataFrame, node_col: str, value_cols: list[str]
) -> DataFrame:
    """Connect nodes with equal ``value_cols`` by emitting one edge per row to the smallest such node."""
    min_nodes = df.groupBy(*value_cols).agg(F.min(node_col).alias("smallest"))
    return salted_lookup(df, min_nodes, value_cols, spread_by=[node_col]).select(
        node_col, "smallest"
    )


def edges_by_overlap(nodes: DataFrame, holder_values: DataFrame) -> DataFrame:
    """Build edges that connect nodes in the same group whose value sets overlap.

    ``nodes`` has the columns (node, group, holder), where the holder is the key of a value set. ``holder_values`` has
    distinct (holder, value) rows. Identical sets are deduplicated, and a group's eight largest sets are only probed for
    the values of the others. Each such overlap is computed once across all groups. This avoids a nodes x values
    explosion for large sets, however often they repeat, unless a group contains more than eight of them.
    """
    holder_values = holder_values.toDF("holder", "value")
    digest_parts = (bit_xor(xxhash64(lit(seed), "value")) for seed in (0, 1))
    set_stats = holder_values.groupBy("holder").agg(
        array(*digest_parts).alias("digest"), count("*").alias("width")
    )
    node_sets = materialize(
        lookup(nodes.toDF("node", "group", "holder"), set_stats, ["holder"], "inner"),
        "placed-nodes",
    )

    distinct_sets = node_sets.groupBy("group", "digest").agg(
        F.min(struct("width", "node", "holder")).alias("own")
    )
    size_rank = row_number().over(Window.partitionBy("group").orderBy(desc("own")))
    large_sets = distinct_sets.filter(col("own.width") > _FEW_VALUES).withColumn(
        "place", size_rank
    )
    top_sets = (
        large_sets.filter(col("place") <= _N_SEARCHED)
        .groupBy("group")
        .agg(collect_list("own").alias("widest"))
    )
    distinct_sets = materialize(lookup(distinct_sets, top_sets, ["group"]), "holders")
    should_expand = ~array_contains(or_empty(col("widest")), col("own"))

    expanded = lookup(
        distinct_sets.filter(should_expand).select("group", "own.*"),
        holder_values,
        ["holder"],
        "inner",
    )
    probes = distinct_sets.withColumn("wider", explode("widest")).filter(
        col("own") < col("wider")
    )
    probes = probes.select("own.node", "wider.node", "own.holder", "wider.holder").toDF(
        "node", "other", "holder", "by"
    )
    probe_values = lookup(
        probes.select("holder", "by").distinct(), holder_values, ["holder"], "inner"
    )
    overlapping = lookup(
        probe_values,
        holder_values.toDF("by", "value").hint("merge"),
        ["by", "value"],
        "semi",
    ).drop("value")
    probe_edges = lookup(
        probes, overlapping.distinct(), ["holder", "by"], "semi"
    ).select("node", "other")
    same_set_edges = edges_by_shared_value(node_sets, "node", ["group", "digest"])
    return same_set_edges.union(
        edges_by_shared_value(expanded, "node", ["group", "value"])
    ).union(probe_edges)
