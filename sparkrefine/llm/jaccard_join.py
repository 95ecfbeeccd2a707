"""Exact near-duplicate grouping of documents, using a metric-space similarity join on their word shingle sets.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The data is therefore first
partitioned so that no matching pair spans two partitions, and the Voronoi join of :mod:`sparkrefine.llm.voronoi` runs
on each of them:

1. Identical texts are deduplicated into one node. They are matched by digest, so the text itself is never shuffled.
2. Shingle frequencies are computed. Shingles that occur once cannot be in an intersection, so only their count is kept.
3. Two matching sets share one of the rarest shingles of each (prefix filtering, Chaudhuri et al., ICDE 2006).
   The connected components formed by these prefix shingles are the initial regions.
4. A region that fits in one task is joined there recursively. A larger one is compared with pivots block by block, and
   its Voronoi cells, with their overlap windows, become the next regions. If splitting would save little work, the
   region is joined in tiles instead.

Pairs already known to be connected are never compared, and a task emits one edge per node, so even a very large group
of near-duplicates is processed in linear time.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from sparkrefine.llm.addresses import (
    ROW_ADDRESS_COLUMNS,
    get_row_address,
    ensure_addressable,
    write_row_selection,
)
from sparkrefine.llm.census import Entries, RowFilter, aggregate_by_window_hash
from sparkrefine.llm.documents import text_or_empty
from sparkrefine.llm.voronoi import (
    N_PIVOTS,
    SPLIT_COST_THRESHOLD,
    AllPairsRegion,
    Region,
)
from sparkrefine.llm.words import (
    Windows,
    to_list_array,
    hash_windows,
    lengths_to_offsets,
    split_words,
)
from sparkrefine.operators.components import component_roots
from sparkrefine.operators.relational import (
    dedupe_by_key,
    lookup,
    salted_lookup,
    adaptive_lookup,
)
from sparkrefine.workspace import materialize, table_lifetime, get_default_task_count

_MEMBER = ["region", "node", "label", "size", "shingles"]
_MEASURED = "region long, node long, label long, size long, shingles array<long>, ties array<long>, cells array<long>"

# A set's load is its shingle count plus this fixed overhead, which also bounds the number of sets per task.
_LOAD_PER_SET = 256
TASK_LOAD = 2**20

# A region is also split if it exceeds the average load per task, unless it is too small to justify another pass.
_LEAST_LOAD_TO_SPLIT = 2**16

RegionFactory = Callable[[pa.Table], Region]


def _estimate_load() -> Column:
    return size("shingles").cast("long") + _LOAD_PER_SET


def _build_shingle_sets(
    docs: DataFrame, distinct_index: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the set ``size`` and shared ``shingles`` of each row in ``distinct_index``.

    ``shingles`` is empty if too few are shared for a match. Otherwise it is sorted rarest first, and every matching
    set contains one of the first ``n_prefix``.
    """

    def hash_shingles(batch: pa.Array) -> Windows:
        return hash_windows(split_words(pc.ascii_lower(batch)), width, keep_short=True)

    def build_sets(documents: pa.Table, entries: Entries) -> pa.Table:
        sizes = documents["n_distinct"].to_numpy()
        n_shared = np.bincount(entries.rows, minlength=len(documents))
        min_overlap = np.maximum(-(-sizes * percent // 100), 1)
        n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
        entries = entries.take(n_prefix[entries.rows] > 0)
        rarest_first = entries.hashes[np.lexsort([entries.tallies, entries.rows])]
        shingles = to_list_array(
            rarest_first, lengths_to_offsets(n_shared * (n_prefix > 0))
        )
        id_columns = {name: documents[name] for name in ("digest", "doc_id")}
        return pa.table(
            id_columns | {"size": sizes, "n_prefix": n_prefix, "shingles": shingles}
        )

    schema = (
        "digest binary, doc_id long, size long, n_prefix long, shingles array<long>"
    )
    texts = docs.select(
        *get_row_address(docs),
        _digest(),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    row_filter = RowFilter(
        write_row_selection(distinct_index).marks,
        distinct_index.agg(F.sum("n_bytes")).first()[0] or 0,
    )
    return aggregate_by_window_hash(
        texts.withColumn("tally", lit(1).cast("long")),
        hash_shingles,
        np.add,
        build_sets,
        schema,
        row_filter,
    )


def _build_initial_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Group sets into initial regions by shared prefix shingles, dropping sets that would be alone in a region.

    The smaller set of a matching pair shares a larger fraction of its shingles, so a shorter prefix of it must overlap
    the other's prefix. Pages with a common template but enough unique content therefore form no region at all.
    """
    candidates = sets.filter(col("n_prefix") > 0)

    def explode_prefix(prefix_length: Column) -> DataFrame:
        prefix = F.slice("shingles", 1, greatest(prefix_length, lit(0)))
        return candidates.select("node", explode(prefix).alias("shingle"))

    overlap_as_smaller = expr(
        f"(size * {2 * percent} + {99 + percent}) div {100 + percent}"
    )
    anchors = (
        explode_prefix(size("shingles") - overlap_as_smaller + 1)
        .groupBy("shingle")
        .agg(F.min("node").alias("anchor"))
    )
    roots = component_roots(
        salted_lookup(
            explode_prefix(col("n_prefix")), anchors, ["shingle"], ["node"]
        ).drop("shingle")
    )
    regions = roots.union(roots.select("component", "component").distinct()).toDF(
        "node", "region"
    )
    return (
        lookup(candidates, regions, ["node"], "inner")
        .withColumn("label", col("node"))
        .select(*_MEMBER)
    )


def _compute_group_stats(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each group's minimum set size, total load, heaviest label and the load outside that label.

    ``pairs`` estimates the cost of the remaining comparisons.
    """
    label_stats = members.groupBy(*keys, "label").agg(
        F.sum(_estimate_load()).alias("load"), F.min("size").alias("size")
    )
    group_stats = label_stats.groupBy(*keys).agg(
        F.min("size").alias("least_size"),
        F.sum("load").alias("load"),
        F.max(struct("load", "label")).label.alias("main_label"),
        (F.sum("load") - F.max("load")).alias("loose_load"),
    )
    return group_stats.withColumn(
        "pairs", col("load").cast("double") * col("loose_load")
    )


def _join_in_tasks(
    members: DataFrame, keys: list[str], region_of: RegionFactory
) -> DataFrame:
    """Self-join each group of members within a single task and return the edges."""

    def join_group(group: pa.Table) -> pa.Table:
        region = region_of(group.sort_by("node"))
        region.join()
        return pa.table(list(region.edges()), names=["node", "other"])

    return (
        members.select(*dict.fromkeys([*keys, *_MEMBER]))
        .groupBy(*keys)
        .applyInArrow(join_group, "node long, other long")
    )


def _assign_block_to_cells(block: pa.Table, region_of: RegionFactory) -> pa.Table:
    """Return a block's members with their matching pivots and their Voronoi cells. Pivots need no cell."""
    block = block.sort_by([("is_pivot", "descending"), ("node", "ascending")])
    region = region_of(block)
    pivots = np.arange(pc.sum(block["is_pivot"]).as_py())
    region.sweep(pivots)
    pivot_matches, cells = region.split(pivots, np.arange(len(block)))
    cells[pivots] = False
    columns = {name: block[name] for name in _MEMBER} | {
        "label": region.labels_after(pivot_matches),
        "ties": to_list_array(
            region.nodes[np.nonzero(pivot_matches)[1]],
            lengths_to_offsets(pivot_matches.sum(axis=1)),
        ),
        "cells": to_list_array(
            np.nonzero(cells)[1], lengths_to_offsets(cells.sum(axis=1))
        ),
    }
    return pa.table(columns)[0 if block["block"][0].as_py() == 0 else len(pivots) :]


def _n_blocks(load: Column, task_load: int) -> Column:
    return greatest(ceil(load / task_load), lit(1))


def _measure_against_pivots(
    members: DataFrame, region_of: RegionFactory, task_load: int
) -> DataFrame:
    """Select pivots for each region, replicate them to each of its blocks and compare the members with them.

    Each region is hashed into buckets so that no task has to scan all of it. A bucket's pivot is the set with the
    smallest fraction of unique shingles: the original among near-duplicates, or the page closest to a bare template.
    Such sets have the most matches.
    """
    member_hash = xxhash64("region", "node")
    bucketed = members.withColumn("lot", pmod(member_hash, lit(N_PIVOTS)))
    pivots = dedupe_by_key(
        bucketed, ["region", "lot"], [col("size") / size("shingles"), member_hash]
    )
    n_blocks = _n_blocks(col("load"), task_load)
    replicated_pivots = pivots.select(
        *_MEMBER, explode(sequence(lit(0), n_blocks - 1)).alias("block"), lit(True)
    )
    block_members = members.select(
        *_MEMBER, pmod(xxhash64("node"), n_blocks), lit(False)
    )

    def assign_cells(block: pa.Table) -> pa.Table:
        is_pivot_node = pc.is_in(
            block["node"], block.filter(block["is_pivot"])["node"].combine_chunks()
        )
        return _assign_block_to_cells(
            block.filter(pc.equal(is_pivot_node, block["is_pivot"])), region_of
        )

    blocks = replicated_pivots.union(block_members).toDF(*_MEMBER, "block", "is_pivot")
    return blocks.groupBy("region", "block").applyInArrow(assign_cells, _MEASURED)


def _tiles(members: DataFrame, task_load: int) -> DataFrame:
    """Replicate members into tiles, one per pair of blocks. Pairs of two main-label blocks are skipped."""
    n_other_blocks = _n_blocks(2 * col("loose_load"), task_load)
    n_main_blocks = _n_blocks(2 * (col("load") - col("loose_load")), task_load)
    has_other_label = col("label") != col("main_label")
    node_hash = xxhash64("node")
    block_id = when(has_other_label, pmod(node_hash, n_other_blocks)).otherwise(
        n_other_blocks + pmod(node_hash, n_main_blocks)
    )
    partner_ids = sequence(
        lit(0),
        when(has_other_label, n_other_blocks + n_main_blocks).otherwise(n_other_blocks)
        - 1,
    )
    paired = members.select(
        *_MEMBER,
        block_id.alias("own"),
        explode(array_remove(partner_ids, block_id)).alias("partner"),
    )
    return paired.withColumns(
        {"low": least("own", "partner"), "high": greatest("own", "partner")}
    )


def _join_within_regions(
    sets: DataFrame, kind: type[Region], percent: int, task_load: int
) -> Iterator[DataFrame]:
    """Yield DataFrames that together hold the edges within all regions, splitting large regions level by level.

    A set is pruned from a large region up front if it has too few shared shingles to match even the smallest member.
    """
    store = partial(materialize, label="regions")
    region_of = partial(kind, percent=percent)
    members = store(_build_initial_regions(sets, percent))
    n_tasks = get_default_task_count(sets.sparkSession)
    total_load = members.agg(F.sum(_estimate_load())).first()[0] or 0
    # Tiles are pairs of blocks, so about sqrt(n_tasks) blocks are enough to keep all tasks busy.
    target_loads = total_load // n_tasks, total_load // math.isqrt(n_tasks)
    block_load, tile_load = (
        min(task_load, max(target, _LEAST_LOAD_TO_SPLIT)) for target in target_loads
    )
    can_match = size("shingles").cast("long") * (100 + percent) >= percent * (
        col("size") + col("least_size")
    )
    while True:
        regions = store(
            _compute_group_stats(members, ["region"]).filter(col("pairs") > 0)
        )
        small_regions = regions.filter(col("load") <= block_load)
        large_regions = regions.filter(col("load") > block_load)
        yield _join_in_tasks(
            lookup(members, small_regions, ["region"], "left_semi"),
            ["region"],
            region_of,
        )
        if large_regions.isEmpty():
            return

        candidates = adaptive_lookup(
            members, large_regions, ["region"], ["node"]
        ).filter(can_match)
        assigned = store(_measure_against_pivots(candidates, region_of, block_load))
        yield assigned.select("node", explode("ties").alias("other"))

        remaining = assigned.filter(size("cells") > 0)
        cell_stats = _compute_group_stats(
            remaining.withColumn("cell", explode("cells")), ["region", "cell"]
        )
        split_costs = cell_stats.groupBy("region").agg(
            F.sum("pairs").alias("pairs_in_cells")
        )
        pending_regions = store(
            _compute_group_stats(remaining, ["region"])
            .filter(col("pairs") > 0)
            .join(split_costs, "region")
        )
        should_split = col("pairs_in_cells") <= SPLIT_COST_THRESHOLD * col("pairs")
        n_split, n_tiled = pending_regions.agg(
            count_if(should_split), count_if(~should_split)
        ).first()

        remaining = adaptive_lookup(remaining, pending_regions, ["region"], ["node"])
        if n_tiled:
            yield _join_in_tasks(
                _tiles(remaining.filter(~should_split), tile_load),
                ["region", "low", "high"],
                region_of,
            )
        if not n_split:
            return
        children = remaining.filter(should_split).withColumn("cell", explode("cells"))
        members = store(
            children.withColumn("region", xxhash64("region", "cell")).select(*_MEMBER)
        )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _index_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Materialize an index of each row's ``doc_id``, row address, ``digest`` and ``n_bytes``."""
    n_bytes = octet_length(text_or_empty()).alias("n_bytes")
    return materialize(
        docs.select(
            col("doc_id").cast("long"),
            *get_row_address(docs),
            _digest(),
            n_bytes,
            *extra_columns,
        ),
        "index",
    )


def _build_distinct_shingle_sets(
    docs: DataFrame, index: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the shingle set of each distinct text, with its ``digest``, smallest ``doc_id`` and a ``node`` id."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent lies between 1 and 100, and a shingle has at least one word"
        )
    distinct_index = materialize(
        dedupe_by_key(
            index,
            ["digest"],
            [asc_nulls_last("doc_id"), *map(col, ROW_ADDRESS_COLUMNS)],
        ),
        "firsts",
    )
    sets = _build_shingle_sets(docs, distinct_index, shingle_words, percent)
    return materialize(
        sets.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    )


def _links(
    sets: DataFrame, columns: list[str], percent: int, task_load: int
) -> DataFrame:
    """Return each matching pair of sets once, with the given columns of each side in the structs ``a`` and ``b``."""
    edges = reduce(
        DataFrame.union, _join_within_regions(sets, AllPairsRegion, percent, task_load)
    )
    endpoints = least("node", "other").alias("node_a"), greatest("node", "other").alias(
        "node_b"
    )
    pairs = edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    for side in "ab":
        node_attributes = sets.select(
            col("node").alias(f"node_{side}"), struct(*columns).alias(side)
        )
        pairs = lookup(pairs, node_attributes, [f"node_{side}"])
    return pairs.select("a", "b")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Return ``doc_a, doc_b`` for every matching pair of distinct texts.

    Each text is identified by its smallest id, as in :func:`find_exact_duplicates`, and matches are defined as in
    :func:`find_near_duplicate_groups`. The number of pairs is quadratic in the size of a near-duplicate group, so
    prefer that function if only the groups are needed.
    """
    with table_lifetime(docs.sparkSession, "similar-pairs") as keep:
        docs = ensure_addressable(docs)
        pairs = _links(
            _build_distinct_shingle_sets(
                docs, _index_texts(docs), shingle_words, percent
            ),
            ["doc_id"],
            percent,
            task_load,
        )
        ids = sort_array(array("a.doc_id", "b.doc_id"))
        return keep(pairs.select(ids[0].alias("doc_a"), ids[1].alias("doc_b")))


def count_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Return ``doc_id, n_links`` for each row: the number of other rows it matches, including exact duplicates.

    Exact duplicates are counted without enumerating pairs; distinct texts cost as much as in :func:`similar_pairs`.
    A null text or one without words has no matches. Ids may be null or repeated, and other columns are ignored.
    """
    with table_lifetime(docs.sparkSession, "link-counts") as keep:
        docs = ensure_addressable(docs)
        index = _index_texts(docs)
        sets = _build_distinct_shingle_sets(docs, index, shingle_words, percent)
        digest_counts = index.groupBy("digest").count()
        directions = (
            struct(col(src).digest.alias("own"), f"{dst}.digest")
            for src, dst in ("ab", "ba")
        )
        symmetric_pairs = _links(sets, ["digest"], percent, task_load).select(
            inline(array(*directions))
        )
        with_self_pairs = symmetric_pairs.union(
            sets.filter(col("size") > 0).select("digest", "digest")
        )
        totals = (
            lookup(with_self_pairs, digest_counts, ["digest"])
            .groupBy("own")
            .agg(F.sum("count") - 1)
        )
        match_counts = salted_lookup(
            index, totals.toDF("digest", "n_links"), ["digest"], ROW_ADDRESS_COLUMNS
        )
        return keep(match_counts.select("doc_id", "n_links").na.fill(0, ["n_links"]))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, first_copy_id`` for each row: the smallest id with identical text, treating null as empty."""
    digests = materialize(docs.select("doc_id", _digest()), "text-digests")
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_copy_id"))
    return salted_lookup(digests, min_ids, ["digest"], ["doc_id"]).drop("digest")


def _assign_components(
    docs: DataFrame,
    index: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and an internal ``component`` number to each row of the index."""
    sets = _build_distinct_shingle_sets(docs, index, shingle_words, percent)
    roots = component_roots(
        reduce(DataFrame.union, _join_within_regions(sets, Region, percent, task_load))
    )
    nodes = sets.drop("n_prefix", "shingles").join(roots, "node", "left")
    nodes = materialize(
        nodes.withColumn("component", coalesce("component", "node")), "text-groups"
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled_nodes = salted_lookup(nodes, component_ids, ["component"], ["node"])
    groups = labeled_nodes.select(
        "digest", col("size").alias("n_shingles"), "component_id", "component"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return salted_lookup(index, groups, ["digest"], ROW_ADDRESS_COLUMNS).withColumn(
        "component_id", component_id
    )


def find_near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row, using the smallest id in its connected component.

    A document's shingle set holds its distinct sequences of ``shingle_words`` (default 5) words, with A-Z lowercased.
    A shorter document has its whole word sequence as its only shingle. Two sets match if their Jaccard similarity is
    at least ``percent`` (default 75) percent. Shingles are compared by 64-bit hashes. ``task_load`` is the approximate
    maximum number of shingles that a task holds at a time, and does not affect the result.

    A null text or one without words matches nothing. Rows that share an id are each matched on their own text. Rows
    with a null id match like any other, and a group of only such rows has a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    with table_lifetime(docs.sparkSession, "near-duplicates") as keep:
        docs = ensure_addressable(docs)
        return keep(
            _assign_components(docs, _index_texts(docs), **options).select(
                "doc_id", "n_shingles", "component_id"
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep only the document with the smallest id, unchanged, from each group of :func:`find_near_duplicate_groups`.

    If several rows of a group have that id, or all its ids are null, one row is chosen deterministically.
    """
    docs = ensure_addressable(docs)
    tiebreaker = xxhash64(to_json(struct("*").dropFields("text"))).alias("rest")
    with table_lifetime(docs.sparkSession, "representatives") as keep:
        grouped = _assign_components(docs, _index_texts(docs, tiebreaker), **options)
        candidates = grouped.filter(col("doc_id").eqNullSafe(col("component_id")))
        representatives = dedupe_by_key(
            candidates, ["component", "doc_id"], [col("digest"), col("rest")]
        )
        representatives = keep(representatives.select(*ROW_ADDRESS_COLUMNS))
    return docs.filter(write_row_selection(representatives).holds(docs))
