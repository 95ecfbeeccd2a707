"""Mix sources to target weights: repeat full epochs, then fill the remainder with a quality-weighted sample.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006): each document gets an
exponentially distributed key divided by its quality, and the smallest keys are selected until the budget is reached.
Each source's cutoff key is computed on a narrow projection. Documents are then compared against that cutoff, so no
text is shuffled unless there are too many sources to broadcast. Only DataFrame functions are used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    expm1,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    nanvl,
    percentile_approx,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from sparkrefine.llm.documents import (
    DOCUMENT_KEYS,
    WORD_PATTERN,
    select_document_keys,
    flatten_row_struct,
    text_or_empty,
)
from sparkrefine.operators.ordering import rank_globally, rank_within
from sparkrefine.operators.relational import lookup, adaptive_lookup
from sparkrefine.workspace import materialize, table_lifetime, get_default_task_count

# Lower, null and NaN qualities are clamped to this value so that every document can still be sampled.
MIN_QUALITY = 1e-6

# Sampling order within a source. Rows that tie on all of these columns are grouped into one sampling unit.
_SAMPLING_COLUMNS = ["key", *DOCUMENT_KEYS, "size"]

SourceWeighter = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` to a table of ``source`` and ``source_size``."""


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeighter:
    """Return a weighter that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> SourceWeighter:
    """Return a weighter that assigns weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = rank_globally(
            sources.withColumn("is_named", col("source").isNotNull()),
            "is_named",
            ["source"],
        )
        weight_index = ((col("row_num") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit([*map(float, weights)]), weight_index).alias("weight")
        )

    return add_weights


def prose_ratio() -> Column:
    """Return the fraction of characters that are letters or whitespace, as a cheap proxy for quality."""
    n_non_prose = regexp_count("text", lit(r"[^a-z\s\p{L}\p{M}]"))
    return 1 - try_divide(n_non_prose, length("text"))


def compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by allocating ``total_share`` times the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed until no source
    exceeds its cap. Each iteration collects a single scalar, regardless of the number of sources.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining = F.sum("source_size") * float(total_share) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = next_scale


def _add_sampling_keys(
    docs: DataFrame, quality: Column, size: Column, seed: int
) -> DataFrame:
    """Return each input row as the struct ``row``, with its ``source``, ``quality`` and ``_SAMPLING_COLUMNS``."""
    with_metrics = select_document_keys(
        docs,
        "source",
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY)).alias(
            "quality"
        ),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEYS), 12) + 0.5
    ) / 2.0**52
    return with_metrics.withColumn("key", -log(uniform) / col("quality"))


def _add_range_buckets(units: DataFrame) -> DataFrame:
    """Add ``band``, which range-partitions the sampling keys into ascending buckets of roughly equal size."""
    median_quality = units.agg(percentile_approx("quality", 0.5, 100)).first()[0] or 1.0
    return units.withColumn(
        "band",
        floor(
            -expm1(-col("key") * median_quality)
            * get_default_task_count(units.sparkSession)
        ),
    )


def _exclusive_prefix_sum(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("unit_size").over(preceding_rows), lit(0))


def _compute_cutoffs(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full ``epochs`` and its cutoff unit ``last``, from which ``n_drawn`` rows are sampled.

    Prefix sums are computed per bucket and offset by the totals of earlier buckets, so no task sorts a whole source.
    """
    buckets = units.groupBy("source", "band").agg(F.sum("unit_size").alias("unit_size"))
    buckets = buckets.select(
        "source",
        "band",
        _exclusive_prefix_sum(["source"], ["band"]).alias("before_band"),
    )
    with_offsets = lookup(
        units, lookup(buckets, targets, ["source"]), ["source", "band"]
    )

    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    budget = col("target") - epochs * col("source_size")
    offset = col("before_band") + _exclusive_prefix_sum(
        ["source", "band"], _SAMPLING_COLUMNS
    )
    n_within_budget = ceil(
        try_divide((budget - offset) * col("n_rows"), col("unit_size")) - 0.5
    )
    n_sampled = when(offset < budget, least(n_within_budget, col("n_rows")))
    sampled_unit = when(
        col("n_drawn") > 0,
        struct(struct(*_SAMPLING_COLUMNS).alias("draw"), "n_drawn", "n_rows"),
    )
    with_counts = with_offsets.withColumns({"epochs": epochs, "n_drawn": n_sampled})
    return with_counts.groupBy("source", "source_size", "target", "epochs").agg(
        F.max(sampled_unit).alias("last")
    )


def _flag_sampled_rows(keyed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``is_drawn``. Only rows in a partially sampled cutoff unit are ranked, using a distributed sort."""
    rows = adaptive_lookup(keyed_docs, cutoffs, ["source"], spread_by=DOCUMENT_KEYS)
    rows = rows.withColumn(
        "is_drawn", coalesce(struct(*_SAMPLING_COLUMNS) <= col("last.draw"), lit(False))
    )
    is_partial_cutoff = col("last.n_drawn") < col("last.n_rows")
    if cutoffs.filter(is_partial_cutoff).isEmpty():
        return rows
    in_partial_unit = struct(*_SAMPLING_COLUMNS).eqNullSafe(
        when(is_partial_cutoff, col("last.draw"))
    )
    tied_rows = rows.filter(in_partial_unit).withColumn(
        "rest", to_json(col("row").dropFields("text"))
    )
    ranked = rank_within(tied_rows, ["source"], "rest", [])
    ranked = ranked.withColumn("is_drawn", col("row_num") <= col("last.n_drawn"))
    return rows.filter(~in_partial_unit).union(ranked.select(rows.columns))


def plan_mix(
    docs: DataFrame,
    weigh: SourceWeighter,
    total_share: float = 1.0,
    max_epochs: int = 2,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` (the row's count in the mix) and ``taken`` (their size).

    Targets come from :func:`compute_source_targets`; null is treated as its own source. ``size`` defaults to the word
    count (pass a token count for token budgets; null counts as 0) and ``quality`` to :func:`prose_ratio`. A document
    is sampled if its midpoint falls within the budget, so a source misses its target by at most half a document.

    Sampling keys depend only on id, text and ``seed``, so results are deterministic. Rows with the same id, text and
    source share a key; if the cutoff falls among them, as many are sampled as fit. A source with no words gets no
    copies, and empty input returns no rows. The added columns overwrite existing columns of the same name.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
    keyed_docs = _add_sampling_keys(
        docs, prose_ratio() if quality is None else quality, size, seed
    )
    with table_lifetime(docs.sparkSession, "cut-offs") as persist:
        aggregations = (
            count("*").alias("n_rows"),
            F.sum("size").alias("unit_size"),
            F.max("quality").alias("quality"),
        )
        units = materialize(
            keyed_docs.groupBy("source", *_SAMPLING_COLUMNS).agg(*aggregations), "units"
        )
        sources = materialize(
            units.groupBy("source").agg(F.sum("unit_size").alias("source_size")),
            "sources",
        )
        cutoffs = persist(
            _compute_cutoffs(
                _add_range_buckets(units),
                compute_source_targets(weigh(sources), total_share, max_epochs),
            )
        )
    copies = col("epochs") + col("is_drawn").cast("long")
    plan_columns = struct(
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )
    return flatten_row_struct(_flag_sampled_rows(keyed_docs, cutoffs), plan_columns)


def mix_sources(docs: DataFrame, weigh: SourceWeighter, **options) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated ``copies`` times. See :func:`plan_mix` for options."""
    row_col = "row_" + "_" * max(map(len, docs.columns))
    mix_plan = plan_mix(docs.withColumn(row_col, struct("*")), weigh, **options)
    return mix_plan.select(inline(array_repeat(row_col, col("copies").cast("int"))))
