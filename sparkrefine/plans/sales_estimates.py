"""Approximate sales metrics using sketches, which shuffle a fixed-size summary instead of every distinct value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    nullif,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from sparkrefine.operators.columns import filter_non_empty
from sparkrefine.operators.relational import lookup
from sparkrefine.plans.sales import row_count
from sparkrefine.workspace import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this, an amount with two decimals has at most 15 digits and round-trips through a double losslessly.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13

# The frequent-items sketch's count error is at most this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FAN_IN = 1000


def titles_per_seller(facts: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate each seller's distinct title count with a theta sketch of the 2 ** ``precision`` smallest hashes.

    The count is exact up to that size, and is independent of row order and duplicates.
    """
    sketch = theta_sketch_agg(nullif("title", lit("")), precision)
    return facts.groupBy("id").agg(theta_sketch_estimate(sketch).alias("n_titles"))


def _exact_amounts(facts: DataFrame, estimates: DataFrame) -> DataFrame:
    """Build a per-day map from each double estimate to an exact revenue value that casts to it."""
    amounts = facts.select(
        "batch_date", col("revenue").cast("double").alias("estimate"), "revenue"
    )
    return (
        lookup(amounts, estimates, ["batch_date", "estimate"], "semi")
        .groupBy("batch_date", "estimate")
        .agg(F.min("revenue").alias("revenue"))
        .groupBy("batch_date")
        .agg(
            map_from_entries(collect_list(struct("estimate", "revenue"))).alias("exact")
        )
    )


def revenue_quantiles(facts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the row count and approximate quantiles of row-level revenue for each batch date.

    Each quantile is a value present in the data. The sketch stores doubles, so the facts are rescanned
    only if a quantile exceeds double precision.
    """
    revenue = col("revenue")
    sketch = percentile_approx(
        revenue.cast("double"), list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    daily = materialize(
        facts.groupBy("batch_date").agg(row_count(), sketch.alias("estimates")),
        "quantiles",
    )
    estimates = {name: get("estimates", index) for index, name in enumerate(QUANTILES)}
    values = {
        name: estimate.cast(facts.schema["revenue"].dataType)
        for name, estimate in estimates.items()
    }

    inexact = daily.select("batch_date", explode("estimates").alias("estimate"))
    inexact = inexact.filter(F.abs("estimate") >= _MAX_EXACT_DOUBLE_AMOUNT)
    if not inexact.isEmpty():
        daily = lookup(daily, _exact_amounts(facts, inexact), ["batch_date"])
        values = {
            name: coalesce(col("exact")[estimates[name]], value)
            for name, value in values.items()
        }
    return daily.withColumns(values).select("batch_date", "n_rows", *QUANTILES)


def frequent_titles(
    rows: DataFrame, min_share: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """Return the titles that appear in at least ``min_share`` of the rows with a non-empty title.

    Counts are accurate to within ``max_error`` as a fraction of those rows. There are no false negatives, but
    a title less than twice the error below ``min_share`` may be included. The per-partition sketches are merged
    in two stages so that no single task has to merge them all.
    """
    threshold = min_share - max_error
    k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = lit(max(k, math.ceil(_FREQUENT_ITEMS_ERROR / max_error)))
    partial_sketches = (
        filter_non_empty(rows, "title")
        .withColumn("branch", spark_partition_id() % _MERGE_FAN_IN)
        .groupBy("branch")
        .agg(
            row_count(),
            call_function(
                "approx_top_k_accumulate", col("title"), max_items_tracked
            ).alias("sketch"),
        )
    )
    sketch = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    top_k = call_function("approx_top_k_estimate", sketch, lit(k))
    # Group by a constant: a global aggregate runs the combine even in tasks with no sketch, which fails in Spark.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("n_rows").alias("n_titled"), top_k.alias("top"))
        .select("n_titled", inline("top").alias("title", "n_rows"))
        .filter(col("n_rows") >= threshold * col("n_titled"))
        .drop("n_titled")
    )
