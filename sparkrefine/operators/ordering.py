"""Ranks, running totals and lagged values, without moving a whole table or group into a single partition."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from sparkrefine.operators.columns import column, sortable_columns, unique_column_name
from sparkrefine.operators.relational import lookup
from sparkrefine.workspace import materialize, get_default_task_count


def rank_globally(
    df: DataFrame,
    measure: str,
    tie_break: Sequence[str],
    out: str = "row_num",
    running_total: str | None = None,
    leading: Sequence[str] = (),
) -> DataFrame:
    """Number all rows 1 to n by descending ``measure``, nulls last, breaking ties by ascending ``tie_break``.

    ``running_total`` names an optional output column for the cumulative sum of the measure in rank order.
    ``leading`` columns are sorted on before the measure.

    The sort range-partitions the data, which is materialized so that retried tasks see the same partitions. Each
    partition then only needs the totals of the preceding ones, so one small row per partition is collected.
    The result reads the sorted copy; call this within a :func:`sparkrefine.workspace.table_lifetime` to release it.
    """
    sort_keys = [
        *sortable_columns(df, leading),
        column(measure).desc_nulls_last(),
        *sortable_columns(df, tie_break),
    ]
    partition_col, row_id_col = (
        unique_column_name(name, [*df.columns, out, running_total])
        for name in ("_slice", "_place")
    )
    id_columns = {
        partition_col: spark_partition_id(),
        row_id_col: monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*sort_keys).withColumns(id_columns), "sorted")

    amount = coalesce(column(measure), lit(0)) if running_total else lit(0)
    summary = sorted_df.groupBy(partition_col).agg(
        F.min(row_id_col), count("*"), F.sum(amount)
    )
    partition_stats = {row[0]: row[1:] for row in summary.collect()}
    first_ids, sizes, totals = zip(
        *(
            partition_stats.get(i, (0, 0, 0))
            for i in range(max(partition_stats, default=0) + 1)
        )
    )

    def get_partition_value(values: Iterable) -> Column:
        return get(lit(list(values)), col(partition_col))

    offsets = (
        first_rank - first_id
        for first_rank, first_id in zip(accumulate(sizes, initial=1), first_ids)
    )
    new_columns = {out: col(row_id_col) + get_partition_value(offsets)}
    if running_total:
        running_window = (
            Window.partitionBy(partition_col)
            .orderBy(row_id_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_columns[running_total] = get_partition_value(
            accumulate(totals, initial=0)
        ) + F.sum(amount).over(running_window)
    return sorted_df.withColumns(new_columns).drop(*id_columns)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tie_break: Sequence[str],
    out: str = "row_num",
) -> DataFrame:
    """Like :func:`rank_globally`, but restart from 1 in each group. Groups can be arbitrarily large."""
    ranked = rank_globally(df, measure, tie_break, out, leading=group_cols)
    min_rank_col = unique_column_name("_start", ranked.columns)
    min_ranks = ranked.groupBy(*map(column, group_cols)).agg(
        F.min(column(out)).alias(min_rank_col)
    )
    return (
        lookup(ranked, min_ranks, group_cols)
        .withColumn(out, column(out) - col(min_rank_col) + 1)
        .drop(min_rank_col)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the preceding row with the same key, or null for the first row.

    ``order_col`` must be numeric, with no nulls and no ties within a key. A plain ``lag`` would send all rows of
    a hot key to one task. Instead, rows are bucketed by quantiles of ``order_col``, and only the first and
    last row of each bucket are shuffled to a common partition.
    """
    n_buckets = max(get_default_task_count(df.sparkSession), 2)
    quantiles = df.approxQuantile(
        order_col, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    bucket_col, next_col = (
        unique_column_name(name, df.columns) for name in ("_band", "_next")
    )
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=bucket_col
    ).transform(df)

    row = struct(*map(column, value_cols))
    bucket_window = Window.partitionBy(*map(column, keys), bucket_col).orderBy(
        column(order_col)
    )
    lagged = bucketed.withColumns(
        {
            "previous": lag(row).over(bucket_window),
            next_col: lead(order_col).over(bucket_window),
        }
    )

    interior_bucket = when(
        col("previous").isNotNull() & col(next_col).isNotNull(), col(bucket_col)
    )
    boundary_window = Window.partitionBy(*map(column, keys), interior_bucket).orderBy(
        column(order_col)
    )
    filled = lagged.withColumn(
        "previous", coalesce("previous", lag(row).over(boundary_window))
    )
    return filled.drop(bucket_col, next_col)
