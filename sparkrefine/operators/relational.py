"""Deduplication, union and join operators that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from sparkrefine.operators.checks import column_types, require_same_columns
from sparkrefine.operators.columns import column, sortable_columns, unique_column_name
from sparkrefine.workspace import fits_broadcast, get_default_task_count

# Joining this many rows takes about as long as starting a task, so smaller keys are not worth salting.
_MIN_HOT_ROWS = 100_000


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``. Null is treated as a key value.

    By default rows are ordered by all other columns, ascending with nulls last, so the result does not
    depend on the partitioning. Keys and other columns may be of any type; maps are compared by their sorted entries.
    Spark also applies the limit before the shuffle, so each input partition emits only one row for a hot key.
    """
    key_cols = sortable_columns(df, keys)
    row_num_col = unique_column_name("_place", df.columns)
    order = (
        order_by
        or [
            key.asc_nulls_last() for key in sortable_columns(df, df.drop(*keys).columns)
        ]
        or key_cols
    )
    ranked_df = df.withColumn(
        row_num_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    )
    return ranked_df.filter(col(row_num_col) == 1).drop(row_num_col)


def latest_by_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` value for each key."""
    return dedupe_by_key(df, keys, [column(version_col).desc()])


def _union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables as a balanced tree, so that plan analysis is O(n log n) rather than O(n^2)."""
    if not tables:
        raise ValueError("a union needs at least one table")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return _union_all(tables[:middle]).unionByName(
        _union_all(tables[middle:]), allowMissingColumns=True
    )


def union_evolving(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by case-insensitive column name, filling missing columns with null.

    Numeric types are widened as usual. A column that is a string in one table and another type elsewhere raises
    ``ValueError`` up front, instead of failing on a cast midway through the job.
    """
    types_by_column: dict[str, set[str]] = {}
    for table in tables:
        for name, data_type in column_types(table.schema).items():
            types_by_column.setdefault(name, set()).add(data_type)
    conflicts = [
        name
        for name, types in types_by_column.items()
        if "string" in types and types - {"string", "void"}
    ]
    if conflicts:
        raise ValueError(f"columns are text in some tables only: {conflicts}")
    return _union_all(tables)


def union_strict(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables with the same column names and types. Raises ``ValueError`` on a schema mismatch."""
    for table in tables[1:]:
        require_same_columns(tables[0].schema, table.schema)
    return _union_all(tables)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on the shared ``keys``, using null-safe equality.

    ``df`` is not broadcast unless the caller adds a hint: Spark estimates size from the source files, which is
    unreliable for tables with repeated values or exploded rows. Spark may still broadcast ``lookup_df`` based on
    that estimate in a left, semi or anti join, so ``lookup_df`` should contain distinct rows.

    In a shuffle join, adaptive query execution (AQE) splits the hot keys of ``df`` across tasks. It does so only
    when both sides were shuffled for the join itself, and plain equality would reuse the partitioning of an
    aggregated ``lookup_df``. The null-safe comparison prevents that reuse.
    """
    existing_cols = [*df.columns, *lookup_df.columns]
    aliases = {
        key: unique_column_name(f"_other_key_{index}", existing_cols)
        for index, key in enumerate(keys)
    }
    condition = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    return df.join(
        lookup_df.hint("merge") if how == "inner" else lookup_df, condition, how
    ).drop(*aliases.values())


def shared_values(
    pairs: DataFrame, left: DataFrame, right: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Return one row per key pair and ``values`` common to both keys, with the other columns of both tables.

    ``pairs`` has two columns: the key of ``left`` and the key of ``right``. Each pair is joined first to the side
    where its key has fewer rows, and the result is probed against the other side. This avoids a row explosion for
    keys that have both many pairs and many values.
    """
    left_key, right_key = pairs.columns
    for key, table, count_col in (left_key, left, "_n_left"), (
        right_key,
        right,
        "_n_right",
    ):
        pairs = lookup(
            pairs, table.groupBy(key).agg(count("*").alias(count_col)), [key]
        )

    def join_pairs(
        condition: Column,
        key: str,
        small_df: DataFrame,
        other_key: str,
        large_df: DataFrame,
    ) -> DataFrame:
        probes = lookup(
            pairs.filter(condition).select(left_key, right_key),
            small_df,
            [key],
            "inner",
        )
        return lookup(probes, large_df, [other_key, *values], "inner")

    left_is_smaller = col("_n_left") <= col("_n_right")
    return join_pairs(left_is_smaller, left_key, left, right_key, right).unionByName(
        join_pairs(~left_is_smaller, right_key, right, left_key, left)
    )


def salt(df: DataFrame, spread_by: Sequence[str]) -> Column:
    """Hash ``spread_by`` to a salt below the task count. The salt is deterministic, so task retries are safe."""
    return pmod(
        xxhash64(*map(column, spread_by)), lit(get_default_task_count(df.sparkSession))
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup`, but always distribute hot keys across all tasks by salting on ``spread_by``.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key, so rare keys add no copies.
    The keys of ``df`` are scanned twice; materialize it first if it is expensive to compute.
    """
    salt_col = unique_column_name("_salt", [*df.columns, *lookup_df.columns])
    salted_df = df.withColumn(salt_col, salt(df, spread_by))
    replicated_df = lookup(
        salted_df.select(*map(column, keys), salt_col).distinct(),
        lookup_df,
        keys,
        "inner",
    )
    return lookup(salted_df, replicated_df, [*keys, salt_col], how).drop(salt_col)


def hot_key_threshold(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a key is hot in a table of ``n_rows``.

    The number of keys that exceed it is always below the task count.
    """
    return max(-(-n_rows // get_default_task_count(spark)), _MIN_HOT_ROWS)


def find_hot_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> list[int]:
    """Return the ``xxhash64`` of each key whose row count exceeds the :func:`hot_key_threshold` for ``n_rows``."""
    if n_rows <= (threshold := hot_key_threshold(df.sparkSession, n_rows)):
        return []
    key_counts = df.groupBy(xxhash64(*map(column, keys))).count()
    return [
        key_hash
        for key_hash, _ in key_counts.filter(col("count") > threshold).collect()
    ]


def hot_key_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_hashes: list[int],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like :func:`salted_lookup`, but salt only the keys in ``hot_hashes``, as returned by :func:`find_hot_keys`.

    This adds no scan or shuffle, so it suits iterative algorithms. The join keys must have the same types in both
    tables. Only the hot-key rows of ``lookup_df`` are replicated.
    """
    if not hot_hashes:
        return lookup(df, lookup_df, keys, how)
    require_same_columns(
        *(table.select(*map(column, keys)).schema for table in (df, lookup_df))
    )
    salt_col = unique_column_name("_salt", [*df.columns, *lookup_df.columns])
    is_hot = xxhash64(*map(column, keys)).isin(hot_hashes)
    salted_df = df.withColumn(salt_col, when(is_hot, salt(df, spread_by)).otherwise(0))
    max_salt = (
        when(is_hot, get_default_task_count(df.sparkSession) - 1)
        .otherwise(0)
        .cast("long")
    )
    replicated_df = lookup_df.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
    return lookup(salted_df, replicated_df, [*keys, salt_col], how).drop(salt_col)


def adaptive_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join to a materialized table: a broadcast join if its measured size is small, otherwise a salted join."""
    if fits_broadcast(lookup_df):
        return lookup(df, broadcast(lookup_df), keys)
    return salted_lookup(df, lookup_df, keys, spread_by)


def group_round_robin(df: DataFrame, key: str, n_tasks: int) -> GroupedData:
    """Group by a long ``key``, assigning consecutive keys to partitions round-robin. Adds a ``task`` column.

    With a few large groups, hash partitioning would give some tasks several groups and others none. The upper 32 bits
    of the key offset the assignment, so values from ``monotonically_increasing_id`` are spread out too.
    """
    partition_id = pmod(
        column(key) % 2**32 + 7 * shiftright(column(key), 32), lit(n_tasks)
    ).cast("int")
    return (
        df.withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", column(key))
    )
