"""Helpers for managing cluster resources: shared scratch storage and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from itertools import accumulate, count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from sparkrefine import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

MAX_BROADCAST_BYTES = 64 * 2**20
PYTHON_BATCH_BYTES = 2**20

Materializer = Callable[[DataFrame], DataFrame]

_scoped_temp_dir: ContextVar[str | None] = ContextVar("lifetime_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the setting is missing, the context's checkpoint folder serves, and a local session without one gets
    a temporary folder. On a cluster that is an error, because no other machine could read such a folder.
    """
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None):
        return f"{configured_dir.rstrip('/')}/sparkrefine-{sc.applicationId}"
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkrefine-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply Spark config values, without overriding any that the session has already set."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle cleanup is enabled because the shuffle files are never reused."""
    with settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: True}):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scoped_temp_path(spark: SparkSession, label: str) -> str:
    """Like :func:`new_scratch_path`, but the path is deleted when the innermost :func:`table_lifetime` exits."""
    return (
        f"{_scoped_temp_dir.get() or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the result supports column
    pruning and gives Spark an accurate size for join planning. The files are deleted when the innermost
    :func:`table_lifetime` exits; outside such a scope they are not cleaned up.
    """
    return _store(df, new_scoped_temp_path(df.sparkSession, label))


@contextmanager
def table_lifetime(spark: SparkSession, label: str = "kept") -> Iterator[Materializer]:
    """On exit, delete every table that operators materialized within this scope on the current thread.

    Write or collect results inside the block. The yielded function materializes a table that outlives the scope::

        with table_lifetime(spark) as retain:
            top_sellers = retain(rank_globally(totals, "revenue", ["id"]).where("row_num <= 100"))

    Each scope writes to its own new directory and deletes nothing else. Scopes can be nested.
    """
    retained_prefix = new_scoped_temp_path(spark, label)
    counter = count()
    temp_dir = new_scratch_path(spark, "lifetime")
    with filesystem.own_folder(spark, temp_dir):
        token = _scoped_temp_dir.set(temp_dir)
        try:
            yield lambda df: _store(df, f"{retained_prefix}-{next(counter)}")
        finally:
            _scoped_temp_dir.reset(token)


def make_rolling_materializer(spark: SparkSession, label: str) -> Materializer:
    """Return a variant of :func:`materialize` for loops that deletes the previous table after each write.

    The last table belongs to the :func:`table_lifetime` scope in which the materializer was created.
    """
    prefix = new_scoped_temp_path(spark, label)
    counter = count()
    cleanup_callbacks = []

    def materialize_next(df: DataFrame) -> DataFrame:
        directory = f"{prefix}-{next(counter)}"
        cleanup_callbacks.append(filesystem.create_directory(spark, directory))
        materialized = _store(df, f"{directory}/rows")
        while len(cleanup_callbacks) > 1:
            cleanup_callbacks.pop(0)()
        return materialized

    return materialize_next


@contextmanager
def interim_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    temp_dir = new_scratch_path(spark, label)
    counter = count()
    with filesystem.own_folder(spark, temp_dir):
        yield lambda df: _store(df, f"{temp_dir}/{next(counter)}")


def get_default_task_count(spark: SparkSession) -> int:
    """Return the default tasks per stage: the shuffle partition count or the core count, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_task_count_for_size(
    spark: SparkSession, total_size: int, size_per_task: int
) -> int:
    """Return :func:`get_default_task_count`, increased as needed to keep each task within ``size_per_task``."""
    return max(get_default_task_count(spark), -(-total_size // size_per_task))


def _total_json_bytes() -> Column:
    return F.sum(octet_length(to_json(struct("*"))))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the rows fit in ``MAX_BROADCAST_BYTES`` as JSON. This scans ``df``, so materialize it first."""
    return (df.agg(_total_json_bytes()).first()[0] or 0) <= MAX_BROADCAST_BYTES


def build_broadcast_filter(df: DataFrame, priority: Column) -> Column | None:
    """Return a filter for the highest-priority rows that pass :func:`fits_broadcast`, or None if all rows fit.

    Rows of equal priority are included or excluded together. ``priority`` must be non-null and of low cardinality.
    """
    total_bytes = 0
    for level, n_bytes in sorted(
        df.groupBy(priority).agg(_total_json_bytes()).collect(), reverse=True
    ):
        if (total_bytes := total_bytes + n_bytes) > MAX_BROADCAST_BYTES:
            return priority > level
    return None


def repartition_if_small(df: DataFrame, megabytes_per_core: int = 2) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise return it unchanged.

    Spark sizes partitions by bytes, which leaves most cores idle on small but CPU-intensive inputs such as text.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < n_cores:
        return df
    cumulative_sizes = accumulate(
        filesystem.size_in_bytes(spark, unquote(file)) for file in files
    )
    is_small = all(
        size < n_cores * megabytes_per_core * 2**20 for size in cumulative_sizes
    )
    return df.repartition(n_cores) if is_small else df


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit directory listing to two tasks per core, unless the session already configures it.

    By default Spark launches one task per directory, and the scheduling overhead exceeds the listing time.
    """
    return settings(
        spark, {_LISTING_PARALLELISM_CONF: 2 * spark.sparkContext.defaultParallelism}
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at ``PYTHON_BATCH_BYTES``, unless the session already configures a limit.

    By default a batch of long texts can reach 64 MB, and every Python worker of every task holds several copies.
    """
    return settings(spark, {_ARROW_BATCH_BYTES_CONF: PYTHON_BATCH_BYTES})
