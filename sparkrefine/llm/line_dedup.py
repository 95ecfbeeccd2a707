"""Deduplicate lines across documents incrementally, using an LSM-style index of sorted runs of line hashes.

Texts are split into lines on line feeds; a null or empty text is one empty line. A line's key is the line with leading
and trailing ASCII whitespace trimmed and A-Z lowercased. Keys are compared by 128-bit hashes.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sparkrefine.functions.arrays import let
from sparkrefine.llm.documents import (
    DOCUMENT_KEYS,
    WHITE_SPACE,
    join_document_results,
    select_keyed_texts,
)
from sparkrefine.sources import commits
from sparkrefine.workspace import (
    interim_tables,
    materialize,
    new_scratch_path,
    settings,
)

_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_NAME_PATTERN = re.compile(r"\.level(\d+)_buckets(\d+)(?:_batch(\d+))?$")
_LINES_PER_BUCKET = 4_000_000
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Lets a sort-merge join use the existing order of each bucket file instead of sorting it again.
_BUCKET_ORDERING_CONFIG = {"spark.sql.legacy.bucketedTableScan.outputOrdering": True}


class SortedRun(NamedTuple):
    """A directory of bucketed, sorted line hashes. For a level-0 run, ``batch_id`` is the batch that wrote it."""

    folder: str
    level: int
    n_buckets: int
    batch_id: int | None


class LineIndex:
    """An index of all line hashes seen so far, each with the id of the document that keeps the line.

    Each batch adds a run at level 0, and ``fanout`` runs of one level are compacted into one run of the next, so the
    number of runs a batch is joined against grows logarithmically with the history. All runs are bucketed and sorted
    by hash: a batch is shuffled once and then sort-merge joined against them, without shuffling or sorting the runs.
    Choose ``n_buckets`` for the expected final size of the index.

    A run becomes visible only once it is committed. Compacted runs are no longer searched but stay on disk, so a
    replayed batch can find its original run. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int, fanout: int = 4):
        if fanout < 2:
            raise ValueError("a compaction merges at least two runs")
        self.spark = spark
        self.path = path
        self.n_buckets = n_buckets
        self.fanout = fanout

    def _committed(self) -> Iterator[SortedRun]:
        for folder in commits.iter_commits_newest_first(self.spark, self.path):
            level, n_buckets, batch_id = _RUN_NAME_PATTERN.search(folder).groups()
            yield SortedRun(
                folder, int(level), int(n_buckets), batch_id and int(batch_id)
            )

    def live_runs(self) -> list[SortedRun]:
        """Return the runs that together hold each hash once, newest first. A run supersedes older lower-level runs."""
        live = []
        for run in self._committed():
            if not live or run.level >= live[-1].level:
                live.append(run)
        return live

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark tracks bucketing only in the catalog.

        The table is external, so dropping it on exit leaves the files in place.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _read(self, run: SortedRun) -> DataFrame:
        bucket_columns = ", ".join(_HASH_COLUMNS)
        location = re.sub(r"(['\\])", r"\\\1", run.folder)
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (hash_high long, hash_low long, doc_id long) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {run.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _write(
        self, hashes: DataFrame, level: int, batch_id: int | None = None
    ) -> SortedRun:
        run_name = f"level{level}_buckets{self.n_buckets}" + (
            "" if batch_id is None else f"_batch{batch_id}"
        )
        with commits.commit(
            self.spark, self.path, run_name
        ) as folder, self._table_name() as name:
            writer = hashes.write.bucketBy(self.n_buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            )
            with settings(self.spark, _BUCKET_ORDERING_CONFIG):
                writer.saveAsTable(name, format="parquet", path=folder)
        return SortedRun(folder, level, self.n_buckets, batch_id)

    def _compact(self) -> None:
        while live := self.live_runs():
            lowest_level_runs = [run for run in live if run.level == live[0].level]
            if len(lowest_level_runs) < self.fanout:
                return
            merged = self.spark.read.parquet(*(run.folder for run in lowest_level_runs))
            self._write(
                merged.repartition(self.n_buckets, *_HASH_COLUMNS), live[0].level + 1
            )

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Filter distinct ``hashes`` to those not yet in the index, partitioned by bucket."""
        runs = self.live_runs()
        for run in runs:
            hashes = hashes.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        return hashes if runs else hashes.repartition(self.n_buckets, *_HASH_COLUMNS)

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the :meth:`unseen` hashes of these lines, each with the smallest ``doc_id`` that has it.

        Idempotent per ``batch_id``: adding a batch again returns its original result.
        """
        if batch_id < 0:
            raise ValueError("a batch id is not negative")
        run = next((run for run in self._committed() if run.batch_id == batch_id), None)
        if run is None:
            self._compact()
            # Materialize first, or the optimizer may aggregate after the joins, which a frequent line would then skew.
            with interim_tables(self.spark, "line-batch") as store:
                first_occurrences = store(
                    lines.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
                )
                run = self._write(self.unseen(first_occurrences), 0, batch_id)
        return self._read(run)


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. All-ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row, with the position and key hash, for each line that is long enough to be deduplicated."""
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    lines = texts.select(
        *DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    keyed_lines = lines.filter(length(stripped) >= min_chars).withColumn(
        "key", _lower_ascii(stripped)
    )
    hash_columns = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return keyed_lines.select(*DOCUMENT_KEYS, "position", *hash_columns)


def _remove_lines_at(lines: Column, dropped_positions: Column) -> Column:
    dropped_positions = coalesce(dropped_positions, array().cast("array<int>"))
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return struct(
        array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        ).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(dropped_positions).cast("long").alias("n_dropped"),
    )


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Drop lines not in ``first_occurrences``. Joining on both hash and ``doc_id`` avoids skew from frequent lines."""
    duplicates = lines.join(first_occurrences, [*_HASH_COLUMNS, "doc_id"], "left_anti")
    dropped = materialize(
        duplicates.groupBy(*DOCUMENT_KEYS).agg(
            collect_set("position").alias("dropped")
        ),
        "dropped-lines",
    )
    return join_document_results(
        docs,
        dropped,
        lambda text, result: let(
            split(text, "\n"),
            lambda doc_lines: _remove_lines_at(doc_lines, result["dropped"]),
        ),
    )


def dedupe_batch(
    docs: DataFrame, index: LineIndex, batch_id: int, min_chars: int = 10
) -> DataFrame:
    """Drop lines that appear in an earlier batch, or in a document of this batch with a smaller id.

    The output has the same form as that of :func:`dedupe_lines`. Replaying a batch with the same id returns the same
    result and leaves the index unchanged, so this is safe to use in ``foreachBatch``.
    """
    with interim_tables(docs.sparkSession, "lines") as store:
        lines = store(hash_lines(docs, min_chars))
        return _drop_duplicate_lines(docs, lines, index.add(lines, batch_id))


def dedupe_lines(
    docs: DataFrame, min_chars: int = 10, n_batches: int = 4, fanout: int = 2
) -> DataFrame:
    """Drop each line whose key has at least ``min_chars`` code points and appears in a document with a smaller id.

    Every input row is returned: ``text`` becomes the remaining lines joined by line feeds, and ``n_lines`` and
    ``n_dropped`` are added. The first document with a key keeps all its occurrences of it, as do other rows with the
    same id. Rows with a null id neither lose lines nor cause other rows to lose any. A null text is one empty line,
    the added columns overwrite existing columns of the same name, and empty input returns no rows.

    The input is processed through a new :class:`LineIndex` in up to ``n_batches`` ascending id ranges. The range
    boundaries do not affect the result.
    """
    spark = docs.sparkSession
    with interim_tables(spark, "lines") as store:
        lines = store(hash_lines(docs, min_chars))
        quantiles = [batch / n_batches for batch in range(n_batches)]
        n_lines, boundaries = lines.agg(
            count("*"), percentile_approx("doc_id", quantiles, 1000)
        ).first()
        bound_filters = [
            lit(True),
            *(
                col("doc_id") >= boundary
                for boundary in sorted(set(boundaries or []))[1:]
            ),
            lit(False),
        ]

        n_buckets = max(
            n_lines // _LINES_PER_BUCKET, spark.sparkContext.defaultParallelism
        )
        index = LineIndex(
            spark, new_scratch_path(spark, "line-index"), n_buckets, fanout
        )
        batches = [
            lines.filter(above_lower & ~above_upper)
            for above_lower, above_upper in pairwise(bound_filters)
        ]
        first_occurrences = [
            index.add(batch, batch_id) for batch_id, batch in enumerate(batches)
        ]
        return _drop_duplicate_lines(
            docs, lines, reduce(DataFrame.union, first_occurrences)
        )
