"""A merge-on-read Parquet table with one row per key, where upserts write only the changed rows."""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sparkrefine import filesystem
from sparkrefine.operators.checks import require_same_columns
from sparkrefine.operators.columns import column
from sparkrefine.operators.relational import lookup, latest_by_key
from sparkrefine.sources import commits

# Compaction writes a new snapshot once the deltas exceed this fraction of the current snapshot's size. This keeps
# the rewrite cost proportional to the volume of changes, regardless of table size.
_MAX_DELTA_RATIO = 0.25

# These column names are used internally, so tables cannot use them.
_RESERVED_COLUMNS = {"_bucket", "_file", "_metadata", "_removed", "_stored"}

_SNAPSHOT_LEVEL = math.inf
_LAYER_NAME_PATTERN = re.compile(r"\.(?:snapshot|delta(\d*))(?:_(\d+))?$")


class _Layer(NamedTuple):
    """A committed snapshot or delta directory. If bucketed, it is partitioned by key hash modulo ``n_buckets``."""

    folder: str
    level: float
    n_buckets: int

    @classmethod
    def named(cls, commit_dir: str) -> "_Layer":
        level, n_buckets = _LAYER_NAME_PATTERN.search(commit_dir).groups()
        return cls(
            commit_dir,
            _SNAPSHOT_LEVEL if level is None else int(level or 0),
            int(n_buckets or 1),
        )


class KeyedTable:
    """A table stored as a snapshot followed by deltas, each written as one commit. Null is a valid key value.

    Every ``check_every`` deltas of one level are compacted into one delta of the next level, or into a new snapshot if
    they are large enough, so the number of directories to read grows logarithmically with the number of changes. Layers
    larger than ``bucket_bytes`` are bucketed by key hash, so lookups read only the buckets they need.

    Files are immutable, so a DataFrame returned by :meth:`read` is unaffected by later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        check_every: int = 8,
        bucket_bytes: int = 32 * 2**20,
    ):
        if check_every < 2:
            raise ValueError("a merge takes at least two deltas")
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.check_every = check_every
        self.bucket_bytes = bucket_bytes

    def _layers(self) -> list[_Layer]:
        """Return the active deltas, newest first, followed by the snapshot."""
        layers = []
        for commit_dir in commits.iter_active_commits(
            self.spark, self.path, lambda name: _Layer.named(name).level
        ):
            layers.append(_Layer.named(commit_dir))
            if layers[-1].level == _SNAPSHOT_LEVEL:
                return layers
        raise FileNotFoundError(f"no table has been written to {self.path}")

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*map(column, self.keys)), lit(n_buckets))

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _schema(self, snapshot: _Layer) -> StructType:
        return self._scan(
            [
                (
                    snapshot.folder
                    if snapshot.n_buckets == 1
                    else f"{snapshot.folder}/columns"
                )
            ]
        ).schema

    def _folders(self, layer: _Layer, bucket_ids: set[int] | None) -> list[str]:
        if bucket_ids is None or layer.n_buckets == 1:
            return [layer.folder]
        bucket_dirs = {
            f"_bucket={bucket_id % layer.n_buckets}" for bucket_id in bucket_ids
        }
        return [
            f"{layer.folder}/{name}"
            for name in filesystem.list_directory(self.spark, layer.folder)
            if name in bucket_dirs
        ]

    def _changes(
        self,
        deltas: Sequence[_Layer],
        schema: StructType,
        bucket_ids: set[int] | None = None,
    ) -> DataFrame:
        """Read the delta rows with the ``_removed`` tombstone flag and the ``_file`` path, which sorts by commit."""
        paths = [path for delta in deltas for path in self._folders(delta, bucket_ids)]
        changes_df = self._scan(
            paths, StructType(list(schema)).add("_removed", "boolean")
        )
        return changes_df.withColumn("_file", col("_metadata.file_path"))

    def _current(
        self, layers: Sequence[_Layer], bucket_ids: set[int] | None = None
    ) -> DataFrame:
        *deltas, snapshot = layers
        snapshot_df = self._scan(
            self._folders(snapshot, bucket_ids), self._schema(snapshot)
        )
        if not deltas:
            return snapshot_df
        changes_df = self._changes(deltas, snapshot_df.schema, bucket_ids)
        unchanged_df = lookup(
            snapshot_df, changes_df.select(*self.keys), self.keys, "anti"
        )
        latest_df = (
            latest_by_key(changes_df, self.keys, "_file")
            if len(deltas) > 1
            else changes_df
        )
        return unchanged_df.unionByName(
            latest_df.filter(~col("_removed")).select(*snapshot_df.columns)
        )

    def _size(self, layers: Sequence[_Layer]) -> int:
        return sum(
            filesystem.size_in_bytes(self.spark, layer.folder) for layer in layers
        )

    def _write(self, df: DataFrame, kind: str, expected_bytes: int = 0) -> _Layer:
        """Commit a layer. Bucket counts are powers of two, so bucket IDs map to smaller layers by modulo."""
        n_buckets = 2 ** (expected_bytes // self.bucket_bytes).bit_length()
        with commits.commit(
            self.spark, self.path, kind if n_buckets == 1 else f"{kind}_{n_buckets}"
        ) as commit_dir:
            if n_buckets == 1:
                df.write.parquet(commit_dir)
            else:
                bucketed_df = df.withColumn("_bucket", self._bucket(n_buckets)).hint(
                    "rebalance", "_bucket"
                )
                bucketed_df.write.parquet(commit_dir, partitionBy="_bucket")
                df.limit(0).write.parquet(f"{commit_dir}/columns")
        return _Layer.named(commit_dir)

    def _merge_deltas(self) -> None:
        while True:
            *deltas, snapshot = layers = self._layers()
            candidates = [delta for delta in deltas if delta.level == deltas[0].level]
            is_oversized = (
                bool(deltas)
                and deltas[0].level == 0
                and self._size(deltas[:1]) > self.bucket_bytes
            )
            if len(candidates) < self.check_every and not is_oversized:
                return
            if self._size(deltas) > _MAX_DELTA_RATIO * self._size([snapshot]):
                self._write(self._current(layers), "snapshot", self._size(layers))
            else:
                compacted_df = latest_by_key(
                    self._changes(candidates, self._schema(snapshot)),
                    self.keys,
                    "_file",
                )
                self._write(
                    compacted_df.drop("_file"),
                    f"delta{candidates[0].level + 1}",
                    self._size(candidates),
                )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return any(commits.iter_commits_newest_first(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return the current rows. Small deltas are broadcast to avoid shuffling the snapshot."""
        return self._current(self._layers())

    def stored_for(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``. Only the matching buckets are read, once each."""
        layers = self._layers()
        keys_df = df.select(*self.keys)
        bucket_ids = None
        if (n_buckets := max(layer.n_buckets for layer in layers)) > 1:
            cast_keys_df = keys_df.to(
                self._scan([], self._schema(layers[-1])).select(*self.keys).schema
            )
            bucket_ids = {
                row[0]
                for row in cast_keys_df.select(self._bucket(n_buckets))
                .distinct()
                .collect()
            }
        *deltas, snapshot = layers
        snapshot_df = lookup(
            self._current([snapshot], bucket_ids), keys_df, self.keys, "semi"
        )
        if not deltas:
            return snapshot_df
        # Deduplicating all versions of the requested keys avoids an anti join of the snapshot with the delta keys.
        changes_df = lookup(
            self._changes(deltas, snapshot_df.schema, bucket_ids),
            keys_df,
            self.keys,
            "semi",
        )
        versions_df = changes_df.unionByName(
            snapshot_df.withColumns({"_removed": lit(False), "_file": lit("")})
        )
        return (
            latest_by_key(versions_df, self.keys, "_file")
            .filter(~col("_removed"))
            .select(*snapshot_df.columns)
        )

    def newer_than_stored(
        self, df: DataFrame, version_col: str, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is new or whose ``version_col`` is greater than the stored value.

        The stored columns listed in ``carry`` are added to the result and are null for new keys.
        """
        if not self.exists():
            return df.withColumns({name: lit(None) for name in carry})
        stored_df = self.stored_for(df).select(
            *self.keys, col(version_col).alias("_stored"), *carry
        )
        is_newer = col("_stored").isNull() | (col(version_col) > col("_stored"))
        return lookup(df, stored_df, self.keys).filter(is_newer).drop("_stored")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A snapshot larger than ``bucket_bytes`` is then rewritten in buckets."""
        if reserved := sorted(
            _RESERVED_COLUMNS.intersection(map(str.lower, df.columns))
        ):
            raise ValueError(f"a keyed table cannot have columns named {reserved}")
        layers = [self._write(df, "snapshot")]
        if (size := self._size(layers)) > self.bucket_bytes:
            self._write(self._current(layers), "snapshot", size)

    def upsert(self, df: DataFrame, removed_keys: DataFrame | None = None) -> None:
        """Upsert ``df`` and delete ``removed_keys`` in a single commit. Keys in ``df`` must be unique."""
        if not self.exists():
            self.replace_all(df)
            return
        require_same_columns(self._schema(self._layers()[-1]), df.schema)
        changes_df = df.withColumn("_removed", lit(False))
        if removed_keys is not None:
            tombstones_df = removed_keys.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, "delta")
        self._merge_deltas()
