"""Versioned job outputs, published atomically so that failures and reruns never duplicate or corrupt results."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sparkrefine.sources import commits
from sparkrefine.sources.sinks import read_parquet


@dataclass(frozen=True)
class VersionedOutputs:
    """Named outputs under a ``destination``. Each write creates a version, and readers see the latest committed one.

    Rerunning a job with the same ``run_id`` reuses the outputs it already committed. With a different ``run_id``,
    or none, the job writes a new version of each output.
    """

    spark: SparkSession
    destination: str
    run_id: str | None = None

    def latest(self, name: str) -> str | None:
        """Return the directory of an output's latest committed version, or None if there is none."""
        return next(
            commits.iter_commits_newest_first(self.spark, f"{self.destination}/{name}"),
            None,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of an output written by :meth:`table`."""
        commit_dir = self.latest(name)
        if commit_dir is None:
            raise FileNotFoundError(f"{self.destination} has no finished output {name}")
        return self.spark.read.parquet(commit_dir)

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Write a new version with ``write_fn`` unless this run already committed one, and return its directory."""
        kind = (
            "run"
            if self.run_id is None
            else f"run_{hashlib.sha256(self.run_id.encode()).hexdigest()[:16]}"
        )
        latest_dir = self.latest(name)
        if self.run_id is not None and latest_dir and latest_dir.endswith(kind):
            return latest_dir
        with commits.commit(
            self.spark, f"{self.destination}/{name}", kind
        ) as commit_dir:
            write_fn(commit_dir)
        return commit_dir

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as Parquet and return a DataFrame that reads the published files."""
        return read_parquet(self.spark, self.publish(name, df.write.parquet), df.schema)
