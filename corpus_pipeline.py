"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All but the last return
unmodified rows of the documents table. Any column may be null, extra columns may have any name, and empty input
produces empty output. Document text is shuffled only in the last stage, which has to sort it.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from sparkrefine.llm.decontamination import drop_contaminated
from sparkrefine.llm.jaccard_join import drop_near_duplicates
from sparkrefine.llm.mixing import mix_sources
from sparkrefine.llm.quality_rules import keep_good_documents
from sparkrefine.llm.queries import MIX_OPTIONS, export_token_ids, read_documents
from sparkrefine.operators.relational import union_strict
from sparkrefine.session import build_session
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.parquet import fingerprint_files
from sparkrefine.sources.tables import read_with_inferred_schema
from sparkrefine.workspace import (
    new_scratch_path,
    settings,
    make_rolling_materializer,
    table_lifetime,
)

# Session config key for a new token shard output directory. If unset, shards go to the shared scratch directory.
TOKEN_SHARDS_CONFIG_KEY = "spark.sparkrefine.tokenShards"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weakly supervised quality rules, including those with null or empty text.

    Duplicate rows are kept or dropped together.
    """
    return keep_good_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each group of exact and near duplicates.

    Null ids sort last. A text with no words is never considered a duplicate.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, either verbatim or with different parameters.

    Each row is checked on its own full text, regardless of its id. Documents with null or empty text are kept, and
    null or empty benchmark items match nothing.
    """
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document is emitted each time it is sampled, at most twice.

    A null source is treated like any other, and null text counts as zero words. Duplicate rows are sampled as far
    as the budget allows.
    """
    return mix_sources(docs, **MIX_OPTIONS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token shards and return each row's location and checksum.

    Null or empty text is encoded as just the end token id. Duplicate rows are all written, and null ids sort last.
    """
    return export_token_ids(
        docs,
        spark.conf.get(TOKEN_SHARDS_CONFIG_KEY, None)
        or new_scratch_path(spark, "token-shards"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Once a stage's result is written, its intermediate tables and the previous stage's result are deleted.
    """
    docs = read_documents(spark, sf_dir)
    materialize = make_rolling_materializer(spark, "corpus")
    for _, stage in STAGES:
        with table_lifetime(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _write_stage(stage: Callable, docs: DataFrame, sf_dir: str, folder: str) -> None:
    with settings(
        docs.sparkSession, {TOKEN_SHARDS_CONFIG_KEY: f"{folder}/shards"}
    ), table_lifetime(docs.sparkSession):
        stage(docs.sparkSession, docs, sf_dir).write.parquet(
            f"{folder}/rows", compression="zstd"
        )


def publish(spark: SparkSession, sf_dir: str, destination: str) -> DataFrame:
    """Like :func:`run`, but persist each stage's result under ``destination``. Returns ``stage, n_rows, folder``.

    Each stage's directory contains ``rows``. The last also contains ``shards``, unless ``TOKEN_SHARDS_CONFIG_KEY``
    is set. A rerun on the same, unchanged input files resumes after the last completed stage. With any other input,
    the job writes a new version of every stage.
    """
    input_paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    outputs = VersionedOutputs(
        spark, destination, run_id=str(fingerprint_files(spark, input_paths))
    )
    docs = read_documents(spark, sf_dir)
    stage_reports = []
    for name, stage in STAGES:
        folder = outputs.publish(name, partial(_write_stage, stage, docs, sf_dir))
        docs = spark.read.parquet(f"{folder}/rows")
        stage_reports.append(
            docs.agg(lit(name), count("*"), lit(folder)).toDF(
                "stage", "n_rows", "folder"
            )
        )
    return union_strict(stage_reports)


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`publish` from the command line and print its report."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards. Run it again after a stop."
    )
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("--destination", required=True, help="the folder to write to")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("sparkrefine-corpus")
    publish(spark, args.source, args.destination).show(truncate=False)


if __name__ == "__main__":
    main()
