"""Run the sales, profile, news and deal jobs from the command line. @FILE reads arguments, one per line."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkrefine.functions.spans import Tagger
from sparkrefine.models.person_tagger import PersonTagger
from sparkrefine.models.pretrained import spacy_tagger
from sparkrefine.plans.deals import load_briefs
from sparkrefine.plans.news import run_news_job
from sparkrefine.plans.profiles import run_profiles_job
from sparkrefine.plans.sales import run_sales_job
from sparkrefine.plans.sales_loads import maintain_export, restore_export
from sparkrefine.session import build_session
from sparkrefine.sources.parquet import profile_file_columns, summarize_type_drift
from sparkrefine.sources.schemas import PROFILE_SCHEMA
from sparkrefine.sources.sinks import write_parquet
from sparkrefine.workspace import table_lifetime


def _parse_dated_path(argument: str) -> tuple[str, str]:
    date_str, _, path = argument.partition("=")
    if not path or len(date_str) != 8:
        raise argparse.ArgumentTypeError(f"expected yyyyMMdd=PATH, got {argument}")
    datetime.strptime(date_str, "%Y%m%d")
    return path, date_str


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"sparkrefine.queries.{name}")
    except AttributeError as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _run_sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sales_job(
        spark,
        dict(args.files),
        args.destination,
        args.schema and StructType.fromDDL(args.schema),
    )


def _run_maintain_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return maintain_export(
        spark, args.destination, args.first_month, args.rows_per_file, args.archive
    )


def _run_restore_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return restore_export(
        spark, args.destination, args.first_month, args.retirement, args.archive
    )


def _run_inspect_types(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    with table_lifetime(spark):
        column_profile_df = write_parquet(
            profile_file_columns(spark, args.files), args.destination
        )
    drifted_df = column_profile_df.filter("stored_type IS DISTINCT FROM common_type")
    return summarize_type_drift(drifted_df).orderBy(
        "common_type", "column_name", "stored_type"
    )


def _run_profiles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    schema = StructType.fromDDL(args.schema) if args.schema else PROFILE_SCHEMA
    return run_profiles_job(
        spark,
        args.source,
        args.destination,
        args.load_time,
        args.run_id,
        schema,
        args.numbered,
    )


def _load_tagger(spark: SparkSession, args: argparse.Namespace) -> Tagger | None:
    if args.tagger:
        return PersonTagger.load(spark, args.tagger)
    return spacy_tagger(args.spacy_model) if args.spacy_model else None


def _run_news(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    scrapes_df = spark.read.parquet(args.source)
    tagger = _load_tagger(spark, args)
    return run_news_job(
        spark,
        scrapes_df,
        args.destination,
        args.site,
        args.load_time,
        tagger,
        args.run_id,
    )


def _run_deals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        load_briefs(spark.read.parquet(args.source), args.destination)
        .groupBy("status")
        .count()
    )


def _run_train_tagger(spark: SparkSession, args: argparse.Namespace) -> None:
    PersonTagger.fit(spark.read.parquet(args.source)).save(spark, args.destination)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    args.query(spark, args.source).write.parquet(args.destination)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sparkrefine", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, summary: str, source_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        if source_help:
            subparser.add_argument("source", help=source_help)
        subparser.add_argument(
            "--destination", required=True, help="the folder to write to"
        )
        return subparser

    sales = add_command(
        "sales",
        _run_sales,
        "write the seller ranking, title totals and partitioned export",
    )
    sales.add_argument(
        "files",
        nargs="+",
        type=_parse_dated_path,
        metavar="yyyyMMdd=PATH",
        help="a Parquet delivery",
    )
    maintain = add_command(
        "maintain-export",
        _run_maintain_export,
        "retire an export's old months and merge its small files",
    )
    maintain.add_argument(
        "--first-month",
        required=True,
        metavar="yyyy-MM",
        help="the first month to keep",
    )
    maintain.add_argument(
        "--rows-per-file",
        required=True,
        type=int,
        help="the most rows that a file may hold",
    )
    restore = add_command(
        "restore-export",
        _run_restore_export,
        "bring retired months back into an export",
    )
    restore.add_argument(
        "--first-month",
        required=True,
        metavar="yyyy-MM",
        help="the first month to bring back",
    )
    restore.add_argument(
        "--retirement",
        help="the name of the archive's folder that holds them; the last by default",
    )
    for subparser in maintain, restore:
        subparser.add_argument(
            "--archive",
            help="where retired and replaced files go; DESTINATION.archive by default",
        )
    inspect_types = add_command(
        "inspect-types",
        _run_inspect_types,
        "list every file's column types, and show those that drift",
    )
    inspect_types.add_argument(
        "files", nargs="+", metavar="PATH", help="a Parquet file or folder"
    )
    profiles = add_command(
        "profiles",
        _run_profiles,
        "write the raw, header and location tables",
        "JSON files",
    )
    profiles.add_argument(
        "--numbered",
        action="store_true",
        help="give each raw row its file and its number there",
    )
    for subparser in sales, profiles:
        subparser.add_argument(
            "--schema",
            help="the fields to read, such as 'id string, photo struct<width: int>'",
        )
    news = add_command(
        "news",
        _run_news,
        "write the clean, raw and article-person tables",
        "Parquet scrapes",
    )
    news.add_argument("--site", required=True, help="the label of the scraped site")
    tagger_group = news.add_mutually_exclusive_group()
    tagger_group.add_argument(
        "--tagger", help="the folder of a tagger that train-tagger stored"
    )
    tagger_group.add_argument(
        "--spacy-model", help="the name or path of a spaCy pipeline"
    )
    for subparser in profiles, news:
        subparser.add_argument(
            "--load-time",
            type=datetime.fromisoformat,
            help="ISO time in UTC; now by default",
        )
        subparser.add_argument(
            "--run-id",
            help="with the same load time, continue a stopped run of this id",
        )
    add_command(
        "deals",
        _run_deals,
        "load valid deal briefs and quarantine the rest",
        "Parquet fetches",
    )
    add_command(
        "train-tagger",
        _run_train_tagger,
        "learn a person tagger",
        "Parquet passages with text and spans",
    )
    query = add_command(
        "query",
        _run_query,
        "store the result of a ready-made query",
        "the folder of raw tables",
    )
    query.add_argument(
        "query",
        type=_resolve_query,
        help="module and name, such as lawyers.lawyer_teams",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by the command-line arguments and print its summary."""
    args = _build_parser().parse_args(argv)
    summary = args.job(
        SparkSession.getActiveSession() or build_session(f"sparkrefine-{args.command}"),
        args,
    )
    if summary is not None:
        summary.show(truncate=False)
