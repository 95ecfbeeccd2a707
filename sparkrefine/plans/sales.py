"""Sales job: build a seller ranking, title totals and a partitioned export from daily files.

The files have no seller column, so ``id`` is used as the seller key throughout.
"""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc
from pyspark.sql.types import NullType, NumericType, StructType

from sparkrefine.operators.columns import (
    column,
    fill_defaults,
    filter_non_empty,
    unique_column_name,
)
from sparkrefine.operators.dates import add_year_month, add_batch_date
from sparkrefine.operators.ordering import rank_globally
from sparkrefine.operators.relational import union_evolving
from sparkrefine.sources.outputs import VersionedOutputs
from sparkrefine.sources.parquet import (
    fingerprint_files,
    scan_dated_files,
    scan_parquet,
)
from sparkrefine.sources.schemas import SALES_FILE_SCHEMA
from sparkrefine.sources.sinks import (
    append_partitioned,
    cluster_for_write,
    requires_spark_writer,
    read_csv,
    read_partitioned,
    write_csv,
    write_partitioned,
)
from sparkrefine.workspace import settings, table_lifetime

EXPORT_PARTITIONS = ("year", "month", "id")
MEASURE_COLUMNS = ("sales", "revenue")
MONEY_TOTAL_TYPE = "decimal(38,2)"

# By default, Spark rounds the product of high-precision decimals to six decimal places.
_DECIMAL_PRECISION_CONF = {"spark.sql.decimalOperations.allowPrecisionLoss": False}


def row_count() -> Column:
    """Return a row count aggregate aliased as ``n_rows``."""
    return count("*").alias("n_rows")


def total_revenue(scale: int = 2) -> Column:
    """Return the exact sum of ``revenue`` with the given decimal scale, or null if no row has a revenue."""
    return F.sum("revenue").cast(f"decimal(38,{scale})").alias("revenue")


def _revenue_scale(facts: DataFrame) -> int:
    return max(getattr(facts.schema["revenue"].dataType, "scale", 0), 2)


def total_units(units_col: str = "sales") -> Column:
    """Return the sum of ``units_col`` aliased as ``units``, treating null as 0."""
    return coalesce(F.sum(units_col), lit(0)).alias("units")


def add_revenue(
    df: DataFrame, price_col: str = "price", units_col: str = "sales"
) -> DataFrame:
    """Add ``revenue`` as price times units, or null if either is null."""
    return df.withColumn("revenue", column(price_col) * column(units_col))


def sales_facts(df: DataFrame, fill: bool = True) -> DataFrame:
    """Add revenue to source rows. If ``fill`` is set, first replace null numbers with 0 and null strings with ''."""
    return add_revenue(fill_defaults(df) if fill else df)


def parse_file_dates(files: DataFrame) -> DataFrame:
    """Parse each ``batch_day`` in the file manifest into ``batch_date``."""
    return add_batch_date(files, col("batch_day"))


def with_batch_date(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``batch_date`` by joining on ``file_id``. It is null if the file is unknown or its date is invalid."""
    return df.join(
        parse_file_dates(files).select("file_id", "batch_date"), "file_id", "left"
    )


def consolidate_batches(
    batches: Iterable[tuple[str, DataFrame]], fill: bool = True
) -> DataFrame:
    """Union (yyyyMMdd, DataFrame) batches into one fact table, allowing schema drift and repeated dates."""
    return sales_facts(
        union_evolving([add_batch_date(df, batch_day) for batch_day, df in batches]),
        fill,
    )


def _standard_columns_first(df: DataFrame) -> DataFrame:
    """Select the standard sales columns, then any extras. Missing standard columns are added as typed nulls."""
    types = {
        field.name.lower(): field.dataType
        for field in df.schema
        if field.dataType != NullType()
    }
    if non_numeric := [
        name
        for name in ("price", "sales")
        if name in types and not isinstance(types[name], NumericType)
    ]:
        raise ValueError(f"no file holds numbers in {non_numeric}")
    standard_cols = (
        (col(f.name) if f.name in types else lit(None).cast(f.dataType))
        for f in SALES_FILE_SCHEMA
    )
    extra_cols = [
        name
        for name in df.columns
        if name.lower() in types.keys() - SALES_FILE_SCHEMA.names
    ]
    return df.select(*standard_cols, *map(column, extra_cols)).toDF(
        *SALES_FILE_SCHEMA.names, *extra_cols
    )


def infer_sales_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    """Infer the merged schema of the sales files, widening types to fit the values in all of them."""
    return _standard_columns_first(scan_parquet(spark, paths)).schema


def consolidate_files(
    spark: SparkSession,
    days_by_path: Mapping[str, str | None],
    fill: bool = True,
    schema: StructType | None = None,
    file_ids: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read Parquet files with schema drift into one fact table. ``days_by_path`` maps each path to its yyyyMMdd date.

    All source columns are kept, with types widened so that neither values nor revenue lose precision. A column that is
    a string in one file and numeric in another raises a ``ValueError`` naming both. Pass ``schema`` to declare what to
    read and avoid scanning every footer. If ``file_ids`` is given, each row gets the ``file_id`` of its path.
    """
    df = scan_dated_files(spark, days_by_path, schema, file_ids)
    with settings(spark, _DECIMAL_PRECISION_CONF):
        return sales_facts(df if schema else _standard_columns_first(df), fill)


def revenue_by_seller(facts: DataFrame, key: str = "id") -> DataFrame:
    """Return the total revenue per seller."""
    return facts.groupBy(column(key)).agg(total_revenue(_revenue_scale(facts)))


def seller_ranking(facts: DataFrame) -> DataFrame:
    """Rank sellers by descending revenue in a 1-based ``row_num``, breaking ties by id."""
    return rank_globally(revenue_by_seller(facts), "revenue", ["id"])


def units_by_title(df: DataFrame) -> DataFrame:
    """Return the units sold per exact title, excluding null and empty titles."""
    return filter_non_empty(df, "title").groupBy("title").agg(total_units())


def to_export_rows(facts: DataFrame) -> DataFrame:
    """Convert facts to the export schema: cast ``batch_date`` to a timestamp and add ``year`` and ``month``."""
    return add_year_month(facts, "batch_date")


def _partition_by_month_and_seller(facts: DataFrame) -> DataFrame:
    """Cluster by month and seller, using one date instead of year and month strings to shrink the shuffle and sort."""
    month_col = unique_column_name("_month", facts.columns)
    return cluster_for_write(
        facts.withColumn(month_col, trunc("batch_date", "month")), [month_col, "id"]
    ).drop(month_col)


def sales_export(facts: DataFrame, path: str) -> None:
    """Publish the facts partitioned by year, month and seller, overwriting everything at ``path``."""
    # Spark's built-in writer sorts the final rows anyway, and a smaller shuffle would only give each task more rows.
    if requires_spark_writer(
        export_df := to_export_rows(facts), path, EXPORT_PARTITIONS
    ):
        write_partitioned(export_df, path, EXPORT_PARTITIONS)
    else:
        write_partitioned(
            to_export_rows(_partition_by_month_and_seller(facts)),
            path,
            EXPORT_PARTITIONS,
            grouped=True,
        )


def append_to_export(facts: DataFrame, path: str) -> None:
    """Append facts to an export as new files."""
    append_partitioned(to_export_rows(facts), path, EXPORT_PARTITIONS)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType = SALES_FILE_SCHEMA,
    columns: Sequence[str] | None = None,
    **options: Column | str,
) -> DataFrame:
    """Read an export built from source files with the given ``schema``, with year and month as zero-padded strings.

    Later projections are not pushed down to the reader, so list the ``columns`` needed besides year, month and id.
    ``options`` are passed to :func:`sparkrefine.sources.sinks.read_partitioned`, e.g. ``where`` for partition pruning.
    """
    empty_df = spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
    template_df = to_export_rows(
        add_revenue(empty_df.withColumn("batch_date", lit(None).cast("date")))
    )
    if columns is not None:
        template_df = template_df.select(
            *map(column, dict.fromkeys([*columns, *EXPORT_PARTITIONS]))
        )
    return read_partitioned(
        spark, path, template_df.schema, EXPORT_PARTITIONS, **options
    )


def partition_totals(
    spark: SparkSession,
    path: str,
    *extra_aggs: Column,
    using: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row count, units and revenue of each export partition, followed by ``extra_aggs``.

    The extra aggregates may reference ``row_index``, each row's position in its file. List the stored columns they
    need in ``using`` to skip decoding the rest.
    """
    columns = (
        None if extra_aggs and using is None else [*MEASURE_COLUMNS, *(using or ())]
    )
    partitions = read_export(
        spark, path, columns=columns, row_index="row_index"
    ).groupBy(*EXPORT_PARTITIONS)
    return partitions.agg(row_count(), total_units(), total_revenue(), *extra_aggs)


def run_sales_job(
    spark: SparkSession,
    days_by_path: Mapping[str, str | None],
    destination: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Publish ``ranking`` (CSV), ``titles`` and ``export`` under ``destination``, and return a summary of each.

    ``days_by_path`` maps each input file to its yyyyMMdd date. A rerun with the same, unchanged files writes only
    the missing outputs; any other input produces a new version of each. The export contains every column in the
    input files, or those in ``schema`` if given.
    """
    facts = consolidate_files(spark, days_by_path, schema=schema)
    run_id = json.dumps(
        [
            fingerprint_files(spark, list(days_by_path)),
            dict(days_by_path),
            facts.schema.json(),
        ],
        sort_keys=True,
    )
    outputs = VersionedOutputs(spark, destination, run_id)
    with table_lifetime(spark):
        ranking_path = outputs.publish(
            "ranking", lambda path: write_csv(seller_ranking(facts), path)
        )
    titles = outputs.table("titles", units_by_title(facts))
    export_path = outputs.publish("export", lambda path: sales_export(facts, path))
    export_df = read_partitioned(
        spark, export_path, to_export_rows(facts).schema, EXPORT_PARTITIONS
    )

    revenue = coalesce(total_revenue(_revenue_scale(facts)), lit(0)).alias("revenue")
    summary_specs = {
        "ranking": (
            read_csv(
                spark,
                ranking_path,
                revenue_by_seller(facts).schema.add("row_num", "long"),
            ),
            [revenue],
        ),
        "titles": (titles, [total_units("units")]),
        "export": (export_df, [revenue, total_units()]),
    }
    return union_evolving(
        [
            df.agg(lit(name).alias("output_name"), row_count(), *aggs)
            for name, (df, aggs) in summary_specs.items()
        ]
    )
