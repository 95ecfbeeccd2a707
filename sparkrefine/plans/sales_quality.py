"""Data quality checks on the raw sales deliveries, before defaults mask missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    exists,
    explode,
    lit,
    lower,
    map_from_arrays,
    sequence,
    unix_date,
)
from pyspark.sql.types import DoubleType, StructField

from sparkrefine.operators.columns import filter_not_null
from sparkrefine.plans.sales import (
    MONEY_TOTAL_TYPE,
    add_revenue,
    parse_file_dates,
    row_count,
    total_revenue,
)
from sparkrefine.sources.schemas import SALES_FILE_SCHEMA


def _is_missing(field: StructField) -> Column:
    value = col(field.name)
    return (
        value.isNull() | value.isNaN()
        if isinstance(field.dataType, DoubleType)
        else value.isNull()
    )


def schema_drift(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Report, per file and expected column, whether the column is present and how many values are null or NaN."""
    missing_counts = map_from_arrays(
        lit(SALES_FILE_SCHEMA.names),
        array(*map(count_if, map(_is_missing, SALES_FILE_SCHEMA))),
    )
    counts = rows.groupBy("file_id").agg(row_count(), missing_counts.alias("missing"))
    column_name = col("column_name")
    return (
        files.join(counts, "file_id", "left")
        .withColumn("column_name", explode(lit(SALES_FILE_SCHEMA.names)))
        .select(
            "file_id",
            column_name,
            exists(
                "file_columns",
                lambda file_column: lower(file_column).eqNullSafe(column_name),
            ).alias("present"),
            "n_rows",
            col("missing")[column_name].alias("n_missing"),
        )
        .na.fill(0)
    )


def delivery_calendar(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return file, late file and row counts and revenue for every date from the first batch to the last."""
    dated_files = filter_not_null(parse_file_dates(files), "batch_date")
    per_file = add_revenue(rows).groupBy("file_id").agg(row_count(), total_revenue())
    per_day = (
        dated_files.join(per_file, "file_id", "left")
        .groupBy("batch_date")
        .agg(
            count("*").alias("n_files"),
            count_if(col("arrived_at").cast("date") > col("batch_date")).alias(
                "n_late_files"
            ),
            F.sum("n_rows").alias("n_rows"),
            total_revenue(),
        )
    )
    epoch_day = unix_date("batch_date")
    date_range = dated_files.agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    )
    days = date_range.select(explode(sequence("first", "last")).alias("day"))
    calendar = days.select(date_from_unix_date("day").alias("batch_date"))
    return calendar.join(per_day, "batch_date", "left").na.fill(0)


def duplicate_row_report(dated_rows: DataFrame) -> DataFrame:
    """Return the daily row count and revenue before and after deduplication."""
    distinct_rows = dated_rows.groupBy(
        "batch_date", "id", "title", "price", "sales"
    ).agg(row_count(), F.sum(col("price") * col("sales")).alias("revenue"))
    return (
        distinct_rows.groupBy("batch_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_distinct"),
            total_revenue(),
            F.sum(col("price") * col("sales"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_distinct"),
        )
        .na.fill(0)
    )
