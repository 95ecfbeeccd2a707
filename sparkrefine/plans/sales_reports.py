"""Reports on sellers, titles and prices.

Each report aggregates before applying a window function, so window partition size is bounded by the number
of dates rather than by a seller's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from sparkrefine.functions.decoding import web_text
from sparkrefine.functions.text import label_key
from sparkrefine.operators.columns import filter_non_empty, filter_not_null
from sparkrefine.operators.ordering import rank_globally, rank_within
from sparkrefine.plans.sales import (
    EXPORT_PARTITIONS,
    MONEY_TOTAL_TYPE,
    add_revenue,
    revenue_by_seller,
    row_count,
    total_revenue,
    total_units,
)


def title_ranking(rows: DataFrame) -> DataFrame:
    """Rank all products by revenue, grouping by normalized title and sorting null revenue last."""
    by_raw_title = (
        add_revenue(filter_non_empty(rows, "title"))
        .groupBy("title", "id")
        .agg(total_revenue())
    )
    # Filtering directly on the key would be pushed below the aggregation and recompute the key.
    titles = (
        by_raw_title.withColumn("title_norm", label_key(web_text(col("title"))))
        .groupBy("title_norm")
        .agg(
            count_distinct("id").alias("n_sellers"),
            total_revenue(),
            bool_or(col("title_norm") != "").alias("is_named"),
        )
    )
    return rank_globally(
        titles.filter("is_named").drop("is_named"), "revenue", ["title_norm"]
    )


def top_titles(facts: DataFrame, count: int = 5) -> DataFrame:
    """Return each seller's top ``count`` titles by revenue. Spark applies the limit per partition before the shuffle."""
    titles = (
        filter_non_empty(facts, "title")
        .groupBy("id", "title")
        .agg(total_units(), total_revenue())
    )
    row_num = row_number().over(
        Window.partitionBy("id").orderBy(desc("revenue"), "title")
    )
    return titles.withColumn("row_num", row_num).filter(col("row_num") <= count)


def _daily_revenue(facts: DataFrame) -> DataFrame:
    return (
        filter_not_null(facts, "batch_date")
        .groupBy("batch_date", "id")
        .agg(total_revenue())
    )


def daily_rank_changes(facts: DataFrame) -> DataFrame:
    """Return each seller's rank per batch date and the rank change since the previous batch date."""
    ranked = rank_within(_daily_revenue(facts), ["batch_date"], "revenue", ["id"])
    batch_dates = ranked.select("batch_date").distinct()
    # An unpartitioned window is safe here: there is only one row per batch date.
    batch_dates = batch_dates.withColumn(
        "day_before", lag("batch_date").over(Window.orderBy("batch_date"))
    )

    last_seen = lag(struct("batch_date", "row_num")).over(
        Window.partitionBy("id").orderBy("batch_date")
    )
    previous_rank = when(
        col("last_seen.batch_date") == col("day_before"), col("last_seen.row_num")
    )
    return (
        ranked.withColumn("last_seen", last_seen)
        .join(batch_dates, "batch_date")
        .withColumns(
            {
                "previous_row_num": previous_rank,
                "places_gained": previous_rank - col("row_num"),
            }
        )
        .drop("last_seen", "day_before")
    )


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank sellers by revenue, with cumulative revenue and cumulative share of the total."""
    ranked = rank_globally(
        revenue_by_seller(facts), "revenue", ["id"], running_total="running_revenue"
    )
    total = ranked.agg(F.sum("revenue").cast("double")).scalar()
    return ranked.withColumn(
        "running_share", try_divide(col("running_revenue").cast("double"), total)
    )


def rolling_revenue(facts: DataFrame) -> DataFrame:
    """Return each seller's daily, trailing seven-day and month-to-date revenue."""
    epoch_day = unix_date("batch_date")
    week_window = Window.partitionBy("id").orderBy(epoch_day).rangeBetween(-6, 0)
    month_window = Window.partitionBy("id", trunc("batch_date", "month")).orderBy(
        epoch_day
    )
    return _daily_revenue(facts).select(
        "id",
        "batch_date",
        "revenue",
        F.sum("revenue").over(week_window).alias("revenue_7d"),
        F.count("*").over(week_window).cast("int").alias("active_days_7d"),
        F.sum("revenue").over(month_window).alias("revenue_month_to_date"),
    )


def price_changes(dated_rows: DataFrame) -> DataFrame:
    """Return the dates on which a seller's minimum price for a title changed from its previous listing date."""
    listings = filter_non_empty(dated_rows, "title").dropna(
        subset=["id", "price", "batch_date"]
    )
    daily = listings.groupBy("id", "title", "batch_date").agg(
        F.min("price").alias("price")
    )
    window = Window.partitionBy("id", "title").orderBy("batch_date")
    lag_columns = {
        "previous_date": lag("batch_date").over(window),
        "previous_price": lag("price").over(window),
    }
    return daily.withColumns(lag_columns).filter(col("price") != col("previous_price"))


def period_rollup(export: DataFrame) -> DataFrame:
    """Roll up the export by seller and month, by month, by year and overall, with the level given in ``grain``."""
    seller_totals = export.groupBy(*EXPORT_PARTITIONS).agg(
        row_count(), total_units(), total_revenue()
    )
    # A rollup over empty input has no grand total, so add an all-zero placeholder row.
    zero_row = export.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0).alias(name) for name in ("n_rows", "units", "revenue"))
    )
    level = grouping_id()
    grain = (
        when(level == 0, "seller")
        .when(level == 1, "month")
        .when(level == 3, "year")
        .otherwise("all")
    )
    return (
        seller_totals.unionByName(zero_row, allowMissingColumns=True)
        .withColumn("seller", col("id"))
        .rollup(*EXPORT_PARTITIONS)
        .agg(
            grain.alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("seller").alias("n_sellers"),
            total_units("units"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        .filter((col("n_rows") > 0) | (col("grain") == "all"))
        .select("grain", *EXPORT_PARTITIONS, "n_rows", "n_sellers", "units", "revenue")
    )
