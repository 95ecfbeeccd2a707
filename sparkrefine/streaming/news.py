"""Incrementally update the clean article and article-person tables from duplicated and out-of-order scrapes.

The target table is the only state. A scrape is applied only if it is newer than the stored scrape for its URL,
so late and replayed scrapes have no effect and are dropped before any text is decoded.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from sparkrefine import filesystem
from sparkrefine.functions.spans import Tagger
from sparkrefine.operators.relational import latest_by_key
from sparkrefine.plans.news import (
    decode_articles,
    unnest_people_lines,
    with_people_lines,
)
from sparkrefine.sources.keyed_table import KeyedTable
from sparkrefine.workspace import (
    new_scratch_path,
    settings,
    limit_arrow_batch_size,
    get_default_task_count,
)

# The raw URL as scraped; the articles' url column holds the decoded value.
SOURCE_KEY = ("source_url",)

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _get_latest_scrapes(scrapes: DataFrame, *group_cols: str) -> DataFrame:
    return latest_by_key(
        scrapes.withColumn("source_url", col("url")),
        [*group_cols, *SOURCE_KEY],
        "scrape_id",
    )


@contextmanager
def _split_by_delivery(batch: DataFrame) -> Iterator[list[tuple[int, DataFrame]]]:
    """Yield a list of (delivery number, latest scrape per URL) pairs for the micro-batch, in delivery order.

    Filters and projections are not pushed down to a micro-batch's source files, so every use triggers a full scan.
    The batch is therefore read once and staged, partitioned by delivery, until the context exits.
    """
    spark = batch.sparkSession
    latest = _get_latest_scrapes(batch, "delivery_no")
    with filesystem.own_folder(spark, staging_dir := new_scratch_path(spark, "batch")):
        # Limit each task's sort to about one input partition of data, regardless of the number of deliveries.
        with settings(
            spark,
            {
                _INITIAL_PARTITIONS_CONF: max(
                    get_default_task_count(spark), batch.rdd.getNumPartitions()
                )
            },
        ):
            latest.write.parquet(staging_dir, "append", "delivery_no")
        staged = spark.read.schema(latest.schema).parquet(staging_dir)
        entries = (
            name.partition("=")
            for name in filesystem.list_directory(spark, staging_dir)
        )
        # Merge empty batches too, so that the table gets created.
        delivery_nos = sorted(
            int(value) for key, _, value in entries if key == "delivery_no"
        ) or [0]
        yield [
            (n, staged.filter(col("delivery_no") == n).drop("delivery_no"))
            for n in delivery_nos
        ]


def _build_upsert_writer(
    scrapes: DataFrame,
    table: KeyedTable,
    site: str,
    at: datetime | None,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = table.newer_than_stored(_get_latest_scrapes(batch), "scrape_id")
        with limit_arrow_batch_size(updates.sparkSession):
            table.upsert(transform(decode_articles(updates, site, at, keep=SOURCE_KEY)))

    return scrapes.writeStream.foreachBatch(upsert_batch)


def maintain_clean_articles(
    scrapes: DataFrame, table: KeyedTable, site: str, at: datetime | None = None
) -> DataStreamWriter:
    """Upsert the latest clean article per URL into a table. Without ``at``, each micro-batch gets its own load time."""
    return _build_upsert_writer(scrapes, table, site, at, lambda articles: articles)


def maintain_audited_articles(
    scrapes: DataFrame, table: KeyedTable, site: str, at: datetime | None = None
) -> DataStreamWriter:
    """Like :func:`maintain_clean_articles`, with audit columns, for scrapes that have a ``delivery_no`` column.

    Each article records the last delivery that wrote it, and ``n_writes`` counts the deliveries that did. Deliveries
    are upserted one at a time, so the counts do not depend on micro-batch boundaries.
    """

    def upsert_delivery(delivery_no: int, latest: DataFrame) -> None:
        updates = table.newer_than_stored(
            latest, "scrape_id", carry=["delivery_no", "n_writes"]
        )
        is_new_delivery = ~col("delivery_no").eqNullSafe(delivery_no)
        n_writes = coalesce("n_writes", lit(0)) + is_new_delivery.cast("int")
        audited = updates.withColumns(
            {"delivery_no": lit(delivery_no), "n_writes": n_writes}
        )
        articles = decode_articles(audited, site, at, keep=SOURCE_KEY)
        with limit_arrow_batch_size(articles.sparkSession):
            table.upsert(
                articles.select(
                    *articles.drop("delivery_no", "n_writes").columns,
                    "delivery_no",
                    "n_writes",
                )
            )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with _split_by_delivery(batch) as deliveries:
            for delivery_no, latest in deliveries:
                upsert_delivery(delivery_no, latest)

    return scrapes.writeStream.foreachBatch(upsert_batch)


def read_current_articles(table: KeyedTable) -> DataFrame:
    """Read the clean article table written by :func:`maintain_clean_articles`."""
    return table.read().drop(*SOURCE_KEY)


def maintain_people_lines(
    scrapes: DataFrame,
    table: KeyedTable,
    site: str,
    at: datetime | None = None,
    tagger: Tagger | None = None,
) -> DataStreamWriter:
    """Upsert the people mentioned in each URL's latest article into a table.

    An article's people lines are nested in one row, so a newer scrape replaces all of them, even if it has none.
    """
    return _build_upsert_writer(
        scrapes, table, site, at, lambda articles: with_people_lines(articles, tagger)
    )


def read_current_people_lines(table: KeyedTable) -> DataFrame:
    """Read the article-person table written by :func:`maintain_people_lines`."""
    return unnest_people_lines(table.read())
