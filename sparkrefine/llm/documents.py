"""Document keys, and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from sparkrefine.operators.relational import lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so the key includes a text hash to distinguish rows that share an id.
DOCUMENT_KEYS = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def select_document_keys(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id`` and ``text_hash``, followed by ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *extra_cols
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``."""
    return select_document_keys(docs, text_or_empty().alias("text"))


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column, Mapping[str, Column]], Column] | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Left join ``results`` onto ``docs``, with nulls for unmatched rows.

    ``results`` must be unique on ``doc_id``, ``text_hash`` and ``extra_keys``. If ``derive`` is given, it maps the text
    and the result columns to a struct, whose fields are added instead. Each input row is packed into a struct for the
    join, so its column names cannot collide with intermediate columns.
    """
    keys = [*DOCUMENT_KEYS, *extra_keys]
    joined = lookup(
        select_document_keys(docs, *extra_keys, struct("*").alias("row")), results, keys
    )
    result_cols = {name: col(name) for name in results.columns if name not in keys}
    added = (
        derive(coalesce("row.text", lit("")), result_cols)
        if derive
        else struct(*result_cols.values())
    )
    return flatten_row_struct(joined, added)


def flatten_row_struct(df: DataFrame, added: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the fields of ``added``, which replace any fields of the same name."""
    structs = df.select("row", added.alias("added"))
    row_names, added_names = (field.dataType.names for field in structs.schema)
    return structs.select(
        *(
            col("row")[name].alias(name)
            for name in row_names
            if name.lower() not in added_names
        ),
        "added.*"
    )
