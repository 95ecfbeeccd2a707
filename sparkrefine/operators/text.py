"""Operators that decode, flatten and normalise text columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from sparkrefine.functions.decoding import (
    name_key,
    name_keys,
    plain_prose,
    web_text,
    web_texts,
)
from sparkrefine.functions.text import label_key, last_segment, one_line
from sparkrefine.operators.columns import (
    column,
    resolve_column_names,
    unique_column_name,
)


def id_from_path(df: DataFrame, name: str, out: str = "id") -> DataFrame:
    """Extract the text after a path's last '/' as the id, including any query string or fragment."""
    return df.withColumn(out, last_segment(column(name)))


def decode_web_text(df: DataFrame, *names: str) -> DataFrame:
    """Decode percent escapes, HTML entities and Unicode variants in the named string columns, in place."""
    return df.withColumns({name: web_text(column(name)) for name in names})


def decode_string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`decode_web_text` to every string column not listed in ``exclude``."""
    excluded_cols = resolve_column_names(df, exclude)
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return decode_web_text(
        df, *(name for name in string_cols if name not in excluded_cols)
    )


def decode_string_array(df: DataFrame, *names: str) -> DataFrame:
    """Decode every element of the named array columns, in place. Null arrays become empty arrays."""
    return df.withColumns({name: web_texts(column(name)) for name in names})


def flatten_text(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Rejoin words split across line breaks and collapse the paragraphs into a single line."""
    return df.withColumn(out or name, one_line(column(name)))


def prepare_text(df: DataFrame, name: str, keep_flat: bool = False) -> DataFrame:
    """Add ``clean_<name>``: the text flattened to a single line, with entities and Unicode variants decoded.

    If ``keep_flat`` is set, also keep the flattened but undecoded text as ``flat_<name>``.
    """
    flat_col = f"flat_{name}" if keep_flat else unique_column_name("_flat", df.columns)
    prepared_df = flatten_text(df, name, flat_col).withColumn(
        f"clean_{name}", plain_prose(column(flat_col))
    )
    return prepared_df if keep_flat else prepared_df.drop(flat_col)


def person_name_key(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Add a lower-case ASCII matching key for a person's name, by default as ``<name>_norm``."""
    return df.withColumn(out or f"{name}_norm", name_key(column(name)))


def person_name_keys(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Like :func:`person_name_key` for an array of names, preserving its length and order."""
    return df.withColumn(out or f"{name}_norm", name_keys(column(name)))


def normalize_label(df: DataFrame, name: str) -> DataFrame:
    """Add ``<name>_raw`` (the original value) and ``<name>_norm`` (trimmed, lower-cased, without punctuation)."""
    return df.withColumns(
        {f"{name}_raw": column(name), f"{name}_norm": label_key(column(name))}
    )
