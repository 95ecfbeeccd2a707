"""Percent decoding, HTML entity decoding and Unicode normalization.

Spark has no built-in for these, so they run in Arrow UDFs. A JVM-side predicate nulls out every value the
UDF could not change, and Python decodes each remaining distinct value once per slice of a batch.

The UDFs are deterministic but are marked nondeterministic. Otherwise the optimizer duplicates a call into
downstream filters, and inlines the regular expressions between two calls into every use of their result. So
project a decoded value into a column before aggregating or joining on it, and filter rows before decoding them.
"""

import html
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    lower,
    regexp_replace,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from sparkrefine.functions.arrays import or_empty
from sparkrefine.functions.text import is_ascii

# Pickle the UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a complete HTML entity. Used to decide whether prose needs decoding.
ENTITY_PATTERN = "&[A-Za-z0-9#]+;"

# Common characters that are NFKC-stable in any combination: Latin, Greek, Cyrillic and Han letters, quotes, etc.
_SETTLED = (
    "\xa1-\xa7\xa9\xab\xae\xb0\xbb\xbf-\u0131\u0134-\u013e\u0141-\u0148\u014a-\u017e\u0391-\u03a1\u03a3-\u03ce"
    "\u0400-\u0481\u2012-\u2015\u2018-\u2022\u20ac\u4e00-\u9fa5"
)

_NUMERIC_REFERENCE = re.compile("&#([0-9]+|[xX][0-9a-fA-F]+);?")

# Limit the slice size to bound memory use: decoding makes several copies of a text, some at four bytes per character.
_SLICE_BYTES = 128 * 2**10

Decoder = Callable[[pa.Array], pa.Array]


def _decode_numeric_entity(digits: str) -> str:
    """Decode a numeric entity per HTML5, keeping the control codes and noncharacters that ``html.unescape`` drops."""
    # Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
    code_point = int(digits.lstrip("xX0")[:8] or "0", 16 if digits[0] in "xX" else 10)
    return html.unescape(f"&#{code_point};") or chr(code_point)


def _decode_html_entities(text: str) -> str:
    parts = _NUMERIC_REFERENCE.split(text)
    return "".join(
        _decode_numeric_entity(part) if i % 2 else html.unescape(part)
        for i, part in enumerate(parts)
    )


def _split_by_size(texts: pa.Array) -> Iterator[pa.Array]:
    if len(texts) <= 1 or texts.nbytes <= _SLICE_BYTES:
        yield texts
    else:
        yield from _split_by_size(texts[: len(texts) // 2])
        yield from _split_by_size(texts[len(texts) // 2 :])


def _to_arrow_strings(texts: Iterable[str], data_type: pa.DataType) -> pa.Array:
    """Build an Arrow string array without ``pa.array``, which would import pandas in every Python worker.

    That overhead adds up because a task uses one worker per decoding step.
    """
    encoded = [text.encode() for text in texts]
    offsets = pa.py_buffer(array("q", accumulate(map(len, encoded), initial=0)))
    return pa.LargeStringArray.from_buffers(
        len(encoded), offsets, pa.py_buffer(b"".join(encoded))
    ).cast(data_type)


def _decoder(*normal_forms: str, percent: bool = False) -> Decoder:
    """Build a decoder that unescapes HTML entities and then normalizes, once for each given normal form."""

    def decode_value(text: str) -> str:
        text = unquote(text) if percent else text
        for form in normal_forms:
            text = unicodedata.normalize(form, _decode_html_entities(text))
        return text

    def decode_slice(texts: pa.Array) -> pa.Array:
        distinct = texts.dictionary_encode()
        return _to_arrow_strings(
            map(decode_value, distinct.dictionary.to_pylist()), texts.type
        ).take(distinct.indices)

    def decode(texts: pa.Array) -> pa.Array:
        decoded = pa.concat_arrays([*map(decode_slice, _split_by_size(texts))])
        # Python workers are reused across tasks, and the allocator would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        return decoded

    return decode


def _decode_where(condition: Column, text: Column, decode: Decoder) -> Column:
    @arrow_udf(StringType())
    def decode_texts(batch: pa.Array) -> pa.Array:
        return decode(batch)

    return coalesce(decode_texts.asNondeterministic()(when(condition, text)), text)


def _decode_elements_where(condition: Column, texts: Column, decode: Decoder) -> Column:
    @arrow_udf(ArrayType(StringType()))
    def decode_lists(batch: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            batch.offsets, decode(batch.values), mask=batch.is_null()
        )

    return coalesce(decode_lists.asNondeterministic()(when(condition, texts)), texts)


def _has_ampersand_or_non_ascii(text: Column) -> Column:
    return text.contains("&") | ~is_ascii(text)


def _may_have_entities(text: Column) -> Column:
    return text.contains("&") & text.rlike("&[A-Za-z#]")


def _may_need_normalization(text: Column) -> Column:
    return ~is_ascii(text) & text.rlike(rf"[^\x00-\x7f](?<![{_SETTLED}])")


def _may_be_encoded(text: Column) -> Column:
    has_escape = text.contains("%") & text.rlike("%[0-9A-Fa-f]{2}")
    return has_escape | _may_have_entities(text) | _may_need_normalization(text)


_WEB_TEXT = _decoder("NFC", "NFKC", percent=True)


def web_text(text: Column) -> Column:
    """Decode scraped text: percent-decode once, unescape HTML entities twice and normalize to NFKC.

    '+' and a malformed '%' are left unchanged, and invalid UTF-8 becomes U+FFFD.
    """
    return _decode_where(_may_be_encoded(text), text, _WEB_TEXT)


def web_texts(texts: Column) -> Column:
    """Apply :func:`web_text` to each element. A null array becomes empty, and null elements are preserved."""
    return or_empty(
        _decode_elements_where(_may_be_encoded(concat_ws("", texts)), texts, _WEB_TEXT)
    )


def plain_prose(text: Column) -> Column:
    """Unescape HTML entities once and normalize to NFKC if the text has a complete entity or is not ASCII."""
    has_entity = text.contains("&") & text.rlike(ENTITY_PATTERN)
    may_change = (~is_ascii(text) & _may_have_entities(text)) | _may_need_normalization(
        text
    )
    return _decode_where(has_entity | may_change, text, _decoder("NFKC"))


def _to_ascii_words(decomposed: Column) -> Column:
    letters = lower(regexp_replace(decomposed, r"[\p{Mn}'’`]+", ""))
    return trim(regexp_replace(letters, "[^a-z]+", " "))


def name_key(name: Column) -> Column:
    """Fold a person's name to lower-case ASCII words: 'Zélia O’Vorn-Kel' gives 'zelia ovorn kel'."""
    return _to_ascii_words(
        _decode_where(_has_ampersand_or_non_ascii(name), name, _decoder("NFD"))
    )


def name_keys(names: Column) -> Column:
    """Apply :func:`name_key` to each element, preserving array length, order and nulls."""
    needs_decoding = _has_ampersand_or_non_ascii(concat_ws("", names))
    return transform(
        _decode_elements_where(needs_decoding, names, _decoder("NFD")), _to_ascii_words
    )
