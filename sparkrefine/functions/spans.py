"""Named entity spans, represented as structs of ``start_char``, ``end_char``, ``label`` and ``mention``.

Offsets are zero-based, measured in code points and end-exclusive.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    length,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from sparkrefine.functions.arrays import let, or_empty
from sparkrefine.functions.text import find_all_matches, trimmed

PERSON = "PERSON"

# Maps a text column to an array of entities.
Tagger = Callable[[Column], Column]

# Maps start and end offsets to the substring between them.
SpanExtractor = Callable[[Column, Column], Column]

_BLOCK_CHARS = 2048


def make_entity(start: Column, end: Column, label: Column, mention: Column) -> Column:
    """Build an entity struct."""
    return struct(
        start.alias("start_char"),
        end.alias("end_char"),
        label.alias("label"),
        mention.alias("mention"),
    )


def is_valid_span(start: Column, end: Column, text_length: Column) -> Column:
    """Return whether the span is non-empty and within the bounds of the text; null if any input is null."""
    return (start >= 0) & (start < end) & (end <= text_length)


def with_span_extractor(
    text: Column, body: Callable[[SpanExtractor], Column]
) -> Column:
    """Call ``body`` with a function that extracts the substring between two offsets.

    ``substring`` scans from the start of the string, so extracting every span of a long text is quadratic. Instead,
    a long text is split into blocks once, and each extraction reads only the blocks that its span overlaps.
    """

    def extract_span(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        block_text = concat_ws(
            "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
        )
        return substring(block_text, start % _BLOCK_CHARS + 1, end - start)

    text_blocks = when(
        octet_length(text) > _BLOCK_CHARS,
        find_all_matches(text, f"(?s).{{1,{_BLOCK_CHARS}}}+"),
    ).otherwise(array(text))
    return let(text_blocks, lambda blocks: body(partial(extract_span, blocks)))


def filter_person_spans(text: Column, spans: Column) -> Column:
    """Filter manually annotated spans (``start_char``, ``end_char``, ``label``) to the valid ones labeled PERSON."""

    def filter_spans(text_length: Column) -> Column:
        return F.filter(
            spans,
            lambda span: (span["label"] == PERSON)
            & is_valid_span(span["start_char"], span["end_char"], text_length),
        )

    return or_empty(let(length(text), filter_spans))


def person_spans_to_entities(text: Column, spans: Column) -> Column:
    """Convert the spans selected by :func:`filter_person_spans` to entity structs."""

    def to_entity(span: Column, extract_span: SpanExtractor) -> Column:
        start, end = span["start_char"], span["end_char"]
        return make_entity(start, end, span["label"], extract_span(start, end))

    person_spans = filter_person_spans(text, spans)
    return with_span_extractor(
        text,
        lambda extract_span: transform(
            person_spans, lambda span: to_entity(span, extract_span)
        ),
    )


def extract_full_names(entities: Column) -> Column:
    """Return the trimmed multi-word PERSON mentions, ordered by position in the text."""
    person_entities = sort_array(
        F.filter(or_empty(entities), lambda entity: entity["label"] == PERSON)
    )
    return F.filter(
        transform(person_entities["mention"], trimmed), lambda name: name.contains(" ")
    )
