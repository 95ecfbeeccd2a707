"""Sentence splitting and keyword matching for professional roles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
    zip_with,
)

from sparkrefine.functions.arrays import let, or_empty, start_offsets
from sparkrefine.functions.text import WORD_END, WORD_START, trimmed

# Keywords indicating that a sentence describes who worked on a legal matter.
ROLE_WORDS = (
    "partner",
    "partners",
    "associate",
    "associates",
    "counsel",
    "led by",
    "team",
    "director",
    "directors",
)

# Initials and titles whose trailing period does not end a sentence.
_ABBREVIATION = "[A-Za-z]|Mr|Mrs|Ms|Dr|Prof|St"

# Each boundary consumes exactly one whitespace character, so offsets can be derived from the segment lengths.
_SENTENCE_BOUNDARY = (
    rf"(?U)\s(?:(?<=\n)|(?<=[.!?;]\s)(?<!{WORD_START}(?:{_ABBREVIATION})\.\s))"
)


def _split_at_boundaries(text: Column) -> Column:
    return or_empty(split(text, _SENTENCE_BOUNDARY))


def sentences(text: Column) -> Column:
    """Split text into trimmed, non-empty sentences, in order. Returns an empty array for null.

    A sentence ends at a line feed, or at '.', '!', '?' or ';' followed by whitespace, unless the period
    belongs to an initial or a title.
    """
    return array_remove(transform(_split_at_boundaries(text), trimmed), "")


def split_sentences_with_offsets(text: Column) -> Column:
    """Return the untrimmed sentences as structs of ``start_char`` (zero-based, in code points) and ``sentence``."""

    def add_offsets(segments: Column) -> Column:
        starts = start_offsets(transform(segments, lambda segment: length(segment) + 1))
        return zip_with(
            starts,
            segments,
            lambda start, segment: struct(
                start.alias("start_char"), segment.alias("sentence")
            ),
        )

    return let(_split_at_boundaries(text), add_offsets)


def has_role_word(text: Column, role_words: Sequence[str] = ROLE_WORDS) -> Column:
    """Return whether the text contains any of ``role_words`` as a whole word, ignoring case."""
    if not role_words or not all(role_words):
        raise ValueError("role_words needs at least one word and no empty one")
    role_pattern = "|".join(map(re.escape, role_words))
    # Matching the character before the word first rules out most positions with one cheap comparison.
    return concat(lit(" "), text).rlike(
        f"[^a-z](?=(?iu:{role_pattern}){WORD_END}){WORD_START}"
    )


def sentences_with_role(text: Column, role_words: Sequence[str] = ROLE_WORDS) -> Column:
    """Return the :func:`sentences` that contain a role word."""
    return transform(
        F.filter(
            _split_at_boundaries(text),
            lambda segment: has_role_word(segment, role_words),
        ),
        trimmed,
    )
