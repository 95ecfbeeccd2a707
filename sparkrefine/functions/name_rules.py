"""Regex rules for two name formats that NER taggers tend to miss: 'First (Nick) Last' and 'AB Surname'."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    upper,
)

from sparkrefine.functions.sentences import (
    ROLE_WORDS,
    has_role_word,
    split_sentences_with_offsets,
)
from sparkrefine.functions.text import (
    WORD_BOUNDARY,
    WORD_START,
    find_all_matches,
    find_matches_with_offsets,
    single_spaced,
)

# Acronyms for company types, countries and financial terms that should not be mistaken for a person's initials.
STOP_WORDS = tuple(
    "PC GMBH BV NV SPL PLC LLP LLC INC SA SAS AIIB US UAE UK USA ESG IPO".split()
)

# Both name patterns start with a lookahead for an uppercase letter, which rules out most positions cheaply.
NICKNAME_PATTERN = (
    rf"(?U)(?=[A-Z]){WORD_START}"
    r"[A-Z][a-zÀ-ÖØ-öø-ÿ'\-]+\s*\(\s*[A-Za-z.]{1,10}\s*\)\s+[A-Z][a-zÀ-ÖØ-öø-ÿ'\-]+"
    + WORD_BOUNDARY
)
INITIALS_PATTERN = (
    rf"(?U)(?=[A-Z]){WORD_START}"
    r"[A-Z]{2,4}\s+[A-Z][a-zÀ-ÖØ-öø-ÿ][A-Za-zÀ-ÖØ-öø-ÿ'\-]+" + WORD_BOUNDARY
)


def nickname_matches(sentence: Column) -> Column:
    """Extract each 'First (Nick) Last' match as a struct of ``canonical``, ``nick_alias`` and ``plain_alias``."""

    def build_name_variants(parts: Column) -> Column:
        first, nick, last = (get(parts, index) for index in range(3))
        return struct(
            concat(first, lit(" ("), nick, lit(") "), last).alias("canonical"),
            concat_ws(" ", upper(nick), last).alias("nick_alias"),
            concat_ws(" ", first, last).alias("plain_alias"),
        )

    def split_name_parts(match: Column) -> Column:
        return split(regexp_replace(match, r"(?U)[.\s]+", ""), "[()]")

    return transform(
        transform(find_all_matches(sentence, NICKNAME_PATTERN), split_name_parts),
        build_name_variants,
    )


def starts_with_stop_word(
    mention: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return whether a whitespace-normalized mention starts with a stop word."""
    return substring_index(mention, " ", 1).isin(list(stop_words))


def initials_matches(
    sentence: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Extract each 'AB Surname' match with whitespace normalized, skipping those whose initials are a stop word."""
    mentions = transform(find_all_matches(sentence, INITIALS_PATTERN), single_spaced)
    return F.filter(
        mentions, lambda mention: ~starts_with_stop_word(mention, stop_words)
    )


def _find_matches_in_role_sentences(
    text: Column, pattern: str, role_words: Sequence[str]
) -> Column:
    def find_sentence_matches(span: Column) -> Column:
        return transform(
            find_matches_with_offsets(span["sentence"], pattern),
            lambda match: struct(
                (span["start_char"] + match["start_char"]).alias("start_char"),
                single_spaced(match["match"]).alias("mention"),
                match["before"].alias("before"),
                match["after"].alias("after"),
            ),
        )

    role_sentences = F.filter(
        split_sentences_with_offsets(text),
        lambda span: has_role_word(span["sentence"], role_words),
    )
    return flatten(transform(role_sentences, find_sentence_matches))


def located_nicknames(text: Column, role_words: Sequence[str] = ROLE_WORDS) -> Column:
    """Return nickname matches in sentences with a role word: ``start_char``, ``mention``, ``before`` and ``after``."""
    return _find_matches_in_role_sentences(text, NICKNAME_PATTERN, role_words)


def located_initials(
    text: Column,
    role_words: Sequence[str] = ROLE_WORDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return initials matches in sentences with a role word: ``start_char``, ``mention``, ``before`` and ``after``."""
    matches = _find_matches_in_role_sentences(text, INITIALS_PATTERN, role_words)
    return F.filter(
        matches, lambda match: ~starts_with_stop_word(match["mention"], stop_words)
    )
