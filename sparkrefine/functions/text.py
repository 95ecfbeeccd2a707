"""Unicode-aware string expressions for cases where Spark's built-ins handle only ASCII."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    btrim,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from sparkrefine.functions.arrays import let, start_offsets

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A letter, digit or underscore. U+10000 is already a letter, but listing it explicitly makes Java lookbehinds
# operate on code points instead of UTF-16 code units.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"
WORD_START = f"(?<!{WORD_CHARACTER})"
WORD_END = f"(?!{WORD_CHARACTER})"
WORD_BOUNDARY = f"(?:(?<={WORD_CHARACTER}){WORD_END}|{WORD_START}(?={WORD_CHARACTER}))"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def single_spaced(text: Column) -> Column:
    """Collapse each run of whitespace into a single space."""
    return regexp_replace(text, r"(?U)\s+", " ")


def is_ascii(text: Column) -> Column:
    """Return whether the text contains only ASCII characters."""
    return octet_length(text) == length(text)


def last_segment(path: Column) -> Column:
    """Return the substring after the last '/': the whole path if it has no slash, or '' if it ends with one."""
    return substring_index(path, "/", -1)


def label_key(label: Column) -> Column:
    """Normalize a label by removing punctuation, trimming and lowercasing. Accents and inner whitespace are kept."""
    return lower(trimmed(regexp_replace(label, r"(?U)[^\p{L}\p{M}\p{Nd}_\s]+", "")))


def one_line(text: Column) -> Column:
    """Unwrap text into one line, rejoining words hyphenated across lines and replacing paragraph breaks with '. '."""
    dehyphenated = regexp_replace(text, r"(?U)-[^\S\n]*+\n\s*+", "")
    joined_paragraphs = regexp_replace(
        replace(dehyphenated, lit("\r\n"), lit("\n")), r"\n\n+", ". "
    )
    # The pattern skips single spaces, which need no change, to save one replacement per word.
    return trimmed(
        regexp_replace(joined_paragraphs, r"[ \t\n\xA0](?:[ \t\n\xA0]+|(?<! ))", " ")
    )


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of the pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_keeping_matches(text: Column, pattern: str) -> Column:
    """Split text into alternating segments, with unmatched text at even indices and matches at odd indices.

    NUL delimiters are inserted in a single pass, so any NUL in the input is replaced with U+0001.
    """
    sanitized = replace(text, lit("\0"), lit("\1"))
    return split(regexp_replace(sanitized, pattern, "\0$0\0"), "\0")


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each match as a struct of ``start_char``, ``match`` and the unmatched text ``before`` and ``after``.

    Offsets are zero-based and measured in code points.
    """

    def build_matches(segments: Column) -> Column:
        def build_match(start: Column, index: Column) -> Column:
            field_indices = {"match": index, "before": index - 1, "after": index + 1}
            match = struct(
                start.alias("start_char"),
                *(get(segments, i).alias(n) for n, i in field_indices.items()),
            )
            return when(index % 2 == 1, match)

        return array_compact(
            transform(start_offsets(transform(segments, length)), build_match)
        )

    return let(split_keeping_matches(text, pattern), build_matches)
