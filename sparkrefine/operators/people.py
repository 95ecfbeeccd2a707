"""Extract, resolve and score person mentions in documents.

All operators run row by row in the JVM, on the full text and without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    flatten,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from sparkrefine.functions.aliases import extract_alias_definitions, resolved_names
from sparkrefine.functions.arrays import let
from sparkrefine.functions.name_rules import (
    STOP_WORDS,
    initials_matches,
    nickname_matches,
)
from sparkrefine.functions.scoring import (
    DEFAULT_WEIGHTS,
    Weights,
    confidence,
    shape_score,
)
from sparkrefine.functions.sentences import (
    ROLE_WORDS,
    has_role_word,
    sentences,
    sentences_with_role,
)
from sparkrefine.functions.spans import (
    SpanExtractor,
    Tagger,
    extract_full_names,
    is_valid_span,
    with_span_extractor,
)
from sparkrefine.operators.arrays import (
    explode_with_position,
    filter_by_score,
    unzip_structs,
)
from sparkrefine.operators.columns import column, unique_column_name

ROLE_RADIUS = 120


def _explode_fields(df: DataFrame, structs: Column, position_col: str) -> DataFrame:
    """Apply :func:`explode_with_position` to an array of structs and expand the struct fields into columns."""
    element_col = unique_column_name("_element", df.columns)
    return (
        explode_with_position(df, structs, position_col, element_col)
        .select("*", f"{element_col}.*")
        .drop(element_col)
    )


def split_sentences(df: DataFrame, name: str) -> DataFrame:
    """Explode a text column into one row per ``sentence``, with a 1-based ``sentence_no``, and drop the text."""
    return explode_with_position(
        df, sentences(column(name)), "sentence_no", "sentence"
    ).drop(name)


def role_sentences(
    df: DataFrame, name: str, role_words: Sequence[str] = ROLE_WORDS
) -> DataFrame:
    """Return the rows of :func:`split_sentences` whose sentence contains a role word."""
    return split_sentences(df, name).filter(has_role_word(col("sentence"), role_words))


def nickname_mentions(df: DataFrame, name: str = "sentence") -> DataFrame:
    """Replace a sentence with one row per 'First (Nick) Last' match: ``match_no``, ``canonical`` and two aliases."""
    return _explode_fields(df, nickname_matches(column(name)), "match_no").drop(name)


def initials_mentions(
    df: DataFrame, name: str = "sentence", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Replace a sentence with one row per 'AB Surname' match, excluding stop words: ``match_no`` and ``mention``."""
    return explode_with_position(
        df, initials_matches(column(name), stop_words), "match_no", "mention"
    ).drop(name)


def tag_people(
    df: DataFrame, name: str, tagger: Tagger, out: str = "tagged_names"
) -> DataFrame:
    """Add an array of the multi-word names that the tagger finds in a text column, in order of appearance."""
    return df.withColumn(out, extract_full_names(tagger(column(name))))


def resolve_aliases(
    df: DataFrame, candidates_col: str, aliases_col: str, out: str = "people"
) -> DataFrame:
    """Add each document's distinct people by resolving its candidate names against (alias_name, canonical) pairs."""
    return df.withColumn(
        out, resolved_names(column(candidates_col), column(aliases_col))
    )


def _extract_rule_matches(
    text: Column, role_words: Sequence[str], stop_words: Sequence[str]
) -> Column:
    """Return a struct of rule-based ``candidates`` and ``aliases`` for each sentence that contains a role word."""

    def get_name_variants(match: Column) -> Column:
        return array(match["canonical"], match["nick_alias"], match["plain_alias"])

    def apply_rules(sentence: Column) -> Column:
        initials = initials_matches(sentence, stop_words)
        return let(
            nickname_matches(sentence),
            lambda nicknames: struct(
                concat(
                    flatten(transform(nicknames, get_name_variants)), initials
                ).alias("candidates"),
                extract_alias_definitions(nicknames).alias("aliases"),
            ),
        )

    return transform(sentences_with_role(text, role_words), apply_rules)


def find_people(
    df: DataFrame,
    name: str,
    tagger: Tagger | None = None,
    out: str = "people",
    role_words: Sequence[str] = ROLE_WORDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add an array of the people in a text: tagger matches, then rule matches, alias-resolved and deduplicated."""
    tagged_names = extract_full_names(tagger(column(name))) if tagger else array()
    temp_cols = [
        unique_column_name(base_name, [*df.columns, out])
        for base_name in ("_found", "_candidates", "_aliases")
    ]
    matches_col, candidates_col, aliases_col = temp_cols
    with_candidates = df.withColumn(
        matches_col, _extract_rule_matches(column(name), role_words, stop_words)
    ).withColumns(
        {
            candidates_col: concat(tagged_names, flatten(f"{matches_col}.candidates")),
            aliases_col: flatten(f"{matches_col}.aliases"),
        }
    )
    return resolve_aliases(with_candidates, candidates_col, aliases_col, out).drop(
        *temp_cols
    )


def flag_role_context(
    df: DataFrame,
    text_col: str,
    spans_col: str,
    radius: int = ROLE_RADIUS,
    role_words: Sequence[str] = ROLE_WORDS,
) -> DataFrame:
    """Replace a text and its array of spans with one row per span: ``span_no``, ``mention`` and ``near_role``.

    ``near_role`` is true if a role word occurs within ``radius`` characters of the span. Both ``near_role`` and
    ``mention`` are null if the span's offsets are invalid for the text.
    """

    def flag_spans(extract_span: SpanExtractor, length: Column) -> Column:
        def flag_span(span: Column) -> Column:
            start, end = span["start_char"], span["end_char"]
            near_role = has_role_word(
                extract_span(greatest(start - radius, lit(0)), end + radius), role_words
            )
            result = struct(
                extract_span(start, end).alias("mention"), near_role.alias("near_role")
            )
            return when(is_valid_span(start, end, length), result)

        return transform(column(spans_col), flag_span)

    text = column(text_col)
    flagged = with_span_extractor(
        text,
        lambda extract_span: let(
            F.length(text), lambda length: flag_spans(extract_span, length)
        ),
    )
    return _explode_fields(df, flagged, "span_no").drop(text_col, spans_col)


def add_name_shape_score(df: DataFrame, name: str, out: str = "shape") -> DataFrame:
    """Add a score from 0 to 1 for how closely a string resembles a person's name."""
    return df.withColumn(out, shape_score(column(name)))


def score_mentions(
    df: DataFrame, name: str, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Convert an array of names to structs of ``person`` and ``confidence``, dropping names without a space."""
    return df.withColumn(
        name,
        transform(
            F.filter(column(name), lambda person: person.contains(" ")),
            lambda person: struct(
                person.alias("person"), confidence(person, weights).alias("confidence")
            ),
        ),
    )


def extract_people(
    df: DataFrame,
    name: str,
    out_names: tuple[str, str] = ("persons_ml", "score_ml"),
    min_confidence: float = 0.0,
    tagger: Tagger | None = None,
) -> DataFrame:
    """Add two parallel arrays: the people in a text who score at least ``min_confidence``, and their scores."""
    people_col = unique_column_name("_people", [*df.columns, *out_names])
    scored = score_mentions(find_people(df, name, tagger, out=people_col), people_col)
    return unzip_structs(
        filter_by_score(scored, people_col, min_confidence), people_col, out_names
    )
