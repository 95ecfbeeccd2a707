"""Classify 'AB Surname' matches as person or company, which the fixed confidence score cannot distinguish."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    explode,
    inline,
    length,
    lower,
    struct,
    substring,
    substring_index,
    transform,
)

from sparkrefine.functions.arrays import let
from sparkrefine.functions.name_rules import located_initials
from sparkrefine.functions.spans import filter_person_spans
from sparkrefine.models.context import context_features
from sparkrefine.models.linear import LinearScorer, hashed_features
from sparkrefine.operators.columns import column, unique_column_name


def _mention_features(match: Column) -> Column:
    initials, surname = (
        substring_index(match["mention"], " ", count) for count in (1, -1)
    )
    lexical_features = hashed_features(
        capitals=initials,
        n_capitals=length(initials),
        surname=surname,
        ending=substring(surname, -3, 3),
    )
    return concat(
        lexical_features,
        context_features(lower(match["before"]), lower(match["after"])),
    )


@dataclass(frozen=True)
class MentionConfidence:
    """Scores matches of the initials rule using lexical and context features."""

    scorer: LinearScorer

    @classmethod
    def fit(cls, passages_df: DataFrame) -> "MentionConfidence":
        """Train on rows of ``text`` and ``spans``. A match is positive if a person span starts at the same offset."""

        def build_examples(person_starts: Column) -> Column:
            return transform(
                located_initials(col("text")),
                lambda match: struct(
                    _mention_features(match).alias("features"),
                    array_contains(person_starts, match["start_char"]).alias("label"),
                ),
            )

        person_spans = filter_person_spans(col("text"), col("spans"))
        annotated_df = passages_df.dropna(subset=["text", "spans"])
        return cls(
            LinearScorer.fit(
                annotated_df.select(
                    inline(let(person_spans["start_char"], build_examples))
                )
            )
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode the text column into one row per match, with ``start_char``, ``mention`` and ``probability``."""
        match_col = unique_column_name("_match", df.columns)
        match_df = df.withColumn(match_col, explode(located_initials(column(text_col))))
        prob = self.scorer.probability(_mention_features(col(match_col))).alias(
            "probability"
        )
        return match_df.select(
            "*", f"{match_col}.start_char", f"{match_col}.mention", prob
        ).drop(text_col, match_col)
