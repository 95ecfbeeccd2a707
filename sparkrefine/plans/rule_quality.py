"""Evaluate the two name extraction rules against manually labeled passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_divide,
)

from sparkrefine.functions.name_rules import located_initials, located_nicknames
from sparkrefine.functions.spans import filter_person_spans

RULES = {"nickname": located_nicknames, "initials": located_initials}


def _sum_array_sizes(array_col: Column) -> Column:
    return coalesce(F.sum(array_size(array_col)), lit(0))


def evaluate_rules(passages: DataFrame) -> DataFrame:
    """Compute precision and recall per rule. A match is correct if a labeled person span starts at the same offset."""
    text = col("text")
    start_offsets = passages.dropna(subset=["text", "spans"]).select(
        array_distinct(filter_person_spans(text, col("spans"))["start_char"]).alias(
            "marked"
        ),
        *(rule(text)["start_char"].alias(name) for name, rule in RULES.items()),
    )
    counts = (
        struct(
            lit(name).alias("rule_name"),
            _sum_array_sizes(col(name)).alias("n_matches"),
            _sum_array_sizes(array_intersect(name, "marked")).alias("n_correct"),
            _sum_array_sizes(col("marked")).alias("n_marked"),
        )
        for name in RULES
    )
    metrics = {
        "precision_rate": try_divide("n_correct", "n_matches"),
        "recall_rate": try_divide("n_correct", "n_marked"),
    }
    return (
        start_offsets.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .withColumns(metrics)
    )
