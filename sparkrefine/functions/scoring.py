"""Heuristic scores for how closely a string resembles a person's name.

Scores use decimal arithmetic so that floating-point error does not affect threshold comparisons in filters.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, regexp_count, when

# Shape scores for names with two to four tokens and for longer names, and the penalty for a digit or an ampersand.
TYPICAL_SHAPE_SCORE = 0.70
LONG_SHAPE_SCORE = 0.45
SHAPE_PENALTY = 0.20


@dataclass(frozen=True)
class Weights:
    """Confidence weights for a mention's role context, name shape and parenthesized nickname."""

    role: float = 0.60
    shape: float = 0.35
    nickname: float = 0.05


DEFAULT_WEIGHTS = Weights()


def _decimal_literal(value: float) -> Column:
    return lit(Decimal(str(value)))


def _value_or_zero(condition: Column, value: float) -> Column:
    return when(condition, _decimal_literal(value)).otherwise(_decimal_literal(0))


def _decimal_shape_score(name: Column) -> Column:
    n_tokens = regexp_count(name, lit(r"(?U)\S+"))
    base = when(n_tokens > 4, _decimal_literal(LONG_SHAPE_SCORE)).when(
        n_tokens > 1, _decimal_literal(TYPICAL_SHAPE_SCORE)
    )
    penalties = _value_or_zero(name.rlike(r"\p{Nd}"), SHAPE_PENALTY) + _value_or_zero(
        name.contains("&"), SHAPE_PENALTY
    )
    return coalesce(base - penalties, _decimal_literal(0))


def shape_score(name: Column) -> Column:
    """Score a name from 0 to 1 based on its token count, with penalties for digits and ampersands."""
    return when(name.isNotNull(), _decimal_shape_score(name).cast("double"))


def confidence(name: Column, weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted score from 0 to 1, rounded half up to three decimals, or null if the name has no space."""
    has_nickname = name.contains("(") & name.contains(")")
    score = _decimal_literal(weights.role) + _decimal_literal(
        weights.shape
    ) * _decimal_shape_score(name)
    score = F.round(score + _value_or_zero(has_nickname, weights.nickname), 3).cast(
        "double"
    )
    return when(name.contains(" "), least(greatest(score, lit(0.0)), lit(1.0)))
