"""Context features for the words around a name, shared by the trained models."""

from pyspark.sql import Column
from pyspark.sql.functions import array, get, substring, substring_index, trim

from sparkrefine.functions.arrays import let
from sparkrefine.models.linear import hashed_features


def context_features(before: Column, after: Column) -> Column:
    """Return hashed features of the nearest character and the nearest one to three words on each side."""

    def extract_features(context: Column) -> Column:
        left, right = get(context, 0), get(context, 1)
        return hashed_features(
            left_character=substring(left, -1, 1),
            right_character=substring(right, 1, 1),
            both_sides=(substring_index(left, " ", -1), substring_index(right, " ", 1)),
            **{f"left_{n}": substring_index(left, " ", -n) for n in (1, 2, 3)},
            **{f"right_{n}": substring_index(right, " ", n) for n in (1, 2, 3)},
        )

    context_windows = substring_index(trim(before), " ", -3), substring_index(
        trim(after), " ", 3
    )
    return let(array(*context_windows), extract_features)
