"""A rule-based tagger that labels any sequence of two or more capitalised words as a person.

It also matches organisations and places. Use it when neither annotated passages nor a pretrained model are available.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, transform

from sparkrefine.functions.name_rules import STOP_WORDS
from sparkrefine.functions.sentences import ROLE_WORDS
from sparkrefine.functions.spans import PERSON, make_entity
from sparkrefine.functions.text import WORD_END, WORD_START, find_matches_with_offsets

# Lowercase particles that may appear inside a name.
PARTICLES = (
    "al bin da de del della den der di dos du el la le ten ter van von zu".split()
)

_CAPITAL_LETTER = r"[\p{Lu}\p{Lt}\p{Lo}]"
_LETTER = r"[\p{L}\p{M}]"
_PARTICLE_PREFIX = f"(?:(?:{'|'.join(PARTICLES)}) )" + "{0,3}+"
_INITIAL = r"\p{Lu}\."
_COMPOUND_WORD = (
    rf"{_CAPITAL_LETTER}{_LETTER}*+(?:(?:['’](?!s{WORD_END})|\p{{Pd}}){_LETTER}++)*+"
)
_NICKNAME = r"(?: ?\([A-Za-z. ]{1,14}\))?+"

# Matches where a name may start. The first two lookarounds are only an optimisation to reject most positions early.
NAME_START = rf"(?<![a-z])(?![\x00-@]|[a-z]{{6}}){WORD_START}"

# One word of a name, with optional leading particles and a trailing nickname: 'van der Vorn', 'Zelia (ZO)'.
NAME_WORD = f"{_PARTICLE_PREFIX}(?:{_INITIAL}|{_COMPOUND_WORD}){_NICKNAME}"

# Words that are capitalised at the start of a sentence or as a title, but are not part of a name.
_LEADING_WORDS = "a after an and at both by dr for from in mr mrs ms of on our prof the this to with".split()


def tag_capitalised_runs(text: Column) -> Column:
    """Tag sequences of capitalised words as PERSON, excluding role words, titles, articles and company suffixes."""
    excluded = "|".join([*ROLE_WORDS, *_LEADING_WORDS])
    word_pattern = rf"(?={_PARTICLE_PREFIX}{_CAPITAL_LETTER})(?!(?!{_INITIAL})(?:(?i:{excluded})|{'|'.join(STOP_WORDS)}){WORD_END}){NAME_WORD}"
    matches = find_matches_with_offsets(
        text, f"{NAME_START}{word_pattern}(?: {word_pattern})*+"
    )
    return transform(
        F.filter(matches, lambda match: match["match"].contains(" ")),
        lambda match: make_entity(
            match["start_char"],
            match["start_char"] + length(match["match"]),
            lit(PERSON),
            match["match"],
        ),
    )
