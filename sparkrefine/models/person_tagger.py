"""A person tagger trained on manually annotated passages.

Text is segmented into sequences of capitalised words and the gaps between them. A linear model classifies each
capitalised word as part of a person's name or not, using its spelling, its position in the sequence and the
surrounding words. Adjacent positive words are merged into entities. Tagging is one JVM expression with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    rtrim,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sparkrefine.functions.arrays import let, or_empty, start_offsets
from sparkrefine.functions.spans import PERSON, make_entity, filter_person_spans
from sparkrefine.functions.text import find_all_matches, split_keeping_matches
from sparkrefine.models.context import context_features
from sparkrefine.models.linear import LinearScorer, hashed_features
from sparkrefine.models.rule_tagger import NAME_START, NAME_WORD

_SPACED_WORD = f"{NAME_WORD} *+"
_NAME_SEQUENCE = f"{NAME_START}(?:{_SPACED_WORD})++"


def _word_at(spaced_words: Column, index: Column | int) -> Column:
    return rtrim(get(spaced_words, index))


def _sequence_features(words: Column, parts: Column, index: Column) -> Column:
    """Return the features shared by all words of a sequence. Adjacent sequences are masked as '@' in the context."""
    before = concat_ws("@ ", get(parts, index - 3), get(parts, index - 1))
    after = concat_ws("@ ", get(parts, index + 1), get(parts, index + 3))
    boundary_features = hashed_features(
        first_ending=substring(_word_at(words, 0), -3, 3),
        last_word=_word_at(words, array_size(words) - 1),
    )
    return concat(context_features(before, after), boundary_features)


def _word_features(words: Column, index: Column) -> Column:
    word = _word_at(words, index)
    prev_word = _word_at(words, index - 1)
    next_word = _word_at(words, index + 1)
    return hashed_features(
        word=word,
        ending_2=substring(word, -2, 2),
        ending_4=substring(word, -4, 4),
        case=(word.rlike(r"\p{Ll}"), next_word.isNull()),
        place=(least(index, lit(3)), least(array_size(words) - index, lit(4))),
        previous=prev_word,
        previous_ending=substring(prev_word, -3, 3),
        following=next_word,
    )


def _segment_text(
    text: Column,
    sequence_fn: Callable[[Column], Column],
    word_fn: Callable[[Column, Column], Column],
) -> Column:
    """Split the text into consecutive pieces: capitalised words, and gaps with a null ``value``.

    ``sequence_fn`` is applied once to the features of each sequence. A word's value is ``word_fn`` applied to that
    result and the word's own features.
    """

    def make_piece(content: Column, value: Column) -> Column:
        return struct(content.alias("text"), value.alias("value"))

    def make_pieces(words: Column, seq_value: Column) -> Column:
        return transform(
            words,
            lambda word, i: make_piece(
                word, word_fn(seq_value, _word_features(words, i))
            ),
        )

    def segment_parts(parts: Column) -> Column:
        def segment_part(part: Column, index: Column) -> Column:
            def segment_sequence(words: Column) -> Column:
                return let(
                    sequence_fn(_sequence_features(words, parts, index)),
                    lambda x: make_pieces(words, x),
                )

            word_pieces = let(find_all_matches(part, _SPACED_WORD), segment_sequence)
            return when(index % 2 == 1, word_pieces).otherwise(
                array(make_piece(part, lit(None)))
            )

        return flatten(transform(parts, segment_part))

    return or_empty(let(split_keeping_matches(text, _NAME_SEQUENCE), segment_parts))


def _starts(pieces: Column) -> Column:
    return start_offsets(transform(pieces["text"], length))


def _labelled_words(text: Column, person_spans: Column) -> Column:
    """Return the ``features`` of each capitalised word, with a ``label`` that is true if it starts in a person span.

    Uses a sweep line: words and span boundaries are sorted by offset, and a running sum counts the open spans.
    """

    def make_event(
        offset: Column, delta: int, features: Column | None = None
    ) -> Column:
        return struct(
            offset.alias("offset"),
            lit(features).alias("features"),
            lit(delta).alias("opened"),
        )

    def make_word_events(pieces: Column) -> Column:
        return zip_with(
            _starts(pieces),
            pieces["value"],
            lambda start, features: make_event(start, 0, features),
        )

    def make_example(features: Column, n_open: Column) -> Column:
        return when(
            features.isNotNull(),
            struct(features.alias("features"), (n_open > 0).alias("label")),
        )

    word_events = let(_segment_text(text, lambda x: x, concat), make_word_events)
    bounds = transform(
        person_spans,
        lambda s: array(make_event(s["start_char"], 1), make_event(s["end_char"], -1)),
    )
    # Null features sort first, so a span boundary is processed before a word at the same offset.
    sorted_events = sort_array(concat(word_events, flatten(bounds)))
    return array_compact(
        let(
            sorted_events,
            lambda events: zip_with(
                events["features"], start_offsets(events["opened"]), make_example
            ),
        )
    )


def _merge_name_spans(pieces: Column) -> Column:
    """Merge each run of consecutive pieces whose ``value`` is true into a PERSON entity."""

    def find_boundaries(step: int) -> Column:
        def index_if_boundary(piece: Column, index: Column) -> Column:
            return when(
                piece["value"] & ~get(pieces, index + step)["value"].eqNullSafe(True),
                index,
            )

        return array_compact(transform(pieces, index_if_boundary))

    def build_entities(starts: Column) -> Column:
        def merge_pieces(first: Column, last: Column) -> Column:
            words = transform(
                sequence(first, last), lambda index: pieces[index]["text"]
            )
            end = starts[last] + length(rtrim(pieces[last]["text"]))
            return make_entity(
                starts[first], end, lit(PERSON), rtrim(concat_ws("", words))
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), merge_pieces)

    return let(_starts(pieces), build_entities)


@dataclass(frozen=True)
class PersonTagger:
    """A callable that maps a text column to an array of PERSON entities."""

    scorer: LinearScorer

    @classmethod
    def fit(cls, passages_df: DataFrame) -> "PersonTagger":
        """Train on rows of ``text`` and ``spans``. Unannotated (null) rows and invalid spans are ignored."""
        text = col("text")
        examples = _labelled_words(text, filter_person_spans(text, col("spans")))
        return cls(
            LinearScorer.fit(
                passages_df.dropna(subset=["text", "spans"]).select(inline(examples))
            )
        )

    def __call__(self, text: Column) -> Column:
        def is_name(sequence_margin: Column, features: Column) -> Column:
            return self.scorer.margin(features, start=sequence_margin) > 0

        return let(_segment_text(text, self.scorer.margin, is_name), _merge_name_spans)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger for use in other jobs. Fails if the path already exists."""
        self.scorer.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PersonTagger":
        """Load a tagger written by :meth:`save`."""
        return cls(LinearScorer.load(spark, path))
