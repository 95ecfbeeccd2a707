"""Normalise texts into templates: case-folded, punctuation-trimmed words with typed slots for numbers, names and units."""

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkrefine.llm.words import Words, hash_strings, lengths_to_offsets, split_words

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money, etc. Entries in UNIT_NAMES also match with a plural "s".
UNIT_SYMBOLS = "mm cm m km ft mi inch inches foot feet mg g kg oz lb lbs ml l sec min h hr hrs mph km/h percent".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee yen degree
""".split()

# Pronouns vary with the name they refer to, but are not template parameters themselves.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

# A full stop after a title does not end a name.
TITLES = "mr mrs ms dr prof st".split()

# Words never treated as names, even when capitalised at the start of a sentence.
SENTENCE_STARTERS = """
    a an the this that these those there it i we you each every all some if when while after before then so and but
    in on at of for from to by with how what which who why where is are was were do does did can find calculate
""".split()

_PUNCTUATION = (
    "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’‚“”„…–—€£¥°、。「」『』《》！（），：；？"
)
_NUMBER_WORD_PATTERN = f"(?:{'|'.join(NUMBER_WORDS)})"
_NUMERAL_PATTERN = (
    rf"^(?:\d[\d.,:/]*\pL{{0,4}}|{_NUMBER_WORD_PATTERN}(?:-{_NUMBER_WORD_PATTERN})*)$"
)

# Scripts that do not separate words with spaces. Each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_WORD, _NUMBER, _UNIT, _PRONOUN = range(4)
_PLACEHOLDER_HASHES = hash_strings(
    pa.array(["<name>", "<number>", "<unit>", "<pronoun>"])
).view(np.int64)
NAME, _, _, PRONOUN = PLACEHOLDERS = _PLACEHOLDER_HASHES.tolist()

# Bit flags in a token's ``traits``: may be part of a name, is capitalised like one, has no trailing punctuation.
MAY_BE_NAME, CAPITALISED, RUNS_ON = 1, 2, 4

# ``value`` is the hash of the token's words, ``symbol`` is that hash or a placeholder, and ``start``/``stop`` are word offsets.
TOKEN_DTYPE = np.dtype(
    [
        ("symbol", "i8"),
        ("value", "i8"),
        ("start", "i4"),
        ("stop", "i4"),
        ("traits", "u1"),
    ]
)

_ANCHOR_TOKENS = 6
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


def _to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)


def _is_in(words: pa.Array, choices: Sequence[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, value_set=pa.array(choices, words.type)))


def _casefold(words: pa.Array) -> pa.Array:
    """Lowercase words and fold sharp s and final sigma, which do not round-trip through uppercase."""
    return pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(words), "ß", "ss"), "ς", "σ"
    )


def _split_into_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    non_ascii_words = words.vocabulary.filter(
        pc.invert(pc.string_is_ascii(words.vocabulary))
    )
    if pc.any(
        pc.match_substring_regex(non_ascii_words, _UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        return split_words(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    return words


class HashStream(NamedTuple):
    """The concatenated word or token hashes of a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    symbols: np.ndarray
    offsets: np.ndarray

    def stretches(self, widths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the rolling n-gram hash at every position, including n-grams that cross into the next text."""
        hashes = self.symbols
        for width in range(1, max(widths, default=0) + 1):
            if width > 1:
                hashes = hashes[:-1] * _HASH_MULTIPLIER + self.symbols[width - 1 :]
            if width in widths:
                yield width, hashes

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


class TokenisedBatch:
    """A batch of texts as ``words``, and as ``tokens`` with numbers, units and pronouns replaced by placeholders.

    Both are case-insensitive. Adjacent number words merge into one token unless separated by punctuation. Each distinct
    word is classified once.
    """

    def __init__(self, texts: pa.Array):
        words = _split_into_words(texts)
        trimmed = pc.utf8_trim(words.vocabulary, _PUNCTUATION)
        folded = _casefold(trimmed)
        self._n_chars = pc.utf8_length(trimmed).to_numpy()
        kind_masks = {
            _NUMBER: _to_numpy_mask(pc.match_substring_regex(folded, _NUMERAL_PATTERN)),
            _UNIT: _is_in(
                folded,
                [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)],
            ),
            _PRONOUN: _is_in(folded, PRONOUNS),
        }
        kinds = np.select([*kind_masks.values()], [*kind_masks], _WORD).astype(np.int8)
        may_be_name = np.isin(kinds, [_WORD, _UNIT]) & ~_is_in(
            folded, SENTENCE_STARTERS
        )
        is_capitalised = _to_numpy_mask(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(trimmed, 0, 1))
        ) & ~_to_numpy_mask(pc.utf8_is_upper(trimmed))
        no_trailing_punctuation = _to_numpy_mask(
            pc.equal(words.vocabulary, pc.utf8_rtrim(words.vocabulary, _PUNCTUATION))
        )
        can_merge_with_next = no_trailing_punctuation | _is_in(folded, TITLES)
        self._traits = (
            MAY_BE_NAME * may_be_name
            + CAPITALISED * is_capitalised
            + RUNS_ON * can_merge_with_next
        )

        words = words.only((self._n_chars > 0)[words.codes])
        values = hash_strings(folded).view(np.int64)[words.codes]
        kinds = kinds[words.codes]
        self._codes = words.codes
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = ~(
            (kinds[:-1] == _NUMBER)
            & (kinds[1:] == _NUMBER)
            & can_merge_with_next[words.codes[:-1]]
        )
        is_boundary[words.offsets] = True
        self._bounds = np.flatnonzero(is_boundary)
        symbols = np.where(kinds == _WORD, values, _PLACEHOLDER_HASHES[kinds])[
            self._bounds[:-1]
        ]
        self.words = HashStream(values, words.offsets)
        self.tokens = HashStream(symbols, np.searchsorted(self._bounds, words.offsets))

    def excerpt(self, row: int, start: int, stop: int) -> np.ndarray:
        """Return the batch's tokens in ``[start, stop)``, which must lie in text ``row``, as ``TOKEN_DTYPE`` records."""
        bounds = self._bounds[start : stop + 1]
        values = np.add.reduceat(
            self.words.symbols[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0]
        )
        word_offsets = bounds - self.words.offsets[row]
        traits = self._traits[self._codes[bounds[:-1]]]
        return np.rec.fromarrays(
            [
                self.tokens.symbols[start:stop],
                values,
                word_offsets[:-1],
                word_offsets[1:],
                traits,
            ],
            TOKEN_DTYPE,
        )

    def template(self, row: int) -> "Template":
        """Build a benchmark item's template from text ``row``, treating consecutive capitalised words as one name."""
        start, stop = self.tokens.offsets[row : row + 2]
        n_chars = self._n_chars[self._codes[self._bounds[start:stop]]].tolist()
        symbols = []
        values = []
        weights = []
        in_name = False
        for (symbol, value, _, _, traits), weight in zip(
            self.excerpt(row, start, stop).tolist(), n_chars
        ):
            is_name = symbol == value and traits & MAY_BE_NAME and traits & CAPITALISED
            if is_name and in_name:
                values[-1] += value
            else:
                symbols.append(NAME if is_name else symbol)
                values.append(value)
                weights.append(weight + 1 if symbols[-1] == value else 1)
            in_name = is_name and traits & RUNS_ON
        slot_ids = {}
        slot_mask = (symbol in PLACEHOLDERS and symbol != PRONOUN for symbol in symbols)
        slots = [
            slot_ids.setdefault(value, len(slot_ids)) if is_slot else -1
            for value, is_slot in zip(values, slot_mask)
        ]
        return Template(symbols, slots, weights)


class Template(NamedTuple):
    """The symbols of a benchmark item. ``slots`` holds an id per distinct slot value, and -1 for non-slot tokens.

    ``weights`` estimates the rarity of each token.
    """

    symbols: list[int]
    slots: list[int]
    weights: Sequence[int] = ()

    def anchors(self, window: int) -> set[tuple[int, int]]:
        """Return the start and width of name-free n-grams, chosen so that every qualifying span contains one.

        A qualifying span has ``window`` non-name tokens and at least half that many literal words, or else is the whole
        item. An item with no placeholders or no literal words is not a template and has no anchors.
        """
        symbols = np.array(self.symbols, np.int64)
        cum_weights = lengths_to_offsets(self.weights)
        cum_non_names = lengths_to_offsets(symbols != NAME)
        cum_words = lengths_to_offsets(~np.isin(symbols, _PLACEHOLDER_HASHES))
        if cum_words[-1] in (0, len(symbols)):
            return set()
        positions = np.arange(len(symbols))
        name_positions = np.append(np.flatnonzero(symbols == NAME), len(symbols))
        ngram_stops = np.minimum(
            name_positions[np.searchsorted(name_positions, positions)],
            positions + _ANCHOR_TOKENS,
        )
        span_stops = np.maximum(
            np.searchsorted(cum_non_names, cum_non_names + window),
            np.searchsorted(cum_words, cum_words + window / 2),
        )
        spans = [
            (start, stop)
            for start, stop in enumerate(span_stops)
            if stop <= len(symbols)
        ] or [(0, len(symbols))]

        def find_rarest_ngram(start: int, stop: int) -> tuple[int, int]:
            ends = np.minimum(ngram_stops[start:stop], stop)
            best = int(np.argmax(cum_weights[ends] - cum_weights[start:stop]))
            return start + best, int(ends[best]) - start - best

        return {find_rarest_ngram(*span) for span in spans}
