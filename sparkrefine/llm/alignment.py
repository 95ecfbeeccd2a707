"""Align a benchmark item's template with a document by seed-and-extend, and score the consistency of its slot values.

The template defines the positions of the name slots. Any short run of words in the document can fill a name slot, so
matching does not depend on the document's capitalisation.
"""

from collections.abc import Iterable, Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np

from sparkrefine.llm.templates import (
    CAPITALISED,
    MAY_BE_NAME,
    NAME,
    PLACEHOLDERS,
    RUNS_ON,
    Template,
)

MAX_NAME_WORDS = 6


class SlotMatch(NamedTuple):
    """A template position and the range of document tokens aligned with it."""

    place: int
    tokens: range


class Alignment:
    """Aligns a template with a document excerpt, given as an array of ``TOKEN_DTYPE`` records."""

    def __init__(self, template: Template, excerpt: np.ndarray):
        self._template, self._excerpt = template, excerpt
        self._symbols, self._values, self._traits = (
            excerpt[name].tolist() for name in ("symbol", "value", "traits")
        )

    def _is_capitalised(self, token_idx: int) -> bool:
        return bool(self._traits[token_idx] & CAPITALISED)

    def _sizes(self, position: int, token_idx: int, step: int) -> list[int]:
        """Return the possible match lengths at a template position in direction ``step``, capitalised run first."""
        if not 0 <= token_idx < len(self._symbols):
            return []
        if self._template.symbols[position] != NAME:
            return (
                [1]
                if self._template.symbols[position] == self._symbols[token_idx]
                else []
            )

        def continues_name(idx: int) -> bool:
            if not 0 <= idx < len(self._traits) or not self._traits[idx] & MAY_BE_NAME:
                return False
            return idx == token_idx or bool(
                self._traits[min(idx, idx - step)] & RUNS_ON
            )

        run = [
            *takewhile(
                continues_name,
                range(token_idx, token_idx + MAX_NAME_WORDS * step, step),
            )
        ]
        n_capitalised = len([*takewhile(self._is_capitalised, run)])
        return sorted(range(1, len(run) + 1), key=lambda size: size != n_capitalised)

    def _is_guess(self, match: SlotMatch) -> bool:
        return self._template.symbols[match.place] == NAME and not all(
            map(self._is_capitalised, match.tokens)
        )

    def _extend(self, position: int, token_idx: int, step: int) -> list[SlotMatch]:
        """Extend the match as far as possible in one direction.

        A name at the end has no further token to confirm it, so it is kept only if it is capitalised.
        """
        paths = {token_idx: None}
        while 0 <= position < len(self._template.symbols):
            next_paths = {}
            for start, path in paths.items():
                for size in self._sizes(position, start, step):
                    tokens = range(start, start + size * step, step)
                    next_paths.setdefault(
                        tokens.stop, (SlotMatch(position, tokens[::step]), path)
                    )
            if not next_paths:
                break
            paths, position = next_paths, position + step
        path, matches = next(iter(paths.values())), []
        while path:
            match, path = path
            if matches or not self._is_guess(match):
                matches.append(match)
        return matches[::-step]

    def _is_enough(self, matches: list[SlotMatch], window_size: int) -> bool:
        """Check whether the match is long enough or covers the whole item.

        A very short item also requires all of its matched names to be capitalised.
        """
        symbols = self._template.symbols
        non_names = [
            symbols[match.place] for match in matches if symbols[match.place] != NAME
        ]
        if (
            len(non_names) >= window_size
            and 2 * sum(symbol not in PLACEHOLDERS for symbol in non_names)
            >= window_size
        ):
            return True
        if 2 * len(non_names) >= window_size:
            return len(non_names) == len(symbols) - symbols.count(NAME)
        return len(matches) == len(symbols) and not any(map(self._is_guess, matches))

    def _consistency(self, matches: list[SlotMatch]) -> float:
        """Return the ratio of distinct item slot values to distinct (item, document) value pairs; 1 without slots."""
        slots = self._template.slots
        bindings = {
            (slots[pos], *self._values[tokens.start : tokens.stop])
            for pos, tokens in matches
            if slots[pos] >= 0
        }
        return (
            len({binding[0] for binding in bindings}) / len(bindings)
            if bindings
            else 1.0
        )

    def passages(
        self, seeds: Iterable[tuple[int, int]], window_size: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, stop, consistency)`` for passages extended from (template position, token index) seeds."""
        covered = set()
        for position, token_idx in seeds:
            if (position, token_idx) not in covered:
                matches = self._extend(position - 1, token_idx - 1, -1) + self._extend(
                    position, token_idx, 1
                )
                covered.update((match.place, match.tokens.start) for match in matches)
                if self._is_enough(matches, window_size):
                    first = self._excerpt[matches[0].tokens[0]]
                    last = self._excerpt[matches[-1].tokens[-1]]
                    yield int(first["start"]), int(last["stop"]), self._consistency(
                        matches
                    )
