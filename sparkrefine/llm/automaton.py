"""Build the n-grams of a slice of texts and the part of the backoff automaton they can reach. Runs on executors."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkrefine.llm.words import hash_strings, numbered, split_words

BEGIN, END = 0, 1

_ROOT_STATE = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A slice's tokens are split into lanes of this length, which are traversed in lockstep with vectorized operations.
_LANE_SIZE = 128


class TokenSequence(NamedTuple):
    """Texts concatenated into one array of ``codes``, each delimited by ``BEGIN`` and ``END``, with a hash per code."""

    hashes: np.ndarray
    codes: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the start offset of each text."""
        return np.flatnonzero(self.codes == BEGIN)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including its ``END`` token but not its ``BEGIN`` token."""
        return np.add.reduceat(np.where(self.codes == BEGIN, 0, values), self.starts())


def tokenise(texts: pa.Array) -> TokenSequence:
    """Split texts into ASCII-lowercased words. The boundary markers contain a space, so no word can equal them."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(
        words.codes + 2,
        np.repeat(words.offsets, 2)[1:-1],
        np.tile([BEGIN, END], len(texts)),
    )
    return TokenSequence(
        np.concatenate(
            [hash_strings(pa.array([" begin", " end"])), hash_strings(words.vocabulary)]
        ),
        codes,
    )


class NGrams(NamedTuple):
    """The distinct n-grams of one length, sorted by context and word.

    ``contexts`` and ``suffixes`` index the (n-1)-grams obtained by dropping the last and the first token respectively.
    ``ending_at`` is the index of the n-gram that ends at each token, or -1 if the text has too few tokens up to there.
    """

    contexts: np.ndarray
    words: np.ndarray
    suffixes: np.ndarray
    hashes: np.ndarray
    ending_at: np.ndarray

    def count(self, token_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram that end at a token selected by ``token_mask``."""
        return np.bincount(
            (self.ending_at + 1) * token_mask, minlength=len(self.words) + 1
        )[1:]


def build_ngrams(tokens: TokenSequence, order: int) -> list[NGrams]:
    """Build the n-grams of each length from 1 to ``order``. N-grams never cross text boundaries."""
    n_codes, codes = len(tokens.hashes), tokens.codes
    zeros = np.zeros(n_codes, np.int32)
    n_bits = n_codes.bit_length()
    levels = [NGrams(zeros, np.arange(n_codes), zeros, tokens.hashes, codes)]
    while len(levels) < order:
        prev_level = levels[-1]
        has_ngram = np.append(
            False, (prev_level.ending_at[:-1] >= 0) & (codes[1:] != BEGIN)
        )
        pairs = prev_level.ending_at[:-1].astype(np.int64) << n_bits | codes[1:]
        distinct, ngram_ids = numbered(pairs[has_ngram[1:]].view(np.uint64))
        contexts = (distinct >> n_bits).astype(np.int32)
        words = (distinct & 2**n_bits - 1).astype(np.int32)
        ending_at = np.full(len(codes), -1, np.int32)
        suffixes = np.empty(len(distinct), np.int32)
        ending_at[has_ngram], suffixes[ngram_ids] = (
            ngram_ids,
            prev_level.ending_at[has_ngram],
        )
        hashes = prev_level.hashes[contexts] * _HASH_MULTIPLIER + tokens.hashes[words]
        levels.append(NGrams(contexts, words, suffixes, hashes, ending_at))
    return levels


class BackoffAutomaton:
    """A weighted automaton for an interpolated n-gram language model.

    Each context seen in training is a state, with an arc for each word seen after it and one failure arc. A word arc
    is weighted by the word's interpolated probability and leads to the longest context that then applies. A failure
    arc leads to the context without its oldest token and carries the backoff weight. The root has an arc for every
    word. See Allauzen, Mohri and Roark, "Generalized algorithms for constructing statistical language models"
    (ACL 2003).

    An n-gram has the same ID as a state and as the arc from its context. Finding the arc for the next token therefore
    needs no search: it is the n-gram that ends at that token and is one token longer than the state.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_probs: np.ndarray,
        lambdas: Sequence[np.ndarray],
    ):
        """``counts`` are corpus-wide counts. ``lambdas`` are the interpolation weights of the n-grams as contexts."""
        offsets = np.cumsum(
            [_ROOT_STATE, 1, *(len(level.words) for level in levels)]
        ).tolist()
        self._depths = np.zeros(offsets[-2], np.int8)
        self._has_arc = np.zeros(offsets[-1], bool)
        self._targets = np.zeros(offsets[-1], np.int32)
        self._weights = np.zeros(offsets[-1])
        self._failure_targets = np.zeros(offsets[-2], np.int32)
        self._failure_weights = np.zeros(offsets[-2])
        probs = unigram_probs
        for length, (level, count) in enumerate(zip(levels, counts), 1):
            ids = slice(*offsets[length : length + 2])
            suffix_ids = offsets[length - 1] + level.suffixes
            if length > 1:
                weight = lambdas[length - 2][level.contexts]
                context_count = counts[length - 2][level.contexts]
                probs = (
                    weight * count / np.maximum(context_count, 1)
                    + (1 - weight) * probs[level.suffixes]
                )
            self._has_arc[ids], self._weights[ids] = (count > 0) | (
                length == 1
            ), np.log10(probs)
            self._targets[ids] = suffix_ids
            if length < len(levels):
                self._depths[ids], self._targets[ids] = length, np.where(
                    count > 0, np.r_[ids], _ROOT_STATE
                )
                self._failure_targets[ids], self._failure_weights[ids] = (
                    suffix_ids,
                    np.log10(1 - lambdas[length - 1]),
                )
        self._arcs_at = [
            (ngrams.ending_at + offset) * (ngrams.ending_at >= 0)
            for ngrams, offset in zip(levels, offsets[1:])
        ]

    def _step(self, states: np.ndarray, arcs_by_depth: np.ndarray) -> np.ndarray:
        """Advance each lane's state by one token in place, backing off until an arc matches. Return summed weights."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        arcs = arcs_by_depth[self._depths[states], lanes]
        while len(lanes := lanes[~self._has_arc[arcs[lanes]]]):
            weights[lanes] += self._failure_weights[states[lanes]]
            states[lanes] = self._failure_targets[states[lanes]]
            arcs[lanes] = arcs_by_depth[self._depths[states[lanes]], lanes]
        states[:] = self._targets[arcs]
        return weights + self._weights[arcs]

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token in the slice, computed in a single left-to-right pass.

        The state depends only on the last few tokens, so each lane warms up on the tokens preceding its start.
        """
        n_tokens = len(self._arcs_at[0])
        n_warmup = len(self._arcs_at) - 1
        n_lanes = -(-n_tokens // _LANE_SIZE)
        arcs = np.pad(
            self._arcs_at, [(0, 0), (n_warmup, n_lanes * _LANE_SIZE - n_tokens)], "edge"
        )
        states = np.full(n_lanes, _ROOT_STATE)
        log_probs = [
            self._step(states, arcs[:, pos::_LANE_SIZE][:, :n_lanes])
            for pos in range(n_warmup + _LANE_SIZE)
        ]
        return np.array(log_probs[n_warmup:]).T.ravel()[:n_tokens]
