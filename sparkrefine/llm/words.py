"""Vectorized tokenization and sliding-window hashing of text batches, using flat arrays. Runs on executors."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limits on how much a task processes at once. Intermediate arrays take roughly 20x the size of the slice.
SLICE_BYTES = 4 * 2**20
SLICE_ROWS = np.iinfo(np.int16).max

# The base of the Rabin-Karp polynomial. It is odd, so it is invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each word's text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def only(self, mask: np.ndarray) -> "Words":
        """Return the same texts with their words filtered by a boolean mask."""
        return Words(
            self.vocabulary, self.codes[mask], lengths_to_offsets(mask)[self.offsets]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of unsigned 64-bit keys, about three times faster than NumPy's.

    Each key's index is packed into its low bits before a plain sort. The few keys that differ only in those bits are
    then reordered by a second sort, which is fast on nearly sorted input.
    """
    n_index_bits = len(keys).bit_length()
    n_spare_bits = 64 - int(keys.max(initial=1)).bit_length()
    packed = keys << n_spare_bits
    packed &= 2**64 - 2**n_index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= 2**n_index_bits - 1
    order = packed.view(np.int64)
    return (
        order
        if n_spare_bits >= n_index_bits
        else order[np.argsort(keys[order], kind="stable")]
    )


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize unsigned 64-bit keys into their sorted unique values and each key's index into those values."""
    order = stable_argsort(keys)
    codes = np.empty(len(keys), np.int32)
    sorted_keys = keys[order]
    is_run_start = run_start_mask(sorted_keys)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_keys[is_run_start], codes


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list, treating null as empty."""
    return (
        pc.list_flatten(list_array).to_numpy(),
        pc.list_value_length(list_array).fill_null(0).to_numpy(),
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that each hold about ``SLICE_BYTES`` of text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise retain memory the JVM needs."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``SLICE_BYTES``."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"]):
            yield batch[row_slice]
    _release_memory()


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )
    is_nonempty = pc.binary_length(words.vocabulary).to_numpy() > 0
    return words if is_nonempty.all() else words.only(is_nonempty[words.codes])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class RabinKarp:
    """Computes the polynomial hash, modulo 2 ** 64, of any range of a token hash sequence in constant time."""

    def __init__(self, token_hashes: np.ndarray):
        self._sums = np.zeros(len(token_hashes) + 1, np.uint64)
        np.cumsum(
            token_hashes * self._powers(_HASH_BASE, len(token_hashes)),
            out=self._sums[1:],
        )
        self._inverse_powers = self._powers(
            pow(_HASH_BASE, -1, 2**64), len(token_hashes)
        )

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the signed 64-bit hashes of the ranges with the given starts and lengths."""
        return (
            (self._sums[starts + lengths] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)


class Windows(NamedTuple):
    """For each window: the row index of its text, the offset of its first word in the batch, and its hash."""

    rows: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


def hash_windows(words: Words, width: int, keep_short: bool = False) -> Windows:
    """Hash each sliding window of ``width`` words per text. With ``keep_short``, a shorter text is one window."""
    lengths = np.diff(words.offsets)
    n_windows = np.maximum(lengths - width + 1, (lengths > 0) & keep_short)
    rows = np.repeat(np.arange(len(lengths)), n_windows)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    rolling_hash = RabinKarp(hash_strings(words.vocabulary)[words.codes])
    return Windows(
        rows, starts, rolling_hash.of(starts, np.minimum(lengths, width)[rows])
    )
