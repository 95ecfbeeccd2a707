"""Extract two feature views of a document for co-training, content and metadata, each as a uint8 vector.

The views share no features. The metadata view depends only on a page's tags, size and line breaks, so it is unaffected
by replacing any of the other bytes in the text.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkrefine.llm.words import Words, run_start_mask, hash_strings, split_words

_BYTE_SLOTS = 128
_WORD_SLOTS = 125
_TAG_SLOTS = 96

# Number of bins used to one-hot encode each numeric feature.
_N_BINS = 20

KeywordGroups = Sequence[Sequence[str]]


def _quantize_to_uint8(fractions: np.ndarray) -> np.ndarray:
    return np.rint(255 * fractions).astype(np.uint8)


def _sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    """Return the square roots of each row's relative frequencies, which gives non-zero rows unit L2 norm."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_distinct_per_row(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(rows.astype(np.uint64) << 48 | hashes >> 16)
    starts = np.flatnonzero(run_start_mask(keys))
    key_rows = (keys[starts] >> 48).astype(np.int64)
    max_counts = np.zeros(n_rows, np.int64)
    np.maximum.at(max_counts, key_rows, np.diff(starts, append=len(keys)))
    return np.bincount(key_rows, minlength=n_rows), max_counts


def _keyword_indicators(words: Words, keyword_groups: KeywordGroups) -> np.ndarray:
    """Flag whether each text contains a keyword from each group, ignoring case and surrounding punctuation."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    rows = words.rows()
    indicators = np.zeros((len(words.offsets) - 1, len(keyword_groups)))
    for group_index, group in enumerate(keyword_groups):
        is_keyword = pc.is_in(normalized, pa.array(group, normalized.type)).to_numpy(
            zero_copy_only=False
        )
        indicators[rows[is_keyword[words.codes]], group_index] = 1
    return indicators


def _one_hot_encode(
    features: Sequence[np.ndarray],
    extra_indices: np.ndarray | None = None,
    n_extra: int = 0,
) -> np.ndarray:
    """Bin and one-hot encode each feature, append indicators for ``extra_indices``, and scale rows to unit L2 norm."""
    indices = np.minimum(np.column_stack(features), _N_BINS - 1).astype(
        int
    ) + _N_BINS * np.arange(len(features))
    if extra_indices is not None:
        indices = np.hstack([indices, _N_BINS * len(features) + extra_indices])
    encoded = np.zeros((len(indices), _N_BINS * len(features) + n_extra))
    np.put_along_axis(encoded, indices, indices.shape[1] ** -0.5, axis=1)
    return encoded


def _text_statistics(texts: pa.Array) -> np.ndarray:
    """One-hot encode mean word length, table cell density, compressibility and non-ASCII content."""
    codec = pa.Codec("zstd", compression_level=1)
    n_compressed_bytes = np.array(
        [len(codec.compress(text.as_buffer())) for text in texts]
    )
    n_bytes = pc.binary_length(texts).to_numpy() + 1.0
    n_words, n_cells = (
        pc.count_substring(texts, delimiter).to_numpy() + 1.0 for delimiter in " |"
    )
    bytes_per_char = n_bytes / (pc.utf8_length(texts).to_numpy() + 1)
    per_word_stats = [
        1.5 * n_bytes / n_words,
        10 * (n_cells - 1) / n_words,
        3 * n_compressed_bytes / n_words,
    ]
    return _one_hot_encode(
        [*per_word_stats, 24 * n_compressed_bytes / n_bytes, 40 * (bytes_per_char - 1)]
    )


def extract_content_features(
    texts: pa.Array, keyword_groups: KeywordGroups
) -> np.ndarray:
    """Extract byte and hashed-word distributions, unigram and bigram diversity, text statistics and keyword indicators."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    byte_counts[:, 0] += byte_counts[:, _BYTE_SLOTS:].sum(axis=1)

    words = split_words(texts)
    rows = words.rows()
    hashes = hash_strings(words.vocabulary)[words.codes]
    bucket_indices = rows * _WORD_SLOTS + (hashes % _WORD_SLOTS).astype(np.int64)
    word_counts = np.bincount(
        bucket_indices, minlength=len(texts) * _WORD_SLOTS
    ).reshape(len(texts), _WORD_SLOTS)

    n_distinct_words, max_word_counts = _count_distinct_per_row(
        rows, hashes, len(texts)
    )
    n_distinct_bigrams, _ = _count_distinct_per_row(
        rows, 3 * hashes + np.roll(hashes, 1) * ~run_start_mask(rows), len(texts)
    )
    diversity = (
        np.column_stack([n_distinct_words, max_word_counts, n_distinct_bigrams])
        / np.maximum(np.diff(words.offsets), 1)[:, None]
    )
    distributions = _sqrt_normalize(byte_counts[:, :_BYTE_SLOTS]), _sqrt_normalize(
        word_counts
    )
    return _quantize_to_uint8(
        np.hstack(
            [
                *distributions,
                diversity,
                _text_statistics(texts),
                _keyword_indicators(words, keyword_groups),
            ]
        )
    )


def extract_metadata_features(texts: pa.Array, tag_hashes: np.ndarray) -> np.ndarray:
    """One-hot encode a page's tags (such as source and language), byte count, line count and mean line length."""
    n_bytes = pc.binary_length(texts).to_numpy() + 1.0
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1.0
    size_features = [
        np.log2(n_bytes),
        np.log2(n_lines),
        1.5 * np.log2(n_bytes / n_lines),
    ]
    return _quantize_to_uint8(
        _one_hot_encode(size_features, tag_hashes % _TAG_SLOTS, _TAG_SLOTS)
    )
