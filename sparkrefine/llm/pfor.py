"""Patched frame-of-reference (PFOR) codec for blocks of 128 unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block is a sequence of little-endian 32-bit words:

    minimum             the smallest value, which is subtracted from every value
    width | count << 8  the bit width and the number of exceptions
    4 * width words     the low ``width`` bits of each value, least significant bit first
    count words         one per exception (a value wider than ``width``): position | high bits << 7
"""

import numpy as np

from sparkrefine.llm.words import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
WORD_DTYPE = np.dtype("<u4")

_HEADER_WORDS, _POSITION_BITS = 2, 7


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words, one lane at a time, vectorized across groups."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & np.uint32(2**width - 1)
    words = np.zeros((width, lanes.shape[1]), np.uint32)
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 32)
        words[word_idx] |= lane << shift
        if shift + width > 32:
            words[word_idx + 1] |= lane >> (32 - shift)
    return words.T.reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_idx in range(32):
        word_idx, shift = divmod(lane_idx * width, 32)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + width > 32:
            lanes[lane_idx] |= words[word_idx + 1] << (32 - shift)
    return (lanes & np.uint32(2**width - 1)).T.reshape(len(packed), BLOCK_SIZE)


def _group_by_bit_width(starts: np.ndarray, widths: np.ndarray):
    """Yield each distinct nonzero bit width with the indices of its blocks and of their packed words."""
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        yield width, block_indices, starts[
            block_indices, None
        ] + _HEADER_WORDS + np.arange(4 * width)


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as PFOR blocks, returning the encoded words and each block's length in words.

    Each block's bit width is chosen to fit its value at ``percentile``. The last block is padded with the last value.
    """
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    percentile_value = sorted_blocks[
        :, max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    ]
    min_width = _bit_length(sorted_blocks[:, -1] - minimum) - (32 - _POSITION_BITS)
    widths = np.maximum(_bit_length(percentile_value - minimum), min_width)

    blocks -= minimum[:, None]
    exception_blocks, positions = np.divmod(
        np.flatnonzero(blocks > (2**widths - 1).astype(np.uint32)[:, None]), BLOCK_SIZE
    )
    exception_counts = np.bincount(exception_blocks, minlength=len(blocks))
    lengths = _HEADER_WORDS + 4 * widths + exception_counts
    offsets = lengths_to_offsets(lengths)

    starts = offsets[:-1]
    words = np.empty(offsets[-1], WORD_DTYPE)
    words[starts], words[starts + 1] = minimum, widths | exception_counts << 8
    for width, block_indices, word_indices in _group_by_bit_width(starts, widths):
        words[word_indices] = _pack_bits(blocks[block_indices], width)
    high_bits = blocks[exception_blocks, positions] >> widths[exception_blocks]
    words[concat_ranges(offsets[1:] - exception_counts, exception_counts)] = (
        positions | high_bits << _POSITION_BITS
    )
    return words, lengths


def decode(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the word offsets ``starts`` into a flat array of values."""
    exception_counts, widths = np.divmod(words[starts + 1].astype(np.int64), 2**8)
    blocks = np.zeros((len(starts), BLOCK_SIZE), WORD_DTYPE)
    for width, block_indices, word_indices in _group_by_bit_width(starts, widths):
        blocks[block_indices] = _unpack_bits(words[word_indices], width)

    exception_blocks = np.repeat(np.arange(len(starts)), exception_counts)
    high_bits, positions = np.divmod(
        words[concat_ranges(starts + _HEADER_WORDS + 4 * widths, exception_counts)],
        2**_POSITION_BITS,
    )
    blocks[exception_blocks, positions] |= (
        high_bits << widths[exception_blocks]
    ).astype(np.uint32)
    blocks += words[starts, None]
    return blocks.ravel()
