"""Executor-side tokenizers, loaded once per worker from a file that only needs to exist on the driver."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkrefine.llm.words import (
    to_list_array,
    slice_by_size,
    flatten_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

Built = TypeVar("Built")

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 2**16
_WORDS_PER_CALL = 64
_MAX_CACHE_BYTES = 64 * 2**20


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Built], path: str
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a getter that calls ``factory`` on it once per Python worker.

    Workers reuse broadcast values across tasks, so the result is cached inside the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["file"])
        return broadcast.value["built"]

    return get_or_create


class TokenBoundaries(NamedTuple):
    """A text's token count, with the position of each stable token boundary and the number of tokens before it."""

    n_tokens: int
    positions: np.ndarray
    tokens_before: np.ndarray


class JsonEncoder:
    """Encoder for a ``tokenizers`` JSON file, without added special tokens, truncation or padding."""

    def __init__(self, file: bytes):
        # Spark already runs a task on each core; the library's own threads would only contend with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding in small batches because ``Encoding`` objects are large."""
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self.encode(texts).value_lengths().to_numpy()

    def boundaries(self, text: str) -> TokenBoundaries:
        """Return the stable token boundaries, which are the starts of pre-tokens.

        No token spans two pre-tokens, and two scans that reach the same boundary tokenize the rest identically.
        """
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        indices = np.flatnonzero(np.diff(np.array(encoding.word_ids, float)) > 0) + 1
        return TokenBoundaries(
            len(encoding),
            np.array(encoding.offsets, int).reshape(-1, 2)[indices - 1, 1],
            indices,
        )


class CachedWordEncoder(JsonEncoder):
    """Caching encoder for tokenizers that drop whitespace, where a text's ids are the concatenated ids of its words.

    Each distinct word is tokenized once and cached, which is several times faster. When the cache is full, the newer
    half is evicted, because common words tend to be seen first.
    """

    _PROBE = " It's  a\ttest,\r\n12.5\x0bÉTÉ\x0ćx (ΟΔΟΣ) "

    def __init__(self, file: bytes):
        super().__init__(file)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        probe = pa.array([self._PROBE])
        if self.encode(probe) != super().encode(probe):
            raise ValueError("this tokenizer does not encode a text word by word")

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in short lines to amortize per-call overhead, then map tokens back to words by offset."""
        ids = []
        token_starts = []
        counts = []
        word_list = words.to_pylist()
        for batch_start in range(0, len(word_list), _WORDS_PER_CALL):
            line = " ".join(word_list[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [start for start, _ in encoding.offsets]
            counts.append(len(encoding))
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        positions = np.repeat(word_starts[:-1:_WORDS_PER_CALL], counts) + token_starts
        return to_list_array(
            np.array(ids, np.uint32), np.searchsorted(positions, word_starts)
        )

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word in ``vocabulary``, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        matches = pc.index_in(self._words, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(vocabulary.take(misses))]
        )
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words = split_words(texts)
        ids, lengths = flatten_list_array(
            self._look_up(words.vocabulary.cast(pa.large_string()))
        )
        starts = lengths_to_offsets(lengths)[words.codes]
        lengths = lengths[words.codes]
        return to_list_array(
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece model, without BOS and EOS tokens."""

    def __init__(self, file: bytes):
        self._model = SentencePieceProcessor(model_proto=file)
        ids = range(self._model.get_piece_size())
        special_mask = [
            self._model.is_byte(i)
            or self._model.is_control(i)
            or self._model.is_unknown(i)
            for i in ids
        ]
        pieces = [
            "\0" if is_special else self._model.id_to_piece(i)
            for i, is_special in zip(ids, special_mask)
        ]
        self._first, self._last = (
            np.array([ord(piece[end]) for piece in pieces]) for end in (0, -1)
        )
        self._joinable = np.unique(
            [
                ord(a) << 21 | ord(b)
                for piece in pieces
                for a, b in zip(piece, piece[1:])
            ]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.array(
            [len(self._model.encode(text)) for text in texts.to_pylist()], np.int64
        )

    def boundaries(self, text: str) -> TokenBoundaries:
        """Return the stable token boundaries: those whose two adjacent characters are not a bigram in any piece.

        No token can span such a boundary regardless of context, so its two sides are encoded independently.
        """
        encoding = self._model.encode(text, out_type="offset_mapping")
        ids = np.array(encoding["ids"], int)
        spans = np.array(encoding["offsets"], int).reshape(-1, 2)
        ends_character = spans[:-1, 1] > spans[:-1, 0]
        is_stable = ends_character & ~np.isin(
            self._last[ids[:-1]] << 21 | self._first[ids[1:]], self._joinable
        )
        indices = np.flatnonzero(is_stable) + 1
        return TokenBoundaries(len(ids), spans[indices, 0], indices)
