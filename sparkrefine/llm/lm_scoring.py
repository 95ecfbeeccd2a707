"""Score documents with an n-gram language model trained on the corpus and represented as a weighted backoff automaton.

The model keeps every n-gram of every training document, so it grows with the corpus and is never held on one machine:

1. The texts are tokenized once and materialized in slices of a few megabytes.
2. For each n-gram length, the per-slice counts are summed over the corpus by :mod:`sparkrefine.llm.totals`.
3. Jelinek-Mercer smoothing is applied. A context's interpolation weight depends on its length and frequency, and is
   fitted by leave-one-out estimation on the training tokens.
4. Each slice builds only the states and arcs reachable from its own texts, and traverses them once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from sparkrefine.llm.automaton import (
    BEGIN,
    BackoffAutomaton,
    TokenSequence,
    build_ngrams,
    tokenise,
)
from sparkrefine.llm.documents import text_or_empty
from sparkrefine.llm.totals import (
    KeyCounts,
    group_by_address,
    packed,
    sum_by_key,
    extract_totals,
    unpacked,
)
from sparkrefine.llm.words import to_list_array, stable_argsort, slice_text_batches
from sparkrefine.operators.relational import union_strict
from sparkrefine.workspace import materialize, table_lifetime

_SLICE_SCHEMA = "doc_id array<long>, held_out array<boolean>, hashes binary, codes binary, n_tokens long, n_training long"
_EVIDENCE_SCHEMA = "length long, band long, ratio double, weight double"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Contexts are binned into bands by log2 of their count. Probability ratios are binned in log2 steps of 0.5.
_N_BANDS, _N_RATIOS = 64, 256


def _band(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _tokenise_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        tokens = tokenise(batch["text"])
        doc_lengths = np.diff(tokens.starts(), append=len(tokens.codes)) - 1
        yield pa.record_batch(
            {
                **{
                    name: to_list_array(batch[name], [0, len(batch)])
                    for name in ("doc_id", "held_out")
                },
                "hashes": [tokens.hashes.tobytes()],
                "codes": [packed(tokens.codes)],
                "n_tokens": [doc_lengths.sum()],
                "n_training": [
                    doc_lengths[~batch["held_out"].to_numpy(zero_copy_only=False)].sum()
                ],
            }
        )


class _NGramSlice:
    """A materialized slice of tokenized documents, with its n-grams up to a given order."""

    def __init__(self, row: dict, order: int):
        self.row = row
        self.tokens = TokenSequence(
            np.frombuffer(row["hashes"], np.uint64), unpacked(row["codes"])
        )
        self.levels = build_ngrams(self.tokens, order)
        self.is_training = ~np.repeat(
            row["held_out"],
            np.diff(self.tokens.starts(), append=len(self.tokens.codes)),
        )

    def tally(self) -> KeyCounts:
        """Return the highest-order n-grams with their counts in this slice's training documents."""
        top_level = self.levels[-1]
        hash_order = stable_argsort(top_level.hashes)
        return KeyCounts(
            top_level.hashes[hash_order], top_level.count(self.is_training)[hash_order]
        )

    def corpus_counts(self, totals: pa.Table) -> list[np.ndarray]:
        """Return the counts of this slice's n-grams across all training documents, one array per length.

        Each count is capped at the counts of the n-gram's context and suffix, which a hash collision could otherwise
        make it exceed.
        """
        counts = [np.zeros(len(level.words), np.int64) for level in self.levels]
        for length, (level, count) in enumerate(zip(self.levels, counts), 1):
            if len(count):
                count[stable_argsort(level.hashes)] = extract_totals(
                    totals.filter(pc.field("length") == length)
                )
            if length > 1:
                lower_order_counts = counts[length - 2]
                np.minimum(
                    count,
                    np.minimum(
                        lower_order_counts[level.contexts],
                        lower_order_counts[level.suffixes],
                    ),
                    out=count,
                )
        return counts


def _count_ngrams(row: dict, length: int) -> KeyCounts:
    return _NGramSlice(row, length).tally()


def _compute_leave_one_out_evidence(
    own: _NGramSlice, counts: list[np.ndarray], n_training: int
) -> pa.Table:
    """Build a histogram of the slice's training tokens by n-gram length, context band and probability ``ratio``.

    ``ratio`` is a token's leave-one-out probability given its context, divided by that given the context's suffix.
    The single row of length 1 instead holds the slice's contribution to the vocabulary size, in which each occurrence
    of a token counts as the reciprocal of its corpus count.
    """
    vocab_fractions = own.levels[0].count(
        own.is_training & (own.tokens.codes != BEGIN)
    ) / np.maximum(counts[0], 1)
    tables = [
        pa.table(
            {
                "length": [1],
                "band": [0],
                "ratio": [0.0],
                "weight": [vocab_fractions.sum()],
            }
        )
    ]
    lower_order_probs = (counts[0] - 1) / max(n_training - 1, 1)
    for length, level in enumerate(own.levels[1:], 2):
        n_others = counts[length - 1] - 1
        n_context = counts[length - 2][level.contexts] - 1
        probs = n_others / np.maximum(n_context, 1)
        ratio_bins = np.zeros(len(n_others), np.int64)
        is_repeated = n_others > 0
        ratio_bins[is_repeated] = (
            np.rint(
                2
                * np.log2(
                    probs[is_repeated] / lower_order_probs[level.suffixes[is_repeated]]
                )
            )
            + _N_RATIOS // 2
        )
        weights = np.bincount(
            _band(n_context) * _N_RATIOS + ratio_bins,
            level.count(own.is_training) * (n_context > 0),
        )
        bands, ratio_bins = np.divmod(np.flatnonzero(weights), _N_RATIOS)
        ratios = np.where(ratio_bins > 0, 2.0 ** ((ratio_bins - _N_RATIOS // 2) / 2), 0)
        histogram = {
            "band": bands,
            "ratio": ratios,
            "weight": weights[weights > 0].astype(float),
        }
        tables.append(pa.table({"length": np.full(len(bands), length), **histogram}))
        lower_order_probs = probs
    return pa.concat_tables(tables)


@dataclass(frozen=True)
class Smoothing:
    """All model parameters except the n-gram counts.

    ``trust[n - 1, b]`` is the interpolation weight of a context of n tokens whose count has bit length b.
    """

    n_training: int
    n_distinct: int
    pseudo_count: float
    trust: np.ndarray

    @classmethod
    def fit(
        cls, evidence: pa.Table, order: int, n_training: int, pseudo_count: float
    ) -> "Smoothing":
        """Fit each interpolation weight by maximizing the leave-one-out likelihood, with a Beta(2, 2) prior.

        The evidence has at most 16,384 bins per length, regardless of corpus size. The likelihood is concave in each
        weight, so bisection finds its maximum.
        """
        lengths, bands, ratios, weights = (
            column.to_numpy() for column in evidence.sort_by("ratio").columns
        )
        indices = (lengths - 1) * _N_BANDS + bands
        low = np.zeros(order * _N_BANDS)
        high = np.ones(order * _N_BANDS)
        for _ in range(50):
            lambdas = (low + high) / 2
            gradients = np.bincount(
                indices,
                weights * (ratios - 1) / (1 + lambdas[indices] * (ratios - 1)),
                len(lambdas),
            )
            is_increasing = gradients + 1 / lambdas - 1 / (1 - lambdas) > 0
            low = np.where(is_increasing, lambdas, low)
            high = np.where(is_increasing, high, lambdas)
        return cls(
            n_training,
            round(weights[lengths == 1].sum()),
            pseudo_count,
            lambdas.reshape(order, -1)[1:],
        )

    def score(self, own: _NGramSlice, counts: list[np.ndarray]) -> pa.Table:
        """Score the documents in a slice."""
        unigram_probs = (counts[0] + self.pseudo_count) / (
            self.n_training + self.pseudo_count * (self.n_distinct + 1)
        )
        lambdas = [
            band_lambdas[_band(count)]
            for band_lambdas, count in zip(self.trust, counts)
        ]
        codes = own.tokens.codes
        sum_by_text = own.tokens.sum_by_text
        return pa.table(
            {
                "doc_id": pa.array(own.row["doc_id"], pa.int64()),
                "held_out": own.row["held_out"],
                "n_tokens": sum_by_text(np.ones(len(codes), np.int64)),
                "n_known": sum_by_text(np.sign(counts[0])[codes]),
                "train_tokens": np.full(len(own.row["doc_id"]), self.n_training),
                "base_score": sum_by_text(np.log10(unigram_probs)[codes]),
                "score": sum_by_text(
                    BackoffAutomaton(
                        own.levels, counts, unigram_probs, lambdas
                    ).traverse()
                ),
            }
        )


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, pseudo_count: float = 0.1
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows. To score another corpus, add it as held out.

    Tokens are the words, with A-Z lowercased, followed by an end-of-text token. Each row gets ``doc_id, held_out,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of its text: ``score``
    from n-grams of up to ``order`` tokens, with its ``perplexity``, and ``base_score`` from the unigram model at the
    automaton's root. The unigram model adds ``pseudo_count`` to each seen token and to one out-of-vocabulary token.

    A null or empty text has only the end-of-text token. Every row is counted and scored regardless of its id, including
    duplicates; a null ``held_out`` is treated as true. Without training rows all scores are 0, and empty input returns
    no rows. Other columns are ignored. N-grams are compared by 64-bit hashes.
    """
    if order < 1 or pseudo_count <= 0:
        raise ValueError("the order is at least 1, and the pseudo-count above 0")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), coalesce(held_out, lit(True)), text_or_empty()
    )
    with table_lifetime(spark, "lm-scores") as keep:
        slices = texts.toDF("doc_id", "held_out", "text").mapInArrow(
            _tokenise_slices, _SLICE_SCHEMA
        )
        slices = materialize(
            slices.withColumn("address", monotonically_increasing_id()), "token-slices"
        )
        n_tokens, n_training = (
            total or 0
            for total in slices.agg(F.sum("n_tokens"), F.sum("n_training")).first()
        )

        def aggregate_ngram_counts(length: int) -> DataFrame:
            """Count n-grams of one length, so its intermediate data is freed from disk before the next is shuffled."""
            with table_lifetime(spark, "gram-counts") as keep_counts:
                totals = keep_counts(
                    sum_by_key(slices, partial(_count_ngrams, length=length), n_tokens)
                )
            return totals.withColumn("length", lit(length))

        grouped_totals = group_by_address(
            union_strict(
                [aggregate_ngram_counts(length) for length in range(1, order + 1)]
            ),
            n_tokens,
        )

        def map_slices(
            func: Callable[[_NGramSlice, list[np.ndarray]], pa.Table], schema: str
        ) -> DataFrame:
            def process_slice(slice_table: pa.Table, totals: pa.Table) -> pa.Table:
                ngram_slice = _NGramSlice(slice_table.to_pylist()[0], order)
                return func(ngram_slice, ngram_slice.corpus_counts(totals))

            return (
                group_by_address(slices, n_tokens)
                .cogroup(grouped_totals)
                .applyInArrow(process_slice, schema)
            )

        evidence = map_slices(
            partial(_compute_leave_one_out_evidence, n_training=n_training),
            _EVIDENCE_SCHEMA,
        )
        # Materializing the histogram releases the upstream shuffle, which holds every slice.
        histogram = materialize(
            evidence.groupBy("length", "band", "ratio").agg(
                F.sum("weight").alias("weight")
            ),
            "cells",
        )
        scores = keep(
            map_slices(
                Smoothing.fit(
                    histogram.toArrow(), order, n_training, pseudo_count
                ).score,
                _SCORES_SCHEMA,
            )
        )
    return scores.withColumn(
        "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
    )
