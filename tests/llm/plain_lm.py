"""Recursive reference implementation of the n-gram language model, using dictionaries instead of an automaton."""

import math
from collections import Counter, defaultdict

from tests.llm.plain import ASCII_LOWER_TABLE, split_words


def _token_contexts(text, order):
    """Return the n-gram ending at each token, up to ``order`` tokens long."""
    tokens = [" begin", *split_words((text or "").translate(ASCII_LOWER_TABLE)), " end"]
    return [
        tuple(tokens[max(stop - order, 0) : stop]) for stop in range(2, len(tokens) + 1)
    ]


def _fit_interpolation_weight(ratios):
    """Fit the weight by expectation-maximisation, with one pseudocount each for the higher and lower order."""
    weight, previous = 0.5, 0
    while abs(weight - previous) > 1e-13:
        expected_count = sum(
            n * weight * ratio / (weight * ratio + 1 - weight)
            for ratio, n in ratios.items()
        )
        weight, previous = (expected_count + 1) / (ratios.total() + 2), weight
    return weight


def scores(rows, order):
    """Yield all of the operator's output columns except perplexity for each (id, text, held_out) row."""
    train_ngrams = (
        ngram
        for _, text, held_out in rows
        if not held_out
        for ngram in _token_contexts(text, order)
    )
    counts = Counter(ngram[i:] for ngram in train_ngrams for i in range(len(ngram)))
    context_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    n_train_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def leave_one_out(ngram):
        return (counts[ngram] - 1) / (context_counts[ngram[:-1]] - 1)

    ratios_by_bucket = defaultdict(Counter)
    for ngram, count in counts.items():
        if len(ngram) > 1 and context_counts[ngram[:-1]] > 1:
            ratio = (
                2
                ** (
                    round(
                        2 * math.log2(leave_one_out(ngram) / leave_one_out(ngram[1:]))
                    )
                    / 2
                )
                if count > 1
                else 0
            )
            ratios_by_bucket[len(ngram), (context_counts[ngram[:-1]] - 1).bit_length()][
                ratio
            ] += count
    weights = {
        bucket: _fit_interpolation_weight(ratios)
        for bucket, ratios in ratios_by_bucket.items()
    }

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (n_train_tokens + 0.1 * (vocab_size + 1))
        if not (context_count := context_counts[ngram[:-1]]):
            return probability(ngram[1:])
        weight = weights.get((len(ngram), context_count.bit_length()), 0.5)
        return weight * counts[ngram] / context_count + (1 - weight) * probability(
            ngram[1:]
        )

    for doc_id, text, held_out in rows:
        ngrams = _token_contexts(text, order)
        unigram_score, score = (
            math.fsum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield doc_id, held_out, len(ngrams), sum(
            ngram[-1:] in counts for ngram in ngrams
        ), n_train_tokens, unigram_score, score
