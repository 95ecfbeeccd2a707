"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated from the corpus.

The label model follows Dawid and Skene (1979) and is fitted by expectation-maximisation (EM) without labels. Metrics,
aggregation and scoring use only DataFrame functions. Fitting needs only the document count for each vote pattern,
and k rules produce at most 3 ** k patterns.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sparkrefine.functions.arrays import let
from sparkrefine.llm.documents import (
    DOCUMENT_KEYS,
    WHITE_SPACE,
    WORD_PATTERN,
    select_document_keys,
    text_or_empty,
)
from sparkrefine.workspace import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as on be have
    der die das und den von zu mit sich des auf ist nicht ein
    le la les de et un une du en est que qui dans pour
    el los las y del se por con para no su al
""".split()

# Prior probabilities that a rule votes bad, abstains or votes good on a good document. The order is reversed for a
# bad document. The prior has a pseudo-count of one document.
_PRIOR = np.array([0.02, 0.38, 0.6])
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labelling function of SQL predicates over :func:`compute_text_metrics` columns. Abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    QualityRule("odd_marks", "n_odd_marks > 0.25 * n_words"),
    QualityRule("capitals", "n_capitals > 0.4 * word_chars"),
    QualityRule(
        "stop_words", "n_stop_words < 0.04 * n_words", "n_stop_words > 0.1 * n_words"
    ),
    QualityRule(
        "word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words"
    ),
    QualityRule(
        "sentences",
        "n_words > 200 * (n_sentence_ends + 1) OR n_sentence_ends > 0.5 * n_words",
    ),
    QualityRule("repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate trigram. Sorting by hash makes duplicate trigrams adjacent."""

    def hash_trigram(start: Column) -> Column:
        return struct(
            xxhash64(words[start], words[start + 1], words[start + 2]).alias("hash"),
            start.alias("at"),
        )

    def count_covered(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i].hash == sorted_trigrams[i - 1].hash,
        )
        covered = transform(
            duplicate_indices,
            lambda i: array(
                *(sorted_trigrams[j].at + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(covered)))

    trigrams = transform(sequence(lit(0), size(words) - 3), hash_trigram)
    return when(size(words) > 3, let(sort_array(trigrams), count_covered)).otherwise(0)


def compute_text_metrics(docs: DataFrame, with_row: bool = False) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the metrics used by the rules, each computed over the full text.

    If ``with_row`` is set, the input row is also included as the struct column ``row``.
    """
    passthrough_cols = [*DOCUMENT_KEYS, "row"] if with_row else DOCUMENT_KEYS
    words = col("words")
    lines = col("lines")
    marks = col("marks")
    tokenized = select_document_keys(
        docs, text_or_empty().alias("text"), struct("*").alias("row")
    ).select(
        *passthrough_cols,
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
        ).alias("lines"),
        regexp_replace("text", r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(marks, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(marks, lit(r"\P{L}")),
        "n_odd_marks": regexp_count(
            marks, lit(r"""[^\p{L}\p{N}\p{Pd}\p{Pi}\p{Pf}.,;:?'"()]""")
        ),
        "n_sentence_ends": regexp_count(marks, lit("[.!?。]")),
    }
    return tokenized.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior and each rule's class-conditional bad, abstain and good vote rates."""

    rules: Sequence[QualityRule]
    good_share: float
    if_good: np.ndarray
    if_bad: np.ndarray
    has_converged: bool = True

    @classmethod
    def fit(
        cls,
        metrics: DataFrame,
        rules: Sequence[QualityRule] = RULES,
        max_passes: int = 20_000,
    ) -> "LabelModel":
        """Fit the model to the votes on all documents. Warn if EM does not converge in ``max_passes`` iterations."""
        patterns = sorted(metrics.groupBy(_collect_votes(rules)).count().collect())
        vote_indices = (
            np.array([votes for votes, _ in patterns], int).reshape(
                len(patterns), len(rules)
            )
            - BAD
        )
        one_hot_votes = np.eye(3)[vote_indices]
        counts = np.array([count for _, count in patterns], float)

        def estimate_vote_rates(weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
            return (np.tensordot(weights, one_hot_votes, 1) + prior) / (
                weights.sum() + 1
            )

        # Initialize P(good) to 1 for no BAD votes, 0.5 for one and 0 for two or more.
        posteriors = np.maximum(1 - one_hot_votes[:, :, 0].sum(axis=1) / 2, 0)
        for _ in range(max_passes):
            good_counts = counts * posteriors
            bad_counts = counts * (1 - posteriors)
            class_prior = (good_counts.sum() + 1) / (counts.sum() + 2)
            model = cls(
                rules,
                class_prior,
                estimate_vote_rates(good_counts, _PRIOR),
                estimate_vote_rates(bad_counts, _PRIOR[::-1]),
            )
            log_odds = model.prior_log_odds() + np.tensordot(
                one_hot_votes, model.evidence(), 2
            )
            prev_posteriors = posteriors
            posteriors = np.exp(-np.logaddexp(0, -log_odds))
            if np.allclose(prev_posteriors, posteriors, rtol=0, atol=_TOLERANCE):
                return model
        warnings.warn(
            f"the label model has not converged in {max_passes} passes",
            RuntimeWarning,
            stacklevel=2,
        )
        return replace(model, has_converged=False)

    def prior_log_odds(self) -> float:
        """Return the prior log-odds, floored at zero so that rejecting a document requires a ``BAD`` vote."""
        return max(float(np.log(self.good_share / (1 - self.good_share))), 0.0)

    def evidence(self) -> np.ndarray:
        """Return each vote's log-likelihood ratio, clipped to be non-positive for ``BAD`` and non-negative otherwise.

        Without clipping, the model would split a clean corpus into two clusters of good documents.
        """
        return np.clip(
            np.log(self.if_good / self.if_bad), [-np.inf, 0, 0], [0, np.inf, np.inf]
        )

    def accuracies(self) -> Mapping[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint_good = self.good_share * self.if_good
        joint_bad = (1 - self.good_share) * self.if_bad
        correct = joint_good[:, 2] + joint_bad[:, 0]
        incorrect = joint_good[:, 0] + joint_bad[:, 2]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        terms = [
            get(lit(weights), votes[rule_idx] - BAD)
            for rule_idx, weights in enumerate(self.evidence().tolist())
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds()))))


def _collect_votes(rules: Sequence[QualityRule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    with_row: bool = False,
) -> DataFrame:
    """Return :func:`compute_text_metrics` plus ``base_failed``, ``votes``, ``quality_probability`` and ``kept``.

    A text fails the base checks if it has fewer than ``min_words`` words (including null and empty texts) or if more
    than ``max_repeat_percent`` of its words are in duplicate trigrams. Any other text is kept if the label model scores
    it at least ``min_probability``, so one unreliable rule cannot reject it. The result depends on both the text and
    the corpus, since the model is fitted to every input row. Ids may be null or duplicated, other columns are ignored,
    and empty input returns no rows.
    """
    metrics = materialize(compute_text_metrics(docs, with_row), "text-measures")
    model = LabelModel.fit(metrics, rules)
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        metrics.withColumns(
            {
                "base_failed": (col("n_words") < min_words) | is_repetitive,
                "votes": _collect_votes(rules),
            }
        )
        .withColumn("quality_probability", model.probability(col("votes")))
        .withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        )
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the input rows that pass :func:`apply_quality_rules`, unchanged.

    Rows are materialized with their metrics, so the fitted model runs as a filter on a scan and no text is shuffled.
    """
    return (
        apply_quality_rules(docs, with_row=True, **options)
        .filter("kept")
        .select("row.*")
    )
