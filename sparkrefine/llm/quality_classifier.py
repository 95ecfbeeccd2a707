"""Semi-supervised quality classifier that learns from few labels by co-training (Blum and Mitchell, COLT 1998).

One linear classifier uses content features and the other uses metadata features. In each round, unlabelled documents
that one view classifies with high confidence become pseudo-labelled examples for the other. Both are least-squares
classifiers, so a single pass that aggregates a small moment matrix over all documents refits them exactly. A holdout
set is used to calibrate each view and to fit the weights that blend them into the final score.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    btrim,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    signum,
    transform,
    xxhash64,
)

from sparkrefine.llm.documents import WORD_PATTERN, text_or_empty
from sparkrefine.llm.views import (
    KeywordGroups,
    extract_content_features,
    extract_metadata_features,
)
from sparkrefine.llm.words import flatten_list_array, slice_text_batches
from sparkrefine.operators.relational import lookup
from sparkrefine.workspace import interim_tables, materialize

VIEWS = ("content", "metadata")
TAG_COLUMNS = ("source", "lang")

_TEACHER_VIEW = {"content": "metadata", "metadata": "content"}
_HOLDOUT_MODULUS = 5
_RIDGE_PENALTY = 0.1

# Each task emits about 1 MB of partial sums regardless of input size, so partitions hold up to this many examples.
_EXAMPLES_PER_TASK = 2**20

# A word is a keyword if its Yates-corrected chi-squared statistic exceeds this critical value (p = 1e-5).
_KEYWORD_SIGNIFICANCE_THRESHOLD = 19.5

# Prior means, which dominate on a small holdout set: a margin of 1 is fairly confident, and content has most weight.
_USUAL_SCALE = (3.0, 0.0)
_USUAL_BLEND = (1.5, 0.3, 0.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _add_intercept(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([*columns, np.ones(len(columns[0]))])


def _build_feature_matrices(
    examples: pa.RecordBatch | pa.Table, feature_dims: Mapping[str, int]
) -> dict[str, np.ndarray]:
    """Return a feature matrix for each view, with one row per example."""
    raw = {
        view: np.frombuffer(b"".join(examples[view].to_pylist()), np.uint8)
        for view in VIEWS
    }
    return {
        view: _add_intercept(raw[view].reshape(len(examples), feature_dims[view]) / 255)
        for view in VIEWS
    }


def _logistic_loss(
    inputs: np.ndarray, targets: np.ndarray, usual: Sequence[float], weights: np.ndarray
) -> float:
    return (
        np.logaddexp(0, -targets * (inputs @ weights)).sum()
        + ((weights - usual) ** 2).sum() / 2
    )


def _fit_logistic(
    inputs: np.ndarray, targets: np.ndarray, usual: Sequence[float]
) -> np.ndarray:
    """Fit logistic regression to targets of -1 and 1, using a unit-variance Gaussian prior with mean ``usual``."""
    weights = np.array(usual)
    loss = partial(_logistic_loss, inputs, targets, usual)
    for _ in range(50):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - (targets > 0)) + weights - usual
        step = np.linalg.solve(
            (inputs.T * probs * (1 - probs)) @ inputs + np.eye(len(usual)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _fit_nonnegative_logistic(
    inputs: np.ndarray, targets: np.ndarray, usual: Sequence[float]
) -> np.ndarray:
    """Fit as in :func:`_fit_logistic`, but constrain all weights except the intercept to be non-negative.

    This ensures that a higher score from a view never lowers the result. The constrained optimum is an unconstrained
    fit with some weights fixed at zero, so every such active set is tried.
    """
    candidates = []
    for is_free in product([True, False], repeat=len(usual) - 1):
        weights, free_mask = np.zeros(len(usual)), np.array([*is_free, True])
        weights[free_mask] = _fit_logistic(
            inputs[:, free_mask], targets, np.array(usual)[free_mask]
        )
        candidates += [weights] if (weights[:-1] >= 0).all() else []
    return min(
        candidates, key=lambda weights: _logistic_loss(inputs, targets, usual, weights)
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-view weights that yield calibrated log-odds, blend weights and pseudo-label counts."""

    weights: dict[str, np.ndarray]
    blend: np.ndarray
    n_pseudo_labels: dict[str, int]

    def probabilities(
        self, inputs: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the blended and per-view probabilities of the positive class."""
        log_odds = {view: inputs[view] @ self.weights[view] for view in VIEWS}
        blended = _add_intercept(*log_odds.values()) @ self.blend
        return _sigmoid(blended).round(6), {
            view: _sigmoid(logits).round(6) for view, logits in log_odds.items()
        }

    def score(
        self,
        features: DataFrame,
        extra_models: Mapping[str, "QualityModel"] | None = None,
    ) -> DataFrame:
        """Return ``doc_id, quality_score, kept, content_score, metadata_score`` for rows of :func:`extract_features`.

        ``kept`` is true if the score is at least 0.5. Each of ``extra_models`` adds a ``<name>_score`` column.
        """
        extra_models = extra_models or {}

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = _build_feature_matrices(
                    batch,
                    {view: len(coefs) - 1 for view, coefs in self.weights.items()},
                )
                probs, extra_scores = self.probabilities(inputs)
                extra_scores |= {
                    name: model.probabilities(inputs)[0]
                    for name, model in extra_models.items()
                }
                predictions = {
                    "doc_id": batch["doc_id"],
                    "quality_score": probs,
                    "kept": probs >= 0.5,
                }
                yield pa.record_batch(
                    predictions
                    | {f"{name}_score": scores for name, scores in extra_scores.items()}
                )

        extra_fields = ", ".join(
            f"`{name}_score` double" for name in [*VIEWS, *extra_models]
        )
        schema = f"doc_id long, quality_score double, kept boolean, {extra_fields}"
        return features.select("doc_id", *VIEWS).mapInArrow(predict, schema)


def extract_features(
    docs: DataFrame, tags: Sequence[str] = TAG_COLUMNS, cues: KeywordGroups = ()
) -> DataFrame:
    """Return ``doc_id, content, metadata``, with a feature vector for each view computed over the full text.

    ``tags`` lists the page metadata columns, and ``cues`` holds keyword groups from :func:`select_keywords`. Use the
    same values for training and scoring.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tag_hashes = flatten_list_array(batch["tags"])[0].reshape(
                len(batch), len(tags)
            )
            views = {
                "content": extract_content_features(batch["text"], cues),
                "metadata": extract_metadata_features(batch["text"], tag_hashes),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: [*map(bytes, x)] for name, x in views.items()}
            )

    tag_hashes = array(*(xxhash64(lit(name), name) for name in tags)).cast(
        "array<long>"
    )
    pages = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        tag_hashes.alias("tags"),
    )
    return pages.mapInArrow(featurize, "doc_id long, content binary, metadata binary")


def _is_holdout() -> Column:
    return (col("target") != 0) & (pmod(xxhash64("doc_id"), lit(_HOLDOUT_MODULUS)) == 0)


def _targets(labels: DataFrame, label: str) -> DataFrame:
    """Return ``doc_id, target``, where the target is 1 or -1 by majority vote of the id's labels, or 0 for a tie."""
    votes = labels.select(
        col("doc_id").cast("long"), (2 * col(label).cast("double") - 1).alias("vote")
    ).dropna()
    return votes.groupBy("doc_id").agg(signum(F.sum("vote")).alias("target"))


def _sample_labelled(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows. Pre-filtering keeps the total task output near that limit."""
    sample_key = shiftrightunsigned(xxhash64(lit("sample"), "doc_id"), 11) / 2.0**53
    return (
        labelled.filter(sample_key * labelled.count() < max_rows)
        .orderBy(sample_key, *labelled.columns)
        .limit(max_rows)
    )


def select_keywords(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 10_000
) -> KeywordGroups:
    """Select words that predict ``label``, binned into up to five groups by the positive rate of their documents.

    Selection uses a chi-squared test on at most ``max_rows`` labelled documents, excluding the holdout set.
    """
    training = _targets(labels, label).filter((col("target") != 0) & ~_is_holdout())
    sample = _sample_labelled(training, max_rows).toArrow()
    base_rate = float(np.mean(sample["target"].to_numpy() > 0)) if len(sample) else 0.0
    words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    normalized_words = array_distinct(
        transform(words, lambda word: btrim(word, lit(string.punctuation)))
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(docs.sparkSession.createDataFrame(sample)), "doc_id"
    )

    occurrences = texts.select("target", explode(normalized_words).alias("word"))
    word_stats = occurrences.groupBy("word").agg(
        count("*").alias("n"), avg((col("target") + 1) / 2).alias("share")
    )
    deviation = greatest(F.abs(col("share") - base_rate) * col("n") - 0.5, lit(0.0))
    variance = (
        base_rate
        * (1 - base_rate)
        * col("n")
        * greatest(1 - col("n") / len(sample), lit(0.0))
    )
    significant_words = word_stats.filter(
        deviation**2 > _KEYWORD_SIGNIFICANCE_THRESHOLD * variance
    )
    groups = significant_words.groupBy(F.round(4 * col("share"))).agg(
        collect_list("word")
    )
    return [group for _, group in sorted(groups.collect())]


def _partition_examples(examples: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, or more for a large corpus so that failed tasks are cheap to retry."""
    cores = examples.sparkSession.sparkContext.defaultParallelism
    return examples.coalesce(
        max(cores, math.ceil(examples.count() / _EXAMPLES_PER_TASK))
    )


def _compute_moments(
    examples: DataFrame,
    feature_dims: dict[str, int],
    teacher_model: QualityModel | None,
    confidence: float,
    pseudo_weight: float,
) -> dict[str, np.ndarray]:
    """Return each view's weighted Gram matrix over its features, the target and a pseudo-label indicator."""
    logit_threshold = np.log(confidence / (1 - confidence))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            inputs, targets = (
                _build_feature_matrices(batch, feature_dims),
                batch["target"].to_numpy(),
            )
            logits = {
                view: (
                    inputs[view] @ teacher_model.weights[view]
                    if teacher_model
                    else 0 * targets
                )
                for view in VIEWS
            }
            for view, teacher_view in _TEACHER_VIEW.items():
                teacher_logits = logits[teacher_view]
                disagreement = np.maximum(-np.sign(teacher_logits) * logits[view], 0)
                is_pseudo = (targets == 0) & (
                    np.abs(teacher_logits) - disagreement > logit_threshold
                )
                train_mask = is_pseudo | (targets != 0)
                rows = np.column_stack(
                    [
                        inputs[view],
                        np.where(is_pseudo, np.sign(teacher_logits), targets),
                        is_pseudo,
                    ]
                )[train_mask]
                rows[is_pseudo[train_mask], :-1] *= pseudo_weight**0.5
                sums[view] = sums.get(view, 0) + rows.T @ rows
        for view, matrix in sums.items():
            yield pa.record_batch(
                {
                    "view": [view] * len(matrix),
                    "row": np.arange(len(matrix)),
                    "sums": list(matrix),
                }
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = (
            flatten_list_array(partials["sums"])[0]
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return partials[:1].set_column(2, "sums", pa.array([total]))

    schema = "view string, row long, sums array<double>"
    partial_sums = examples.mapInArrow(compute_partial_sums, schema)
    totals = sorted(
        partial_sums.groupBy("view", "row")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    )
    return {
        view: np.array(
            [row.sums for row in totals if row.view == view]
            or np.zeros((n_features + 3, n_features + 3))
        )
        for view, n_features in feature_dims.items()
    }


def _fit_quality_model(
    moments: dict[str, np.ndarray], holdout: pa.Table
) -> QualityModel:
    """Fit each view by ridge regression, calibrate it with Platt scaling, and fit the blend weights."""
    inputs = _build_feature_matrices(
        holdout, {view: len(gram) - 3 for view, gram in moments.items()}
    )
    targets = holdout["target"].to_numpy()
    weights = {}
    for view, gram in moments.items():
        coefs = np.linalg.solve(
            gram[:-2, :-2] + _RIDGE_PENALTY * np.eye(len(gram) - 2), gram[:-2, -2]
        )
        scale, shift = _fit_nonnegative_logistic(
            _add_intercept(inputs[view] @ coefs), targets, _USUAL_SCALE
        )
        weights[view] = np.append(scale * coefs[:-1], scale * coefs[-1] + shift)
    blend = _fit_nonnegative_logistic(
        _add_intercept(*(inputs[view] @ weights[view] for view in VIEWS)),
        targets,
        _USUAL_BLEND,
    )
    return QualityModel(
        weights, blend, {view: round(gram[-1, -1]) for view, gram in moments.items()}
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    exchanges: int = 3,
    confidence: float = 0.97,
    pseudo_weight: float = 0.3,
    max_calibration_rows: int = 10_000,
) -> QualityModel:
    """Train a model on the output of :func:`extract_features` and a table of ``doc_id`` and a 0/1 ``label`` column.

    A view assigns a pseudo-label when its calibrated probability exceeds ``confidence`` even after subtracting any
    opposing log-odds from the other view, so a weak view cannot override a strong one. Pseudo-labelled examples have
    weight ``pseudo_weight`` relative to labelled ones. Pseudo-labels are recomputed in each of the ``exchanges``
    rounds, so earlier errors can be corrected. A fifth of the labels is held out, and at most ``max_calibration_rows``
    of those are used for calibration. All other steps run on the full corpus.

    Multiple labels for one id are resolved by majority vote; a tie, a null label or a null id leaves the document
    unlabelled. With no labels, all scores are 0.5.
    """
    targets = _targets(labels, label)
    with interim_tables(features.sparkSession, "co-training") as persist:
        examples = persist(
            lookup(features.select("doc_id", *VIEWS), targets, ["doc_id"]).na.fill(
                0.0, ["target"]
            )
        )
        holdout = _sample_labelled(
            examples.filter(_is_holdout()), max_calibration_rows
        ).toArrow()
        training = _partition_examples(examples).filter(~_is_holdout())
        example = examples.select(*VIEWS).first()
        model, feature_dims = None, {
            view: len(example[view]) if example else 0 for view in VIEWS
        }
        for _ in range(1 + exchanges):
            model = _fit_quality_model(
                _compute_moments(
                    training, feature_dims, model, confidence, pseudo_weight
                ),
                holdout,
            )
        return model


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    tags: Sequence[str] = TAG_COLUMNS,
    further_labels: Sequence[str] = (),
    max_keyword_rows: int = 10_000,
    **options,
) -> DataFrame:
    """Train on ``quality`` with :func:`co_train` and return :meth:`QualityModel.score` for every row, labelled or not.

    Each of ``further_labels``, such as toxicity, gets its own model and an additional score column. Keywords for each
    label are selected from at most ``max_keyword_rows`` labelled documents.

    Null text is treated as empty, and a null tag as its own value. Ids may be null or duplicated, other columns are
    ignored, and empty input returns no rows. If the labels contain only one class, every document gets that class.
    """
    label_names = ["quality", *further_labels]
    keyword_groups = [
        group
        for name in label_names
        for group in select_keywords(docs, labels, name, max_keyword_rows)
    ]
    features = materialize(
        extract_features(docs, tags, keyword_groups), "document-views"
    )
    models = {name: co_train(features, labels, name, **options) for name in label_names}
    return models.pop("quality").score(features, models)
