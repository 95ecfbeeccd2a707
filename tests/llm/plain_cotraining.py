"""In-memory reference implementation of co-training: weighted least squares, calibrated by coordinate descent."""

import numpy as np

OTHER_VIEW = {"content": "metadata", "metadata": "content"}


def _sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def _calibrate_log_odds(margins, targets, is_held_out, prior_mean):
    """Return log-odds from a logistic regression with a Gaussian prior, where only the intercept may be negative."""
    features = np.column_stack([*margins, np.ones(len(targets))])
    held_out = features[is_held_out]
    labels = targets[is_held_out] > 0
    weights = np.array(prior_mean)
    previous = np.inf
    while np.abs(weights - previous).max() > 1e-11:
        previous = weights.copy()
        for i, column in enumerate(held_out.T):
            gradient = (
                column @ (_sigmoid(held_out @ weights) - labels)
                + weights[i]
                - prior_mean[i]
            )
            weights[i] -= gradient / (column @ column / 4 + 1)
            weights[:-1] = np.maximum(weights[:-1], 0)
    return features @ weights


def scores(views, targets, is_held_out, n_rounds=3):
    """Return blended and per-view probabilities, given each view's byte features and targets of -1, 0 (unlabelled) or 1."""
    logits = dict.fromkeys(views, np.zeros(len(targets)))
    for _ in range(1 + n_rounds):
        updated_logits = {}
        for name, view in views.items():
            features = np.column_stack([view / 255, np.ones(len(view))])
            other_logits = logits[OTHER_VIEW[name]]
            confidence = _sigmoid(
                np.minimum(
                    np.abs(other_logits),
                    np.sign(other_logits) * (other_logits + logits[name]),
                )
            )
            sample_weights = np.where(
                targets != 0, ~is_held_out, 0.3 * (confidence > 0.97)
            )
            labels = np.where(targets != 0, targets, np.sign(other_logits))
            weighted = features.T * sample_weights
            coefficients = np.linalg.solve(
                weighted @ features + 0.1 * np.eye(len(weighted)), weighted @ labels
            )
            updated_logits[name] = _calibrate_log_odds(
                [features @ coefficients], targets, is_held_out, [3.0, 0.0]
            )
        logits = updated_logits
    blended = _calibrate_log_odds(
        logits.values(), targets, is_held_out, [1.5, 0.3, 0.0]
    )
    return _sigmoid(np.column_stack([blended, *logits.values()]))
