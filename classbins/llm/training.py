"""Shared training utilities: bounded sampling of labelled texts and sparse logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from classbins.functions.values import named
from classbins.llm.frames import text_or_empty
from classbins.plans.storage import store

_MAX_NEWTON_STEPS = 30
_MAX_DESCENT_SWEEPS = 50
_BLOCK_ROWS = 2_048
_TOLERANCE = 1e-4


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Materialize ``id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    Selects the ids with the smallest hashes, so the sample does not depend on row order. Null
    labels and ids are ignored. Rows are deduplicated by id, keeping the maximum label and text,
    and then by text, keeping the maximum label, so the model does not overfit to repeated texts.
    """
    texts_df = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    sampled_labels_df = (
        labels.select(named(id_col).alias("id"), named(label_col).alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "id")
    deduped_by_id_df = labelled_df.groupBy("id", "label").agg(
        F.max("text").alias("text")
    )
    deduped_df = deduped_by_id_df.groupBy("text").agg(
        F.min("id").alias("id"), F.max("label").alias("label")
    )
    return store(deduped_df, columnar=True).table


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, lasso: float, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize summed log loss + lasso |w| + ridge w^2 / 2.

    Uses proximal Newton steps, each solved by coordinate descent (Friedman, Hastie and Tibshirani,
    2010). If either class is absent, the weights are 0 and the intercept is the smoothed log-odds
    of the positive class.
    """
    num_features = features.shape[1]
    coefs = np.zeros(num_features + 1)
    coefs[0] = np.log((is_positive.sum() + 0.5) / ((~is_positive).sum() + 0.5))
    if is_positive.all() or not is_positive.any():
        return float(coefs[0]), coefs[1:]
    penalty_mask = np.arange(num_features + 1) > 0

    def compute_margins(beta: np.ndarray) -> np.ndarray:
        return beta[0] + features @ beta[1:].astype(features.dtype)

    def compute_cost(beta: np.ndarray) -> float:
        loss = np.logaddexp(
            0, np.where(is_positive, -1, 1) * compute_margins(beta)
        ).sum()
        return loss + lasso * np.abs(beta[1:]).sum() + ridge * (beta[1:] @ beta[1:]) / 2

    for _ in range(_MAX_NEWTON_STEPS):
        gradient, hessian = _gradient_and_hessian(
            features, is_positive, sigmoid(compute_margins(coefs))
        )
        gradient += ridge * penalty_mask * coefs
        hessian += np.diag(ridge * penalty_mask + 1e-9)
        step = (
            _coordinate_descent(coefs, gradient, hessian, lasso * penalty_mask) - coefs
        )
        prev_cost = compute_cost(coefs)
        while (
            compute_cost(coefs + step) > prev_cost and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        coefs += step
        if prev_cost - compute_cost(coefs) < _TOLERANCE * prev_cost:
            break
    return float(coefs[0]), coefs[1:]


def _gradient_and_hessian(
    features: np.ndarray, is_positive: np.ndarray, probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the log loss, with the intercept at index 0."""
    num_coefs = features.shape[1] + 1
    gradient = np.zeros(num_coefs)
    hessian = np.zeros((num_coefs, num_coefs))
    for start in range(0, len(features), _BLOCK_ROWS):
        rows = slice(start, start + _BLOCK_ROWS)
        block = np.insert(features[rows], 0, 1, axis=1).astype(np.float64)
        gradient += (probabilities[rows] - is_positive[rows]) @ block
        block *= np.sqrt(probabilities[rows] * (1 - probabilities[rows]))[:, None]
        hessian += block.T @ block
    return gradient, hessian


def _coordinate_descent(
    initial_coefs: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Minimize the quadratic approximation around ``initial_coefs`` plus the lasso penalty."""
    coefs = initial_coefs.copy()
    current_gradient = gradient.copy()
    for _ in range(_MAX_DESCENT_SWEEPS):
        prev_coefs = coefs.copy()
        for index in np.flatnonzero((coefs != 0) | (np.abs(current_gradient) > lasso)):
            rho = hessian[index, index] * coefs[index] - current_gradient[index]
            new_coef = (
                np.sign(rho) * max(abs(rho) - lasso[index], 0) / hessian[index, index]
            )
            current_gradient += hessian[index] * (new_coef - coefs[index])
            coefs[index] = new_coef
        if np.abs(coefs - prev_coefs).max() < _TOLERANCE:
            break
    return coefs
