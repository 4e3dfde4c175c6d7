"""Dense NumPy reference implementations for validating the models on small inputs."""

import re
from collections.abc import Sequence

import numpy as np


def optimal_probabilities(
    features: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return probabilities for all rows from a class-balanced, L2-penalised logistic regression.

    The model is fitted with Newton's method on the rows selected by `train_mask`.
    """
    design = np.c_[features, np.ones(len(features))]
    x_train = design[train_mask]
    y_train = labels[train_mask].astype(int)
    weights = len(y_train) / (2 * np.bincount(y_train))[y_train]
    penalty = np.r_[np.ones(features.shape[1]), 0]
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-x_train @ beta))
        gradient = x_train.T @ (weights * (probs - y_train)) + penalty * beta
        if np.abs(gradient).max() < 1e-8:
            return 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve(
            x_train.T * (weights * probs * (1 - probs)) @ x_train + np.diag(penalty),
            gradient,
        )
    raise AssertionError("Newton's method did not converge")


def count_matrix(texts: Sequence[str | None], train_mask: np.ndarray) -> np.ndarray:
    tokenized = [re.findall(r"\w\w+", (text or "").lower()) for text in texts]
    vocabulary = sorted(
        {
            term
            for terms, is_train in zip(tokenized, train_mask)
            if is_train
            for term in terms
        }
    )
    return np.array(
        [[terms.count(term) for term in vocabulary] for terms in tokenized], float
    )


def tfidf_matrix(texts: Sequence[str | None], train_mask: np.ndarray) -> np.ndarray:
    counts = count_matrix(texts, train_mask)
    tfidf = counts * (
        np.log((1 + train_mask.sum()) / (1 + (counts[train_mask] > 0).sum(axis=0))) + 1
    )
    return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-12)


def scaled(features: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    return (features - features[train_mask].mean(axis=0)) / features[train_mask].std(
        axis=0
    )


def macro_f1(y_true: Sequence[int], y_pred: Sequence[float]) -> float:
    y_true, y_pred = np.array(y_true), np.array(y_pred)
    numerators = [2 * np.sum((y_true == label) & (y_pred == label)) for label in (0, 1)]
    return np.mean(
        [
            numerators[label] / (np.sum(y_true == label) + np.sum(y_pred == label))
            for label in (0, 1)
        ]
    )
