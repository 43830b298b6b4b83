"""Model pieces against exact computations: Newton's method, brute-force folds, closed forms."""

import math
import warnings

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketeer.operators.folds import fold_allocation, stratified_folds
from bracketeer.schemas import FEATURES


def newton(X, y, C, iters=60):
    """Exact minimiser of 0.5|w|^2 + C * sum(log loss), intercept unpenalised."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    theta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ theta))
        grad = C * Xb.T @ (p - y) + reg @ theta
        hess = C * (Xb.T * (p * (1 - p))) @ Xb + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def _brute_folds(labels, k):
    """Unshuffled stratified K-fold, written out directly."""
    order = sorted(set(labels))
    sorted_labels = sorted(labels)
    folds = [None] * len(labels)
    for lab in order:
        alloc = [sum(1 for j in range(i, len(labels), k) if sorted_labels[j] == lab) for i in range(k)]
        fold_ids = [f for f in range(k) for _ in range(alloc[f])]
        idx = [i for i, v in enumerate(labels) if v == lab]
        for i, f in zip(idx, fold_ids):
            folds[i] = f
    return folds


@pytest.mark.parametrize("n1,n0", [(7, 13), (23, 11), (5, 5), (1, 9)])
def test_stratified_folds_match_brute_force(spark, n1, n0):
    rng = np.random.default_rng(n1 * 100 + n0)
    labels = [1.0] * n1 + [0.0] * n0
    rng.shuffle(labels)
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "pos long, Result double")
    got = {r.pos: r.Fold for r in stratified_folds(df.repartition(3), "Result", ["pos"], 5).collect()}
    assert [got[i] for i in range(len(labels))] == _brute_folds(labels, 5)


def test_fold_allocation_matches_positions():
    assert fold_allocation([13, 7], 5) == [[3, 3, 3, 2, 2], [1, 1, 1, 2, 2]]


def exact_model(X, y, C):
    theta = newton(X, y, C)
    return theta[:-1], lambda Z: 1 / (1 + np.exp(-(Z @ theta[:-1] + theta[-1])))


@pytest.fixture(scope="module")
def rows_with_gaps(spark):
    """Made-up training and prediction rows; the last feature has no value in training, some others have gaps."""
    rng = np.random.default_rng(3)
    X = rng.uniform(0, 9, (120, len(FEATURES)))
    y = (X[:, 0] + rng.normal(0, 2, 120) > X[:, 1]).astype(float)
    X[::7, 2] = np.nan
    new = X[:20].copy()
    X[:, -1] = np.nan

    def frame(values, **more):
        cells = [[None if np.isnan(v) else float(v) for v in row] for row in values]
        rows = [(*row, *(float(c[i]) for c in more.values()), i) for i, row in enumerate(cells)]
        return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*FEATURES, *more]) + ", GameID long")

    return X, y, new, frame(X, Result=y), frame(new)
