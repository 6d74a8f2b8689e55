"""The outcome model against a NumPy Newton solve of the same objective."""

import numpy as np
import pytest

from pharmasig.operators import model as M
from pharmasig.options import MODULE, NOTEBOOK
from pharmasig.plans.cleaning import clean_view


def newton(X, y, w, penalize_intercept):
    """Minimise 1/2|beta|^2 (+ 1/2 b^2) + sum w * log-loss by Newton's method."""
    n, k = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    reg = np.ones(k + 1)
    if not penalize_intercept:
        reg[-1] = 0.0
    beta = np.zeros(k + 1)
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(Xb @ beta)))
        g = Xb.T @ (w * (p - y)) + reg * beta
        H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + np.diag(reg)
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta[:-1], beta[-1]


@pytest.mark.parametrize("penalize", [True, False])
def test_weighted_fit_matches_newton(spark, penalize):
    rng = np.random.default_rng(7)
    X = np.column_stack([rng.integers(0, 5, 300), rng.integers(0, 2, 300), np.zeros(300), rng.normal(size=300)])
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.3 * X[:, 0] - X[:, 1] + 0.5 * X[:, 3] - 0.4)))).astype(float)
    w = rng.integers(1, 6, 300).astype(float)
    rows = [tuple(map(float, r)) + (float(t), float(v)) for r, t, v in zip(X, y, w)]
    cols = ["f0", "f1", "f2", "f3"]
    design = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", label double, weight double")
    ws, b = M.fit_weighted_logistic(design, cols, penalize)
    wn, bn = newton(X, y, w, penalize)
    assert np.abs(np.array(ws) - wn).max() < 1e-5
    assert abs(b - bn) < 1e-5
    assert ws[2] == pytest.approx(0.0, abs=1e-9)


def test_single_class_target_fails(spark):
    design = spark.createDataFrame([(1.0, 1.0, 3.0), (0.0, 1.0, 2.0)], "f0 double, label double, weight double")
    with pytest.raises(ValueError):
        M.fit_weighted_logistic(design, ["f0"], False)


@pytest.mark.parametrize("p", [NOTEBOOK, MODULE])
def test_outcome_model_matches_newton_on_clean_rows(spark, sf001, p):
    clean = clean_view(spark, sf001, p).cache()
    vocab = [(r.position, r.feature, r.source_column, r.source_value)
             for r in M.feature_vocabulary(clean, p).orderBy("position").collect()]
    design = M.model_frame(clean, vocab, M.ordinal_encodings(clean)).toPandas()
    cols = [f"f{v[0]}" for v in vocab]
    wn, _ = newton(design[cols].to_numpy(float), design.label.to_numpy(float), design.weight.to_numpy(float),
                   p.penalize_intercept)
    got = {r.feature: r for r in M.outcome_model(clean, p).collect()}
    assert len(got) == len(vocab) == 43
    for (pos, feature, _, _), expected in zip(vocab, wn):
        assert got[feature].coefficient == pytest.approx(expected, abs=1e-5)
        assert got[feature].odds_ratio == pytest.approx(np.exp(expected), rel=1e-4)
    assert float(design.weight.sum()) == clean.count()
