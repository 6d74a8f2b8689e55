"""Hard negatives against a scan of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pharmasig.llm import hard_negatives
from pharmasig.llm.hard_negatives import augmented, cover_tree, mine_hard_negatives

SCHEMA = "id long, label string, vector array<double>, part string, query string, low double"


def made_up_vectors(copies=6):
    """Groups of near copies, exact copies, scattered rows and a zero vector, as whole numbers."""
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        center = rng.integers(-90, 90, 12)
        rows += [center + rng.integers(-4, 5, 12) for _ in range(copies)]
    rows += [rows[0]] * 150 + [np.zeros(12, int)] + [rng.integers(-90, 90, 12) for _ in range(200)]
    return np.array(rows), rng.integers(0, 4, len(rows))


def all_rows(vectors, labels, step):
    out = set()
    for a in range(0, len(vectors), step):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(len(vectors)), -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            within = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out |= {(a, int(p), n + 1, int(j), int(scores[p]), int(scores[j])) for n, j in enumerate(within[:3])}
    return out


@pytest.mark.parametrize("block, batch", [(16384, 256), (90, 7)])
def test_equals_a_scan_of_all_rows(spark, monkeypatch, block, batch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BATCH_ANCHORS", batch)
    vectors, labels = made_up_vectors()
    rows = [(n, str(label), v.astype(float).tolist(), "x", None, 1.0) for n, (v, label) in enumerate(zip(vectors, labels))]
    # Rows that take no part, and one that repeats an id with a greater label.
    nan, inf = float("nan"), float("inf")
    rows += [(9000, None, [1.0] * 12, "", "", 0.0), (9050, "1", None, "", "", 0.0), (9100, "1", [nan] * 12, "", "", 0.0), (9150, "1", [inf] * 12, "", "", 0.0),
             (9200, "1", [None] * 12, "", "", 0.0), (None, "1", [1.0] * 12, "", "", 0.0), (9250, "1", [], "", "", 0.0), (0, "9", [5.0] * 12, "", "", 0.0), (9300, "1", [2.0] * 5, "", "", 0.0)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == all_rows(vectors, labels, 10)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("id") >= 0).count() == 0
    one = spark.createDataFrame([(1, "a", [1.0], "", "", 0.0)], SCHEMA)
    assert mine_hard_negatives(one, F.col("id") >= 0).count() == 0


def test_nodes_cover_all_rows_below_them():
    vectors, _ = made_up_vectors()
    points = augmented(vectors.astype(float))
    seen = []

    def visit(node):
        away = np.linalg.norm(points[node.rows] - points[node.center], axis=1)
        assert node.center in node.rows and away.max() <= node.radius + 1e-3
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            for child in node.children:
                assert len(child.rows) < len(node.rows)
                visit(child)
        else:
            seen.extend(node.rows)

    visit(cover_tree(points))
    assert sorted(seen) == list(range(len(vectors)))
