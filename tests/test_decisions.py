import numpy as np
import pytest

from tessera.operators.decisions import best_cutoffs, compare_auc
from tessera.plans import comments


def _rows():
    """Made-up scores of two scorers with many ties and some repeated rows."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(120):
        truth = int(rng.random() < 0.3)
        a, b = (float(np.round(rng.normal(truth * gain), 1)) for gain in (0.5, 1.5))
        rows += [(i, truth, a, b)] * (1 + i % 3 // 2)
    return rows


def test_best_cutoff_matches_trying_every_score(spark):
    rows = _rows()
    df = spark.createDataFrame([("x", t, a) for _, t, a, _ in rows] + [("x", None, 9.0), ("x", 1, None), ("none", 0, 1.0)], "label string, truth int, score double")
    positives = sum(t for _, t, _, _ in rows)
    f1 = lambda c: 2 * sum(t for _, t, a, _ in rows if a >= c) / (sum(a >= c for _, _, a, _ in rows) + positives)
    best = max((f1(a), a) for _, _, a, _ in rows)
    assert [tuple(r) for r in best_cutoffs(df, ["label"]).collect()] == [("x", best[1], best[0])]


def test_compared_auc_matches_all_pairs(spark):
    rows = _rows()
    long = [(s, i, "x", v, t) for i, t, a, b in rows for s, v in (("a", a), ("b", b))]
    long += [(s, 1, "one class", 0.5, 1) for s in "ab"] + [(s, i, "no model", None, i) for s in "ab" for i in (0, 1)]
    got = {r["label"]: r for r in compare_auc(spark.createDataFrame(long, "scorer string, id long, label string, score double, truth int"), "a", "b").collect()}
    pos, neg = (np.array([r[2:] for r in rows if r[1] == t]) for t in (1, 0))
    wins = (pos[:, None] > neg[None]) + 0.5 * (pos[:, None] == neg[None])
    gain = wins[..., 1] - wins[..., 0]
    error = np.sqrt(gain.mean(1).var(ddof=1) / len(pos) + gain.mean(0).var(ddof=1) / len(neg))
    want = (len(pos), len(neg), *wins.mean((0, 1)), gain.mean(), error, gain.mean() - 1.96 * error, gain.mean() + 1.96 * error)
    assert tuple(got["x"])[1:] == pytest.approx(want)
    assert tuple(got["one class"])[1:] == (1, 0, *[None] * 6)
    assert tuple(got["no model"])[1:] == (1, 1, *[None] * 6)


def test_decision_jobs_give_a_row_per_label(spark, sf001):
    labels = set(comments.labels_of(spark.read.parquet(f"{sf001}/comments.parquet")))
    cutoffs = comments.comments_decision_cutoffs(spark, sf001)
    assert cutoffs.columns == ["label", "cutoff", "validation_f1", "positives", "negatives", "flagged", "hits", "precision", "recall"]
    rows = cutoffs.collect()
    assert {r["label"] for r in rows} == labels
    assert all(r["hits"] <= min(r["flagged"], r["positives"]) for r in rows)
    compared = comments.comments_featurizer_significance(spark, sf001)
    assert compared.columns == ["label", "positives", "negatives", "tfidf_auc", "word2vec_auc", "difference", "std_error", "low", "high"]
    tested = {r["label"]: (r["positives"], r["negatives"]) for r in rows}
    for r in compared.collect():
        assert tested[r["label"]] == (r["positives"], r["negatives"])
        if r["difference"] is not None:
            assert r["word2vec_auc"] - r["tfidf_auc"] == pytest.approx(r["difference"])
