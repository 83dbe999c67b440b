"""Sparse and least-absolute fits, label terms, and jobs over the history of listings."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.minimizers import fit_least_absolute, fit_sparse
from tessera.operators.text import hash_bucket
from tessera.plans import comments, listing_history, wide

from conftest import assert_matches_sql

POINTS = "x array<double>, y double"


def test_sparse_fit_of_a_small_table(spark):
    rows = spark.createDataFrame([([1.0, 0.0], 1.0), ([0.0, 1.0], 2.0), ([1.0, 1.0], 4.0), ([1.0, math.nan], 9.0), (None, 1.0)], POINTS)
    assert fit_sparse(rows, "x", "y", 2) == pytest.approx([5 / 6, 11 / 6])
    with pytest.raises(ValueError, match="no rows"):
        fit_sparse(rows, "x", "y", 3)


def test_sparse_fit_of_the_wide_table_is_a_minimum(spark, sf001):
    weights = np.array([r["weight"] for r in wide.wide_sparse_fit(spark, sf001).orderBy("slot").collect()])
    rows = spark.read.parquet(f"{sf001}/wide_points.parquet").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    slope = 2 / len(y) * x.T @ (x @ weights - y)
    assert 0 < (weights == 0).sum() < 55
    np.testing.assert_allclose(slope[weights != 0], -np.sign(weights[weights != 0]), atol=1e-9)
    assert np.abs(slope[weights == 0]).max() <= 1 + 1e-9


@pytest.mark.parametrize("seed", [1, 2])
def test_least_absolute_fit_equals_the_best_line_through_points(spark, seed):
    """A best fit of two weights passes through two of the points."""
    rng = np.random.default_rng(seed)
    x = np.column_stack([np.ones(25), rng.normal(size=25)])
    y = x @ [1.0, 2.0] + rng.standard_cauchy(25)
    lines = [np.linalg.solve(x[[i, j]], y[[i, j]]) for i, j in itertools.combinations(range(25), 2)]
    least = min(np.abs(x @ w - y).mean() for w in lines)
    weights, mae, n = fit_least_absolute(spark.createDataFrame(list(zip(x.tolist(), y.tolist(), strict=True)), POINTS), "x", "y", 2)
    assert n == 25
    assert mae == pytest.approx(np.abs(x @ weights - y).mean())
    assert least * (1 - 1e-9) <= mae <= least * (1 + 1e-5)


def test_least_absolute_fit_of_one_feature_is_the_median(spark):
    rows = spark.createDataFrame([([1.0], 1.0), ([1.0], 2.0), ([1.0], 9.0)], POINTS)
    weights, mae, _ = fit_least_absolute(rows, "x", "y", 1)
    assert weights == pytest.approx([2], abs=1e-4)
    assert mae == pytest.approx(8 / 3, rel=1e-5)
    exact = spark.createDataFrame([([float(i)], 2.0 * i) for i in range(5)], POINTS)
    assert fit_least_absolute(exact, "x", "y", 1)[1] == pytest.approx(0, abs=1e-9)


def test_current_listings(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches_sql(listing_history.listings_current(spark, folder), folder, listing_history.LISTINGS_CURRENT_SQL)


def finite_prices(spark, folder):
    rows = spark.read.parquet(f"{folder}/listings.parquet")
    return rows.withColumn("number", listing_history.finite_number("price")).filter("number is not null")


def test_price_quantiles_are_close_in_rank(spark, sf001):
    prices = defaultdict(list)
    for row in finite_prices(spark, sf001).collect():
        prices[row["scraped_at"].date().replace(day=1), row["room_type"]].append(row["number"])
    rows = listing_history.price_quantiles(spark, sf001).collect()
    assert {(r["month"], r["room_type"]): r["n"] for r in rows} == {key: len(values) for key, values in prices.items()}
    for row in rows:
        values = np.array(prices[row["month"], row["room_type"]])
        for p in (10, 50, 90):
            found = row[f"p{p}"]
            assert (values < found).mean() <= p / 100 + 0.01
            assert (values <= found).mean() >= p / 100 - 0.01


def test_backtest_equals_a_fit_of_all_earlier_rows(spark, sf001):
    names = [*listing_history.ESTIMATE_FEATURES, "price"]
    table = spark.read.parquet(f"{sf001}/listings.parquet")
    rows = table.select(F.trunc("scraped_at", "month").alias("month"), *(listing_history.finite_number(c).alias(c) for c in names)).dropna().collect()
    months = np.array([r["month"] for r in rows])
    values = np.array([r[1:] for r in rows])
    x, y = np.column_stack([values[:, :-1], np.ones(len(values))]), values[:, -1]
    x[:, :-1] = (x[:, :-1] - x[:, :-1].mean(axis=0)) / x[:, :-1].std(axis=0)
    found = {r["month"]: r for r in listing_history.price_backtest(spark, sf001).collect()}
    assert sorted(found) == sorted(set(months))
    for month, row in found.items():
        own, earlier = months == month, months < month
        assert (row["trained"], row["tested"]) == (earlier.sum(), own.sum())
        if not earlier.any():
            assert row["rmse"] is None and row["baseline_rmse"] is None
            continue
        w = np.linalg.lstsq(x[earlier], y[earlier], rcond=None)[0]
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean((x[own] @ w - y[own]) ** 2)), rel=1e-6)
        assert row["baseline_rmse"] == pytest.approx(np.sqrt(np.mean((y[earlier].mean() - y[own]) ** 2)), rel=1e-9)


def test_backtest_without_a_unique_fit(spark, scratch):
    """One listing scraped in two months: no feature varies."""
    row = dict.fromkeys(listing_history.ESTIMATE_FEATURES, "1") | {"price": "80"}
    rows = [row | {"scraped_at": datetime.datetime(2026, month, 3)} for month in (1, 2)]
    spark.createDataFrame(rows).write.parquet(f"{scratch}/listings.parquet")
    found = listing_history.price_backtest(spark, scratch).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 1, None, None), (1, 1, None, 0.0)]


def test_terms_of_labels(spark, scratch):
    """Made-up comments, one of whose labels has no negatives."""
    rng = random.Random(6)
    rows = [(f"{i:016x}", " ".join(rng.choices(["Good", "bad", "ugly", "so", ""], k=5)), rng.choice([0, 1, None]), 1) for i in range(300)]
    table = spark.createDataFrame(rows, "comment_id string, comment_text string, rude int, always int")
    table.write.parquet(f"{scratch}/comments.parquet")
    train = {r["comment_id"] for r in table.filter(hash_bucket("comment_id") < 75).collect()}
    known = [(set(text.lower().split()), rude) for i, text, rude, _ in rows if i in train and rude is not None]
    total = Counter(rude for _, rude in known)
    want = []
    for token in ("good", "bad", "ugly", "so"):
        a, b = (sum(token in words for words, rude in known if rude == value) for value in (1, 0))
        cells = [a + 0.5, total[1] - a + 0.5, b + 0.5, total[0] - b + 0.5]
        log_odds = math.log(cells[0] / cells[1]) - math.log(cells[2] / cells[3])
        want.append((-log_odds / math.sqrt(sum(1 / c for c in cells)), token, a, b))
    found = comments.comments_label_terms(spark, scratch, places=3).orderBy("place").collect()
    assert [(r["label"], r["place"], r["token"], r["positives"], r["negatives"]) for r in found] == [
        ("rude", place, token, a, b) for place, (_, token, a, b) in enumerate(sorted(want)[:3], 1)
    ]
    assert [r["z"] for r in found] == pytest.approx([-z for z, *_ in sorted(want)[:3]])
