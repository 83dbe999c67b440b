import math
import random

import pytest
from pyspark.sql import functions as F
from tessera.plans import listings

from conftest import assert_matches_sql


def _values(spark, chunks):
    rows = [(i, float(v)) for i, chunk in enumerate(chunks) for v in chunk]
    return spark.createDataFrame(rows, "chunk int, v double")


def test_rollup_levels_equal_direct(spark, sf001):
    roll = listings.price_moments_rollup(spark, sf001)
    whole = listings.price_mean_variance(spark, sf001).first()
    top = roll.filter(F.col("level") == "all").first()
    assert top["n"] == whole["n"] and top["var_pop"] == pytest.approx(whole["var_pop"], rel=1e-9)
    area = roll.filter(F.col("level") == "area").collect()
    assert sum(r["n"] for r in area) == whole["n"]


def test_month_and_split_jobs(spark, sf001, odd):
    from tessera.plans import comments, points

    assert_matches_sql(listings.price_moments_by_month(spark, sf001), sf001, listings.PRICE_MOMENTS_BY_MONTH_SQL)
    for folder in (sf001, odd):
        assert_matches_sql(comments.comments_split_leakage(spark, folder), folder, comments.SPLIT_LEAKAGE_SQL)
    whole = {r["label"]: (r["positives"], r["negatives"]) for r in comments.comments_length_auc(spark, sf001).collect()}
    sides = comments.comments_length_auc_by_side(spark, sf001).collect()
    assert len(sides) == 2 * len(whole)
    for label, counts in whole.items():
        assert tuple(sum(r[c] for r in sides if r["label"] == label) for c in ("positives", "negatives")) == counts
    ols, ridge = ([r["weight"] for r in fit(spark, sf001).orderBy("slot").collect()] for fit in (points.points_ols_fit, points.points_ridge_fit))
    assert sum(w * w for w in ridge[:3]) < sum(w * w for w in ols[:3])


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_price_estimate_is_the_least_squares_fit(spark, request, table):
    import numpy as np

    folder = request.getfixturevalue(table)
    rows = listings.price_estimate(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/listings.parquet").count()
    assert any(r["price"] is None and r["estimate"] is not None for r in rows)
    fitted = [r for r in rows if r["price"] is not None and r["estimate"] is not None]
    residuals = np.array([r["estimate"] - r["price"] for r in fitted])
    assert abs(residuals.mean()) < 1e-6
    # residuals of a least-squares fit are uncorrelated with its estimates
    estimates = np.array([r["estimate"] for r in fitted])
    assert abs(np.corrcoef(residuals, estimates)[0, 1]) < 1e-6
