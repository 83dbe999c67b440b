import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import regression as R
from tessera.operators.numbering import row_positions
from tessera.plans import points, wide

from conftest import assert_matches_sql

X = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]
Y = [1.0, 2.0, 4.0]


@pytest.fixture
def tiny(spark):
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(X, Y))], "id long, x array<double>, y double")


def test_losses_and_gradients_by_hand(spark, tiny):
    sets = [R.WeightSet(1, (1.0, 1.0))]
    loss = R.loss_table(tiny, "x", "y", sets).first()
    assert loss["mse"] == pytest.approx(5 / 3) and loss["mae"] == pytest.approx(1.0)
    grads = {r["slot"]: r for r in R.gradient_table(tiny, "x", "y", sets).collect()}
    assert [grads[1]["mse_gradient"], grads[2]["mse_gradient"]] == pytest.approx([-4 / 3, -2])
    assert [grads[1]["mae_gradient"], grads[2]["mae_gradient"]] == pytest.approx([-1 / 3, -2 / 3])


def test_penalised_objectives_by_hand(spark, tiny):
    sets = [R.WeightSet(1, (1.0, 1.0))]
    l1 = {r["loss"]: r for r in R.objective_table(tiny, "x", "y", sets, "l1").collect()}
    l2 = {r["loss"]: r for r in R.objective_table(tiny, "x", "y", sets, "l2").collect()}
    assert l1["mse"]["objective"] == pytest.approx(11 / 3) and l1["mse"]["gradient"] == pytest.approx([-1 / 3, -1])
    assert l2["mse"]["objective"] == pytest.approx(11 / 3) and l2["mse"]["gradient"] == pytest.approx([2 / 3, 0])


def test_closed_forms_by_hand(spark, tiny):
    g = R.gram(tiny, "x", "y", 2)
    assert R.solve_normal(g) == pytest.approx([4 / 3, 7 / 3])
    assert R.solve_normal(g, alpha=1.0) == pytest.approx([9 / 8, 13 / 8])


def test_wide_gram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    Xw = rng.normal(size=(300, 20))
    yw = rng.normal(size=300)
    df = spark.createDataFrame([(Xw[i].tolist(), float(yw[i])) for i in range(300)], "x array<double>, y double").repartition(4)
    g = R.gram(df, "x", "y", 20)
    assert g.n == 300
    np.testing.assert_allclose(g.xtx, Xw.T @ Xw, rtol=1e-10)
    np.testing.assert_allclose(R.solve_normal(g), np.linalg.lstsq(Xw, yw, rcond=None)[0], rtol=1e-8)


def test_gram_takes_all_partitions_in_one_job(spark):
    """However many partitions there are: a job for each would leave the other tasks idle."""
    df = spark.range(600).selectExpr("array(double(id), 1d) x", "double(2 * id) y")
    tracker = spark.sparkContext.statusTracker()

    def jobs(parts):
        spark.sparkContext.setJobGroup(f"gram {parts}", "")
        g = R.gram(df.repartition(parts), "x", "y", 2)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (g.n, g.xtx[0, 1], g.xty[1]) == (600, 179700, 359400)
        return len(tracker.getJobIdsForGroup(f"gram {parts}"))

    assert jobs(12) == jobs(2)


def test_singular_system_fails_clearly(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1.0), ([2.0, 4.0], 2.0)], "x array<double>, y double")
    with pytest.raises(ValueError, match="singular"):
        R.solve_normal(R.gram(df, "x", "y", 2))


def test_cyclic_batches_by_hand(spark):
    df = spark.createDataFrame([(i * 10,) for i in range(5)], "k long").repartition(3)
    got = {r["k"]: (r["position"], r["batch"], r["first_step"]) for r in R.cyclic_batches(df, "k", 2).collect()}
    assert got == {0: (0, 0, 1), 10: (1, 0, 1), 20: (2, 1, 2), 30: (3, 1, 2), 40: (4, 2, 3)}
    # step t uses batch (t - 1) mod 3: rows {0,1}, {2,3}, {4}, {0,1}
    assert [(t - 1) % 3 for t in range(1, 5)] == [0, 1, 2, 0]


def _brute_minibatch(Xm, ym, loss, penalty, steps, bs, step, w0):
    w = np.array(w0, dtype=float)
    nb = math.ceil(len(ym) / bs)
    hist = []
    for t in range(1, steps + 1):
        b = (t - 1) % nb
        Xb, yb = Xm[b * bs : b * bs + bs], ym[b * bs : b * bs + bs]
        rows = []
        for xi, yi in zip(Xb, yb):
            r = float(sum(a * c for a, c in zip(xi, w)) - yi)
            rows.append((r, xi))
        if loss == "mse":
            lv = sum(r * r for r, _ in rows) / len(rows)
            g = [sum(2 * r * xi[j] for r, xi in rows) / len(rows) for j in range(len(w))]
        else:
            lv = sum(abs(r) for r, _ in rows) / len(rows)
            g = [sum(np.sign(r) * xi[j] for r, xi in rows) / len(rows) for j in range(len(w))]
        pv = {"none": 0.0, "l1": float(np.abs(w).sum()), "l2": float((w * w).sum())}[penalty]
        pg = {"none": np.zeros_like(w), "l1": np.sign(w), "l2": 2 * w}[penalty]
        w = w - step * (np.array(g) + pg)
        hist.append((b, lv, pv, w.copy()))
    return hist


@pytest.mark.parametrize("loss", ["mse", "mae"])
@pytest.mark.parametrize("penalty", ["none", "l1", "l2"])
def test_minibatch_matches_brute_force(spark, loss, penalty):
    rng = np.random.default_rng(3)
    n, k = 47, 4  # a short last batch (47 = 4 * 10 + 7) and wrap-around after 5 batches
    Xm = rng.uniform(-2, 2, size=(n, k))
    ym = Xm @ np.array([0.5, -1.0, 2.0, 0.0]) + rng.normal(size=n)
    df = spark.createDataFrame([(int(1000 - i), Xm[i].tolist(), float(ym[i])) for i in range(n)], "k long, x array<double>, y double")
    # order key runs backwards, so position i holds row n-1-i
    order = list(range(n))[::-1]
    hist = R.minibatch_history(df, "k", "x", "y", k, [R.FitConfig(loss, penalty)], step=0.05, max_iter=12, batch_size=10)
    got = sorted(hist.collect(), key=lambda r: r["iteration"])
    want = _brute_minibatch(Xm[order], ym[order], loss, penalty, 12, 10, 0.05, [0.0] * k)
    for r, (b, lv, pv, w) in zip(got, want):
        assert r["batch"] == b
        assert r["loss_value"] == pytest.approx(lv, rel=1e-9, abs=1e-12)
        assert r["penalty_value"] == pytest.approx(pv, rel=1e-9, abs=1e-12)
        assert r["weights"] == pytest.approx(list(w), rel=1e-9, abs=1e-12)


def test_minibatch_reads_only_the_rows_it_uses(spark):
    rng = np.random.default_rng(5)
    n = 400
    Xm = rng.normal(size=(n, 2))
    ym = Xm @ np.array([1.0, -1.0])
    df = spark.createDataFrame([(i, Xm[i].tolist(), float(ym[i])) for i in range(n)], "k long, x array<double>, y double")
    hist = R.minibatch_history(df, "k", "x", "y", 2, [R.FitConfig("mse", "none")], step=0.1, max_iter=5, batch_size=7)
    want = _brute_minibatch(Xm, ym, "mse", "none", 5, 7, 0.1, [0.0, 0.0])
    last = max(hist.collect(), key=lambda r: r["iteration"])
    assert last["weights"] == pytest.approx(list(want[-1][3]), rel=1e-9)


def test_numbering_keeps_every_row(spark):
    n = 200_000
    wide = spark.range(n).withColumn("x", F.array(*[F.rand(i) for i in range(20)])).withColumn("k", F.col("id") * 7 % 200_003)
    numbered = row_positions(wide, "k")
    rank = F.row_number().over(Window.orderBy("k")) - 1
    assert numbered.count() == n
    assert numbered.select("position", rank.alias("rank")).filter("position != rank").count() == 0


def test_fits_on_many_wide_rows(spark):
    n, k = 40_000, 20
    rng = np.random.default_rng(9)
    Xm = rng.normal(size=(n, k))
    ym = Xm @ rng.normal(size=k) + rng.standard_t(3, size=n)
    df = spark.createDataFrame(pd.DataFrame({"k": np.arange(n), "x": Xm.tolist(), "y": ym})).repartition(8)
    cfg = [R.FitConfig("mae", "l1"), R.FitConfig("mse", "l2"), R.FitConfig("mae", "none")]
    rows = R.minibatch_history(df, "k", "x", "y", k, cfg, step=0.01, max_iter=12, batch_size=1500).collect()
    for fit, c in enumerate(cfg):
        want = _brute_minibatch(Xm, ym, c.loss, c.penalty, 12, 1500, 0.01, [0.0] * k)
        got = sorted((r for r in rows if r["fit"] == fit), key=lambda r: r["iteration"])
        assert got[-1]["weights"] == pytest.approx(list(want[-1][3]), rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("k", [3, 55])
def test_rows_with_null_slots_are_left_out(spark, k):
    rng = np.random.default_rng(k)
    rows = [(rng.normal(size=k).tolist(), float(rng.normal())) for _ in range(40)]
    odd = [([None, *rows[0][0][1:]], 1.0), (rows[1][0], None), (None, 2.0)]
    clean, mixed = (spark.createDataFrame(r, "x array<double>, y double") for r in (rows, rows + odd))
    a, b = R.gram(clean, "x", "y", k), R.gram(mixed, "x", "y", k)
    assert (a.n, a.yty) == (b.n, pytest.approx(b.yty))
    assert np.allclose(a.xtx, b.xtx) and np.allclose(a.xty, b.xty)
    w = [0.1] * k
    assert R.mae_gradient(clean, "x", "y", w) == pytest.approx(R.mae_gradient(mixed, "x", "y", w))


def test_gradient_matches_finite_difference(spark, sf001):
    valid = points._valid(spark, sf001)
    w = (0.2, -0.4, 0.7)
    b = 0.1
    grads = {r["slot"]: r["mse_gradient"] for r in R.gradient_table(valid, "x", "y", [R.WeightSet(1, w, b)]).collect()}
    h = 1e-5
    for slot in range(1, 5):
        slots = list(w) + [b]
        up, dn = slots.copy(), slots.copy()
        up[slot - 1] += h
        dn[slot - 1] -= h
        f_up = R.loss_table(valid, "x", "y", [R.WeightSet(1, tuple(up[:3]), up[3])]).first()["mse"]
        f_dn = R.loss_table(valid, "x", "y", [R.WeightSet(1, tuple(dn[:3]), dn[3])]).first()["mse"]
        assert grads[slot] == pytest.approx((f_up - f_dn) / (2 * h), rel=1e-5)


def test_full_batch_descent_matches_row_by_row(spark, sf001):
    rows = [r["features"] for r in spark.read.parquet(f"{sf001}/points.parquet").collect()]
    data = np.array([f for f in rows if f is not None and len(f) == 4])
    Xm = np.hstack([data[:, :3], np.ones((len(data), 1))])
    ym = data[:, 3]
    w = np.zeros(4)
    iters = 0
    for _ in range(200):
        g = sum(2 * (float(xi @ w) - yi) * xi for xi, yi in zip(Xm, ym))
        if np.linalg.norm(g) < 1e-4:
            break
        w = w - 0.1 * g / len(ym)
        iters += 1
    g = R.gram(points._valid(spark, sf001), "x", "y", 3, fit_intercept=True)
    res = R.full_batch_descent(g, 0.1, 200, 1e-4)
    assert res.iterations == iters
    np.testing.assert_allclose(res.weights, w, rtol=1e-9, atol=1e-12)


def test_wide_closed_forms_match_numpy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/wide_points.parquet").collect()
    Xm = np.array([r["features"] for r in rows])
    ym = np.array([r["label"] for r in rows])
    ols = [r["weight"] for r in sorted(wide.wide_ols_fit(spark, sf001).collect(), key=lambda r: r["slot"])]
    ridge = [r["weight"] for r in sorted(wide.wide_ridge_fit(spark, sf001).collect(), key=lambda r: r["slot"])]
    np.testing.assert_allclose(ols, np.linalg.solve(Xm.T @ Xm, Xm.T @ ym), rtol=1e-7, atol=1e-10)
    np.testing.assert_allclose(ridge, np.linalg.solve(Xm.T @ Xm + np.eye(55), Xm.T @ ym), rtol=1e-7, atol=1e-10)


@pytest.mark.parametrize(
    "job, sql",
    [
        (points.points_unpack, points.UNPACK_SQL),
        (points.points_validate, points.VALIDATE_SQL),
        (points.points_batches, points.BATCHES_SQL),
        (points.points_predict, points.PREDICT_SQL),
        (points.points_mse, points.MSE_SQL),
        (points.points_mae, points.MAE_SQL),
        (points.points_mse_gradient, points.MSE_GRADIENT_SQL),
        (points.points_mae_gradient, points.MAE_GRADIENT_SQL),
        (points.points_l1_objective, points.L1_OBJECTIVE_SQL),
        (points.points_l2_objective, points.L2_OBJECTIVE_SQL),
        (points.points_gd_fit, points.GD_FIT_SQL),
        (points.points_regression_stage, points.REGRESSION_STAGE_SQL),
        (points.points_train_save_score, points.TRAIN_SAVE_SCORE_SQL),
        (points.points_fit_residuals, points.FIT_RESIDUALS_SQL),
        (wide.wide_losses, wide.WIDE_LOSSES_SQL),
        (wide.wide_gradients, wide.WIDE_GRADIENTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_regression_jobs_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_wide_minibatch_given_zero_start_equals_zero_start_fit(spark, sf001):
    fit = {(r["slot"]): r["weight"] for r in wide.wide_minibatch_fit(spark, sf001).filter("loss = 'mse' AND penalty = 'l2'").collect()}
    sets = spark.read.parquet(f"{sf001}/weight_sets.parquet").filter("scope = 'wide_points' AND note = 'zeros'").first()["set_id"]
    given = {r["slot"]: r["weight"] for r in wide.wide_minibatch_given_start(spark, sf001).filter(F.col("set_id") == sets).collect()}
    assert given == pytest.approx(fit)


def test_history_first_iteration_has_zero_weights(spark, sf001):
    hist = wide.wide_minibatch_history(spark, sf001).filter("iteration = 1").collect()
    assert len(hist) == 6
    assert all(r["penalty_value"] == 0 and r["batch"] == 0 for r in hist)


def test_named_operators(spark, tiny):
    assert R.mse_loss(tiny, "x", "y", [1.0, 1.0]) == pytest.approx(5 / 3)
    assert R.mae_loss(tiny, "x", "y", [1.0, 1.0]) == pytest.approx(1.0)
    assert R.mse_gradient(tiny, "x", "y", [1.0, 1.0]) == pytest.approx([-4 / 3, -2])
    assert R.mae_gradient(tiny, "x", "y", [1.0, 1.0]) == pytest.approx([-1 / 3, -2 / 3])
    assert R.l1_objective(tiny, "x", "y", [1.0, 1.0])[1] == pytest.approx([-1 / 3, -1])
    assert R.l2_objective(tiny, "x", "y", [1.0, 1.0])[1] == pytest.approx([2 / 3, 0])
    assert list(R.fit_ols(tiny, "x", "y", 2)) == pytest.approx([4 / 3, 7 / 3])
    assert list(R.fit_ridge(tiny, "x", "y", 2, 1.0)) == pytest.approx([9 / 8, 13 / 8])
    hist = R.training_history(tiny, "id", "x", "y", 2, "mse", "l2", step=0.1, max_iter=4, batch_size=2)
    assert [r["batch"] for r in hist.orderBy("iteration").collect()] == [0, 1, 0, 1]
    w = R.fit_minibatch_gd(tiny, "id", "x", "y", 2, step=0.1, max_iter=4, batch_size=2)
    assert len(w) == 2


def test_wide_fit_predict_uses_the_mae_l1_minibatch_weights(spark, sf001):
    fit = wide.wide_minibatch_fit(spark, sf001).filter("loss = 'mae' AND penalty = 'l1'").collect()
    w = [r["weight"] for r in sorted(fit, key=lambda r: r["slot"])]
    rows = spark.read.parquet(f"{sf001}/wide_points.parquet").collect()
    want = {r["row_id"]: float(np.dot(r["features"], w)) for r in rows}
    got = {r["row_id"]: r["prediction"] for r in wide.wide_regression_fit_predict(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12)


def test_points_ols_matches_numpy(spark, sf001):
    rows = [r["features"] for r in spark.read.parquet(f"{sf001}/points.parquet").collect()]
    data = np.array([f for f in rows if f is not None and len(f) == 4])
    Xm = np.hstack([data[:, :3], np.ones((len(data), 1))])
    want = np.linalg.lstsq(Xm, data[:, 3], rcond=None)[0]
    got = [r["weight"] for r in sorted(points.points_ols_fit(spark, sf001).collect(), key=lambda r: r["slot"])]
    np.testing.assert_allclose(got, want, rtol=1e-8, atol=1e-10)


def test_model_roundtrip_scores_identically(spark, sf001):
    out = points.regression_model_roundtrip(spark, sf001).collect()
    assert len(out) == spark.read.parquet(f"{sf001}/points.parquet").count()
    for r in out:
        assert repr(r["original"]) == repr(r["loaded"]) == repr(r["staged"])


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_points_minibatch_fit_matches_brute_force(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = spark.read.parquet(f"{folder}/points.parquet").orderBy("point_id").collect()
    valid = [r["features"] for r in rows if r["features"] and len(r["features"]) == 4]
    data = np.array([f for f in valid if None not in f and np.isfinite(f).all()])
    Xm, size = np.hstack([data[:, :3], np.ones((len(data), 1))]), max(30, math.ceil(len(data) / 300))
    got = points.points_minibatch_fit(spark, folder).collect()
    assert len(got) == 24
    for loss in R.LOSSES:
        own = sorted((r["slot"], r["weight"]) for r in got if (r["loss"], r["penalty"]) == (loss, "l2"))
        want = _brute_minibatch(Xm, data[:, 3], loss, "l2", 300, size, 1e-3, [0.0] * 4)[-1][3]
        assert [w for _, w in own] == pytest.approx(list(want), rel=1e-8)


def test_tiny_weights_become_zero(spark, tiny):
    rows = R.minibatch_history(tiny, "id", "x", "y", 2, [R.FitConfig("mse", "l1")], max_iter=3, batch_size=2, zero_below=1.0).collect()
    assert all(r["weights"] == [0.0, 0.0] for r in rows)


def test_ridge_selection_matches_numpy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/wide_points.parquet").collect()
    Xm, ym = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    fold = np.array([int(hashlib.md5(str(r["row_id"]).encode()).hexdigest()[:8], 16) % 5 for r in rows])
    got = {r["alpha"]: r for r in wide.wide_ridge_selection(spark, sf001).collect()}
    for alpha, row in got.items():
        errors = []
        for f in range(5):
            own = Xm[fold != f]
            w = np.linalg.solve(own.T @ own + alpha * np.eye(55), own.T @ ym[fold != f])
            errors += list((Xm[fold == f] @ w - ym[fold == f]) ** 2)
        assert row["mse"] == pytest.approx(np.mean(errors), rel=1e-9)
    assert [a for a, r in got.items() if r["chosen"]] == [min(got, key=lambda a: got[a]["mse"])]


def test_centred_fit_keeps_its_digits(spark):
    rng = np.random.default_rng(4)
    Xm = rng.normal(size=(200, 2)) * [1e-4, 1e5] + [5e4, -3.0]  # a narrow coordinate far from 0 beside a wide one
    ym = 3 + (Xm - [5e4, -3.0]) @ [1e4, 1e-5] + rng.normal(size=200) * 0.1
    df = spark.createDataFrame(pd.DataFrame({"x": Xm.tolist(), "y": ym}))
    fit = R.fit_centred(df, "x", "y", 2)
    scaled = np.hstack([(Xm - Xm.mean(axis=0)) / Xm.std(axis=0), np.ones((200, 1))])
    want = scaled @ np.linalg.lstsq(scaled, ym, rcond=None)[0]
    np.testing.assert_allclose(fit.level + (Xm - fit.centres) @ fit.weights, want, rtol=1e-6)
    constant = df.withColumn("x", F.array(F.get("x", F.lit(0)), F.lit(0.1)))
    with pytest.raises(ValueError, match="not unique"):
        R.fit_centred(constant, "x", "y", 2)


@pytest.mark.parametrize("loss", ["mse", "mae"])
def test_batch_without_usable_rows_moves_weights_by_the_penalty_only(spark, loss):
    """The second of three batches has no complete row."""
    rows = [(i, [1.0, None if 4 <= i < 8 else float(i)], float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "id long, x array<double>, y double")
    history = R.training_history(df, "id", "x", "y", 2, loss, "l2", step=0.01, max_iter=4, batch_size=4)
    steps = sorted(history.collect(), key=lambda r: r["iteration"])
    assert [r["loss_value"] is None for r in steps] == [False, True, False, False]
    assert steps[1]["weights"] == pytest.approx([w * (1 - 0.02) for w in steps[0]["weights"]])
