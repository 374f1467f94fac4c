"""Two-regressor fits, approximate quartiles and the tree model against direct computations."""

import datetime as dt

import numpy as np
import pytest

from demandlab.operators import regression as R
from demandlab.operators.profile import describe_demand


def _points(spark, series):
    rows = []
    for pid, pts in series.items():
        for d, x, y in pts:
            rows.append((pid, d, x, y))
    return spark.createDataFrame(rows, "product_id string, sale_date date, x double, y double")


MON = dt.date(2018, 1, 1)


def day(k):
    return MON + dt.timedelta(days=k)


def test_exog_and_ridge_against_numpy(spark):
    rnd = np.random.default_rng(0)
    noisy = [(day(k), float(rnd.uniform(3, 5)), float(rnd.uniform(0.5, 2))) for k in range(20)]
    series = {
        "noisy": noisy,
        "few": noisy[:3],
        "x_by_w": [(day(k), 4.0 if day(k).weekday() >= 5 else 3.0, float(k % 3)) for k in range(14)],
        "weekdays": [(day(k), float(k), float(k % 2)) for k in range(5)],
        "nan_x": noisy[:6] + [(day(30), float("nan"), 1.0)],
    }
    pts = _points(spark, series)
    ex = {r["product_id"]: r for r in R.exog_elasticity(pts).collect()}
    assert ex["few"]["status"] == "singular" and ex["x_by_w"]["status"] == "singular"
    assert ex["weekdays"]["status"] == "singular"
    for pid in ("noisy", "nan_x"):
        data = [(d, x, y) for d, x, y in series[pid] if np.isfinite(x)]
        X = np.array([[1.0, x, 1.0 if d.weekday() >= 5 else 0.0] for d, x, _ in data])
        y = np.array([v for _, _, v in data])
        coef, *_ = np.linalg.lstsq(X, y, rcond=None)
        r = ex[pid]
        assert r["status"] == "ok" and r["n_obs"] == len(data)
        assert [r["intercept"], r["elasticity"], r["weekend_effect"]] == pytest.approx(list(coef), rel=1e-9)
        lam = 2.5
        P = np.diag([0.0, lam, lam])
        ridge = np.linalg.solve(X.T @ X + P, X.T @ y)
        rr = {q["product_id"]: q for q in R.ridge_elasticity(pts, lam=lam).collect()}[pid]
        assert [rr["intercept"], rr["elasticity"], rr["weekend_effect"]] == pytest.approx(list(ridge), rel=1e-9)


def test_approx_quartiles_within_rank_error(spark):
    rnd = np.random.default_rng(1)
    vals = rnd.lognormal(3, 1, 3000)
    rows = [("P", day(i % 700), float(v), int(1 + i % 5)) for i, v in enumerate(vals)]
    daily = spark.createDataFrame(rows, "product_id string, sale_date date, price double, demand bigint")
    exact = {r["variable"]: r for r in describe_demand(daily).collect()}
    approx = {r["variable"]: r for r in describe_demand(daily, approx=True).collect()}
    srt = np.sort(vals)
    n = len(srt)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = approx["price"][col]
        rank = np.searchsorted(srt, v)
        assert v in set(srt) and abs(rank - q * n) <= max(1, 0.01 * n)
        assert exact["price"][col] == pytest.approx(np.quantile(vals, q))
    for col in ("count", "mean", "std", "min", "max"):
        assert approx["price"][col] == exact["price"][col]


def test_promotion_days_brute_force(spark):
    from demandlab.operators.profile import promotion_days

    # Made-up daily series with gaps, a NaN and a null price.
    prices = [100.0, 100.0, 80.0, None, 100.0, float("nan"), 85.0, 100.0, 70.0]
    gaps = [0, 1, 2, 3, 10, 11, 12, 45, 46]
    rows = [("P", day(g), p, 1) for g, p in zip(gaps, prices)]
    daily = spark.createDataFrame(rows, "product_id string, sale_date date, price double, demand bigint")
    got = {r["sale_date"]: r for r in promotion_days(daily).collect()}
    for i, (g, p) in enumerate(zip(gaps, prices)):
        window = [q for h, q in zip(gaps, prices) if g - 28 <= h <= g - 1 and q is not None and q == q]
        ref = float(np.median(window)) if window else None
        r = got[day(g)]
        assert (r["reference_price"] is None and ref is None) or r["reference_price"] == pytest.approx(ref)
        ok = p is not None and p == p and ref is not None and ref > 0
        assert r["is_promotion"] == (ok and 1 - p / ref >= 0.1)
