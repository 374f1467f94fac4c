"""Regression statistics on small hand-made series with known answers.

The expected numbers for ``noisy`` were computed independently with NumPy
least squares; the other groups hit every fit status.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlab.operators import regression as R

KEYS = ["product_id"]

SERIES = {
    "noisy": [(50, 6), (60, 4), (70, 5), (80, 3), (90, 3), (100, 2), (110, 1), (120, 2)],
    "unit": [(9, 11), (19, 5), (29, 3), (39, 2), (59, 1)],
    "pair": [(1, 1), (2, 3)],
    "flat": [(1, 1), (2, 1), (3, 1)],
    "fixed": [(5, 1), (5, 2), (5, 3)],
    "single": [(1, 1)],
}


@pytest.fixture(scope="module")
def points(spark):
    rows = []
    for pid, pts in SERIES.items():
        for i, (p, d) in enumerate(pts):
            rows.append((pid, dt.date(2018, 1, 1) + dt.timedelta(days=i), float(p), d))
    df = spark.createDataFrame(rows, "product_id string, sale_date date, price double, demand bigint")
    return df.withColumns({"x": F.log1p("price"), "y": F.log1p(F.col("demand").cast("double"))})


@pytest.fixture(scope="module")
def fits(points):
    return R.fit_groups(points, KEYS).cache()


def by_id(df):
    return {r["product_id"]: r for r in df.collect()}


def test_status_and_coefficients(fits):
    f = by_id(fits)
    assert f["noisy"]["fit_status"] == "ok"
    assert f["unit"]["fit_status"] == "exact_fit"
    assert f["pair"]["fit_status"] == "exact_fit"
    assert f["flat"]["fit_status"] == "constant_demand"
    assert f["fixed"]["fit_status"] == "constant_price"
    assert f["single"]["fit_status"] == "too_few_points"
    assert f["noisy"]["intercept"] == pytest.approx(6.777633, abs=1e-6)
    assert f["noisy"]["elasticity"] == pytest.approx(-1.223029, abs=1e-6)
    assert f["unit"]["elasticity"] == pytest.approx(-1.0, abs=1e-9)
    assert f["unit"]["intercept"] == pytest.approx(math.log(120), abs=1e-9)
    assert f["pair"]["elasticity"] == pytest.approx(1.709511, abs=1e-6)
    assert f["pair"]["intercept"] == pytest.approx(-0.491796, abs=1e-6)
    assert f["flat"]["elasticity"] == 0.0
    assert f["flat"]["intercept"] == pytest.approx(math.log(2))
    assert f["fixed"]["elasticity"] is None and f["single"]["intercept"] is None


def test_against_numpy_lstsq(fits):
    x = np.log1p([p for p, _ in SERIES["noisy"]])
    y = np.log1p([d for _, d in SERIES["noisy"]])
    coef, *_ = np.linalg.lstsq(np.column_stack([np.ones_like(x), x]), y, rcond=None)
    f = by_id(fits)["noisy"]
    assert f["intercept"] == pytest.approx(coef[0], rel=1e-12)
    assert f["elasticity"] == pytest.approx(coef[1], rel=1e-12)


def test_quality_and_coefficients(fits):
    q = by_id(R.fit_quality(fits))
    n = q["noisy"]
    assert n["r2"] == pytest.approx(0.804386, abs=1e-6)
    assert n["log_likelihood"] == pytest.approx(2.856028, abs=1e-6)
    assert n["aic"] == pytest.approx(-1.712057, abs=1e-6)
    assert n["bic"] == pytest.approx(-1.553173, abs=1e-6)
    assert n["f_pvalue"] == pytest.approx(0.002534, abs=1e-6)
    assert q["unit"]["r2"] == 1.0 and q["unit"]["f_stat"] is None
    assert q["flat"]["r2"] is None
    c = {(r["product_id"], r["term"]): r for r in R.coefficient_table(fits, KEYS).collect()}
    assert c[("noisy", "const")]["std_err"] == pytest.approx(1.089614, abs=1e-6)
    assert c[("noisy", "const")]["t"] == pytest.approx(6.220215, abs=1e-6)
    assert c[("noisy", "price")]["std_err"] == pytest.approx(0.246223, abs=1e-6)
    assert c[("noisy", "price")]["p_value"] == pytest.approx(0.002534, abs=1e-6)
    # 95% critical value with 6 degrees of freedom.
    q6 = 2.446911851144969
    assert c[("noisy", "price")]["ci_lower"] == pytest.approx(-1.223029 - q6 * 0.246223, abs=1e-5)
    assert c[("unit", "price")]["std_err"] is None
    assert c[("fixed", "price")]["estimate"] is None
    assert len(c) == 12


def test_residual_tests(points, fits):
    r = by_id(R.residual_tests(points, KEYS))
    assert set(r) == {"noisy"}
    n = r["noisy"]
    assert n["durbin_watson"] == pytest.approx(2.615970, abs=1e-6)
    assert n["skew"] == pytest.approx(-0.432599, abs=1e-6)
    assert n["kurtosis"] == pytest.approx(2.376264, abs=1e-6)
    assert n["jarque_bera"] == pytest.approx(0.379204, abs=1e-6)
    assert n["condition_number"] == pytest.approx(73.302989, abs=1e-5)
    assert n["omnibus"] is not None and n["omnibus"] >= 0


def test_residual_table_and_curve(points, fits):
    rows = R.residual_table(points, KEYS).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["pi_lower"] < r["fitted"] < r["pi_upper"]
        assert r["residual"] == pytest.approx(r["y"] - r["fitted"])
    curve = {(r["product_id"], r["point"]): r for r in R.fitted_curve(fits, KEYS).collect()}
    assert curve[("noisy", "low")]["price_plus_one"] == pytest.approx(51.0)
    assert ("fixed", "low") not in curve and ("flat", "high") in curve


def test_windowed_diagnostics_match_grouped(points, fits):
    diag = {r["product_id"]: r for r in R.diagnostic_statistics(R.fit_diagnostics(points, KEYS), KEYS).collect()}
    grouped = by_id(fits)
    assert set(diag) == set(grouped)
    for pid, g in grouped.items():
        assert diag[pid]["fit_status"] == g["fit_status"]
        for c in ("elasticity", "intercept"):
            assert (diag[pid][c] is None and g[c] is None) or diag[pid][c] == pytest.approx(g[c], rel=1e-12)
    assert diag["noisy"]["durbin_watson"] == pytest.approx(2.615970, abs=1e-6)
    assert diag["noisy"]["jarque_bera"] == pytest.approx(0.379204, abs=1e-6)
    assert diag["unit"]["durbin_watson"] is None and diag["unit"]["condition_number"] is None
