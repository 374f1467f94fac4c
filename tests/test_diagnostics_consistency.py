"""Diagnostics computed from windows agree with the grouped fits they describe."""

import os

import pytest
from pyspark.sql import functions as F

from demandlab.plans import fitting


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


def test_weekly_diagnostics_agree_with_backfill(spark, tables):
    diag = {(r["product_id"], r["train_date"]): r for r in fitting.weekly_diagnostics(spark, tables).collect()}
    back = {(r["product_id"], r["train_date"]): r for r in fitting.backfill_elasticity(spark, tables).collect()}
    assert set(diag) == set(back)
    for k, b in back.items():
        d = diag[k]
        assert (d["n_obs"], d["fit_status"]) == (b["n_obs"], b["fit_status"])
        for c in ("elasticity", "r2"):
            assert (d[c] is None and b[c] is None) or d[c] == pytest.approx(b[c], rel=1e-9, abs=1e-12)
        if b["fit_status"] == "ok":
            assert d["p_value"] == pytest.approx(b["f_pvalue"], rel=1e-9, abs=1e-15)
            assert d["durbin_watson"] is not None
        else:
            assert d["durbin_watson"] is None and d["p_value"] is None


def test_residual_outputs_cover_ok_fits(spark, tables):
    fits = fitting.fit_elasticity(spark, tables)
    ok = {r["product_id"] for r in fits.where(F.col("fit_status") == "ok").collect()}
    tests = {r["product_id"] for r in fitting.residual_tests(spark, tables).collect()}
    table = fitting.residual_table(spark, tables)
    assert tests == ok
    assert {r["product_id"] for r in table.select("product_id").distinct().collect()} == ok
    n = {r["product_id"]: r["n_obs"] for r in fits.where(F.col("fit_status") == "ok").collect()}
    per = {r["product_id"]: r["count"] for r in table.groupBy("product_id").count().collect()}
    assert per == n
