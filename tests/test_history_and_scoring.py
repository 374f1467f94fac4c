"""Model history views and scoring formulas on a small made-up history."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandlab.operators import models as M, scoring as S
from demandlab.plans import model_reports, training

D1, D8, D15 = dt.date(2018, 1, 1), dt.date(2018, 1, 8), dt.date(2018, 1, 15)


@pytest.fixture(scope="module")
def history(spark):
    base = dt.datetime(2018, 2, 1)
    rows = [
        ("r1", D1, "B", 0.8299, 1.0), ("r2", D8, "B", 0.7554, 1.0), ("r3", D15, "B", 0.6982, 1.0),
        ("r4", D15, "B", 0.6900, 1.0), ("r5", D8, "A", -0.9600, 1.0), ("r6", D1, "A", -0.9400, 1.0),
    ]
    data = [(rid, d, p, e, b, base + dt.timedelta(hours=i)) for i, (rid, d, p, e, b) in enumerate(rows)]
    return spark.createDataFrame(data, "run_id string, train_date date, product_id string, elasticity double, "
                                       "intercept double, logged_at timestamp_ntz")


def test_latest_models_keep_ties(history):
    assert sorted(r["run_id"] for r in M.latest_models(history).collect()) == ["r3", "r4", "r5"]


def test_newest_run_is_not_latest_date(history):
    r = M.newest_run(history).collect()
    assert [x["run_id"] for x in r] == ["r6"]


def test_elasticity_matrix_newest_per_cell(spark, history):
    products = spark.createDataFrame([("A",), ("B",), ("B",)], "product_id string")
    cells = {(r["train_date"], r["product_id"]): r["elasticity"]
             for r in M.elasticity_matrix(history, products, [D1, D8, D15]).collect()}
    assert len(cells) == 6
    assert cells[(D15, "A")] is None and cells[(D15, "B")] == 0.69
    wide = M.pivot_matrix(M.elasticity_matrix(history, products, [D1, D8, D15]), "elasticity", ["A", "B"])
    assert wide.count() == 3


def test_week_change_and_repeats(history):
    ch = {(r["product_id"], r["train_date"]): r for r in M.elasticity_week_change(history).collect()}
    assert ch[("B", D1)]["prev_train_date"] is None
    assert ch[("B", D15)]["change"] == pytest.approx(0.69 - 0.7554)
    rep = M.repeated_runs(history).collect()
    assert len(rep) == 1 and rep[0]["runs"] == 2 and rep[0]["elasticity_spread"] == pytest.approx(0.0082)


def test_filter_models_rejects_empty_sets(spark, history):
    with pytest.raises(ValueError):
        M.filter_models(history, [], [D1])
    with pytest.raises(ValueError):
        M.filter_models(history, ["A"], [])
    empty = spark.createDataFrame([], "product_id string")
    with pytest.raises(ValueError):
        M.filter_models(history, empty, [D1])
    assert M.filter_models(history, ["B"], [D15]).count() == 2


def one_model(spark, b, a):
    return spark.createDataFrame([("r", "P", D1, a, b)],
                                 "run_id string, product_id string, train_date date, elasticity double, "
                                 "intercept double")


def prices(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "price double")


def test_curve_matches_published_points(spark):
    m = one_model(spark, 5.2980, -0.9626)
    got = {r["price"]: r["demand"] for r in S.demand_curve(m, prices(spark, range(50, 200, 10))).collect()}
    assert got[50.0] == pytest.approx(4.542, abs=0.002)
    assert got[190.0] == pytest.approx(1.274, abs=0.002)
    impact = S.price_change_impact(m, 10).first()
    assert impact["pct_demand_change"] == pytest.approx(-9.626)


def test_three_back_transforms(spark):
    m = one_model(spark, 3.203089, -0.474620)
    p = prices(spark, [140])
    pred = m.crossJoin(p).select(S.predicted_demand(F.col("price"))).first()[0]
    slider = S.what_if_demand(m, p).first()["demand"]
    assert pred == pytest.approx(1.349749, abs=1e-6)
    assert slider == pytest.approx(1.357700, abs=1e-6)
    noisy = one_model(spark, 6.777633, -1.223029)
    p100 = prices(spark, [100])
    assert S.demand_curve(noisy, p100).first()["demand"] == pytest.approx(3.106, abs=1e-3)
    assert S.what_if_demand(noisy, p100).first()["demand"] == pytest.approx(2.143624, abs=1e-5)


def test_revenue_and_clearance_brute_force(spark):
    m = one_model(spark, 4.0, -1.3)
    grid = [5, 10, 20, 40, 80]
    best = S.revenue_optimal_price(m, prices(spark, grid)).first()

    def pred(p):
        return math.exp(4.0 - 1.3 * math.log1p(p)) - 1

    want = max(grid, key=lambda p: (p * pred(p), -p))
    assert best["best_price"] == want and best["revenue"] == pytest.approx(want * pred(want))
    clear = S.clearance_price(m, prices(spark, grid), 5.0).first()
    ok = [p for p in grid if pred(p) >= 5.0]
    assert clear["clearance_price"] == (max(ok) if ok else None)


def test_prices_without_candidates_are_null(spark):
    m, none = one_model(spark, 4.0, -1.3), prices(spark, [])
    assert S.revenue_optimal_price(m, none).first()["best_price"] is None
    assert S.clearance_price(m, none).first()["clearance_price"] is None


def test_reports_read_the_history_that_retraining_writes(spark, sf_mid, tmp_path):
    path = str(tmp_path / "history")
    dates = [D1, D8]
    fits = {(r["train_date"], r["product_id"]): r["elasticity"] for d in dates for r in training.retrain_elasticity(
        spark, sf_mid, train_date=d, history_path=path).collect() if r["elasticity"] is not None}
    assert {d for d, _ in fits} == set(dates)
    cells = model_reports.elasticity_matrix(spark, sf_mid, dates, history_path=path).collect()
    assert cells and all(r["elasticity"] == fits.get((r["train_date"], r["product_id"])) for r in cells)
    models = model_reports.latest_models(spark, sf_mid, history_path=path).count()
    assert 0 < models <= len(fits)
    curves = model_reports.what_if_demand(spark, sf_mid, history_path=path)
    assert curves.select("run_id").distinct().count() == len(fits)
    assert model_reports.latest_models(spark, sf_mid, "another experiment", path).count() == 0
