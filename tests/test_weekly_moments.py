"""Running sums over weekly cutoffs give the fits that each cutoff would make alone."""

import datetime as dt
import math

from demandlab.operators import demand, regression as R, weekly_moments
from demandlab.plans.fitting import points_at_cutoffs

CUTOFFS = [dt.date(2018, 1, 1), dt.date(2018, 1, 8), dt.date(2018, 1, 9), dt.date(2018, 2, 5)]


def lines(spark, rows):
    """Made-up order lines ``product_id, price, purchase_ts``."""
    return spark.createDataFrame(rows, "product_id string, price double, ts string").selectExpr(
        "product_id", "price", "cast(ts as timestamp_ntz) as purchase_ts")


def fits(df):
    return {(r.product_id, r.train_date): r for r in df.collect()}


def test_equals_separate_fits(spark):
    rows = [("a", 10.0 + k % 7, f"2017-12-{1 + k % 28:02d} 10:00:00") for k in range(60)]
    rows += [("a", 12.0, "2018-01-08 00:00:00"), ("a", 30.0, "2018-01-08 09:00:00"),  # midnight counts on the day itself
             ("b", 5.0, "2018-01-01 00:00:00"), ("b", None, "2018-01-03 08:00:00"),
             ("c", float("nan"), "2017-12-30 08:00:00"), ("d", 9.0, "2018-02-05 00:00:01"), ("e", 9.0, None)]
    sold = lines(spark, rows)
    got = fits(R.with_fit(weekly_moments.log_moments(demand.daily_parts(sold, CUTOFFS[-1]), CUTOFFS)))
    want = fits(R.fit_groups(points_at_cutoffs(sold, CUTOFFS), ["product_id", "train_date"]))
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert (g.n_obs, g.fit_status) == (w.n_obs, w.fit_status)
        for c in ("elasticity", "intercept", "mean_x", "min_x", "max_x"):
            assert (g[c] is None) == (w[c] is None)
            assert w[c] is None or math.isclose(g[c], w[c], rel_tol=1e-9, abs_tol=1e-12)


def test_prices_that_differ_by_rounding_are_one_price(spark):
    rows = [("a", p, f"2017-12-{d:02d} 10:00:00") for d, p in ((1, 0.3), (2, 0.1 + 0.2), (2, 0.3), (3, 0.3))]
    fit = R.with_fit(weekly_moments.log_moments(demand.daily_parts(lines(spark, rows)), CUTOFFS[:1])).first()
    assert fit.fit_status == "constant_price" and fit.elasticity is None


def test_no_sales_give_no_rows(spark):
    parts = demand.daily_parts(lines(spark, []))
    assert weekly_moments.log_moments(parts, CUTOFFS).count() == 0


def test_merged_quartiles_stay_close_to_their_rank(spark, monkeypatch):
    """Sketches far smaller than the series, merged over many cutoffs, still give observed values near the rank."""
    monkeypatch.setattr(weekly_moments, "SKETCH_SIZE", 400)
    days = spark.range(6000).selectExpr(
        "'p' as product_id", "date_add(date'2001-01-01', int(id)) as sale_date", "double(id * 7919 % 6000) as price",
        "1L as demand", "cast(null as double) as midnight_price", "0L as midnight_demand")
    cutoffs = [dt.date(2002, 1, 1) + dt.timedelta(days=200 * k) for k in range(25)]
    prices = {r["sale_date"]: r["price"] for r in days.collect()}
    rows = weekly_moments.profile_at_cutoffs(days, cutoffs).where("variable = 'price'").collect()
    assert len(rows) == len(cutoffs)
    for r in rows:
        seen = sorted(p for d, p in prices.items() if d < r["train_date"])
        assert r["count"] == len(seen) and (r["min"], r["max"]) == (seen[0], seen[-1])
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert r[name] in seen and abs(seen.index(r[name]) + 1 - q * len(seen)) <= 0.03 * len(seen)
