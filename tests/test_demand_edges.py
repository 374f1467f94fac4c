"""The midnight cutoff rule, orphan lines, null purchase times and weekly snapshots."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandlab.operators import demand
from demandlab.plans import fitting

T = dt.datetime


@pytest.fixture(scope="module")
def lines(spark):
    orders = spark.createDataFrame([
        ("o1", T(2017, 12, 30, 9)), ("o2", T(2017, 12, 30, 18)), ("o3", T(2018, 1, 1)),
        ("o4", T(2018, 1, 1, 0, 0, 1)), ("o5", None),
    ], "order_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([
        ("o1", 1, "A", "s", 10.0), ("o1", 2, "A", "s", 10.0), ("o2", 1, "A", "s", 12.0),
        ("o3", 1, "A", "s", 11.0), ("o4", 1, "A", "s", 15.0), ("o5", 1, "A", "s", 99.0),
        ("o6", 1, "A", "s", 99.0),
    ], "order_id string, order_item_id bigint, product_id string, seller_id string, price double")
    return demand.order_lines(items, orders)


def rows(df):
    return sorted((r["sale_date"], r["price"], r["demand"]) for r in df.collect())


def test_orphans_and_null_times_kept_by_join(lines):
    assert lines.count() == 7
    assert lines.where(F.col("purchase_ts").isNull()).count() == 2


@pytest.mark.parametrize("cutoff, expected", [
    ("2017-12-25", []),
    ("2018-01-01", [(dt.date(2017, 12, 30), 12.0, 3), (dt.date(2018, 1, 1), 11.0, 1)]),
    ("2018-01-08", [(dt.date(2017, 12, 30), 12.0, 3), (dt.date(2018, 1, 1), 15.0, 2)]),
])
def test_daily_demand_midnight_rule(lines, cutoff, expected):
    assert rows(demand.daily_demand_at(lines, cutoff)) == expected


def test_snapshots_equal_direct_cutoffs(lines):
    cutoffs = ["2017-12-25", "2017-12-30", "2017-12-31", "2018-01-01", "2018-01-02", "2018-01-08"]
    snap = demand.demand_snapshots(lines, cutoffs).cache()
    for c in cutoffs:
        got = snap.where(F.col("train_date") == F.lit(dt.date.fromisoformat(c))).drop("train_date")
        assert rows(got) == rows(demand.daily_demand_at(lines, c)), c


def test_nan_price_wins_max_and_counts(spark):
    orders = spark.createDataFrame([("o1", T(2018, 1, 1))], "order_id string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([("o1", 1, "A", "s", 5.0), ("o1", 2, "A", "s", float("nan")),
                                   ("o1", 3, "A", "s", None)],
                                  "order_id string, order_item_id bigint, product_id string, seller_id string, "
                                  "price double")
    r = demand.daily_demand_at(demand.order_lines(items, orders), "2018-01-02").first()
    assert r["demand"] == 3 and r["price"] != r["price"]


def test_backfill_equals_separate_retrains(spark, sf_mid):
    from demandlab.plans.inputs import sales_lines

    lines = sales_lines(spark, sf_mid)
    cutoffs = demand.weekly_cutoffs("2018-01-01", 3)
    back = fitting.backfill_fits(lines, cutoffs).cache()
    for c in cutoffs:
        one = fitting.fits_at(lines, c).select(*fitting.FIT_OUTPUT)
        a = sorted(tuple(r) for r in back.where(F.col("train_date") == F.lit(c)).select(*fitting.FIT_OUTPUT).collect())
        b = sorted(tuple(r) for r in one.collect())
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x[:3] == y[:3] and x[5] == y[5]
            for u, w in zip(x[3:5], y[3:5]):
                assert (u is None and w is None) or u == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_later_sales_never_change_earlier_snapshot(spark, lines):
    late = spark.createDataFrame([("o9", 1, "A", "s", 1.0, T(2018, 1, 3, 12))],
                                 "order_id string, order_item_id bigint, product_id string, seller_id string, "
                                 "price double, purchase_ts timestamp_ntz")
    before = demand.demand_snapshots(lines, ["2018-01-01"])
    after = demand.demand_snapshots(lines.unionByName(late), ["2018-01-01"])
    assert rows(before) == rows(after)


def test_skipped_pairs_are_exactly_removed(spark, sf_mid):
    from demandlab.plans.inputs import sales_lines

    lines = sales_lines(spark, sf_mid)
    cutoffs = demand.weekly_cutoffs("2018-01-01", 3)
    full = demand.demand_snapshots(lines, cutoffs).cache()
    pairs = full.select("product_id", "train_date").distinct()
    skip = pairs.where(F.abs(F.hash("product_id", "train_date")) % 3 == 0).cache()
    # A skipped pair outside the requested cutoffs and one for an unknown product change nothing.
    extra = spark.createDataFrame([("nobody", dt.date(2018, 1, 1)), (None, dt.date(2017, 1, 1))],
                                  "product_id string, train_date date")
    got = demand.demand_snapshots(lines, cutoffs, skip.unionByName(extra))
    want = full.join(skip, ["product_id", "train_date"], "left_anti")
    def norm(df):
        return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())

    assert norm(got) == norm(want.select(*got.columns))
    assert skip.count() > 0


def test_cutoff_accepts_dates_datetimes_and_text(lines):
    want = rows(demand.daily_demand_at(lines, "2018-01-01"))
    assert rows(demand.daily_demand_at(lines, dt.date(2018, 1, 1))) == want
    assert rows(demand.daily_demand_at(lines, dt.datetime(2018, 1, 1, 15, 30))) == want


def test_backfill_product_restriction(spark, sf_small):
    from demandlab.plans.inputs import sales_lines

    lines = sales_lines(spark, sf_small)
    cutoffs = demand.weekly_cutoffs("2018-01-01", 2)
    full = fitting.backfill_fits(lines, cutoffs)
    some = [r["product_id"] for r in full.select("product_id").distinct().limit(3).collect()]
    part = fitting.backfill_fits(lines, cutoffs, some)
    assert {r["product_id"] for r in part.collect()} == set(some)
    want = sorted(tuple(r) for r in full.where(F.col("product_id").isin(some)).select("product_id", "train_date",
                                                                                    "n_obs", "fit_status").collect())
    got = sorted(tuple(r) for r in part.select("product_id", "train_date", "n_obs", "fit_status").collect())
    assert got == want
