"""Demand drivers find the feature that matters; campaigns and joint histories on rows whose results are known."""

import datetime as dt

import pytest

from demandlab.operators import campaigns, drivers
from demandlab.plans import campaigns as campaign_plans, full_history


def test_only_the_feature_behind_the_demand_matters(spark):
    first = dt.date(2018, 1, 1)
    rows = spark.createDataFrame(
        [("p", first + dt.timedelta(days=k), float(5 + 20 * (k * 7919 % 100 > 50)), float(k * 7919 % 100), -1.0, 1.0, 1.0, 1.0, 1.0, "A")
         for k in range(600)],
        "product_id string, sale_date date, demand double, price double, lag_price double, lag_demand double, "
        "days_since_prev double, day_of_week double, month double, category string")
    train, test = rows.where("sale_date < '2019-01-01'"), rows.where("sale_date >= '2019-01-01'")
    found = {r.feature: r for r in drivers.shuffled_errors(drivers.fit_demand_model(train), test).collect()}
    assert set(found) == set(drivers.FEATURES)
    assert found["price"].importance > 2
    assert all(r.importance == pytest.approx(0, abs=1e-9) for f, r in found.items() if f != "price")
    base = drivers.baseline_error(train, test).first()
    assert base.n_test == test.count() and base.baseline_rmse > 9.5 > found["price"].rmse


def test_rows_with_missing_features_stay_and_unpriced_ones_go(spark):
    days = spark.createDataFrame(
        [("p", dt.date(2018, 1, 1), 1, 2.0, None, None, None, 1, 1, None),
         ("p", dt.date(2018, 1, 2), 1, 2.0, float("nan"), 1, 1, 2, 1, "A"),
         ("p", dt.date(2018, 1, 3), 1, float("nan"), 2.0, 1, 1, 3, 1, "A"), ("p", dt.date(2018, 1, 4), 1, None, 2.0, 1, 1, 4, 1, "A")],
        "product_id string, sale_date date, demand long, price double, lag_price double, lag_demand long, "
        "days_since_prev int, day_of_week int, month int, category string")
    rows = drivers.feature_rows(days).orderBy("sale_date").collect()
    assert [(r.lag_price, r.category) for r in rows] == [(drivers.MISSING, ""), (drivers.MISSING, "A")]


def test_discount_moves_demand_by_the_elasticity(spark):
    sales = spark.createDataFrame(
        [("s", "up", 10.0), ("s", "up", None), ("s", "gone", 10.0), ("s", "gone", float("nan")), (None, "unfitted", 20.0)],
        "seller_id string, product_id string, price double")
    fits = spark.createDataFrame([("up", -2.0, "ok"), ("gone", 30.0, "ok"), ("unfitted", -5.0, "exact_fit")],
                                 "product_id string, elasticity double, fit_status string")
    got = {r.seller_id: r for r in campaigns.discounted_sales(sales, fits).collect()}
    assert (got["s"].units, got["s"].gmv) == (4, 20.0)
    assert got["s"].new_units == pytest.approx(2 * 1.2)
    assert got["s"].new_gmv == pytest.approx(9 * 1.2)
    assert (got[None].new_units, got[None].new_gmv) == (1.0, pytest.approx(18.0))


def test_no_discount_changes_nothing(spark, sf_small):
    for r in campaign_plans.discount_campaign(spark, sf_small, discount_pct=0).collect():
        assert (r.new_units, r.new_gmv, r.new_fee) == (r.units, r.gmv, r.fee)


def test_days_of_both_extracts_are_one_day(spark):
    def sales(*rows):
        return spark.createDataFrame(rows, "product_id string, purchase_ts timestamp_ntz, price double")

    noon = dt.datetime(2016, 9, 1, 12)
    days = full_history.joint_daily_demand(sales(("p", noon, 5.0), (None, noon, 1.0)), sales(("p", noon, 7.0), ("old", noon, 1.0)))
    both = days.where("product_id = 'p'").first()
    assert (both.price, both.demand, both.current_price, both.current_demand, both.legacy_demand) == (7.0, 2, 5.0, 1, 1)
    got = {r.product_id: r for r in full_history.compare_histories(days).collect()}
    assert {p: (r.n_days, r.legacy_days, r.fit_status) for p, r in got.items()} == {
        "p": (1, 1, "too_few_points"), None: (1, 0, "too_few_points"), "old": (1, 1, "too_few_points")}
