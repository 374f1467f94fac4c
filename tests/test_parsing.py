"""Conformance of dirty landing strings (statuses, timestamps, prices)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandlab.functions.parsing import normalize_status, parse_decimal, parse_wallclock
from demandlab.operators.conform import conform_order_items, conform_orders


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_status_trims_spaces_only(spark):
    rows = one_col(spark, [" delivered ", "Shipped\t", None, "canceled"]).select(normalize_status("s")).collect()
    assert [r[0] for r in rows] == ["DELIVERED", "SHIPPED\t", None, "CANCELED"]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_wallclock_shapes_and_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Made-up dirty values of the kinds the extracts carry.
        values = ["2018-01-01 10:11:12", "2018-01-01T10:11:12", "2018-01-01", "", "   ", "x", "n/a", "TBD",
                  "null", "0000-00-00 00:00:00", "2018-02-30 00:00:00", "2018-13-01", None]
        got = [r[0] for r in one_col(spark, values).select(parse_wallclock("s")).collect()]
        assert got[:3] == [dt.datetime(2018, 1, 1, 10, 11, 12), dt.datetime(2018, 1, 1, 10, 11, 12),
                           dt.datetime(2018, 1, 1)]
        assert got[3:] == [None] * 10
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_decimal_rules(spark):
    # Made-up dirty price strings.
    values = [" 12.5 ", "129.9", "129.9000000000001", "0.00", "12,5", "", "abc", "inf", "\t5", "1e3", None]
    got = [r[0] for r in one_col(spark, values).select(parse_decimal("s")).collect()]
    assert got[:4] == [12.5, 129.9, 129.9000000000001, 0.0]
    assert got[4:] == [None] * 7
    nan = one_col(spark, ["NaN"]).select(parse_decimal("s")).first()[0]
    assert nan != nan


def test_conform_keeps_every_row(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", " delivered ", "2018-01-01", "", "x", None, "2018-01-10 00:00:00")] * 2,
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    out = conform_orders(orders).collect()
    assert len(out) == 2
    assert out[0]["order_status"] == "DELIVERED"
    assert out[0]["order_purchase_timestamp"] == dt.datetime(2018, 1, 1)
    assert out[0]["order_approved_at"] is None and out[0]["order_delivered_carrier_date"] is None
    items = spark.createDataFrame(
        [("o1", 1, "p", "s", "12,5", "", "2018-01-05T01:02:03")],
        "order_id string, order_item_id bigint, product_id string, seller_id string, price string, "
        "freight_value string, shipping_limit_date string")
    r = conform_order_items(items).first()
    assert r["price"] is None and r["freight_value"] is None
    assert r["shipping_limit_date"] == dt.datetime(2018, 1, 5, 1, 2, 3)
    assert dict(conform_order_items(items).dtypes)["shipping_limit_date"] == "timestamp_ntz"


def test_ansi_mode_does_not_fail(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = one_col(spark, ["x", "2018-02-31", "1,0"])
    assert df.select(parse_wallclock("s"), parse_decimal("s")).where(F.lit(True)).count() == 3
