"""Global ranks and top-share tiers against a brute-force ranking."""

import math
import random

from pyspark.sql import functions as F

from demandlab.operators.profile import top_products, top_share_products
from demandlab.operators.ranking import global_row_number


def test_global_row_number_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(f"p{i:04d}", rnd.choice([1, 1, 1, 2, 3, 7, 50])) for i in range(500)]
    df = spark.createDataFrame(rows, "product_id string, units bigint").repartition(7)
    got = {r["product_id"]: r["rank"] for r in
           global_row_number(df, [F.col("units").desc(), F.col("product_id").asc()]).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {p: i + 1 for i, (p, _) in enumerate(want)}


def test_top_share_and_top_n(spark):
    rnd = random.Random(5)
    daily = [(f"p{i:03d}", None, None, rnd.choice([1, 1, 2, 5])) for i in range(97) for _ in range(rnd.randint(1, 3))]
    df = spark.createDataFrame(daily, "product_id string, sale_date date, price double, demand bigint")
    units = {}
    for p, _, _, d in daily:
        units[p] = units.get(p, 0) + d
    order = sorted(units, key=lambda p: (-units[p], p))
    n = len(order)
    got = {r["product_id"]: (r["rank"], r["tier"]) for r in top_share_products(df).collect()}
    want = {p: (i + 1, "top10" if i + 1 <= math.ceil(0.1 * n) else "top20")
            for i, p in enumerate(order) if i + 1 <= math.ceil(0.2 * n)}
    assert got == want
    top = [(r["product_id"], r["rank"]) for r in top_products(df, 3).orderBy("rank").collect()]
    assert top == [(p, i + 1) for i, p in enumerate(order[:3])]


def test_histogram_values_on_edges(spark):
    from demandlab.operators.profile import log_histogram

    # Values chosen to sit exactly on computed bin edges, plus a constant variable.
    lo, hi = 0.1, 0.7
    w = (hi - lo) / 10
    xs = [lo + i * w for i in range(10)] + [hi]
    rows = [("P", None, None, None, x, 1.0) for x in xs]
    df = spark.createDataFrame(rows, "product_id string, sale_date date, price double, demand bigint, "
                                     "x double, y double")
    out = {(r["variable"], r["bin"]): r for r in log_histogram(df).collect()}
    for b in range(1, 11):
        r = out[("x", b)]
        want = sum(1 for x in xs if (r["lower"] <= x < r["upper"]) or (b == 10 and x == r["upper"]))
        assert r["count"] == want
    assert sum(out[("x", b)]["count"] for b in range(1, 11)) == len(xs)
    assert out[("y", 1)]["lower"] == 0.5 and out[("y", 10)]["upper"] == 1.5
    assert sum(out[("y", b)]["count"] for b in range(1, 11)) == len(xs)
