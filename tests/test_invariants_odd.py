"""Invariants on the small tables with nulls, repeated rows and repeated keys."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlab.plans import demand_reports, fitting
from demandlab.plans.inputs import daily_at, landing_items
from demandlab.streaming import ingest


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables under TEST_DATA_DIR")
    return path


def test_approx_summary_matches_exact_columns(spark, odd):
    exact = {(r["product_id"], r["variable"]): r for r in demand_reports.describe_demand(spark, odd).collect()}
    approx = {(r["product_id"], r["variable"]): r for r in demand_reports.approx_describe_demand(spark, odd).collect()}
    assert set(exact) == set(approx)
    values = {}
    for r in daily_at(spark, odd).collect():
        for var in ("price", "demand"):
            v = r[var]
            if v is not None and v == v:
                values.setdefault((r["product_id"], var), []).append(float(v))
    for k, e in exact.items():
        a = approx[k]
        for c in ("count", "mean", "std", "min", "max"):
            assert (a[c] is None and e[c] is None) or a[c] == pytest.approx(e[c])
        srt = np.sort(values[k])
        n = len(srt)
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert a[c] in set(srt)
            lo, hi = np.searchsorted(srt, a[c], "left"), np.searchsorted(srt, a[c], "right")
            assert lo - max(1, 0.01 * n) <= q * n <= hi + max(1, 0.01 * n)


def test_status_counts_cover_selling_products(spark, odd):
    summary = fitting.fit_status_summary(spark, odd).collect()
    snaps = demand_reports.demand_snapshots(spark, odd)
    sellers = {r["train_date"]: r["n"] for r in
               snaps.groupBy("train_date").agg(F.countDistinct("product_id").alias("n")).collect()}
    totals = {}
    for r in summary:
        totals[r["train_date"]] = totals.get(r["train_date"], 0) + r["products"]
    assert totals == sellers


def test_landing_stream_on_odd_rows(spark, odd, tmp_path):
    items = landing_items(spark, odd)
    src = str(tmp_path / "landing")
    items.repartition(3).write.parquet(src)
    raw = str(tmp_path / "raw")
    ingest.stream_landing_items(spark, src, raw, str(tmp_path / "ck"), max_files_per_trigger=1)
    ingest.stream_landing_items(spark, src, raw, str(tmp_path / "ck"))
    assert spark.read.parquet(raw).exceptAll(items).count() == 0
    assert items.exceptAll(spark.read.parquet(raw)).count() == 0
