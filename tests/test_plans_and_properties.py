"""Plan shape and invariants: pushdown, no Python UDFs, scans independent of weeks, stable results."""

import pytest
from pyspark.sql import functions as F

from demandlab.operators import demand
from demandlab.plans import demand_reports, fitting, model_reports
from demandlab.plans.inputs import sales_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_demand_prunes_columns(spark, sf_mid):
    p = plan(demand_reports.daily_demand(spark, sf_mid))
    assert "ReadSchema: struct<order_id:string,product_id:string,price:string>" in p or \
        "struct<order_id:string,product_id:string,price:string>" in p
    assert "struct<order_id:string,order_purchase_timestamp:string>" in p
    # The cutoff reaches the Parquet scan as a comparison on the raw purchase text.
    assert "LessThan(order_purchase_timestamp,2018-01-02)" in p


@pytest.mark.parametrize("job", [
    demand_reports.daily_demand, demand_reports.describe_demand, fitting.fit_quality,
    fitting.residual_tests, fitting.backfill_elasticity, model_reports.what_if_interval,
    model_reports.revenue_optimal_price,
])
def test_no_python_in_plan(spark, sf_mid, job):
    p = plan(job(spark, sf_mid))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in p


def test_scans_do_not_grow_with_weeks(spark, sf_mid):
    few = plan(fitting.backfill_elasticity(spark, sf_mid, weeks=2))
    many = plan(fitting.backfill_elasticity(spark, sf_mid, weeks=40))
    assert few.count("FileScan parquet") == many.count("FileScan parquet") == 2


def test_total_demand_equals_visible_lines(spark, sf_mid):
    lines = sales_lines(spark, sf_mid)
    for d in ("2017-06-01", "2018-01-01"):
        visible = demand.sales_as_of(lines, d).count()
        total = demand.daily_demand_at(lines, d).agg(F.sum("demand")).first()[0]
        assert total == visible


@pytest.mark.parametrize("zone, parts", [("UTC", "3"), ("America/Sao_Paulo", "11"), ("Pacific/Kiritimati", "1")])
def test_results_ignore_zone_and_partitioning(spark, sf_mid, zone, parts):
    base = sorted(tuple(r) for r in fitting.fit_elasticity(spark, sf_mid).collect())
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = sorted(tuple(r) for r in fitting.fit_elasticity(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert len(got) == len(base)
    for a, b in zip(got, base):
        assert a[:3] == b[:3] and a[5] == b[5]
        for u, w in zip(a[3:5], b[3:5]):
            assert (u is None and w is None) or u == pytest.approx(w, rel=1e-9, abs=1e-12)


def test_quality_report_scans_each_table_once(spark, sf_mid):
    from demandlab.plans import etl

    p = plan(etl.landing_quality_report(spark, sf_mid))
    assert p.count("FileScan parquet") == 2


@pytest.mark.parametrize("job", [
    demand_reports.daily_demand, demand_reports.keep_eligible, demand_reports.demand_snapshots,
    demand_reports.top_share_products, fitting.fit_elasticity, fitting.coefficient_table,
    fitting.residual_table, fitting.weekly_diagnostics, fitting.holdout_error, fitting.backfill_elasticity,
    model_reports.what_if_interval,
])
def test_order_lines_scanned_once(spark, sf_mid, job):
    assert plan(job(spark, sf_mid)).count("FileScan parquet [order_id#") <= 2
    assert plan(job(spark, sf_mid)).count("oltp_prod_order_item") <= 1
