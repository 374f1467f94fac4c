"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the mid-size tables and on the small tables with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from demandlab.plans import (
    backtests, campaigns, categories, demand_reports, etl, fitting, full_history, live, model_reports, restatement, training, weekly,
)
from tests.frames import compare, duck

CASES = {
    "order_lines": (demand_reports.order_lines, demand_reports.ORDER_LINES_SQL),
    "sales_as_of": (demand_reports.sales_as_of, demand_reports.SALES_AS_OF_SQL),
    "daily_demand": (demand_reports.daily_demand, demand_reports.DAILY_DEMAND_SQL),
    "demand_for_products": (demand_reports.demand_for_products, demand_reports.DEMAND_FOR_PRODUCTS_SQL),
    "log_features": (demand_reports.log_features, demand_reports.LOG_FEATURES_SQL),
    "eligible_products": (demand_reports.eligible_products, demand_reports.ELIGIBLE_PRODUCTS_SQL),
    "keep_eligible": (demand_reports.keep_eligible, demand_reports.KEEP_ELIGIBLE_SQL),
    "ordered_series": (demand_reports.ordered_series, demand_reports.ORDERED_SERIES_SQL),
    "demand_snapshots": (demand_reports.demand_snapshots, demand_reports.DEMAND_SNAPSHOTS_SQL),
    "last_sale": (demand_reports.last_sale, demand_reports.LAST_SALE_SQL),
    "legacy_daily_demand": (demand_reports.legacy_daily_demand, demand_reports.LEGACY_DAILY_DEMAND_SQL),
    "describe_demand": (demand_reports.describe_demand, demand_reports.DESCRIBE_DEMAND_SQL),
    "weekly_demand_profile": (demand_reports.weekly_demand_profile, demand_reports.WEEKLY_DEMAND_PROFILE_SQL),
    "log_histogram": (demand_reports.log_histogram, demand_reports.LOG_HISTOGRAM_SQL),
    "top_products": (demand_reports.top_products, demand_reports.TOP_PRODUCTS_SQL),
    "top_share_products": (demand_reports.top_share_products, demand_reports.TOP_SHARE_PRODUCTS_SQL),
    "demand_lag_features": (demand_reports.demand_lag_features, demand_reports.DEMAND_LAG_FEATURES_SQL),
    "marketplace_fee_revenue": (demand_reports.marketplace_fee_revenue,
                                demand_reports.MARKETPLACE_FEE_REVENUE_SQL),
    "fit_elasticity": (fitting.fit_elasticity, fitting.FIT_ELASTICITY_SQL),
    "fit_quality": (fitting.fit_quality, fitting.FIT_QUALITY_SQL),
    "fitted_curve": (fitting.fitted_curve, fitting.FITTED_CURVE_SQL),
    "linear_elasticity": (fitting.linear_elasticity, fitting.LINEAR_ELASTICITY_SQL),
    "exog_elasticity": (fitting.exog_elasticity, fitting.EXOG_ELASTICITY_SQL),
    "ridge_elasticity": (fitting.ridge_elasticity, fitting.RIDGE_ELASTICITY_SQL),
    "backfill_elasticity": (fitting.backfill_elasticity, fitting.BACKFILL_ELASTICITY_SQL),
    "fit_status_summary": (fitting.fit_status_summary, fitting.FIT_STATUS_SUMMARY_SQL),
    "holdout_error": (fitting.holdout_error, fitting.HOLDOUT_ERROR_SQL),
    "residual_tests": (fitting.residual_tests, fitting.RESIDUAL_TESTS_SQL),
    "coefficient_table": (fitting.coefficient_table, fitting.COEFFICIENT_TABLE_SQL),
    "residual_table": (fitting.residual_table, fitting.RESIDUAL_TABLE_SQL),
    "what_if_interval": (model_reports.what_if_interval, model_reports.WHAT_IF_INTERVAL_SQL),
    "weekly_diagnostics": (fitting.weekly_diagnostics, fitting.WEEKLY_DIAGNOSTICS_SQL),
    "retrain_elasticity": (training.retrain_elasticity, training.RETRAIN_ELASTICITY_SQL),
    "backfill_resume": (training.backfill_resume, training.BACKFILL_RESUME_SQL),
    "landing_quality_report": (etl.landing_quality_report, etl.LANDING_QUALITY_REPORT_SQL),
    "read_model_runs": (model_reports.read_model_runs, model_reports.READ_MODEL_RUNS_SQL),
    "filter_models": (model_reports.filter_models, model_reports.FILTER_MODELS_SQL),
    "model_by_run": (model_reports.model_by_run, model_reports.MODEL_BY_RUN_SQL),
    "latest_train_dates": (model_reports.latest_train_dates, model_reports.LATEST_TRAIN_DATES_SQL),
    "latest_models": (model_reports.latest_models, model_reports.LATEST_MODELS_SQL),
    "distinct_selections": (model_reports.distinct_selections, model_reports.DISTINCT_SELECTIONS_SQL),
    "newest_run": (model_reports.newest_run, model_reports.NEWEST_RUN_SQL),
    "repeated_runs": (model_reports.repeated_runs, model_reports.REPEATED_RUNS_SQL),
    "elasticity_matrix": (model_reports.elasticity_matrix, model_reports.ELASTICITY_MATRIX_SQL),
    "elasticity_week_change": (model_reports.elasticity_week_change, model_reports.ELASTICITY_WEEK_CHANGE_SQL),
    "demand_curve": (model_reports.demand_curve, model_reports.DEMAND_CURVE_SQL),
    "what_if_demand": (model_reports.what_if_demand, model_reports.WHAT_IF_DEMAND_SQL),
    "predict_demand": (model_reports.predict_demand, model_reports.PREDICT_DEMAND_SQL),
    "demand_matrix": (model_reports.demand_matrix, model_reports.DEMAND_MATRIX_SQL),
    "price_change_impact": (model_reports.price_change_impact, model_reports.PRICE_CHANGE_IMPACT_SQL),
    "revenue_optimal_price": (model_reports.revenue_optimal_price, model_reports.REVENUE_OPTIMAL_PRICE_SQL),
    "clearance_price": (model_reports.clearance_price, model_reports.CLEARANCE_PRICE_SQL),
    "conform_orders": (etl.conform_orders, etl.CONFORM_ORDERS_SQL),
    "conform_order_items": (etl.conform_order_items, etl.CONFORM_ORDER_ITEMS_SQL),
    "read_landing_items": (etl.read_landing_items, etl.READ_LANDING_ITEMS_SQL),
    "replace_table": (etl.replace_table, etl.REPLACE_TABLE_SQL),
    "one_big_table": (etl.one_big_table, etl.ONE_BIG_TABLE_SQL),
    "ingest_raw": (etl.ingest_raw, etl.INGEST_RAW_SQL),
    "weekly_etl": (etl.weekly_etl, etl.WEEKLY_ETL_SQL),
    "quarantine_bad_items": (etl.quarantine_bad_items, etl.QUARANTINE_BAD_ITEMS_SQL),
    "publish_curated_demand": (etl.publish_curated_demand, etl.PUBLISH_CURATED_DEMAND_SQL),
    "weekly_outputs": (weekly.weekly_outputs, weekly.WEEKLY_OUTPUTS_SQL),
    "backfill_outputs": (weekly.backfill_outputs, weekly.BACKFILL_OUTPUTS_SQL),
    "promotion_days": (demand_reports.promotion_days, demand_reports.PROMOTION_DAYS_SQL),
    "promotion_uplift": (demand_reports.promotion_uplift, demand_reports.PROMOTION_UPLIFT_SQL),
    "products_bought_together": (demand_reports.products_bought_together,
                                 demand_reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "weekly_elasticity_by_category": (categories.weekly_elasticity_by_category,
                                      categories.WEEKLY_ELASTICITY_BY_CATEGORY_SQL),
    "cold_start_elasticity": (categories.cold_start_elasticity, categories.COLD_START_ELASTICITY_SQL),
    "full_history_elasticity": (full_history.full_history_elasticity, full_history.FULL_HISTORY_ELASTICITY_SQL),
    "discount_campaign": (campaigns.discount_campaign, campaigns.DISCOUNT_CAMPAIGN_SQL),
    "backtest_methods": (backtests.backtest_methods, backtests.BACKTEST_METHODS_SQL),
    "weekly_price_review": (backtests.weekly_price_review, backtests.WEEKLY_PRICE_REVIEW_SQL),
    "merge_order_updates": (restatement.merge_order_updates, restatement.MERGE_ORDER_UPDATES_SQL),
    "restate_demand": (restatement.restate_demand, restatement.RESTATE_DEMAND_SQL),
    "refit_corrected_load": (restatement.refit_corrected_load, restatement.REFIT_CORRECTED_LOAD_SQL),
    "retrain_and_compare": (training.retrain_and_compare, training.RETRAIN_AND_COMPARE_SQL),
    "stream_landing_items": (live.stream_landing_items, live.STREAM_LANDING_ITEMS_SQL),
    "streaming_order_ingest": (live.streaming_order_ingest, live.STREAMING_ORDER_INGEST_SQL),
    "streaming_daily_demand": (live.streaming_daily_demand, live.STREAMING_DAILY_DEMAND_SQL),
    "live_elasticity": (live.live_elasticity, live.LIVE_ELASTICITY_SQL),
}

ORDERED = {"ordered_series"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    got = job(spark, tables)
    con = duck(tables)
    want = con.execute(sql)
    cols = [d[0] for d in want.description]
    assert got.columns == cols, f"{name}: columns {got.columns} vs {cols}"
    compare(got.collect(), want.fetchall(), ordered=name in ORDERED)
