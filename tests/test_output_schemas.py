"""Every job's output schema: column names, order and types are part of its interface."""

import pytest

from demandlab.plans import (
    backtests, campaigns, categories, demand_reports, drivers, etl, fitting, full_history, live, model_reports, restatement, training, weekly,
)

SCHEMAS = {
    "full_history_elasticity": (full_history.full_history_elasticity, "product_id string, n_days bigint, legacy_days bigint, n_obs bigint, elasticity double, intercept double, fit_status string, current_elasticity double"),
    "discount_campaign": (campaigns.discount_campaign, "seller_id string, units bigint, gmv double, fee double, new_units double, new_gmv double, new_fee double"),
    "demand_drivers": (drivers.demand_drivers, "feature string, n_test bigint, baseline_rmse double, rmse double, importance double"),
    "refit_corrected_load": (restatement.refit_corrected_load, "product_id string, changed_days bigint, old_n_obs bigint, new_n_obs bigint, old_elasticity double, new_elasticity double, old_status string, new_status string"),
    "weekly_demand_profile": (demand_reports.weekly_demand_profile, "train_date date, product_id string, variable string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"),
    "live_elasticity": (live.live_elasticity, "product_id string, n_days bigint, units bigint, last_sale_date date, n_obs bigint, elasticity double, intercept double, fit_status string"),
    "restate_demand": (restatement.restate_demand, "product_id string, sale_date date, old_price double, new_price double, old_demand bigint, new_demand bigint"),
    "retrain_and_compare": (training.retrain_and_compare, "train_date date, product_id string, n_obs bigint, elasticity double, demand double"),
    "backtest_methods": (backtests.backtest_methods, "product_id string, method string, n_test bigint, mae double, best boolean"),
    "weekly_price_review": (backtests.weekly_price_review, "product_id string, week_start date, prev_price double, price double, prev_units bigint, units bigint, price_change double, units_change double, predicted_change double"),
    "weekly_elasticity_by_category": (categories.weekly_elasticity_by_category, "category string, train_date date, n_products bigint, n_obs bigint, elasticity double"),
    "cold_start_elasticity": (categories.cold_start_elasticity, "product_id string, category string, n_days bigint, elasticity double, source string"),
    "products_bought_together": (demand_reports.products_bought_together, "product_a string, product_b string, n_together bigint, n_a bigint, n_b bigint, lift double"),
    "backfill_outputs": (weekly.backfill_outputs, "table_name string, train_date date, row_count bigint"),
    "promotion_uplift": (demand_reports.promotion_uplift, "product_id string, promotion_days bigint, "
                                                          "regular_days bigint, promotion_mean_demand double, "
                                                          "regular_mean_demand double, uplift double"),
    "promotion_days": (demand_reports.promotion_days, "product_id string, sale_date date, price double, demand bigint, "
                                                      "reference_price double, discount double, is_promotion boolean"),
    "order_lines": (demand_reports.order_lines, "order_id string, order_item_id bigint, product_id string, seller_id string, price double, purchase_ts timestamp_ntz"),
    "sales_as_of": (demand_reports.sales_as_of, "order_id string, order_item_id bigint, product_id string, seller_id string, price double, purchase_ts timestamp_ntz"),
    "daily_demand": (demand_reports.daily_demand, "product_id string, sale_date date, price double, demand bigint"),
    "demand_for_products": (demand_reports.demand_for_products, "product_id string, sale_date date, price double, demand bigint"),
    "log_features": (demand_reports.log_features, "product_id string, sale_date date, price double, demand bigint, x double, y double"),
    "eligible_products": (demand_reports.eligible_products, "product_id string, n_days bigint"),
    "keep_eligible": (demand_reports.keep_eligible, "product_id string, sale_date date, price double, demand bigint"),
    "ordered_series": (demand_reports.ordered_series, "product_id string, sale_date date, price double, demand bigint"),
    "last_sale": (demand_reports.last_sale, "product_id string, train_date date, last_sale_date date"),
    "legacy_daily_demand": (demand_reports.legacy_daily_demand, "product_id string, sale_date date, price double, demand bigint"),
    "demand_snapshots": (demand_reports.demand_snapshots, "train_date date, product_id string, sale_date date, price double, demand bigint"),
    "describe_demand": (demand_reports.describe_demand, "product_id string, variable string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"),
    "approx_describe_demand": (demand_reports.approx_describe_demand, "product_id string, variable string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"),
    "log_histogram": (demand_reports.log_histogram, "product_id string, variable string, bin int, lower double, upper double, count bigint"),
    "top_products": (demand_reports.top_products, "product_id string, units bigint, rank int"),
    "top_share_products": (demand_reports.top_share_products, "product_id string, units bigint, rank bigint, tier string"),
    "demand_lag_features": (demand_reports.demand_lag_features, "product_id string, sale_date date, price double, demand bigint, prev_sale_date date, lag_price double, lag_demand bigint, price_diff double, demand_diff bigint, days_since_prev int, day_of_week int, month int"),
    "marketplace_fee_revenue": (demand_reports.marketplace_fee_revenue, "seller_id string, month date, units bigint, gmv double, fee double"),
    "publish_curated_demand": (etl.publish_curated_demand, "train_date date, product_id string, sale_date date, price double, demand bigint"),
    "weekly_etl": (etl.weekly_etl, "layer string, table_name string, row_count bigint"),
    "ingest_raw": (etl.ingest_raw, "dataset string, path string, row_count bigint"),
    "read_landing_items": (etl.read_landing_items, "order_id string, order_item_id bigint, product_id string, seller_id string, price string, freight_value string, shipping_limit_date string"),
    "conform_orders": (etl.conform_orders, "order_id string, customer_id string, order_status string, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, order_purchase_timestamp timestamp_ntz"),
    "conform_order_items": (etl.conform_order_items, "order_id string, order_item_id bigint, product_id string, seller_id string, price double, freight_value double, shipping_limit_date timestamp_ntz"),
    "replace_table": (etl.replace_table, "order_id string, order_item_id bigint, product_id string, seller_id string, price double, freight_value double, shipping_limit_date timestamp_ntz"),
    "ingest_with_metadata": (etl.ingest_with_metadata, "order_id string, order_item_id bigint, product_id string, seller_id string, price string, freight_value string, shipping_limit_date string, source_file string, ingested_at timestamp_ntz"),
    "one_big_table": (etl.one_big_table, "order_id string, order_item_id bigint, product_id string, seller_id string, price double, freight_value double, shipping_limit_date timestamp_ntz, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"),
    "landing_quality_report": (etl.landing_quality_report, "table_name string, column_name string, rows bigint, nulls bigint, blanks bigint, unparsable bigint, duplicate_rows bigint"),
    "quarantine_bad_items": (etl.quarantine_bad_items, "order_id string, order_item_id bigint, product_id string, seller_id string, price double, freight_value double, shipping_limit_date timestamp_ntz, reason string"),
    "fit_elasticity": (fitting.fit_elasticity, "product_id string, train_date date, n_obs bigint, elasticity double, intercept double, fit_status string"),
    "fit_quality": (fitting.fit_quality, "product_id string, train_date date, n_obs bigint, fit_status string, r2 double, adj_r2 double, f_stat double, f_pvalue double, log_likelihood double, aic double, bic double"),
    "coefficient_table": (fitting.coefficient_table, "product_id string, train_date date, term string, estimate double, std_err double, t double, p_value double, ci_lower double, ci_upper double"),
    "residual_tests": (fitting.residual_tests, "product_id string, train_date date, durbin_watson double, skew double, kurtosis double, jarque_bera double, jb_pvalue double, omnibus double, omnibus_pvalue double, condition_number double"),
    "residual_table": (fitting.residual_table, "product_id string, sale_date date, x double, y double, fitted double, residual double, pi_lower double, pi_upper double, partial_x double, partial_y double, ccpr double"),
    "fitted_curve": (fitting.fitted_curve, "product_id string, point string, price_plus_one double, demand_plus_one double"),
    "linear_elasticity": (fitting.linear_elasticity, "product_id string, n_obs bigint, mean_price double, mean_demand double, slope double, elasticity double"),
    "exog_elasticity": (fitting.exog_elasticity, "product_id string, n_obs bigint, intercept double, elasticity double, weekend_effect double, status string"),
    "ridge_elasticity": (fitting.ridge_elasticity, "product_id string, n_obs bigint, intercept double, elasticity double, weekend_effect double"),
    "backfill_elasticity": (fitting.backfill_elasticity, "product_id string, train_date date, n_obs bigint, elasticity double, intercept double, fit_status string, r2 double, f_pvalue double"),
    "weekly_diagnostics": (fitting.weekly_diagnostics, "product_id string, train_date date, n_obs bigint, fit_status string, elasticity double, p_value double, r2 double, durbin_watson double, jarque_bera double"),
    "fit_status_summary": (fitting.fit_status_summary, "train_date date, fit_status string, products bigint"),
    "holdout_error": (fitting.holdout_error, "product_id string, train_date date, n_test bigint, mean_actual double, mae double, rmse double"),
    "read_model_runs": (model_reports.read_model_runs, "run_id string, train_date date, product_id string, elasticity double, intercept double, logged_at timestamp_ntz, status string"),
    "append_models": (training.append_models, "run_id string, experiment string, run_name string, logged_at timestamp_ntz, product_id string, train_date date, n_obs bigint, elasticity double, intercept double, fit_status string"),
    "filter_models": (model_reports.filter_models, "run_id string, train_date date, product_id string, elasticity double, intercept double, logged_at timestamp_ntz"),
    "model_by_run": (model_reports.model_by_run, "run_id string, train_date date, product_id string, elasticity double, intercept double"),
    "latest_train_dates": (model_reports.latest_train_dates, "product_id string, latest_train_date date"),
    "latest_models": (model_reports.latest_models, "run_id string, train_date date, product_id string, elasticity double, intercept double, logged_at timestamp_ntz"),
    "distinct_selections": (model_reports.distinct_selections, "kind string, value string"),
    "newest_run": (model_reports.newest_run, "run_id string, product_id string, train_date date, logged_at timestamp_ntz"),
    "repeated_runs": (model_reports.repeated_runs, "product_id string, train_date date, runs bigint, first_logged_at timestamp_ntz, last_logged_at timestamp_ntz, elasticity_spread double"),
    "elasticity_matrix": (model_reports.elasticity_matrix, "train_date date, product_id string, elasticity double"),
    "elasticity_week_change": (model_reports.elasticity_week_change, "product_id string, train_date date, elasticity double, prev_train_date date, prev_elasticity double, change double"),
    "retrain_elasticity": (training.retrain_elasticity, "product_id string, train_date date, n_obs bigint, elasticity double, intercept double, fit_status string, run_name string"),
    "weekly_refresh": (training.weekly_refresh, "run_id string, experiment string, run_name string, logged_at timestamp_ntz, product_id string, train_date date, n_obs bigint, elasticity double, intercept double, fit_status string"),
    "backfill_resume": (training.backfill_resume, "product_id string, train_date date, n_obs bigint, elasticity double, intercept double, fit_status string, r2 double, f_pvalue double"),
    "stream_landing_items": (live.stream_landing_items, "order_id string, order_item_id bigint, product_id string, seller_id string, price string, freight_value string, shipping_limit_date string"),
    "streaming_daily_demand": (live.streaming_daily_demand, "product_id string, sale_date date, price double, demand bigint"),
    "streaming_order_ingest": (live.streaming_order_ingest, "order_id string, customer_id string, order_status string, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, order_purchase_timestamp timestamp_ntz"),
    "demand_curve": (model_reports.demand_curve, "run_id string, product_id string, train_date date, price double, demand double"),
    "predict_demand": (model_reports.predict_demand, "run_id string, product_id string, sale_date date, price double, demand bigint, predicted double"),
    "what_if_demand": (model_reports.what_if_demand, "run_id string, product_id string, train_date date, price double, demand double"),
    "demand_matrix": (model_reports.demand_matrix, "train_date date, product_id string, price double, demand double"),
    "price_change_impact": (model_reports.price_change_impact, "run_id string, product_id string, train_date date, elasticity double, pct_price_change double, pct_demand_change double"),
    "revenue_optimal_price": (model_reports.revenue_optimal_price, "run_id string, product_id string, train_date date, best_price double, predicted double, revenue double"),
    "clearance_price": (model_reports.clearance_price, "run_id string, product_id string, train_date date, clearance_price double, predicted double"),
    "what_if_interval": (model_reports.what_if_interval, "product_id string, price double, demand double, demand_lower double, demand_upper double"),
    "tree_demand_model": (fitting.tree_demand_model, "product_id string, train_date date, n_obs bigint, predicted_demand double, elasticity double, pct_demand_change double"),
    "weekly_outputs": (weekly.weekly_outputs, "table_name string, train_date date, row_count bigint"),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, sf_small, name):
    job, declared = SCHEMAS[name]
    got = ", ".join(f"{n} {t}" for n, t in job(spark, sf_small).dtypes)
    assert got == declared
