"""Elasticity fits and their diagnostics, at one cutoff or over weekly cutoffs.

All products (and cutoffs) are fitted together: the points are grouped by
``(product_id, train_date)`` and each statistic is an aggregate or column
arithmetic over those groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.tdist import t_two_sided_pvalue
from demandlab.operators import demand, regression as R, scoring, trees, weekly_moments
from demandlab.operators.demand import as_date
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import DEFAULT_TRAIN_DATE, DEFAULT_WEEKS, sales_lines
from demandlab.session import ensure_checkpoint_dir
from demandlab.sources import demand_store

KEYS = ["product_id", "train_date"]
FIT_OUTPUT = ["product_id", "train_date", "n_obs", "elasticity", "intercept", "fit_status"]


def points_at(lines: DataFrame, train_date) -> DataFrame:
    """Log-feature points of every product at one cutoff, tagged with ``train_date``."""
    daily = demand.daily_demand_at(lines, train_date)
    return demand.log_features(daily).withColumn("train_date", F.lit(as_date(train_date)))


def points_at_cutoffs(lines: DataFrame, cutoffs: Sequence, skip_pairs: DataFrame | None = None) -> DataFrame:
    """Log-feature points of every product at every cutoff, as each cutoff saw them."""
    return demand.log_features(demand.demand_snapshots(lines, cutoffs, skip_pairs))


def fits_at(lines: DataFrame, train_date) -> DataFrame:
    return R.fit_groups(points_at(lines, train_date), KEYS)


def fit_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Per product at ``train_date``: log-log least squares; the slope is the elasticity."""
    return fits_at(sales_lines(spark, tables, train_date), train_date).select(*FIT_OUTPUT)


def fit_quality(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """R², adjusted R², F test, log-likelihood, AIC and BIC per product fit."""
    q = R.fit_quality(fits_at(sales_lines(spark, tables, train_date), train_date))
    return q.select("product_id", "train_date", "n_obs", "fit_status", "r2", "adj_r2", "f_stat",
                    "f_pvalue", "log_likelihood", "aic", "bic")


def coefficient_table(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                      alpha: float = 0.05) -> DataFrame:
    """Estimate, standard error, t, p and confidence interval per product and term."""
    return R.coefficient_table(fits_at(sales_lines(spark, tables, train_date), train_date), KEYS, alpha)


def residual_tests(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Durbin-Watson, skew, kurtosis, Jarque-Bera, omnibus and condition number per ``ok`` fit."""
    return R.residual_tests(points_at(sales_lines(spark, tables, train_date), train_date), KEYS)


def residual_table(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Per observation of each ``ok`` fit: fitted, residual, prediction interval and plot coordinates."""
    return R.residual_table(points_at(sales_lines(spark, tables, train_date), train_date), KEYS).drop("train_date")


def fitted_curve(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Each fitted line at its lowest and highest observed log price, as (price + 1, demand + 1)."""
    return R.fitted_curve(fits_at(sales_lines(spark, tables, train_date), train_date), ["product_id"])


def linear_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Linear demand-on-price slope scaled at the means."""
    return R.linear_elasticity(demand.daily_demand_at(sales_lines(spark, tables, train_date), train_date))


def exog_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Log-log elasticity with a weekend regressor."""
    return R.exog_elasticity(points_at(sales_lines(spark, tables, train_date), train_date))


def ridge_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                     lam: float = 1.0) -> DataFrame:
    """Ridge log-log elasticity with a weekend regressor."""
    return R.ridge_elasticity(points_at(sales_lines(spark, tables, train_date), train_date), lam=lam)


def fits_at_cutoffs(lines: DataFrame, cutoffs: Sequence) -> DataFrame:
    """The fit of every product at every cutoff, from running sums over its daily series."""
    return R.with_fit(weekly_moments.log_moments(demand.daily_parts(lines, max(cutoffs)), cutoffs))


def backfill_fits(lines: DataFrame, cutoffs: Sequence, product_ids=None) -> DataFrame:
    """Fit and quality per product at every cutoff, each from the data that cutoff could see.

    ``product_ids`` restricts the products (exact ids); the filter is applied
    to the lines, so it reaches the scan.
    """
    fits = fits_at_cutoffs(demand.only_products(lines, product_ids), cutoffs)
    return R.fit_quality(fits).select(*FIT_OUTPUT, "r2", "f_pvalue")


def backfill_elasticity(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                        weeks: int = DEFAULT_WEEKS, product_ids=None) -> DataFrame:
    """Elasticity, p-value and R² per product for every weekly cutoff from ``start``."""
    cutoffs = demand.weekly_cutoffs(start, weeks)
    return backfill_fits(sales_lines(spark, tables, max(cutoffs)), cutoffs, product_ids)


def fits_of_stored_demand(spark: SparkSession, store: str, start=DEFAULT_TRAIN_DATE, weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """As ``backfill_elasticity``, from the daily demand that streams keep in ``store``: no order line is read."""
    moments = weekly_moments.log_moments(demand_store.daily_parts(spark, store), demand.weekly_cutoffs(start, weeks))
    return R.fit_quality(R.with_fit(moments)).select(*FIT_OUTPUT, "r2", "f_pvalue")


def weekly_diagnostics(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                       weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Per product and weekly cutoff: fit, slope p-value, R², Durbin-Watson and Jarque-Bera in one row.

    Fits and residual aggregates come from one windowed pass over the
    snapshot points, which are already partitioned by product, so the lines
    are read once and the points never shuffle again.
    """
    cutoffs = demand.weekly_cutoffs(start, weeks)
    pts = points_at_cutoffs(sales_lines(spark, tables, max(cutoffs)), cutoffs)
    diag = R.diagnostic_statistics(R.fit_diagnostics(pts, KEYS), KEYS)
    q = R.fit_quality(diag)
    ok = F.col("fit_status") == "ok"
    se = F.sqrt(F.try_divide(F.try_divide(F.col("sse"), F.col("n_obs") - 2), F.col("sxx")))
    slope_p = t_two_sided_pvalue(F.try_divide(F.col("elasticity"), se), F.col("n_obs") - 2)
    return q.select(*KEYS, "n_obs", "fit_status", "elasticity", F.when(ok, slope_p).alias("p_value"), "r2",
                    "durbin_watson", "jarque_bera")


def fit_status_summary(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                       weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Number of products per fit status at each weekly cutoff."""
    cutoffs = demand.weekly_cutoffs(start, weeks)
    fits = fits_at_cutoffs(sales_lines(spark, tables, max(cutoffs)), cutoffs)
    return fits.groupBy("train_date", "fit_status").agg(F.count(F.lit(1)).alias("products"))


def holdout_error(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                  horizon_days: int = 7) -> DataFrame:
    """Error of each product's fit at ``train_date`` on the following days' priced demand.

    The test days run from ``train_date`` to ``train_date + horizon - 1`` as
    the cutoff ``train_date + horizon`` sees them.
    """
    d = as_date(train_date)
    end = d + dt.timedelta(days=horizon_days)
    ensure_checkpoint_dir(spark)
    # Both cutoffs come from one pass over the lines; the checkpoint lets the fit and the test
    # rows read that pass instead of each scanning the lines again.
    snap = demand.demand_snapshots(sales_lines(spark, tables, end), [d, end]).checkpoint(eager=True)
    train = demand.log_features(snap.where(F.col("train_date") == F.lit(d)))
    test = snap.where((F.col("train_date") == F.lit(end))
                      & (F.col("sale_date") >= F.lit(d)) & (F.col("sale_date") < F.lit(end)))
    fits = R.fit_groups(train, KEYS)
    return scoring.holdout_error(fits, test.drop("train_date"), ["product_id"])

def tree_demand_model(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE, pct: float = 10.0,
                      num_trees: int = 40, max_depth: int = 6) -> DataFrame:
    """Pooled random-forest demand model at ``train_date``, scored at prices raised by ``pct`` percent."""
    feats = trees.tree_features(points_at(sales_lines(spark, tables, train_date), train_date))
    ensure_checkpoint_dir(spark)
    feats = feats.checkpoint(eager=True)
    model = trees.fit_tree_model(feats, num_trees=num_trees, max_depth=max_depth)
    out = trees.tree_elasticity(model, feats, pct=pct)
    return out.withColumn("train_date", F.lit(as_date(train_date))).select(
        "product_id", "train_date", "n_obs", "predicted_demand", "elasticity", "pct_demand_change")


# Reference SQL (DuckDB, tables as views under their names) for the queries above, at their defaults.
_FIT_POINTS = f"SELECT DATE '2018-01-01' AS train_date, * FROM ({sql.features('2018-01-01')})"
FIT_ELASTICITY_SQL = f"""
SELECT product_id, train_date, n_obs, elasticity, intercept, fit_status
FROM ({sql.fits(_FIT_POINTS, 'product_id, train_date')})"""
FIT_QUALITY_SQL = f"""
SELECT product_id, train_date, n_obs, fit_status, r2, adj_r2, f_stat, f_pvalue, log_likelihood,
       4 - 2 * log_likelihood AS aic, 2 * ln(n_obs) - 2 * log_likelihood AS bic
FROM ({sql.quality(sql.fits(_FIT_POINTS, 'product_id, train_date'))})"""
FITTED_CURVE_SQL = f"""
WITH f AS ({sql.fits(_FIT_POINTS, 'product_id, train_date')})
SELECT product_id, 'low' AS point, exp(min_x) AS price_plus_one, exp(intercept + elasticity * min_x) AS demand_plus_one
FROM f WHERE elasticity IS NOT NULL AND intercept IS NOT NULL
UNION ALL
SELECT product_id, 'high', exp(max_x), exp(intercept + elasticity * max_x)
FROM f WHERE elasticity IS NOT NULL AND intercept IS NOT NULL"""
LINEAR_ELASTICITY_SQL = f"""
WITH m AS (
  SELECT product_id, count(*) AS n_obs, avg(price) AS mean_price, avg(demand) AS mean_demand,
         regr_slope(demand, price) AS s, min(price) AS pmin, max(price) AS pmax,
         min(demand) AS dmin, max(demand) AS dmax
  FROM ({sql.daily('2018-01-01')}) WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY 1
), k AS (
  SELECT *, CASE WHEN n_obs < 2 OR pmin = pmax THEN NULL WHEN dmin = dmax THEN 0.0 ELSE s END AS slope FROM m
)
SELECT product_id, n_obs, mean_price, mean_demand, slope, slope * mean_price / mean_demand AS elasticity FROM k"""
_WEEKEND_POINTS = f"""
SELECT product_id, x, y, CASE WHEN isodow(sale_date) >= 6 THEN 1.0 ELSE 0.0 END AS w
FROM ({sql.features('2018-01-01')}) WHERE isfinite(x)"""
_WEEKEND_MOMENTS = f"""
SELECT product_id, count(*) AS n_obs, avg(x) AS mx, avg(w) AS mw, avg(y) AS my,
       covar_pop(x, x) * count(*) AS sxx, covar_pop(w, w) * count(*) AS sww, covar_pop(x, w) * count(*) AS sxw,
       covar_pop(x, y) * count(*) AS sxy, covar_pop(w, y) * count(*) AS swy,
       min(x) AS min_x, max(x) AS max_x, min(w) AS min_w, max(w) AS max_w,
       min(CASE WHEN w = 1 THEN x END) AS a1, max(CASE WHEN w = 1 THEN x END) AS b1,
       min(CASE WHEN w = 0 THEN x END) AS a0, max(CASE WHEN w = 0 THEN x END) AS b0
FROM ({_WEEKEND_POINTS}) GROUP BY 1"""
EXOG_ELASTICITY_SQL = f"""
WITH m AS ({_WEEKEND_MOMENTS}),
s AS (SELECT *, (n_obs < 4 OR min_x = max_x OR min_w = max_w OR (a1 = b1 AND a0 = b0)) AS singular,
             sxx * sww - sxw * sxw AS det FROM m),
c AS (SELECT *, CASE WHEN NOT singular THEN (sxy * sww - swy * sxw) / det END AS bx,
             CASE WHEN NOT singular THEN (swy * sxx - sxy * sxw) / det END AS bw FROM s)
SELECT product_id, n_obs, my - bx * mx - bw * mw AS intercept, bx AS elasticity, bw AS weekend_effect,
       CASE WHEN singular THEN 'singular' ELSE 'ok' END AS status
FROM c"""
RIDGE_ELASTICITY_SQL = f"""
WITH m AS ({_WEEKEND_MOMENTS}),
c AS (SELECT *, ((sxx + 1) * (sww + 1) - sxw * sxw) AS det FROM m),
b AS (SELECT *, (sxy * (sww + 1) - swy * sxw) / det AS bx, (swy * (sxx + 1) - sxy * sxw) / det AS bw FROM c)
SELECT product_id, n_obs, CASE WHEN n_obs >= 2 THEN my - bx * mx - bw * mw END AS intercept,
       CASE WHEN n_obs >= 2 THEN bx END AS elasticity, CASE WHEN n_obs >= 2 THEN bw END AS weekend_effect
FROM b"""
_SNAPSHOT_POINTS = f"""
SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y
FROM ({sql.snapshots(['2018-01-01', '2018-01-08', '2018-01-15'])})"""
BACKFILL_ELASTICITY_SQL = f"""
SELECT product_id, train_date, n_obs, elasticity, intercept, fit_status, r2, f_pvalue
FROM ({sql.quality(sql.fits(_SNAPSHOT_POINTS, 'product_id, train_date'))})"""
FIT_STATUS_SUMMARY_SQL = f"""
SELECT train_date, fit_status, count(*) AS products
FROM ({sql.fits(_SNAPSHOT_POINTS, 'product_id, train_date')}) GROUP BY 1, 2"""
HOLDOUT_ERROR_SQL = f"""
WITH f AS ({sql.fits(_FIT_POINTS, 'product_id, train_date')}),
t AS (SELECT * FROM ({sql.daily('2018-01-08')})
      WHERE sale_date >= DATE '2018-01-01' AND sale_date < DATE '2018-01-08'
        AND price IS NOT NULL AND NOT isnan(price)),
e AS (SELECT f.product_id, f.train_date, t.demand,
             exp(f.intercept + f.elasticity * {sql.log1p('t.price')}) - 1 - t.demand AS err
      FROM t JOIN f ON t.product_id = f.product_id
      WHERE f.elasticity IS NOT NULL AND f.intercept IS NOT NULL)
SELECT product_id, train_date, count(*) AS n_test, avg(demand) AS mean_actual, avg(abs(err)) AS mae,
       sqrt(avg(err * err)) AS rmse
FROM e GROUP BY 1, 2"""

RESIDUAL_TESTS_SQL = sql.residual_stats(_FIT_POINTS)
WEEKLY_DIAGNOSTICS_SQL = f"""
WITH q AS ({sql.quality(sql.fits(_SNAPSHOT_POINTS, 'product_id, train_date'))}),
t AS ({sql.residual_stats(_SNAPSHOT_POINTS)})
SELECT q.product_id, q.train_date, q.n_obs, q.fit_status, q.elasticity, q.f_pvalue AS p_value, q.r2,
       t.durbin_watson, t.jarque_bera
FROM q LEFT JOIN t ON q.product_id = t.product_id AND q.train_date = t.train_date"""
COEFFICIENT_TABLE_SQL = f"""
WITH f AS ({sql.fits(_FIT_POINTS, 'product_id, train_date')}),
q AS (
  SELECT f.*, CASE WHEN fit_status = 'ok' THEN sse / (n_obs - 2) END AS s2,
         CASE WHEN fit_status = 'ok' THEN {sql.t_quantile('0.05', 'n_obs - 2')} END AS tc
  FROM f
),
e AS (
  SELECT product_id, train_date, 'const' AS term, intercept AS estimate,
         sqrt(s2 * (1.0 / n_obs + mean_x * mean_x / sxx)) AS std_err, n_obs, tc FROM q
  UNION ALL
  SELECT product_id, train_date, 'price', elasticity, sqrt(s2 / sxx), n_obs, tc FROM q
)
SELECT product_id, train_date, term, estimate, std_err, estimate / std_err AS t,
       CASE WHEN std_err IS NOT NULL THEN {sql.t_pvalue('estimate / std_err', 'n_obs - 2')} END AS p_value,
       estimate - tc * std_err AS ci_lower, estimate + tc * std_err AS ci_upper
FROM e"""
RESIDUAL_TABLE_SQL = f"""
WITH f AS ({sql.ok_fits_with_interval(_FIT_POINTS)}),
r AS (
  SELECT p.product_id, p.sale_date, p.x, p.y, f.intercept + f.elasticity * p.x AS fitted, f.*
  FROM ({_FIT_POINTS}) p JOIN f ON p.product_id = f.product_id AND p.train_date = f.train_date
  WHERE isfinite(p.x) AND isfinite(p.y)
)
SELECT product_id, sale_date, x, y, fitted, y - fitted AS residual,
       fitted - tc * sqrt(s2 * (1 + 1.0 / n_obs + (x - mean_x) * (x - mean_x) / sxx)) AS pi_lower,
       fitted + tc * sqrt(s2 * (1 + 1.0 / n_obs + (x - mean_x) * (x - mean_x) / sxx)) AS pi_upper,
       x - mean_x AS partial_x, y - mean_y AS partial_y, elasticity * x + (y - fitted) AS ccpr
FROM r"""
