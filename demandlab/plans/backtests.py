"""Looking back week by week: how well fits predicted what came next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import demand, regression as R, weekly_moments
from demandlab.operators.demand import as_date
from demandlab.plans import sql_common as sql
from demandlab.plans.fitting import KEYS
from demandlab.plans.inputs import DEFAULT_TRAIN_DATE, sales_lines
from demandlab.session import ensure_checkpoint_dir

# Weekly cutoffs from the first of January to the 22nd of October 2018, the last with a full week after it.
REVIEWED_WEEKS = 43
# In order of preference when two are equally good.
METHODS = ("log_log", "linear", "weekend", "ridge")


def _week_start(day: str, start: dt.date) -> Column:
    """The last date at or before ``day`` that lies whole weeks from ``start``."""
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit(start)), F.lit(7)))


def _percent_change(new: Column, old: Column) -> Column:
    return F.round(F.try_divide(100.0 * (new - old), old), 6)


def backtest_methods(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                     weeks: int = REVIEWED_WEEKS) -> DataFrame:
    """Per product and way of fitting: the mean error over all following weeks, and which way is best.

    At every weekly cutoff each product is fitted in four ways, and each fit
    predicts the daily demand of the next seven days.  Weeks in which one of
    the four has no coefficients count for none, so all are judged on the same
    days.
    """
    cutoffs = demand.weekly_cutoffs(start, weeks)
    end = max(cutoffs) + dt.timedelta(days=7)
    ensure_checkpoint_dir(spark)
    # One row per product and day, read by the fits and as the days to predict.
    parts = demand.daily_parts(sales_lines(spark, tables, end), end).checkpoint(eager=True)

    # One row per product and week.  Written out, so that the planner does not unfold the sums into every coefficient.
    moments = weekly_moments.weekend_moments(parts, cutoffs).checkpoint(eager=True)
    logs = R.with_fit(moments).select(
        *KEYS, F.struct("intercept", "elasticity").alias("log_log"),
        R.exog_coefficients().alias("weekend"), R.ridge_coefficients().alias("ridge"))
    fits = logs.join(R.linear_fit(weekly_moments.price_moments(parts, cutoffs), KEYS), KEYS).where(
        "log_log.elasticity is not null and weekend.elasticity is not null and ridge.elasticity is not null "
        "and slope is not null")

    first = as_date(start)
    days = (parts.where(F.col("sale_date").between(first, end - dt.timedelta(days=1))
                        & R.finite(F.col("price")) & (F.col("price") > -1))
            .select("product_id", _week_start("sale_date", first).alias("train_date"), "price", "demand",
                    F.log1p("price").alias("x"), R.weekend("sale_date").alias("w")))
    x, w = F.col("x"), F.col("w")
    predicted = {
        "log_log": F.exp(F.col("log_log.intercept") + F.col("log_log.elasticity") * x) - 1,
        "linear": F.col("mean_demand") + F.col("slope") * (F.col("price") - F.col("mean_price")),
    } | {m: F.exp(F.col(f"{m}.intercept") + F.col(f"{m}.elasticity") * x + F.col(f"{m}.weekend_effect") * w) - 1
         for m in ("weekend", "ridge")}
    errors = days.join(fits, KEYS).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        *[F.round(F.avg(F.abs(predicted[m] - F.col("demand"))), 6).alias(m) for m in METHODS])
    ranked = F.array(*[F.struct(F.col(m).alias("mae"), F.lit(k).alias("place"), F.lit(m).alias("method"))
                       for k, m in enumerate(METHODS)])
    return (errors.select("product_id", "n_test", F.array_min(ranked).alias("_best"), F.inline(ranked))
            .select("product_id", "method", "n_test", "mae", (F.col("place") == F.col("_best.place")).alias("best")))


def weekly_price_review(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                        weeks: int = REVIEWED_WEEKS) -> DataFrame:
    """Per product and week: how price and units changed from the week before, and the change its fit foresaw.

    The fit is the one made at the start of the week, so it knows nothing of
    the week itself.
    """
    cutoffs = demand.weekly_cutoffs(start, weeks)
    first = min(cutoffs)
    ensure_checkpoint_dir(spark)
    parts = demand.daily_parts(sales_lines(spark, tables)).checkpoint(eager=True)
    price = F.col("price")
    by_week = (parts.where(F.col("sale_date").between(first - dt.timedelta(days=7), max(cutoffs) + dt.timedelta(days=6)))
               .groupBy("product_id", _week_start("sale_date", first).alias("week_start"))
               .agg(F.avg(F.when(~F.isnan(price), price)).alias("price"), F.sum("demand").alias("units")))
    before = by_week.select("product_id", F.date_add("week_start", 7).alias("week_start"),
                            F.col("price").alias("prev_price"), F.col("units").alias("prev_units"))
    fits = R.with_fit(weekly_moments.log_moments(parts, cutoffs)).select(
        "product_id", F.col("train_date").alias("week_start"), "elasticity")
    week = ["product_id", "week_start"]
    return (by_week.join(before, week).join(fits, week, "left")
            .withColumn("price_change", _percent_change(price, F.col("prev_price")))
            .select(*week, "prev_price", "price", "prev_units", "units", "price_change",
                    _percent_change(F.col("units"), F.col("prev_units")).alias("units_change"),
                    (F.col("elasticity") * F.col("price_change")).alias("predicted_change")))


# Reference SQL (DuckDB, tables as views under their names) for the queries above, at their defaults.
_CUTOFFS = [str(d) for d in demand.weekly_cutoffs(DEFAULT_TRAIN_DATE, REVIEWED_WEEKS)]
_POINTS = f"SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y FROM ({sql.snapshots(_CUTOFFS)})"
_ALL_DAYS = sql.daily("9999-12-31")
WEEKLY_PRICE_REVIEW_SQL = f"""
WITH w AS (
  SELECT product_id, DATE '2018-01-01' + CAST(7 * floor((sale_date - DATE '2018-01-01') / 7.0) AS INTEGER) AS week_start,
         avg(price) FILTER (NOT isnan(price)) AS price, CAST(sum(demand) AS BIGINT) AS units
  FROM ({_ALL_DAYS}) GROUP BY 1, 2
),
c AS (
  SELECT w.product_id, w.week_start, b.price AS prev_price, w.price, b.units AS prev_units, w.units,
         CASE WHEN b.price <> 0 THEN round(100 * (w.price - b.price) / b.price, 6) END AS price_change,
         round(100.0 * (w.units - b.units) / b.units, 6) AS units_change
  FROM w JOIN w b ON w.product_id = b.product_id AND w.week_start = b.week_start + 7
  WHERE w.week_start BETWEEN DATE '2018-01-01' AND DATE '2018-10-22'
)
SELECT c.*, f.elasticity * price_change AS predicted_change
FROM c LEFT JOIN ({sql.fits(_POINTS, 'product_id, train_date')}) f
ON c.product_id = f.product_id AND c.week_start = f.train_date"""
_WEEKEND_MOMENTS = f"""
SELECT product_id, train_date, count(*) AS n_obs, avg(x) AS mx, avg(w) AS mw, avg(y) AS my,
       covar_pop(x, x) * count(*) AS sxx, covar_pop(w, w) * count(*) AS sww, covar_pop(x, w) * count(*) AS sxw,
       covar_pop(x, y) * count(*) AS sxy, covar_pop(w, y) * count(*) AS swy,
       min(x) = max(x) OR min(w) = max(w)
       OR (min(x) FILTER (w = 1) = max(x) FILTER (w = 1) AND min(x) FILTER (w = 0) = max(x) FILTER (w = 0)) AS dependent
FROM (SELECT *, CASE WHEN isodow(sale_date) >= 6 THEN 1.0 ELSE 0.0 END AS w FROM ({_POINTS})) WHERE isfinite(x)
GROUP BY 1, 2"""
BACKTEST_METHODS_SQL = f"""
WITH l AS (SELECT * FROM ({sql.fits(_POINTS, 'product_id, train_date')}) WHERE elasticity IS NOT NULL),
p AS (SELECT product_id, train_date, avg(price) AS mp, avg(demand) AS md,
             CASE WHEN min(demand) = max(demand) THEN 0.0 ELSE regr_slope(demand, price) END AS slope
      FROM ({_POINTS}) WHERE price IS NOT NULL AND NOT isnan(price)
      GROUP BY 1, 2 HAVING count(*) >= 2 AND min(price) < max(price)),
m AS (SELECT *, sxx * sww - sxw * sxw AS det, (sxx + 1) * (sww + 1) - sxw * sxw AS rdet
      FROM ({_WEEKEND_MOMENTS}) WHERE n_obs >= 4 AND NOT dependent),
c AS (SELECT *, (sxy * sww - swy * sxw) / det AS bx, (swy * sxx - sxy * sxw) / det AS bw,
             (sxy * (sww + 1) - swy * sxw) / rdet AS rx, (swy * (sxx + 1) - sxy * sxw) / rdet AS rw FROM m),
t AS (SELECT product_id, price, demand, {sql.log1p('price')} AS x, CASE WHEN isodow(sale_date) >= 6 THEN 1 ELSE 0 END AS w,
             DATE '2018-01-01' + CAST(7 * floor((sale_date - DATE '2018-01-01') / 7.0) AS INTEGER) AS train_date
      FROM ({sql.daily('2018-10-29')})
      WHERE sale_date BETWEEN DATE '2018-01-01' AND DATE '2018-10-28' AND isfinite(price) AND price > -1),
e AS (
  SELECT t.product_id, count(*) AS n_test,
         round(avg(abs(exp(l.intercept + l.elasticity * t.x) - 1 - t.demand)), 6) AS log_log,
         round(avg(abs(p.md + p.slope * (t.price - p.mp) - t.demand)), 6) AS linear,
         round(avg(abs(exp(my + bx * (t.x - mx) + bw * (t.w - mw)) - 1 - t.demand)), 6) AS weekend,
         round(avg(abs(exp(my + rx * (t.x - mx) + rw * (t.w - mw)) - 1 - t.demand)), 6) AS ridge
  FROM t JOIN l USING (product_id, train_date) JOIN p USING (product_id, train_date)
  JOIN c USING (product_id, train_date) GROUP BY 1
),
r AS (
  SELECT product_id, 0 AS place, 'log_log' AS method, n_test, log_log AS mae FROM e
  UNION ALL SELECT product_id, 1, 'linear', n_test, linear FROM e
  UNION ALL SELECT product_id, 2, 'weekend', n_test, weekend FROM e
  UNION ALL SELECT product_id, 3, 'ridge', n_test, ridge FROM e
)
SELECT product_id, method, n_test, mae, row_number() OVER (PARTITION BY product_id ORDER BY mae, place) = 1 AS best
FROM r"""
