"""Reports over the model history and scoring of stored models.

Models come from the tracker export in ``tables`` (``experiment`` is an
experiment id, by default '1') or, given ``history_path``, from the history
that the training jobs write there (``experiment`` is a name, by default
that of those jobs).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import demand, models as M, regression as R, scoring as S
from demandlab.plans import sql_common as sql
from demandlab.plans.fitting import KEYS, points_at
from demandlab.plans.inputs import (
    DEFAULT_TRAIN_DATE, daily_at, model_runs, models, price_grid, sales_lines, tracked_products,
)

# The three weekly dates the comparison views show by default.
DEFAULT_SELECTED_DATES = (dt.date(2018, 1, 1), dt.date(2018, 1, 8), dt.date(2018, 1, 15))


def read_model_runs(spark: SparkSession, tables: str, experiment: str | None = None,
                    history_path: str | None = None) -> DataFrame:
    """An experiment's runs as typed model rows, any status."""
    return model_runs(spark, tables, experiment, history_path)


def filter_models(spark: SparkSession, tables: str, train_dates=DEFAULT_SELECTED_DATES,
                  experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Models of the tracked products at the selected dates; empty selections fail."""
    m = models(spark, tables, experiment, history_path)
    return M.filter_models(m, tracked_products(spark, tables), train_dates)


def model_by_run(spark: SparkSession, tables: str, run_id: str | None = None,
                 experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """One stored model by run id; by default the newest logged model (ties by smallest run id).

    Run ids are unique, so the default is a single top-1 over the models.
    """
    m = models(spark, tables, experiment, history_path)
    if run_id is None:
        newest = m.orderBy(F.col("logged_at").desc(), F.col("run_id").asc()).limit(1)
        return M.model_by_run(newest, None)
    return M.model_by_run(m, run_id)


def latest_train_dates(spark: SparkSession, tables: str,
                       experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Each product's newest training date."""
    return M.latest_train_dates(models(spark, tables, experiment, history_path))


def latest_models(spark: SparkSession, tables: str,
                  experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """All models at each product's newest training date."""
    return M.latest_models(models(spark, tables, experiment, history_path))


def distinct_selections(spark: SparkSession, tables: str,
                        experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Distinct products and training dates available for selection."""
    return M.distinct_selections(models(spark, tables, experiment, history_path))


def newest_run(spark: SparkSession, tables: str,
               experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """The most recently logged model."""
    return M.newest_run(models(spark, tables, experiment, history_path))


def repeated_runs(spark: SparkSession, tables: str,
                  experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Product and date pairs fitted more than once and how far their elasticities disagree."""
    return M.repeated_runs(models(spark, tables, experiment, history_path))


def elasticity_matrix(spark: SparkSession, tables: str, train_dates=DEFAULT_SELECTED_DATES,
                      experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Elasticity per selected date and tracked product, newest run per cell."""
    m = models(spark, tables, experiment, history_path)
    return M.elasticity_matrix(m, tracked_products(spark, tables), train_dates)


def elasticity_week_change(spark: SparkSession, tables: str,
                           experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Change of each product's elasticity from its previous training date."""
    return M.elasticity_week_change(models(spark, tables, experiment, history_path))


def demand_curve(spark: SparkSession, tables: str, scenario: str = "notebook",
                 experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Rounded curve demand of every model over a price scenario."""
    m = models(spark, tables, experiment, history_path)
    return S.demand_curve(m, S.scenario_prices(price_grid(spark, tables), scenario))


def what_if_demand(spark: SparkSession, tables: str, scenario: str = "slider",
                   experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Plain-log what-if demand of every model over a price scenario."""
    m = models(spark, tables, experiment, history_path)
    return S.what_if_demand(m, S.scenario_prices(price_grid(spark, tables), scenario))


def predict_demand(spark: SparkSession, tables: str, score_date=dt.date(2018, 1, 15),
                   from_date=DEFAULT_TRAIN_DATE, model_date=DEFAULT_TRAIN_DATE,
                   experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Observed days since ``from_date`` (as seen at ``score_date``) scored by the models of ``model_date``."""
    daily = daily_at(spark, tables, score_date).where(F.col("sale_date") >= F.lit(demand.as_date(from_date)))
    m = models(spark, tables, experiment, history_path).where(F.col("train_date") == F.lit(demand.as_date(model_date)))
    return S.predict_demand(daily, m)


def demand_matrix(spark: SparkSession, tables: str, price: float = 100.0,
                  train_dates=DEFAULT_SELECTED_DATES,
                  experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """What-if demand at one price per selected date and tracked product."""
    m = models(spark, tables, experiment, history_path)
    return S.demand_matrix(m, tracked_products(spark, tables), train_dates, price)


def price_change_impact(spark: SparkSession, tables: str, pct: float = 10.0,
                        experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Percent demand change per model for a ``pct`` percent price change."""
    return S.price_change_impact(models(spark, tables, experiment, history_path), pct)


def revenue_optimal_price(spark: SparkSession, tables: str, scenario: str = "slider",
                          experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Revenue-maximizing grid price per model."""
    prices = S.scenario_prices(price_grid(spark, tables), scenario, positive=True)
    return S.revenue_optimal_price(models(spark, tables, experiment, history_path), prices)


def clearance_price(spark: SparkSession, tables: str, target_units: float = 5.0,
                    scenario: str = "clearance",
                    experiment: str | None = None, history_path: str | None = None) -> DataFrame:
    """Highest clearance-grid price whose predicted daily demand reaches ``target_units``, per model."""
    prices = S.scenario_prices(price_grid(spark, tables), scenario, positive=True)
    return S.clearance_price(models(spark, tables, experiment, history_path), prices, target_units)


def what_if_interval(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                     scenario: str = "notebook") -> DataFrame:
    """Demand with a 95% prediction interval per ``ok`` product fit and grid price."""
    fits = R.fit_groups(points_at(sales_lines(spark, tables, train_date), train_date), KEYS)
    fits = R.with_t_critical(fits.where(F.col("fit_status") == "ok"), 0.05)
    prices = S.scenario_prices(price_grid(spark, tables), scenario)
    return S.what_if_interval(fits, prices)


# Reference SQL (DuckDB, tables as views under their names) for the queries above, at their defaults.
_M = sql.FINISHED_MODELS
READ_MODEL_RUNS_SQL = sql.MODELS
FILTER_MODELS_SQL = f"""
SELECT * FROM ({_M}) WHERE product_id IN (SELECT product_id FROM tracked_products)
  AND train_date IN {sql.SELECTED_DATES}"""
MODEL_BY_RUN_SQL = f"""
SELECT run_id, train_date, product_id, elasticity, intercept FROM ({_M})
ORDER BY logged_at DESC, run_id LIMIT 1"""
LATEST_TRAIN_DATES_SQL = f"SELECT product_id, max(train_date) AS latest_train_date FROM ({_M}) GROUP BY 1"
LATEST_MODELS_SQL = f"""
SELECT m.* FROM ({_M}) m JOIN ({LATEST_TRAIN_DATES_SQL}) l
  ON m.product_id = l.product_id AND m.train_date = l.latest_train_date"""
DISTINCT_SELECTIONS_SQL = f"""
SELECT DISTINCT 'product' AS kind, product_id AS value FROM ({_M})
UNION SELECT DISTINCT 'train_date', strftime(train_date, '%Y-%m-%d') FROM ({_M})"""
NEWEST_RUN_SQL = f"""
SELECT run_id, product_id, train_date, logged_at FROM ({_M}) ORDER BY logged_at DESC, run_id LIMIT 1"""
REPEATED_RUNS_SQL = f"""
SELECT product_id, train_date, count(*) AS runs, min(logged_at) AS first_logged_at,
       max(logged_at) AS last_logged_at, max(elasticity) - min(elasticity) AS elasticity_spread
FROM ({_M}) GROUP BY 1, 2 HAVING count(*) >= 2"""
_GRID = f"""
SELECT d.train_date, p.product_id
FROM (SELECT DISTINCT product_id FROM tracked_products WHERE product_id IS NOT NULL) p
CROSS JOIN (SELECT unnest([DATE '2018-01-01', DATE '2018-01-08', DATE '2018-01-15']) AS train_date) d"""
ELASTICITY_MATRIX_SQL = f"""
SELECT g.train_date, g.product_id, c.elasticity FROM ({_GRID}) g
LEFT JOIN ({sql.NEWEST_PER_CELL}) c ON g.product_id = c.product_id AND g.train_date = c.train_date"""
ELASTICITY_WEEK_CHANGE_SQL = f"""
WITH c AS ({sql.NEWEST_PER_CELL}),
l AS (SELECT product_id, train_date, elasticity,
             lag(train_date) OVER w AS prev_train_date, lag(elasticity) OVER w AS prev_elasticity
      FROM c WINDOW w AS (PARTITION BY product_id ORDER BY train_date))
SELECT *, elasticity - prev_elasticity AS change FROM l"""


def _prices(scenario: str, positive: bool = False) -> str:
    cond = " AND price > 0 AND isfinite(price)" if positive else ""
    return (f"SELECT DISTINCT price FROM price_grid WHERE scenario = '{scenario}' AND price IS NOT NULL "
            f"AND NOT isnan(price){cond}")


DEMAND_CURVE_SQL = f"""
SELECT m.run_id, m.product_id, m.train_date, p.price,
       round_even(exp(m.intercept + m.elasticity * {sql.log1p('p.price')}), 3) AS demand
FROM ({_M}) m CROSS JOIN ({_prices('notebook')}) p"""
WHAT_IF_DEMAND_SQL = f"""
SELECT m.run_id, m.product_id, m.train_date, p.price,
       CASE WHEN p.price > 0 THEN exp(m.intercept + m.elasticity * ln(p.price)) - 1 END AS demand
FROM ({_M}) m CROSS JOIN ({_prices('slider')}) p"""
PREDICT_DEMAND_SQL = f"""
SELECT m.run_id, d.product_id, d.sale_date, d.price, d.demand,
       exp(m.intercept + m.elasticity * {sql.log1p('d.price')}) - 1 AS predicted
FROM ({sql.daily('2018-01-15')}) d JOIN ({_M}) m ON d.product_id = m.product_id
WHERE d.sale_date >= DATE '2018-01-01' AND m.train_date = DATE '2018-01-01'"""
DEMAND_MATRIX_SQL = f"""
SELECT g.train_date, g.product_id, 100.0 AS price,
       exp(c.intercept + c.elasticity * ln(100.0)) - 1 AS demand
FROM ({_GRID}) g
LEFT JOIN ({sql.NEWEST_PER_CELL}) c ON g.product_id = c.product_id AND g.train_date = c.train_date"""
PRICE_CHANGE_IMPACT_SQL = f"""
SELECT run_id, product_id, train_date, elasticity, 10.0 AS pct_price_change,
       elasticity * 10.0 AS pct_demand_change FROM ({_M})"""
REVENUE_OPTIMAL_PRICE_SQL = f"""
WITH s AS (SELECT m.run_id, m.product_id, m.train_date, p.price,
                  exp(m.intercept + m.elasticity * ln(1 + p.price)) - 1 AS predicted
           FROM ({_M}) m CROSS JOIN ({_prices('slider', True)}) p)
SELECT run_id, product_id, train_date,
       arg_max(price, (price * predicted, -price)) AS best_price,
       arg_max(predicted, (price * predicted, -price)) AS predicted,
       max(price * predicted) AS revenue
FROM s GROUP BY 1, 2, 3"""
CLEARANCE_PRICE_SQL = f"""
WITH s AS (SELECT m.run_id, m.product_id, m.train_date, p.price,
                  exp(m.intercept + m.elasticity * ln(1 + p.price)) - 1 AS predicted
           FROM ({_M}) m CROSS JOIN ({_prices('clearance', True)}) p)
SELECT run_id, product_id, train_date,
       max(CASE WHEN predicted >= 5 THEN price END) AS clearance_price,
       arg_max(CASE WHEN predicted >= 5 THEN predicted END, CASE WHEN predicted >= 5 THEN price END) AS predicted
FROM s GROUP BY 1, 2, 3"""
WHAT_IF_INTERVAL_SQL = f"""
WITH f AS ({sql.ok_fits_with_interval(f"SELECT DATE '2018-01-01' AS train_date, * FROM ({sql.features('2018-01-01')})")}),
s AS (
  SELECT f.product_id, p.price, f.intercept + f.elasticity * ln(1 + p.price) AS fx,
         f.tc * sqrt(f.s2 * (1 + 1.0 / f.n_obs + power(ln(1 + p.price) - f.mean_x, 2) / f.sxx)) AS h
  FROM f CROSS JOIN ({_prices('notebook')}) p
)
SELECT product_id, price, exp(fx) - 1 AS demand, exp(fx - h) - 1 AS demand_lower, exp(fx + h) - 1 AS demand_upper
FROM s"""
