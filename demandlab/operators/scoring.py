"""Scoring stored models at prices: demand curves, what-if tables and price decisions.

``a`` is the elasticity, ``b`` the intercept and ``p`` a price.  Models were
fitted as ``ln(1 + demand) = b + a ln(1 + p)``.  Three back-transforms are
in use and each is kept under its own name:

* ``predicted_demand``  - ``exp(b + a ln(1 + p)) - 1``, the exact inverse (recommended).
* ``curve_demand``      - ``exp(b + a ln(1 + p))`` rounded to 3 places: one unit above it.
* ``slider_demand``     - ``exp(b + a ln(p)) - 1``, plain log of the price.

Price grids are small parameter tables; Spark broadcasts them by its own
size estimate and falls back to a shuffled join when they are not small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.operators.models import newest_per_cell, selection_grid
from demandlab.operators.demand import as_date


def _a() -> Column:
    return F.col("elasticity")


def _b() -> Column:
    return F.col("intercept")


def predicted_demand(price: Column) -> Column:
    """``exp(b + a ln(1 + p)) - 1``; null for ``p <= -1``, NaN for NaN, not clipped."""
    return F.exp(_b() + _a() * F.log1p(price)) - 1.0


def curve_demand(price: Column) -> Column:
    """``exp(b + a ln(1 + p))`` rounded to three places, halves to even."""
    return F.bround(F.exp(_b() + _a() * F.log1p(price)), 3)


def slider_demand(price: Column) -> Column:
    """``exp(b + a ln(p)) - 1``; null for ``p <= 0``."""
    return F.exp(_b() + _a() * F.log(price)) - 1.0


def scenario_prices(grid: DataFrame, scenario: str, positive: bool = False) -> DataFrame:
    """Distinct prices of one scenario: non-null and not NaN; with ``positive`` also finite and above 0."""
    p = F.col("price")
    keep = (F.col("scenario") == scenario) & p.isNotNull() & ~F.isnan(p)
    if positive:
        keep = keep & (p > 0) & (p < F.lit(float("inf")))
    return grid.where(keep).select(p.cast("double").alias("price")).distinct()


def _model_key() -> list[str]:
    return ["run_id", "product_id", "train_date"]


def demand_curve(models: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per (model, price) with the rounded curve demand."""
    return models.crossJoin(prices).select(*_model_key(), "price", curve_demand(F.col("price")).alias("demand"))


def what_if_demand(models: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per (model, price) with the plain-log slider demand."""
    return models.crossJoin(prices).select(*_model_key(), "price", slider_demand(F.col("price")).alias("demand"))


def predict_demand(daily: DataFrame, models: DataFrame) -> DataFrame:
    """Observed priced days scored by every model of their product (equi-join on ``product_id``)."""
    m = models.select("run_id", "product_id", "elasticity", "intercept")
    return daily.join(m, "product_id", "inner").select(
        "run_id", "product_id", "sale_date", "price", "demand",
        predicted_demand(F.col("price")).alias("predicted"))


def demand_matrix(models: DataFrame, products: DataFrame, train_dates: Sequence[dt.date | str],
                  price: float = 100.0) -> DataFrame:
    """Slider demand at one price for every selected (train_date, product), newest run per cell."""
    grid = selection_grid(products, train_dates)
    dates = [as_date(d) for d in train_dates]
    cells = newest_per_cell(models.where(F.col("train_date").isin(dates)))
    p = F.lit(float(price))
    return (grid.join(cells, ["train_date", "product_id"], "left")
            .select("train_date", "product_id", p.alias("price"), slider_demand(p).alias("demand")))


def price_change_impact(models: DataFrame, pct: float = 10.0) -> DataFrame:
    """Percent demand change implied by a ``pct`` percent price change: ``elasticity * pct``."""
    return models.select(*_model_key(), "elasticity",
                         F.lit(float(pct)).alias("pct_price_change"),
                         (_a() * F.lit(float(pct))).alias("pct_demand_change"))


def _with_candidates(models: DataFrame, prices: DataFrame) -> DataFrame:
    """``models`` with all candidate ``prices`` in one array, so that each row chooses its own without a shuffle."""
    return models.withColumn("_prices", prices.agg(F.collect_list("price")).scalar())


def revenue_optimal_price(models: DataFrame, prices: DataFrame) -> DataFrame:
    """Per model, the candidate price with the greatest predicted revenue (ties to the lowest price).

    Without candidates the price, demand and revenue are null.
    """
    def scored(price: Column) -> Column:
        demand = predicted_demand(price)
        return F.struct((price * demand).alias("revenue"), (-price).alias("neg_price"),
                        price.alias("price"), demand.alias("predicted"))

    best = F.array_max(F.transform("_prices", scored)).alias("_b")
    return _with_candidates(models, prices).select(*_model_key(), best).select(
        *_model_key(), F.col("_b.price").alias("best_price"),
        F.col("_b.predicted").alias("predicted"), F.col("_b.revenue").alias("revenue"))


def clearance_price(models: DataFrame, prices: DataFrame, target_units: float = 5.0) -> DataFrame:
    """Per model, the highest candidate price whose predicted demand reaches ``target_units``; null if none does."""
    reached = F.filter("_prices", lambda price: predicted_demand(price) >= F.lit(float(target_units)))
    highest = F.array_max(F.transform(reached, lambda price: F.struct(
        price.alias("price"), predicted_demand(price).alias("predicted")))).alias("_c")
    return _with_candidates(models, prices).select(*_model_key(), highest).select(
        *_model_key(), F.col("_c.price").alias("clearance_price"), F.col("_c.predicted").alias("predicted"))


def what_if_interval(fits: DataFrame, prices: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Predicted demand with a 95% prediction interval per ``ok`` fit and price.

    ``fits`` must carry ``t_crit`` (see ``regression.with_t_critical``).
    """
    x0 = F.log1p(F.col("price"))
    f = _b() + _a() * x0
    n = F.col("n_obs").cast("double")
    s2 = F.col("sse") / (n - 2.0)
    h = F.col("t_crit") * F.sqrt(s2 * (1.0 + 1.0 / n + (x0 - F.col("mean_x")) ** 2 / F.col("sxx")))
    ok = fits.where(F.col("fit_status") == "ok")
    return ok.crossJoin(prices).select(
        *keys, "price",
        (F.exp(f) - 1.0).alias("demand"),
        (F.exp(f - h) - 1.0).alias("demand_lower"),
        (F.exp(f + h) - 1.0).alias("demand_upper"),
    )


def holdout_error(fits: DataFrame, test_days: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Mean actual, MAE and RMSE of each fitted product's predictions on held-out priced days."""
    m = fits.where(_a().isNotNull() & _b().isNotNull()).select(*keys, "train_date", "elasticity", "intercept")
    t = test_days.where(F.col("price").isNotNull() & ~F.isnan("price"))
    err = predicted_demand(F.col("price")) - F.col("demand")
    return (t.join(m, list(keys), "inner").groupBy(*keys, "train_date").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.col("demand").cast("double")).alias("mean_actual"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ))
