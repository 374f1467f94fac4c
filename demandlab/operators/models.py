"""Views over the model history: selections, latest models, audits and comparisons.

A *model* is a finished run with a training date, a product and both
coefficients.  Several runs may exist for one product and date (retrains and
catch-up runs); where one value per cell is needed, the newest run wins by
``(logged_at, run_id)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.demand import as_date

MODEL_COLUMNS = ("run_id", "train_date", "product_id", "elasticity", "intercept", "logged_at")
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def runs_from_tracker(runs: DataFrame, experiment_id: str = "1") -> DataFrame:
    """An experiment's runs from the tracker export, as typed model rows of any status.

    ``train_date`` is the run's ``params_train_date`` when it is a valid
    ``YYYY-MM-DD`` date, else null.
    """
    d = F.col("params_train_date")
    return runs.where(F.col("experiment_id") == experiment_id).select(
        "run_id",
        F.when(d.rlike(ISO_DATE_PATTERN), d.try_cast("date")).alias("train_date"),
        F.col("params_product_id").alias("product_id"),
        F.col("metrics_vlpreco").cast("double").alias("elasticity"),
        F.col("metrics_const").cast("double").alias("intercept"),
        F.col("start_time").cast("timestamp_ntz").alias("logged_at"),
        "status",
    )


def finished_models(runs: DataFrame) -> DataFrame:
    """Runs usable as models: finished, with date, product and both coefficients."""
    return runs.where(
        (F.col("status") == "FINISHED")
        & F.col("train_date").isNotNull() & F.col("product_id").isNotNull()
        & F.col("elasticity").isNotNull() & F.col("intercept").isNotNull()
    ).select(*MODEL_COLUMNS)


def filter_models(models: DataFrame, product_ids: DataFrame | Iterable[str],
                  train_dates: Sequence[dt.date | str]) -> DataFrame:
    """Models whose product is in ``product_ids`` and whose date is in ``train_dates``.

    Both sets are required; an empty one raises ``ValueError`` instead of
    silently returning everything or nothing.
    """
    dates = [as_date(d) for d in train_dates]
    if not dates:
        raise ValueError("train_dates must not be empty")
    by_date = models.where(F.col("train_date").isin(dates))
    if isinstance(product_ids, DataFrame):
        ids = product_ids.select("product_id").where(F.col("product_id").isNotNull())
        if ids.isEmpty():
            raise ValueError("product_ids must not be empty")
        return by_date.join(ids.distinct(), "product_id", "left_semi").select(*MODEL_COLUMNS)
    ids = list(product_ids)
    if not ids:
        raise ValueError("product_ids must not be empty")
    return by_date.where(F.col("product_id").isin(ids)).select(*MODEL_COLUMNS)


def model_by_run(models: DataFrame, run_id: str | None) -> DataFrame:
    """The stored model with ``run_id`` (zero or one row); ``None`` keeps ``models`` as given."""
    picked = models if run_id is None else models.where(F.col("run_id") == run_id)
    return picked.select(
        "run_id", "train_date", "product_id", "elasticity", "intercept")


def latest_train_dates(models: DataFrame) -> DataFrame:
    """Each product's newest training date."""
    return models.groupBy("product_id").agg(F.max("train_date").alias("latest_train_date"))


def latest_models(models: DataFrame) -> DataFrame:
    """Every model at its product's newest training date; ties all survive.

    The newest dates are found map-side and joined back, so that a product
    with very many runs need not fit into one task.
    """
    newest = latest_train_dates(models).withColumnRenamed("latest_train_date", "train_date")
    return models.join(newest, ["product_id", "train_date"], "left_semi").select(*MODEL_COLUMNS)


def distinct_keys(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Distinct (kind, value) pairs: each named column's values as text, stacked and deduplicated.

    The stacking is a per-row ``inline``; the deduplication combines map-side.
    """
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), c.cast("string").alias("value"))
                      for kind, c in columns.items()])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


def distinct_selections(models: DataFrame) -> DataFrame:
    """The distinct products (``kind = 'product'``) and training dates (``'train_date'``, as YYYY-MM-DD)."""
    return distinct_keys(models, {
        "product": F.col("product_id"),
        "train_date": F.date_format("train_date", "yyyy-MM-dd"),
    })


def newest_run(models: DataFrame) -> DataFrame:
    """The most recently logged model (ties by smallest run id): the default selection."""
    return (models.orderBy(F.col("logged_at").desc(), F.col("run_id").asc()).limit(1)
            .select("run_id", "product_id", "train_date", "logged_at"))


def newest_per_cell(models: DataFrame) -> DataFrame:
    """One model per (product, train_date): the newest by ``logged_at``, ties by the largest run id.

    ``max`` over a struct is a plain aggregate, so it combines map-side.
    """
    best = F.max(F.struct("logged_at", "run_id", "elasticity", "intercept")).alias("_m")
    return models.groupBy("product_id", "train_date").agg(best).select(
        "product_id", "train_date",
        F.col("_m.run_id").alias("run_id"),
        F.col("_m.elasticity").alias("elasticity"),
        F.col("_m.intercept").alias("intercept"),
        F.col("_m.logged_at").alias("logged_at"),
    )


def repeated_runs(models: DataFrame) -> DataFrame:
    """(product, train_date) pairs fitted more than once, with the spread of their elasticities."""
    return (models.groupBy("product_id", "train_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        (F.max("elasticity") - F.min("elasticity")).alias("elasticity_spread"),
    ).where(F.col("runs") >= 2))


def selection_grid(products: DataFrame, train_dates: Sequence[dt.date | str]) -> DataFrame:
    """Every (train_date, product_id) of the distinct selected products and the given dates.

    The dates are a literal array exploded per product, so no join is needed.
    """
    dates = sorted({as_date(d) for d in train_dates})
    if not dates:
        raise ValueError("train_dates must not be empty")
    ids = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return ids.select(F.explode(F.array(*[F.lit(d) for d in dates])).alias("train_date"), "product_id")


def elasticity_matrix(models: DataFrame, products: DataFrame,
                      train_dates: Sequence[dt.date | str]) -> DataFrame:
    """Long form of the date-by-product elasticity pivot: every selected cell, null where no model."""
    grid = selection_grid(products, train_dates)
    dates = [as_date(d) for d in train_dates]
    cells = newest_per_cell(models.where(F.col("train_date").isin(dates)))
    return (grid.join(cells, ["train_date", "product_id"], "left")
            .select("train_date", "product_id", "elasticity"))


def pivot_matrix(long: DataFrame, value: str, product_ids: Sequence[str]) -> DataFrame:
    """Wide form of a long (train_date, product_id, value) matrix for an explicit product list."""
    return (long.groupBy("train_date").pivot("product_id", list(product_ids))
            .agg(F.first(value, ignorenulls=True)).orderBy("train_date"))


def elasticity_week_change(models: DataFrame) -> DataFrame:
    """Change of each product's (newest-run) elasticity from its previous training date."""
    cells = newest_per_cell(models)
    w = Window.partitionBy("product_id").orderBy("train_date")
    return cells.select(
        "product_id", "train_date", "elasticity",
        F.lag("train_date").over(w).alias("prev_train_date"),
        F.lag("elasticity").over(w).alias("prev_elasticity"),
    ).withColumn("change", F.col("elasticity") - F.col("prev_elasticity"))
