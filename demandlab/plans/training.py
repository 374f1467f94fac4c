"""Weekly retraining, logging to the model history, the weekly refresh and backfill resume."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import demand, models, regression as R, scoring
from demandlab.plans import etl, fitting
from demandlab.plans import sql_common as sql
from demandlab.plans.fitting import FIT_OUTPUT, KEYS, points_at
from demandlab.plans.inputs import (
    DEFAULT_EXPERIMENT, DEFAULT_EXPERIMENT_ID, DEFAULT_TRAIN_DATE, ORDER_ITEMS, ORDERS, sales_lines,
    tracked_products,
)
from demandlab.session import ensure_checkpoint_dir, new_work_dir
from demandlab.sources import history, lake
from demandlab.sources.tables import read_table

DEFAULT_LOG_TIME = dt.datetime(2018, 1, 1, 3, 0, 0)
COMPARED_DATES = (dt.date(2018, 1, 1), dt.date(2018, 1, 8), dt.date(2018, 1, 15))
# The resumable backfill spans 56 weekly cutoffs from the first training date.
RESUME_START = dt.date(2017, 10, 2)
RESUME_WEEKS = 56


def _history_path(spark: SparkSession, history_path: str | None, label: str) -> str:
    return history_path or f"{new_work_dir(spark, label)}/model_history"


def retrain_fits(lines: DataFrame, train_date, product_ids: Iterable[str] | None = None,
                 min_days: int | None = None) -> DataFrame:
    """One fit per product at ``train_date``, optionally for listed products and a minimum of selling days."""
    pts = points_at(lines, train_date)
    pts = demand.only_products(pts, product_ids)
    if min_days is not None:
        pts = demand.keep_eligible(pts, min_days, KEYS)
    return R.fit_groups(pts, KEYS).select(*FIT_OUTPUT)


def append_models(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                  experiment: str = DEFAULT_EXPERIMENT, logged_at=DEFAULT_LOG_TIME,
                  history_path: str | None = None) -> DataFrame:
    """Log the fits at ``train_date`` as new runs in the history; returns the appended rows."""
    path = _history_path(spark, history_path, "append_models")
    fits = retrain_fits(sales_lines(spark, tables, train_date), train_date)
    return history.append_runs(spark, fits, path, experiment, logged_at, [train_date])


def retrain_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                       product_ids: Iterable[str] | None = None, min_days: int | None = None,
                       experiment: str = DEFAULT_EXPERIMENT, logged_at=DEFAULT_LOG_TIME,
                       history_path: str | None = None) -> DataFrame:
    """Weekly retraining: fit every (or every listed) product at ``train_date`` and append the runs."""
    path = _history_path(spark, history_path, "retrain")
    fits = retrain_fits(sales_lines(spark, tables, train_date), train_date, product_ids, min_days)
    runs = history.append_runs(spark, fits, path, experiment, logged_at, [train_date])
    return runs.select(*FIT_OUTPUT, "run_name")


def weekly_refresh(spark: SparkSession, landing_root: str, train_date=DEFAULT_TRAIN_DATE,
                   experiment: str = DEFAULT_EXPERIMENT, logged_at=DEFAULT_LOG_TIME,
                   lake_root: str | None = None, history_path: str | None = None,
                   database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Landing -> raw -> trusted, then fits at ``train_date`` appended to the history; returns the new runs.

    With ``database`` and ``buckets`` the trusted tables are bucketed by
    ``order_id`` in that catalog database and the fits read them from there,
    so the join of lines to orders needs no shuffle.
    """
    root = lake_root or new_work_dir(spark, "weekly_refresh")
    etl.weekly_etl(spark, landing_root, root, database, buckets)
    if database and buckets:
        names = etl.trusted_table_names(database)
        items, orders = spark.table(names[ORDER_ITEMS]), spark.table(names[ORDERS])
    else:
        items = lake.read_path(spark, etl.trusted_path(root, ORDER_ITEMS))
        orders = lake.read_path(spark, etl.trusted_path(root, ORDERS))
    fits = retrain_fits(demand.order_lines(items, orders), train_date)
    path = history_path or f"{root}/model_history"
    return history.append_runs(spark, fits, path, experiment, logged_at, [train_date])


def retrain_and_compare(spark: SparkSession, tables: str, train_dates: Sequence = COMPARED_DATES,
                        experiment: str = DEFAULT_EXPERIMENT, price: float = 100.0,
                        lake_root: str | None = None, history_path: str | None = None) -> DataFrame:
    """Run the weekly refresh for each of ``train_dates``, then compare the tracked products over these weeks.

    The comparison reads the history that the refreshes wrote: elasticity,
    points and simulated demand at ``price`` from the newest run of each week
    and product, null where there is none.
    """
    root = lake_root or new_work_dir(spark, "retrain_and_compare")
    path = history_path or f"{root}/model_history"
    for d in train_dates:  # one refresh a week, each over all products
        weekly_refresh(spark, tables, d, experiment, dt.datetime.now(dt.UTC).replace(tzinfo=None), root, path)
    newest = F.max(F.struct("logged_at", "run_id", "n_obs", "elasticity", "intercept")).alias("_run")
    runs = history.read_history(spark, path, experiment).groupBy("train_date", "product_id").agg(newest)
    return (models.selection_grid(tracked_products(spark, tables), train_dates)
            .join(runs, ["train_date", "product_id"], "left")
            .select("train_date", "product_id", "_run.*")
            .select("train_date", "product_id", "n_obs", "elasticity",
                    scoring.slider_demand(F.lit(float(price))).alias("demand")))


def finished_pairs(runs: DataFrame, experiment_id: str = DEFAULT_EXPERIMENT_ID) -> DataFrame:
    """(product_id, train_date string) of the tracker's finished runs of one experiment."""
    return (runs.where((F.col("status") == "FINISHED") & (F.col("experiment_id") == experiment_id)
                       & F.col("params_train_date").isNotNull() & F.col("params_product_id").isNotNull())
            .select(F.col("params_product_id").alias("product_id"),
                    F.col("params_train_date").alias("train_day"))
            .distinct())


def backfill_resume(spark: SparkSession, tables: str, start=RESUME_START, weeks: int = RESUME_WEEKS,
                    experiment_id: str = DEFAULT_EXPERIMENT_ID, experiment: str = DEFAULT_EXPERIMENT,
                    logged_at=DEFAULT_LOG_TIME, history_path: str | None = None) -> DataFrame:
    """Fit only the (product, cutoff) pairs with no finished run yet, and append them.

    Finished means a FINISHED tracker run of ``experiment_id`` whose
    parameters name the product and the date, or any run already appended
    to this history for ``experiment``.  A second resume finds nothing left.
    """
    path = _history_path(spark, history_path, "backfill_resume")
    done = finished_pairs(read_table(spark, tables, "model_runs"), experiment_id)
    logged = history.history_or_empty(spark, path, experiment)
    if logged is not None:
        done = done.unionByName(logged.select("product_id", F.date_format("train_date", "yyyy-MM-dd")
                                              .alias("train_day"))).distinct()
    # Finished pairs name their date as text; only valid dates can match a cutoff.
    skip = done.select("product_id", F.col("train_day").try_cast("date").alias("train_date"),
                       "train_day").where(F.date_format("train_date", "yyyy-MM-dd") == F.col("train_day"))
    cutoffs = demand.weekly_cutoffs(start, weeks)
    todo = (fitting.fits_at_cutoffs(sales_lines(spark, tables, max(cutoffs)), cutoffs)
            .join(skip, KEYS, "left_anti"))
    ensure_checkpoint_dir(spark)
    # Checkpointed so the append and the returned quality columns share one computation.
    fits = R.fit_quality(todo).select(*FIT_OUTPUT, "r2", "f_pvalue").checkpoint(eager=True)
    appended = history.append_runs(spark, fits.select(*FIT_OUTPUT), path, experiment, logged_at, cutoffs)
    quality_cols = fits.select(*KEYS, "r2", "f_pvalue")
    return (appended.select(*FIT_OUTPUT).join(quality_cols, KEYS, "left")
            .select(*FIT_OUTPUT, "r2", "f_pvalue"))



# Reference SQL (DuckDB, tables as views under their names) for the rows these jobs return.
RETRAIN_ELASTICITY_SQL = f"""
SELECT product_id, train_date, n_obs, elasticity, intercept, fit_status,
       'ols-' || strftime(train_date, '%Y-%m-%d') || '-' || product_id AS run_name
FROM ({fitting.FIT_ELASTICITY_SQL})"""
_RESUME_POINTS = f"""
SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y
FROM ({sql.snapshots([str(d) for d in demand.weekly_cutoffs(RESUME_START, RESUME_WEEKS)])})"""
BACKFILL_RESUME_SQL = f"""
SELECT product_id, train_date, n_obs, elasticity, intercept, fit_status, r2, f_pvalue
FROM ({sql.quality(sql.fits(_RESUME_POINTS, 'product_id, train_date'))}) c
WHERE NOT EXISTS (
  SELECT 1 FROM model_runs r
  WHERE r.status = 'FINISHED' AND r.experiment_id = '1' AND r.params_product_id = c.product_id
    AND r.params_train_date = strftime(c.train_date, '%Y-%m-%d'))"""
RETRAIN_AND_COMPARE_SQL = f"""
SELECT d.train_date, p.product_id, f.n_obs, f.elasticity, exp(f.intercept + f.elasticity * ln(100)) - 1 AS demand
FROM (SELECT DISTINCT product_id FROM tracked_products) p
CROSS JOIN (SELECT unnest([DATE '2018-01-01', DATE '2018-01-08', DATE '2018-01-15']) AS train_date) d
LEFT JOIN ({fitting.BACKFILL_ELASTICITY_SQL}) f ON f.product_id = p.product_id AND f.train_date = d.train_date"""
