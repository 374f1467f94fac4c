"""The model history: an append-only table of fitted runs.

Each run row holds the product, training date, coefficients and fit status
of one fit, an experiment name, a run name ``ols-<train_date>-<product_id>``
and the time it was logged.  The table is partitioned by experiment and
training date, so reads by experiment and date prune files.  Appending never
rewrites earlier rows; a product and date fitted twice simply has two runs.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.schemas import MODEL_HISTORY_COLUMNS
from demandlab.sources import lake

PARTITION_COLUMNS = ["experiment", "train_date"]

SCHEMA = ("run_id string, run_name string, logged_at timestamp_ntz, product_id string, n_obs bigint, elasticity double, "
          "intercept double, fit_status string, job_id string, experiment string, train_date date")

# One record for each finished append; Spark skips folders that start with an underscore when it reads the runs.
COMMITS = "_commits"


def run_name(train_date_col="train_date", product_col="product_id"):
    """``ols-YYYY-MM-DD-<product_id>``."""
    return F.concat(F.lit("ols-"), F.date_format(train_date_col, "yyyy-MM-dd"), F.lit("-"), F.col(product_col))


def as_runs(fits: DataFrame, experiment: str, logged_at: dt.datetime | str, job_id: str) -> DataFrame:
    """Fit rows shaped as history rows of one logging job.

    ``run_id`` hashes the job id with the run name, so it is unique across
    jobs, stable if a task is retried, and identical rows from two jobs still
    get distinct ids.
    """
    stamp = logged_at.isoformat(sep=" ") if isinstance(logged_at, dt.datetime) else str(logged_at)
    name = run_name()
    rid = F.substring(F.sha2(F.concat_ws("|", F.lit(job_id), F.lit(experiment), name), 256), 1, 32)
    return fits.select(
        rid.alias("run_id"),
        F.lit(experiment).alias("experiment"),
        name.alias("run_name"),
        F.lit(stamp).cast("timestamp_ntz").alias("logged_at"),
        "product_id", "train_date", "n_obs", "elasticity", "intercept", "fit_status",
        F.lit(job_id).alias("job_id"),
    )


def append_runs(spark: SparkSession, fits: DataFrame, history_path: str, experiment: str,
                logged_at: dt.datetime | str, train_dates=None) -> DataFrame:
    """Append fits to the history as new runs and return exactly the appended rows, read back.

    Readers see an append only once its commit record is written, after all
    its files: a run that fails or stops halfway adds no rows.
    ``train_dates``, when known, limits the read-back to those partitions.
    """
    job_id = uuid.uuid4().hex
    lake.append_rows(as_runs(fits, experiment, logged_at, job_id), history_path, PARTITION_COLUMNS)
    lake.append_rows(spark.createDataFrame([(job_id,)], "job_id string").coalesce(1), os.path.join(history_path, COMMITS))
    back = read_history(spark, history_path, experiment)
    if train_dates is not None:
        back = back.where(F.col("train_date").isin([_as_date(d) for d in train_dates]))
    return back.where(F.col("job_id") == job_id).select(*MODEL_HISTORY_COLUMNS)


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def read_history(spark: SparkSession, history_path: str, experiment: str | None = None) -> DataFrame:
    """Rows of all finished appends, optionally of one experiment (partition-pruned); none if there is no history."""
    commits = os.path.join(history_path, COMMITS)
    if not lake.table_exists(spark, commits):
        return spark.createDataFrame([], SCHEMA)
    finished = spark.read.schema("job_id string").parquet(commits)
    h = spark.read.schema(SCHEMA).parquet(history_path).join(finished, "job_id", "left_semi")
    if experiment is not None:
        h = h.where(F.col("experiment") == experiment)
    return h


def history_or_empty(spark: SparkSession, history_path: str, experiment: str) -> DataFrame | None:
    """The experiment's history rows, or None when no history exists yet."""
    if not lake.table_exists(spark, history_path):
        return None
    return read_history(spark, history_path, experiment)


def read_models(spark: SparkSession, history_path: str, experiment: str) -> DataFrame:
    """An experiment's runs from this history in the model-row shape the comparison views read.

    Columns as the tracker export yields them (``run_id``, ``train_date``,
    ``product_id``, ``elasticity``, ``intercept``, ``logged_at``, ``status``);
    every stored run finished, so fits without coefficients are the only ones
    that ``finished_models`` later drops.
    """
    return read_history(spark, history_path, experiment).select(
        "run_id", "train_date", "product_id", "elasticity", "intercept", "logged_at",
        F.lit("FINISHED").alias("status"))
