"""The weekly curated outputs, computed from one pass over the order lines.

Daily demand at the cutoff is computed once and checkpointed into the shared
checkpoint folder; the fits, their quality, the coefficient table and the
residual diagnostics are all derived from it, and each is written as a
curated table partitioned by ``train_date`` (only the cutoff's partition is
replaced, so earlier weeks stay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import demand, regression as R
from demandlab.operators.demand import as_date
from demandlab.plans import fitting, sql_common as sql
from demandlab.plans.fitting import KEYS
from demandlab.plans.inputs import DEFAULT_TRAIN_DATE, sales_lines
from demandlab.session import ensure_checkpoint_dir, new_work_dir
from demandlab.sources import lake

CURATED_TABLES = ("daily_demand", "elasticity_fits", "coefficients", "residual_tests")


def curated_outputs(daily: DataFrame) -> dict[str, DataFrame]:
    """The curated tables of one or more cutoffs from their daily series (with ``train_date``)."""
    pts = demand.log_features(daily)
    fits = R.fit_groups(pts, KEYS)
    quality = R.fit_quality(fits).select(
        *KEYS, "n_obs", "elasticity", "intercept", "fit_status", "r2", "adj_r2", "f_stat", "f_pvalue",
        "log_likelihood", "aic", "bic")
    return {
        "daily_demand": daily,
        "elasticity_fits": quality,
        "coefficients": R.coefficient_table(fits, KEYS),
        "residual_tests": R.residual_tests(pts, KEYS),
    }


def weekly_outputs(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                   lake_root: str | None = None) -> DataFrame:
    """Publish the cutoff's curated tables; returns (table_name, train_date, rows) per table."""
    root = lake_root or new_work_dir(spark, "weekly_outputs")
    d = as_date(train_date)
    ensure_checkpoint_dir(spark)
    daily = (demand.daily_demand_at(sales_lines(spark, tables, d), d)
             .withColumn("train_date", F.lit(d))
             .checkpoint(eager=True))
    rows = []
    for name, df in curated_outputs(daily).items():
        target = lake.layer_path(root, "curated", name)
        lake.replace_partitions(df, target, "train_date", [d])
        n = lake.read_path(spark, target).where(F.col("train_date") == F.lit(d)).count()
        rows.append((name, d, n))
    return spark.createDataFrame(rows, "table_name string, train_date date, row_count bigint")



def backfill_outputs(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE, weeks: int = 3,
                     lake_root: str | None = None) -> DataFrame:
    """Publish the curated tables for every weekly cutoff from ``start``; one row per table and cutoff.

    All cutoffs come from one snapshot pass over the lines, checkpointed once;
    each cutoff's partitions are replaced and other weeks are kept.
    """
    root = lake_root or new_work_dir(spark, "backfill_outputs")
    cutoffs = demand.weekly_cutoffs(start, weeks)
    ensure_checkpoint_dir(spark)
    daily = (demand.demand_snapshots(sales_lines(spark, tables, max(cutoffs)), cutoffs)
             .select("product_id", "sale_date", "price", "demand", "train_date")
             .checkpoint(eager=True))
    for name, df in curated_outputs(daily).items():
        lake.replace_partitions(df, lake.layer_path(root, "curated", name), "train_date", cutoffs)
    counts = [lake.read_path(spark, lake.layer_path(root, "curated", name))
              .where(F.col("train_date").isin(cutoffs))
              .groupBy("train_date").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "train_date", "row_count")
              for name in CURATED_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

# Reference SQL (DuckDB, tables as views under their names) for the counts the jobs return at their defaults.
WEEKLY_OUTPUTS_SQL = f"""
WITH f AS ({fitting.FIT_ELASTICITY_SQL})
SELECT 'daily_demand' AS table_name, DATE '2018-01-01' AS train_date, count(*) AS row_count
FROM ({sql.daily('2018-01-01')})
UNION ALL SELECT 'elasticity_fits', DATE '2018-01-01', count(*) FROM f
UNION ALL SELECT 'coefficients', DATE '2018-01-01', 2 * count(*) FROM f
UNION ALL SELECT 'residual_tests', DATE '2018-01-01', count(*) FROM f WHERE fit_status = 'ok'"""
_BACKFILL_POINTS = f"""
SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y
FROM ({sql.snapshots(['2018-01-01', '2018-01-08', '2018-01-15'])})"""
BACKFILL_OUTPUTS_SQL = f"""
WITH f AS ({sql.fits(_BACKFILL_POINTS, 'product_id, train_date')}),
d AS ({sql.snapshots(['2018-01-01', '2018-01-08', '2018-01-15'])})
SELECT 'daily_demand' AS table_name, train_date, count(*) AS row_count FROM d GROUP BY train_date
UNION ALL SELECT 'elasticity_fits', train_date, count(*) FROM f GROUP BY train_date
UNION ALL SELECT 'coefficients', train_date, 2 * count(*) FROM f GROUP BY train_date
UNION ALL SELECT 'residual_tests', train_date, count(*) FROM f WHERE fit_status = 'ok' GROUP BY train_date"""
