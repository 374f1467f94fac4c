"""Elasticities beyond the single product: per category, and for products with little or no history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import categories, demand, regression as R, weekly_moments
from demandlab.operators.demand import as_date
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import DEFAULT_TRAIN_DATE, product_list, sales_lines
from demandlab.session import ensure_checkpoint_dir

# Weekly training dates from the first of January to the end of October 2018.
CATEGORY_WEEKS = 44


def weekly_elasticity_by_category(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                                  weeks: int = CATEGORY_WEEKS) -> DataFrame:
    """Per product category and weekly cutoff: one slope of log demand on log price for all its products.

    Each product keeps its own demand level, so that a category's cheap and
    dear products do not pass for a price effect.  Unlisted products and those
    without a category form one group with a null category.
    """
    cutoffs = demand.weekly_cutoffs(start, weeks)
    parts = demand.daily_parts(sales_lines(spark, tables, max(cutoffs)), max(cutoffs))
    moments = categories.with_category(weekly_moments.log_moments(parts, cutoffs), product_list(spark, tables))
    return categories.common_slope(moments, ["category", "train_date"]).select(
        "category", "train_date", "n_products", "n_obs", "elasticity")


def cold_start_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                          min_days: int = 50) -> DataFrame:
    """An elasticity for every product listed by ``train_date``, whether it has sold or not.

    ``source`` says whose it is: the ``product``'s own fit, given at least
    ``min_days`` selling days and status ``ok``; else its ``category``'s; else
    that of ``all`` products.
    """
    d = as_date(train_date)
    daily = demand.log_features(demand.daily_demand_at(sales_lines(spark, tables, d), d))
    ensure_checkpoint_dir(spark)
    # One row per product, read by the product, category and overall figures.
    days = daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_days"))
    fits = R.fit_groups(daily, ["product_id"]).join(days, "product_id")
    fits = categories.with_category(fits, product_list(spark, tables)).checkpoint(eager=True)

    own = F.when((F.col("n_days") >= min_days) & (F.col("fit_status") == "ok"), F.col("elasticity")).alias("_own")
    by_category = categories.common_slope(fits, ["category"]).select("category", F.col("elasticity").alias("_category"))
    overall = categories.common_slope(fits, []).select("elasticity").scalar()
    listed = (product_list(spark, tables)
              .where(F.col("listed_on").isNull() | (F.col("listed_on") <= F.lit(d)))
              .select("product_id", categories.category_name().alias("category")))
    return (listed.join(fits.select("product_id", "n_days", own), "product_id", "left")
            .join(by_category, "category", "left")
            .withColumn("_all", overall)
            .select("product_id", "category", F.coalesce("n_days", F.lit(0)).alias("n_days"),
                    F.coalesce("_own", "_category", "_all").alias("elasticity"),
                    F.when(F.col("_own").isNotNull(), "product").when(F.col("_category").isNotNull(), "category")
                    .when(F.col("_all").isNotNull(), "all").alias("source")))


# Reference SQL (DuckDB, tables as views under their names) for the queries above, at their defaults.
_CATEGORIES = "SELECT product_id, upper(trim(category, ' ')) AS category, listed_on FROM oltp_prod_product"


def _common_slope(fits: str, keys: str) -> str:
    return f"""
SELECT {keys}, count(CASE WHEN n_obs > 0 THEN 1 END) AS n_products, CAST(sum(n_obs) AS BIGINT) AS n_obs,
       CASE WHEN bool_or(max_y > min_y) FILTER (max_x - min_x > 1e-9)
            THEN sum(sxy) FILTER (max_x - min_x > 1e-9) / sum(sxx) FILTER (max_x - min_x > 1e-9)
            WHEN count(*) FILTER (max_x - min_x > 1e-9) > 0 THEN 0.0 END AS elasticity
FROM ({fits}) f LEFT JOIN ({_CATEGORIES}) c ON f.product_id = c.product_id GROUP BY {keys}"""


_WEEKLY_POINTS = f"""
SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y
FROM ({sql.snapshots([str(d) for d in demand.weekly_cutoffs(DEFAULT_TRAIN_DATE, CATEGORY_WEEKS)])})"""
WEEKLY_ELASTICITY_BY_CATEGORY_SQL = _common_slope(sql.fits(_WEEKLY_POINTS, "product_id, train_date"),
                                                  "category, train_date")
_FITS = sql.fits(f"SELECT DATE '2018-01-01' AS train_date, * FROM ({sql.features('2018-01-01')})",
                 "product_id, train_date")
COLD_START_ELASTICITY_SQL = f"""
WITH f AS ({_FITS}),
n AS (SELECT product_id, count(*) AS n_days FROM ({sql.daily('2018-01-01')}) GROUP BY 1),
c AS ({_common_slope(_FITS, 'category')}),
a AS ({_common_slope(_FITS, 'train_date')}),
p AS (
  SELECT l.product_id, l.category, coalesce(n.n_days, 0) AS n_days,
         CASE WHEN n.n_days >= 50 AND f.fit_status = 'ok' THEN f.elasticity END AS own,
         c.elasticity AS shared, (SELECT elasticity FROM a) AS overall
  FROM ({_CATEGORIES}) l LEFT JOIN n ON l.product_id = n.product_id LEFT JOIN f ON l.product_id = f.product_id
  LEFT JOIN c ON l.category = c.category
  WHERE l.listed_on IS NULL OR l.listed_on <= DATE '2018-01-01'
)
SELECT product_id, category, n_days, coalesce(own, shared, overall) AS elasticity,
       CASE WHEN own IS NOT NULL THEN 'product' WHEN shared IS NOT NULL THEN 'category'
            WHEN overall IS NOT NULL THEN 'all' END AS source
FROM p"""
