"""Elasticity from the legacy and the current extract as one series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import demand, regression as R
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import DEFAULT_TRAIN_DATE, landing_orders, legacy_lines, sales_lines
from demandlab.session import new_work_dir
from demandlab.sources import lake

TABLE = "full_history_demand"


def joint_daily_demand(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Daily demand over the sales of both extracts; a day with sales in both is one day.

    ``current_price`` and ``current_demand`` are those of the current extract
    alone, ``legacy_demand`` the units that the legacy extract adds.
    """
    old = F.col("_legacy")
    sales = (current.select("product_id", "purchase_ts", "price", F.lit(False).alias("_legacy"))
             .unionByName(legacy.select("product_id", "purchase_ts", "price", F.lit(True).alias("_legacy"))))
    return sales.groupBy("product_id", F.to_date("purchase_ts").alias("sale_date")).agg(
        F.max("price").alias("price"), F.count(F.lit(1)).alias("demand"),
        F.max(F.when(~old, F.col("price"))).alias("current_price"), F.count_if(~old).alias("current_demand"),
        F.count_if(old).alias("legacy_demand"))


def compare_histories(days: DataFrame) -> DataFrame:
    """Per product of ``joint_daily_demand``: the fit over all its days, and the elasticity of the current extract alone.

    Only products with legacy sales are fitted a second time.  A null product
    id is a product like any other.
    """
    key = F.struct("product_id").alias("_product")  # a struct is never null, so null ids meet too
    tally = days.groupBy(key).agg(F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("legacy_demand") > 0).alias("legacy_days"))
    whole = R.fit_groups(demand.log_features(days.select(key, "price", "demand")), ["_product"])
    recent = days.where(F.col("current_demand") > 0).select(
        key, F.col("current_price").alias("price"), F.col("current_demand").alias("demand"))
    recent = recent.join(tally.where(F.col("legacy_days") > 0), "_product", "left_semi")
    recent = R.fit_groups(demand.log_features(recent), ["_product"]).select("_product", F.col("elasticity").alias("_current"))
    return tally.join(whole, "_product").join(recent, "_product", "left").select(
        "_product.product_id", "n_days", "legacy_days", "n_obs", "elasticity", "intercept", "fit_status",
        F.when(F.col("legacy_days") > 0, F.col("_current")).otherwise(F.col("elasticity")).alias("current_elasticity"))


def full_history_elasticity(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                            lake_root: str | None = None) -> DataFrame:
    """Per product: its elasticity at ``train_date`` over both extracts, beside that of the current extract alone.

    The joint daily demand is written as a curated table first; fits read that
    table and no order lines.  Orders found in both extracts count once, as
    the current one has them.
    """
    current = demand.sales_as_of(sales_lines(spark, tables, train_date), train_date)
    legacy = demand.sales_as_of(legacy_lines(spark, tables, train_date), train_date)
    legacy = legacy.join(landing_orders(spark, tables).select("order_id"), "order_id", "left_anti")
    target = lake.layer_path(lake_root or new_work_dir(spark, TABLE), "curated", TABLE)
    lake.replace_table(joint_daily_demand(current, legacy), target)
    return compare_histories(lake.read_path(spark, target))


# Reference SQL (DuckDB, tables as views under their names) for the query above, at its defaults.
_LEGACY_SALES = f"""
SELECT i.idproduto AS product_id, i.vlpreco AS price, {sql.wallclock('p.dtpedido')} AS purchase_ts, true AS legacy
FROM item_pedido i JOIN pedido p ON i.idpedido = p.idpedido
WHERE NOT EXISTS (SELECT 1 FROM oltp_prod_order o WHERE o.order_id = i.idpedido)"""
_ALL_SALES = f"SELECT product_id, price, purchase_ts, false AS legacy FROM ({sql.LINES}) UNION ALL {_LEGACY_SALES}"
_JOINT_POINTS = f"""
SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y FROM (
  SELECT product_id, CAST(purchase_ts AS DATE) AS sale_date, max(price) AS price, count(*) AS demand, bool_or(legacy) AS legacy
  FROM ({sql.sales('2018-01-01', _ALL_SALES)}) GROUP BY 1, 2)"""
FULL_HISTORY_ELASTICITY_SQL = f"""
WITH d AS ({_JOINT_POINTS}),
n AS (SELECT product_id, count(*) AS n_days, count(*) FILTER (legacy) AS legacy_days FROM d GROUP BY 1),
f AS ({sql.fits('SELECT * FROM d', 'product_id')}),
c AS ({sql.fits(f"SELECT * FROM ({sql.features('2018-01-01')})", 'product_id')})
SELECT n.product_id, n.n_days, n.legacy_days, f.n_obs, f.elasticity, f.intercept, f.fit_status,
       c.elasticity AS current_elasticity
FROM n JOIN f ON n.product_id = f.product_id LEFT JOIN c ON n.product_id = c.product_id"""
