"""The second weekly load: a newer orders extract restates orders, and with them past demand."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import conform, demand, regression
from demandlab.plans import etl
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import trusted_items, trusted_orders
from demandlab.session import new_work_dir
from demandlab.sources import lake, landing, releases

ORDER_UPDATES = "oltp_prod_order_update"


def order_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The newest version of each order in the newer extract, conformed.

    Versions read at the same time are told apart by how far the order got.
    """
    raw = landing.read_landing(spark, tables, ORDER_UPDATES)
    read_last = raw.groupBy("order_id").agg(F.max("extracted_at").alias("extracted_at"))
    newest = raw.join(read_last, ["order_id", "extracted_at"], "left_semi")
    return etl.latest_order_versions(conform.conform_orders(newest))


def merge_order_updates(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Trusted orders from the first extract with every order of the newer extract replaced by its newest version."""
    target = etl.trusted_path(lake_root or new_work_dir(spark, "merge_order_updates"), etl.ORDERS)
    lake.replace_table(etl.upsert_orders(trusted_orders(spark, tables), order_updates(spark, tables)), target)
    return lake.read_path(spark, target)


def restate_demand(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Take in the newer orders extract and report every past day whose price or demand it changes.

    The merged orders and the daily demand that follows from them are written
    as one release under ``restated``: readers of
    ``releases.current_release`` see both new tables or both old ones, also
    when a run stops halfway.  Before the first release, the tables of the
    first extract are released, so that there are old ones to read.
    """
    root = os.path.join(lake_root or new_work_dir(spark, "restate_demand"), "restated")
    orders = trusted_orders(spark, tables)
    if releases.current_release(spark, root) is None:
        before = lake.read_path(spark, os.path.join(_release(spark, tables, root, orders), "daily_demand"))
    else:
        before = demand.daily_demand(_sold(trusted_items(spark, tables), orders))
    new = _release(spark, tables, root, etl.upsert_orders(orders, order_updates(spark, tables)))
    return demand_changes(before, lake.read_path(spark, os.path.join(new, "daily_demand")))


def _sold(items: DataFrame, orders: DataFrame) -> DataFrame:
    return demand.order_lines(items, orders).where(F.col("purchase_ts").isNotNull())


def _release(spark: SparkSession, tables: str, root: str, orders: DataFrame) -> str:
    """Write ``orders`` and their daily demand, then make both current; returns their folder."""
    folder = releases.new_release(root)
    orders.write.parquet(os.path.join(folder, "orders"))
    written = spark.read.parquet(os.path.join(folder, "orders"))
    demand.daily_demand(_sold(trusted_items(spark, tables), written)).write.parquet(os.path.join(folder, "daily_demand"))
    releases.commit(spark, root, folder)
    return folder


def demand_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Product days whose price or demand differs; a side without the day has no price and demand 0.

    Both sides are stacked and grouped, which also matches null product ids.
    """
    def side(df: DataFrame, old: bool) -> DataFrame:
        return df.select("product_id", "sale_date", "price", "demand", F.lit(old).alias("_old"))

    old = F.col("_old")
    both = side(before, True).unionByName(side(after, False)).groupBy("product_id", "sale_date").agg(
        F.max(F.when(old, F.col("price"))).alias("old_price"),
        F.max(F.when(~old, F.col("price"))).alias("new_price"),
        F.coalesce(F.max(F.when(old, F.col("demand"))), F.lit(0)).alias("old_demand"),
        F.coalesce(F.max(F.when(~old, F.col("demand"))), F.lit(0)).alias("new_demand"))
    same = F.col("old_price").eqNullSafe(F.col("new_price")) & (F.col("old_demand") == F.col("new_demand"))
    return both.where(~same)


def publish_trusted(spark: SparkSession, root: str, items: DataFrame, orders: DataFrame) -> int:
    """Write conformed order lines and orders as one load; both become current together.  Returns its number."""
    folder = releases.new_release(root)
    items.write.parquet(os.path.join(folder, "order_item"))
    orders.write.parquet(os.path.join(folder, "order"))
    return releases.commit(spark, root, folder)


def lines_of_load(spark: SparkSession, root: str, number: int) -> DataFrame:
    """Order lines with their purchase time as load ``number`` published them."""
    _, folder = releases.release_at(spark, root, number)
    if folder is None:
        raise ValueError(f"no load {number} under {root}")
    items, orders = (spark.read.parquet(os.path.join(folder, t)) for t in ("order_item", "order"))
    return demand.order_lines(items, orders)


def compare_fits(old: DataFrame, new: DataFrame, train_date) -> DataFrame:
    """Per product: its fit at ``train_date`` from the ``old`` and from the ``new`` order lines, and the days that differ."""
    daily = [demand.daily_demand_at(lines, train_date) for lines in (old, new)]
    changed = demand_changes(*daily).groupBy("product_id").agg(F.count(F.lit(1)).alias("changed_days"))
    fits = [regression.fit_groups(demand.log_features(d), ["product_id"]).select(
        "product_id", *[F.col(c).alias(f"{side}_{name}") for c, name in
                        (("n_obs", "n_obs"), ("elasticity", "elasticity"), ("fit_status", "status"))])
            for side, d in zip(("old", "new"), daily)]
    return (fits[0].join(fits[1], "product_id", "full").join(changed, "product_id", "left")
            .select("product_id", F.coalesce("changed_days", F.lit(0)).alias("changed_days"), "old_n_obs", "new_n_obs",
                    "old_elasticity", "new_elasticity", "old_status", "new_status"))


def refit_corrected_load(spark: SparkSession, tables: str, train_date="2018-10-29", lake_root: str | None = None) -> DataFrame:
    """Load the trusted tables, load them again with the newer orders, and refit ``train_date`` on both loads.

    The first load stays readable, so a model fitted on it can be reproduced and set beside its refit.
    """
    root = os.path.join(lake_root or new_work_dir(spark, "refit_corrected_load"), "trusted_loads")
    items, orders = trusted_items(spark, tables), trusted_orders(spark, tables)
    first = publish_trusted(spark, root, items, orders)
    second = publish_trusted(spark, root, items, etl.upsert_orders(orders, order_updates(spark, tables)))
    return compare_fits(lines_of_load(spark, root, first), lines_of_load(spark, root, second), train_date)


# Reference SQL (DuckDB, tables as views under their names) for the queries above.
_NEWEST_UPDATES = f"""
SELECT * EXCLUDE (extracted_at, progress) FROM (
  SELECT *, greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                     order_delivered_customer_date) AS progress
  FROM ({sql.TRUSTED_ORDERS.replace('SELECT order_id,', 'SELECT extracted_at, order_id,')
         .replace('FROM oltp_prod_order', 'FROM oltp_prod_order_update')}))
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY extracted_at DESC, progress DESC NULLS LAST, order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
           order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
           order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST,
           order_purchase_timestamp DESC NULLS LAST) = 1"""
MERGE_ORDER_UPDATES_SQL = f"""
WITH u AS ({_NEWEST_UPDATES})
SELECT * FROM ({sql.TRUSTED_ORDERS}) WHERE order_id NOT IN (SELECT order_id FROM u) UNION ALL SELECT * FROM u"""


def _daily_sql(orders: str) -> str:
    return f"""
SELECT i.product_id, CAST(o.order_purchase_timestamp AS DATE) AS sale_date, max(i.price) AS price, count(*) AS demand
FROM ({sql.TRUSTED_ITEMS}) i JOIN ({orders}) o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""


MERGED_DAILY_SQL = _daily_sql(MERGE_ORDER_UPDATES_SQL)
RESTATE_DEMAND_SQL = f"""
SELECT coalesce(a.product_id, b.product_id) AS product_id, coalesce(a.sale_date, b.sale_date) AS sale_date,
       a.price AS old_price, b.price AS new_price,
       coalesce(a.demand, 0) AS old_demand, coalesce(b.demand, 0) AS new_demand
FROM ({_daily_sql(sql.TRUSTED_ORDERS)}) a
FULL JOIN ({MERGED_DAILY_SQL}) b ON a.product_id = b.product_id AND a.sale_date = b.sale_date
WHERE a.price IS DISTINCT FROM b.price OR coalesce(a.demand, 0) <> coalesce(b.demand, 0)"""


def _fits_at_sql(orders: str, side: str) -> str:
    daily = _daily_sql(f"SELECT * FROM ({orders}) WHERE order_purchase_timestamp <= TIMESTAMP '2018-10-29'")
    return f"""
SELECT product_id, n_obs AS {side}_n_obs, elasticity AS {side}_elasticity, fit_status AS {side}_status
FROM ({sql.fits(f"SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y FROM ({daily})", 'product_id')})"""


def _at_cutoff(query: str) -> str:
    return query.replace("WHERE o.order_purchase_timestamp IS NOT NULL", "WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-10-29'")


REFIT_CORRECTED_LOAD_SQL = f"""
SELECT product_id, coalesce(changed_days, 0) AS changed_days, old_n_obs, new_n_obs, old_elasticity, new_elasticity,
       old_status, new_status
FROM ({_fits_at_sql(sql.TRUSTED_ORDERS, 'old')}) FULL JOIN ({_fits_at_sql(MERGE_ORDER_UPDATES_SQL, 'new')}) USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS changed_days FROM ({_at_cutoff(RESTATE_DEMAND_SQL)}) GROUP BY 1) USING (product_id)"""
