"""Streaming jobs over a landing folder, run until the data that has arrived is processed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlab.operators import demand, regression
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import ORDER_ITEMS, ORDERS
from demandlab.plans.restatement import MERGED_DAILY_SQL, ORDER_UPDATES
from demandlab.session import new_work_dir
from demandlab.sources import demand_store, lake, landing
from demandlab.streaming import ingest


def _root(spark: SparkSession, lake_root: str | None, label: str) -> str:
    return lake_root or new_work_dir(spark, label)


def stream_landing_items(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Stream the landing order-line files into the raw table; returns the raw table."""
    root = _root(spark, lake_root, "stream_landing_items")
    raw = lake.layer_path(root, "raw_live", landing.landing_folder(ORDER_ITEMS))
    ingest.stream_landing_items(spark, landing.stream_location(landing_root, ORDER_ITEMS, spark), raw,
                                os.path.join(root, "_checkpoints", "stream_landing_items"))
    return lake.read_path(spark, raw)


def streaming_order_ingest(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Stream the landing order files, conformed, into the trusted orders table; returns it."""
    root = _root(spark, lake_root, "streaming_order_ingest")
    trusted = lake.layer_path(root, "trusted_live", landing.landing_folder(ORDERS))
    ingest.streaming_order_ingest(spark, landing.stream_location(landing_root, ORDERS, spark), trusted,
                                  os.path.join(root, "_checkpoints", "streaming_order_ingest"))
    return lake.read_path(spark, trusted)


def demand_stream(spark: SparkSession, landing_root: str, lake_root: str, newer_orders: bool = False,
                  continuous: bool = False) -> tuple[StreamingQuery, str]:
    """Stream landing order lines and orders into the stored daily demand; returns the stream and the store's folder.

    ``newer_orders`` also follows the extract of new and changed orders.
    """
    name = "daily_demand_restated" if newer_orders else "daily_demand_live"
    store = lake.layer_path(lake_root, "curated", name)
    items, orders, updates = (landing.stream_location(landing_root, n, spark) if n else None
                              for n in (ORDER_ITEMS, ORDERS, ORDER_UPDATES if newer_orders else None))
    query = ingest.live_demand(spark, items, orders, store, os.path.join(lake_root, "_checkpoints", name), updates,
                               continuous=continuous)
    return query, store


def streaming_daily_demand(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Stream the landing order lines and orders into the live daily demand table; returns its current state."""
    _, store = demand_stream(spark, landing_root, _root(spark, lake_root, "streaming_daily_demand"))
    return demand_store.daily_demand(spark, store)


def live_elasticity(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Every product's sales and elasticity as of now, from the daily demand that the streams keep current.

    Lines, orders and newer versions of orders are streamed; the fits read the stored daily demand only.
    """
    _, store = demand_stream(spark, landing_root, _root(spark, lake_root, "live_elasticity"), newer_orders=True)
    return demand_summary(demand_store.daily_demand(spark, store))


def demand_summary(daily: DataFrame) -> DataFrame:
    """Per product: days and units sold, last sale date and the fit over its whole daily demand."""
    fitted = regression.with_group_fit(demand.log_features(daily), ["product_id"])
    fit = ["n_obs", "elasticity", "intercept", "fit_status"]
    return fitted.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum("demand").alias("units"), F.max("sale_date").alias("last_sale_date"),
        *[F.first(c).alias(c) for c in fit])


# Reference SQL (DuckDB, tables as views under their names): what each stream leaves once all files are processed.
STREAM_LANDING_ITEMS_SQL = ("SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, "
                            "shipping_limit_date FROM oltp_prod_order_item")
STREAMING_ORDER_INGEST_SQL = sql.TRUSTED_ORDERS
STREAMING_DAILY_DEMAND_SQL = f"""
SELECT product_id, CAST(purchase_ts AS DATE) AS sale_date, max(price) AS price, count(*) AS demand
FROM ({sql.LINES}) WHERE purchase_ts IS NOT NULL GROUP BY 1, 2"""
LIVE_ELASTICITY_SQL = f"""
WITH d AS ({MERGED_DAILY_SQL}),
f AS ({sql.fits(f"SELECT *, {sql.log1p('price')} AS x, ln(1 + demand) AS y FROM d", 'product_id')})
SELECT product_id, n_days, CAST(units AS BIGINT) AS units, last_sale_date, n_obs, elasticity, intercept, fit_status
FROM (SELECT product_id, count(*) AS n_days, sum(demand) AS units, max(sale_date) AS last_sale_date FROM d GROUP BY 1)
JOIN f USING (product_id)"""
