"""Declared schemas of the landing extracts and of the tables this package writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Landing order extract: every value is text as pulled from the shop database.
LANDING_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_carrier_date", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

# Landing extract of new and changed orders: each version with the time it was read.
LANDING_ORDER_UPDATES = T.StructType([*LANDING_ORDERS, T.StructField("extracted_at", T.TimestampNTZType())])

# Landing order lines: one row per unit sold.
LANDING_ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("freight_value", T.StringType()),
    T.StructField("shipping_limit_date", T.StringType()),
])

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Model history as this package writes it (append-only).
MODEL_HISTORY_COLUMNS = (
    "run_id", "experiment", "run_name", "logged_at", "product_id", "train_date",
    "n_obs", "elasticity", "intercept", "fit_status",
)
