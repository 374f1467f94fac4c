"""Raw -> trusted conformance of the order extracts.

Each function keeps one output row per input row: nothing is dropped or
deduplicated, and values that cannot be parsed become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.functions.parsing import normalize_status, parse_decimal, parse_wallclock


def _order_columns() -> list[Column]:
    return [
        F.col("order_id"),
        F.col("customer_id"),
        normalize_status("order_status").alias("order_status"),
        parse_wallclock("order_approved_at").alias("order_approved_at"),
        parse_wallclock("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        parse_wallclock("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_wallclock("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
        parse_wallclock("order_purchase_timestamp").alias("order_purchase_timestamp"),
    ]


def conform_orders(raw: DataFrame) -> DataFrame:
    """Typed orders: ids as they are, normalized status, five zone-less timestamps."""
    return raw.select(*_order_columns())


def conform_order_updates(raw: DataFrame) -> DataFrame:
    """Typed versions of orders, each with the time it was read."""
    return raw.select(*_order_columns(), "extracted_at")


def order_version(columns: Sequence[str]) -> Column:
    """How far a conformed order row got, in a form that can be compared: latest event time, status, then ``_row``."""
    progress = F.greatest(*[F.col(c) for c in ("order_purchase_timestamp", "order_approved_at",
                                                "order_delivered_carrier_date", "order_delivered_customer_date")])
    return F.struct(progress.alias("_p"), F.col("order_status").alias("_s"), F.struct(*columns).alias("_row"))


def conform_order_items(raw: DataFrame) -> DataFrame:
    """Typed order lines: ids as they are, double price and freight, parsed shipping deadline."""
    return raw.select(
        F.col("order_id"),
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("product_id"),
        F.col("seller_id"),
        parse_decimal("price").alias("price"),
        parse_decimal("freight_value").alias("freight_value"),
        parse_wallclock("shipping_limit_date").alias("shipping_limit_date"),
    )


def legacy_orders(pedido: DataFrame) -> DataFrame:
    """Legacy orders under the current names: ``order_id`` and a parsed ``order_purchase_timestamp``."""
    return pedido.select(
        F.col("idpedido").alias("order_id"),
        parse_wallclock("dtpedido").alias("order_purchase_timestamp"),
    )


def legacy_order_items(item_pedido: DataFrame) -> DataFrame:
    """Legacy order lines under the current names: ``order_id``, ``product_id``, ``price``."""
    return item_pedido.select(
        F.col("idpedido").alias("order_id"),
        F.lit(None).cast("bigint").alias("order_item_id"),
        F.col("idproduto").alias("product_id"),
        F.lit(None).cast("string").alias("seller_id"),
        F.col("vlpreco").cast("double").alias("price"),
    )

