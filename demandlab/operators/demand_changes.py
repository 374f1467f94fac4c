"""What newly arrived lines and orders change in the daily demand.

Sales are counted per product, day and price.  A change is a number to add to
such a count: positive for new sales, negative for sales that an order's newer
version withdraws.  Counts, unlike a day's highest price, can be taken back,
and they add up in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.operators.conform import order_version

SALE = ["product_id", "sale_date", "at_midnight", "price"]


def purchases(orders: DataFrame) -> DataFrame:
    """``order_id, purchase_ts, before, after``: how often each line of an order counts, by purchase time.

    ``orders`` are the rows known for some orders: conformed columns,
    ``extracted_at`` and ``is_new``.  Rows of the full extract (no
    ``extracted_at``) count one each.  Once a newer extract has an order, only
    its newest version counts.  ``before`` leaves out the new rows.
    """
    conformed = [c for c in orders.columns if c not in ("extracted_at", "is_new")]
    full = orders.where("extracted_at is null").groupBy("order_id", F.col("order_purchase_timestamp").alias("purchase_ts")).agg(
        F.count_if(~F.col("is_new")).alias("before"), F.count(F.lit(1)).alias("after"))
    version = F.struct("extracted_at", order_version(conformed).alias("order"))
    newest = orders.where("extracted_at is not null").groupBy("order_id").agg(
        F.max(F.when(~F.col("is_new"), version)).alias("old"), F.max(version).alias("now"))
    kept = full.join(newest, "order_id", "left").select(
        "order_id", "purchase_ts", F.when(F.col("old").isNull(), F.col("before")).otherwise(0).alias("before"),
        F.when(F.col("now").isNull(), F.col("after")).otherwise(0).alias("after"))

    def side(name: str, before: int, after: int) -> Column:
        return F.struct(F.col(f"{name}.order._row.order_purchase_timestamp").alias("purchase_ts"),
                        F.when(F.col(name).isNull(), 0).otherwise(before).cast("bigint").alias("before"),
                        F.lit(after).cast("bigint").alias("after"))

    updated = newest.select("order_id", F.inline(F.array(side("old", 1, 0), side("now", 0, 1))))
    return kept.unionByName(updated).where("purchase_ts is not null and (before > 0 or after > 0)")


def demand_changes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``product_id, sale_date, at_midnight, price, change`` caused by the new rows among ``lines`` and ``orders``.

    Both need every known row of the orders that new rows belong to, except
    that old lines may be left out where an order has no new row.  ``is_new`` marks the new rows.
    """
    change = F.col("after") - F.when(F.col("is_new"), 0).otherwise(F.col("before"))
    day = F.to_date("purchase_ts")
    return (lines.join(purchases(orders), "order_id")
            .groupBy("product_id", day.alias("sale_date"), (F.col("purchase_ts") == day.cast("timestamp_ntz")).alias("at_midnight"),
                     "price").agg(F.sum(change).alias("change")).where("change != 0"))


def daily_parts_from(changes: DataFrame) -> DataFrame:
    """Daily demand and its midnight part, in the shape of ``demand.daily_parts``, from all changes so far."""
    # Dealt out by product and day once: both sums then stay within their task.
    counts = changes.repartition("product_id", "sale_date").groupBy(*SALE).agg(F.sum("change").alias("n")).where("n > 0")
    midnight = F.col("at_midnight")
    return counts.groupBy("product_id", "sale_date").agg(
        F.max("price").alias("price"), F.sum("n").alias("demand"),
        F.max(F.when(midnight, F.col("price"))).alias("midnight_price"),
        F.coalesce(F.sum(F.when(midnight, F.col("n"))), F.lit(0)).alias("midnight_demand"))
