"""Daily demand kept up to date, stored beside the lines and orders it comes from.

A store is a folder to which batches of newly arrived lines and orders are
added.  Each batch writes a folder of its own and then one commit record:

* ``lines`` and ``orders``: what arrived, needed when an order changes later;
* ``changes``: what that adds to and takes from the daily demand.

Readers add up the changes of all committed batches and never touch the lines.
A batch that stops halfway is unseen and can be added again; one that is
committed is never added twice.  After ``MERGE_AFTER`` batches their folders
are rewritten as one, so that a reader opens few files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import demand_changes
from demandlab.sources import lake

COMMITS = "commits"
MERGE_AFTER = 32

LINES = "order_id string, product_id string, price double"
ORDERS = ("order_id string, customer_id string, order_status string, order_approved_at timestamp_ntz, "
          "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz, order_purchase_timestamp timestamp_ntz, extracted_at timestamp_ntz")
CHANGES = "product_id string, sale_date date, at_midnight boolean, price double, change bigint"
SCHEMAS = {"lines": LINES, "orders": ORDERS, "changes": CHANGES}


def _commits(spark: SparkSession, root: str) -> list:
    """Records of the batches whose folders are current, oldest first: at most ``MERGE_AFTER`` and the merged one."""
    path = os.path.join(root, COMMITS)
    if not lake.path_exists(spark, path):
        return []
    records = spark.read.schema("batch bigint, merged boolean, folder string").parquet(path)
    merged = records.where("merged").agg(F.max("batch")).first()[0]
    if merged is not None:
        records = records.where((F.col("batch") > merged) | (F.col("merged") & (F.col("batch") == merged)))
    return records.orderBy("batch").collect()


def _commit(spark: SparkSession, root: str, batch: int, merged: bool, folder: str) -> None:
    record = spark.createDataFrame([(batch, merged, folder)], "batch bigint, merged boolean, folder string")
    lake.append_rows(record.coalesce(1), os.path.join(root, COMMITS))


def _read(spark: SparkSession, root: str, folders: list[str], table: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(*[os.path.join(root, f, table) for f in folders])


def add_batch(spark: SparkSession, root: str, batch: int, lines: DataFrame, orders: DataFrame) -> None:
    """Add newly arrived conformed ``lines`` and ``orders`` (with ``extracted_at``) to the store at ``root``.

    ``batch`` numbers must rise; a number up to the last committed one is
    taken for a repetition and changes nothing.  Stored lines are read only
    for orders that arrive, stored orders only for what arrives.
    """
    known = _commits(spark, root)
    if known and batch <= known[-1]["batch"]:
        return
    old, new = [r["folder"] for r in known], f"batch-{batch}-{uuid.uuid4().hex}"
    for table, rows in (("lines", lines), ("orders", orders)):
        rows.write.parquet(os.path.join(root, new, table))
    new_lines, new_orders = (_read(spark, root, [new], t).withColumn("is_new", F.lit(True)) for t in ("lines", "orders"))
    old_lines, old_orders = (_read(spark, root, old, t).withColumn("is_new", F.lit(False)) for t in ("lines", "orders"))
    moved = new_orders.select("order_id")
    touched = moved.union(new_lines.select("order_id"))
    changes = demand_changes.demand_changes(
        new_lines.unionByName(old_lines.join(moved, "order_id", "left_semi")),
        new_orders.unionByName(old_orders.join(touched, "order_id", "left_semi")))
    changes.write.parquet(os.path.join(root, new, "changes"))
    _commit(spark, root, batch, False, new)
    if len(known) >= MERGE_AFTER:
        _merge(spark, root)


def _merge(spark: SparkSession, root: str) -> None:
    """Rewrite the folders of all batches as one.  The old ones stay for readers that have begun."""
    known = _commits(spark, root)
    folders, merged = [r["folder"] for r in known], f"merged-{known[-1]['batch']}-{uuid.uuid4().hex}"
    for table in SCHEMAS:
        rows = _read(spark, root, folders, table)
        if table == "changes":
            rows = rows.groupBy(*demand_changes.SALE).agg(F.sum("change").alias("change")).where("change != 0")
        rows.hint("rebalance").write.parquet(os.path.join(root, merged, table))
    _commit(spark, root, known[-1]["batch"], True, merged)


def last_batch(spark: SparkSession, root: str) -> int:
    """Number of the last committed batch; -1 if there is none."""
    known = _commits(spark, root)
    return known[-1]["batch"] if known else -1


def daily_parts(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily demand with its midnight part, as ``demand.daily_parts`` gives it: enough for any cutoff."""
    return demand_changes.daily_parts_from(_read(spark, root, [r["folder"] for r in _commits(spark, root)], "changes"))


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily demand over all history."""
    return daily_parts(spark, root).select("product_id", "sale_date", "price", "demand")
