"""Landing -> raw -> trusted ETL and the curated demand table.

Raw tables are exact copies of the landing datasets; trusted tables are the
conformed versions.  Every table is replaced as a whole on each run, so a
rerun on unchanged landing data leaves identical tables.  Writes are spread
over all tasks; nothing is coalesced to a single file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import conform, demand, quality
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import DEFAULT_TRAIN_DATE, ORDER_ITEMS, ORDERS
from demandlab.schemas import LANDING_ORDER_ITEMS
from demandlab.session import ensure_checkpoint_dir, new_work_dir
from demandlab.sources import lake, landing, synced

LANDING_DATASETS = (ORDERS, ORDER_ITEMS)
# Load time stamped on rows when a run is not given one.
DEFAULT_LOAD_TIME = dt.datetime(2018, 1, 1, 6, 0, 0)


def _lake(spark: SparkSession, lake_root: str | None, label: str) -> str:
    return lake_root or new_work_dir(spark, label)


def raw_path(lake_root: str, name: str) -> str:
    return lake.layer_path(lake_root, "raw", landing.landing_folder(name))


def trusted_path(lake_root: str, name: str) -> str:
    return lake.layer_path(lake_root, "trusted", landing.landing_folder(name))


def copy_to_raw(spark: SparkSession, landing_root: str, lake_root: str,
                names: Sequence[str] = LANDING_DATASETS) -> list[tuple[str, str, int]]:
    """Replace the raw copy of each landing dataset; returns (name, folder, rows) per dataset.

    Every dataset is located before anything is written, so a missing one
    fails the job without touching the lake.
    """
    sources = {n: landing.landing_path(landing_root, n, spark) for n in names}
    out = []
    for name, src in sources.items():
        target = raw_path(lake_root, name)
        lake.replace_table(lake.read_path(spark, src), target)
        out.append((name, landing.landing_folder(name), lake.read_path(spark, target).count()))
    return out


def ingest_raw(spark: SparkSession, landing_root: str, names: Sequence[str] = LANDING_DATASETS,
               lake_root: str | None = None) -> DataFrame:
    """Copy each landing dataset unchanged into the raw layer; one row per dataset with its row count."""
    root = _lake(spark, lake_root, "ingest_raw")
    rows = copy_to_raw(spark, landing_root, root, names)
    schema = "dataset string, path string, row_count bigint"
    return spark.createDataFrame(rows, schema)


def sync_raw(spark: SparkSession, landing_root: str, lake_root: str) -> DataFrame:
    """Bring the raw order lines up to date with the files of their landing folder, copying only changed files."""
    table = lake.layer_path(lake_root, "raw_synced", landing.landing_folder(ORDER_ITEMS))
    synced.sync(spark, landing.landing_path(landing_root, ORDER_ITEMS, spark), table, LANDING_ORDER_ITEMS)
    return synced.read_synced(spark, table, LANDING_ORDER_ITEMS)


# How each landing dataset becomes its trusted table: the conformance applied to its raw copy.
TRUSTED_TRANSFORMS = {ORDERS: conform.conform_orders, ORDER_ITEMS: conform.conform_order_items}


def build_trusted(spark: SparkSession, lake_root: str,
                  transforms=None) -> list[tuple[str, int]]:
    """Apply each dataset's transform to its raw table and replace the trusted table.

    ``transforms`` maps landing dataset names to DataFrame -> DataFrame
    functions (default: the order and order-line conformance).  Returns
    (table, rows written) per dataset.
    """
    out = []
    for name, fn in (transforms or TRUSTED_TRANSFORMS).items():
        target = trusted_path(lake_root, name)
        lake.replace_table(lake.read_path(spark, raw_path(lake_root, name)).transform(fn), target)
        out.append((landing.landing_folder(name).split("/")[-1], lake.read_path(spark, target).count()))
    return out


def trusted_table_names(database: str) -> dict[str, str]:
    """Catalog names of the trusted tables in ``database``."""
    return {ORDERS: f"{database}.trusted_order", ORDER_ITEMS: f"{database}.trusted_order_item"}


def build_trusted_bucketed(spark: SparkSession, lake_root: str, database: str, buckets: int,
                           transforms=None) -> list[tuple[str, int]]:
    """Like ``build_trusted``, but registers the trusted tables in ``database``, bucketed by ``order_id``.

    Both tables share the bucket count and key, so every later join of lines
    to orders reads matching buckets side by side instead of shuffling the
    two largest tables again in each job.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = trusted_table_names(database)
    out = []
    for name, fn in (transforms or TRUSTED_TRANSFORMS).items():
        target = trusted_path(lake_root, name)
        conformed = lake.read_path(spark, raw_path(lake_root, name)).transform(fn)
        lake.replace_bucketed_table(conformed, names[name], target, buckets, "order_id")
        out.append((landing.landing_folder(name).split("/")[-1], spark.table(names[name]).count()))
    return out


def weekly_etl(spark: SparkSession, landing_root: str, lake_root: str | None = None,
               database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Landing -> raw -> trusted for orders and order lines; one row per written table.

    With ``database`` and ``buckets`` the trusted tables are also registered
    in that catalog database, bucketed by ``order_id`` (see
    ``build_trusted_bucketed``).
    """
    root = _lake(spark, lake_root, "weekly_etl")
    raw = copy_to_raw(spark, landing_root, root)
    if database and buckets:
        trusted = build_trusted_bucketed(spark, root, database, buckets)
    else:
        trusted = build_trusted(spark, root)
    rows = [("raw", folder.split("/")[-1], n) for _, folder, n in raw]
    rows += [("trusted", table, n) for table, n in trusted]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def read_landing_items(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landing order lines in their declared schema, unchanged; fails on a missing column."""
    return landing.read_landing_items(spark, landing_root, ORDER_ITEMS)


def conform_orders(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Conform the orders extract and replace the trusted orders table; returns the table."""
    root = _lake(spark, lake_root, "conform_orders")
    target = trusted_path(root, ORDERS)
    lake.replace_table(conform.conform_orders(landing.read_landing_orders(spark, landing_root, ORDERS)), target)
    return lake.read_path(spark, target)


def conform_order_items(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Conform the order-line extract and replace the trusted lines table; returns the table."""
    root = _lake(spark, lake_root, "conform_order_items")
    target = trusted_path(root, ORDER_ITEMS)
    lake.replace_table(conform.conform_order_items(landing.read_landing_items(spark, landing_root, ORDER_ITEMS)),
                       target)
    return lake.read_path(spark, target)


def replace_table(spark: SparkSession, landing_root: str, lake_root: str | None = None,
                  table: str = "order_item_copy") -> DataFrame:
    """Write the conformed order lines as a named table, replacing it; returns it read back."""
    root = _lake(spark, lake_root, "replace_table")
    target = lake.layer_path(root, "trusted", table)
    lines = conform.conform_order_items(landing.read_landing_items(spark, landing_root, ORDER_ITEMS))
    lake.replace_table(lines, target)
    return lake.read_path(spark, target)


def ingest_with_metadata(spark: SparkSession, landing_root: str, loaded_at=DEFAULT_LOAD_TIME,
                         lake_root: str | None = None) -> DataFrame:
    """Land order lines in the raw layer with their source file and load time; returns the raw table."""
    root = _lake(spark, lake_root, "ingest_with_metadata")
    target = raw_path(root, ORDER_ITEMS)
    stamp = loaded_at.isoformat(sep=" ") if isinstance(loaded_at, dt.datetime) else str(loaded_at)
    lake.replace_table(landing.read_landing_items_with_metadata(spark, landing_root, stamp, ORDER_ITEMS), target)
    return lake.read_path(spark, target)


def wide_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every conformed line with all columns of its order (left join on ``order_id``)."""
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_approved_at", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date")
    return items.join(o, "order_id", "left").select(*items.columns, *o.columns[1:])


def one_big_table(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Write the trusted wide table of lines with their order columns; returns it."""
    root = _lake(spark, lake_root, "one_big_table")
    target = lake.layer_path(root, "trusted", "order_item_wide")
    items = conform.conform_order_items(landing.read_landing_items(spark, landing_root, ORDER_ITEMS))
    orders = conform.conform_orders(landing.read_landing_orders(spark, landing_root, ORDERS))
    lake.replace_table(wide_order_lines(items, orders), target)
    return lake.read_path(spark, target)


def landing_quality_report(spark: SparkSession, landing_root: str) -> DataFrame:
    """Nulls, blanks and unparsable values per landing column; rows and repeats per table."""
    return quality.landing_quality_report(
        landing.read_landing(spark, landing_root, ORDERS), landing.read_landing(spark, landing_root, ORDER_ITEMS),
        ORDERS, ORDER_ITEMS)


def quarantine_bad_items(spark: SparkSession, landing_root: str, lake_root: str | None = None) -> DataFrame:
    """Split order lines into a clean table and a quarantine table with reasons; returns both together.

    The checked lines are checkpointed, so both tables come from one reading.
    """
    ensure_checkpoint_dir(spark)
    root = _lake(spark, lake_root, "quarantine")
    orders = conform.conform_orders(landing.read_landing_orders(spark, landing_root, ORDERS))
    checked = quality.quarantine_reasons(landing.read_landing_items(spark, landing_root, ORDER_ITEMS), orders)
    checked = checked.checkpoint(eager=True)
    clean, bad = (lake.layer_path(root, "trusted", f"order_item_{name}") for name in ("clean", "quarantine"))
    lake.replace_table(checked.where("reason is null"), clean)
    lake.replace_table(checked.where("reason is not null"), bad)
    return lake.read_path(spark, clean).unionByName(lake.read_path(spark, bad))


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the version furthest along (latest event time, then status)."""
    ranked = F.max(conform.order_version(orders.columns)).alias("_best")
    return orders.groupBy("order_id").agg(ranked).select("_best._row.*")


def upsert_orders(current: DataFrame, updates: DataFrame) -> DataFrame:
    """``current`` with every order present in ``updates`` replaced by its latest updated version."""
    fresh = latest_order_versions(updates)
    kept = current.join(fresh.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


def merge_order_updates(spark: SparkSession, trusted_orders_path: str, updates: DataFrame) -> DataFrame:
    """Upsert a newer (conformed) orders extract into the trusted orders table by ``order_id``.

    Readers see the table before or after the upsert, never in between.
    """
    lake.replace_table(upsert_orders(lake.read_path(spark, trusted_orders_path), updates), trusted_orders_path)
    return lake.read_path(spark, trusted_orders_path)


ORDER_MONTH = "purchase_month"


def with_purchase_month(orders: DataFrame) -> DataFrame:
    """Adds ``purchase_month``, the first day of the purchase month (null without a purchase time)."""
    return orders.withColumn(ORDER_MONTH, F.trunc(F.to_date("order_purchase_timestamp"), "month"))


def write_orders_by_month(orders: DataFrame, path: str) -> None:
    """Replace the trusted orders at ``path`` as a table partitioned by purchase month."""
    with_purchase_month(orders).write.mode("overwrite").partitionBy(ORDER_MONTH).parquet(path)


def upsert_orders_by_month(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into month-partitioned trusted orders, rewriting only the months they touch.

    A month is touched when it holds an old version of an updated order or
    receives a new one.  Only those months are read back (partition pruning
    on the semi join), merged, checkpointed into the shared folder and
    written with dynamic partition overwrite; every other month's files stay
    as they are.
    """
    ensure_checkpoint_dir(spark)
    current = lake.read_path(spark, path)
    order_cols = [c for c in current.columns if c != ORDER_MONTH]
    fresh = with_purchase_month(latest_order_versions(updates.select(*order_cols)))
    fresh_ids = fresh.select("order_id")
    touched = (current.join(fresh_ids, "order_id", "left_semi").select(ORDER_MONTH)
               .unionByName(fresh.select(ORDER_MONTH)).distinct()
               .withColumnRenamed(ORDER_MONTH, "_month"))
    in_touched = current.join(touched, current[ORDER_MONTH].eqNullSafe(touched["_month"]), "left_semi")
    rewrite = (in_touched.join(fresh_ids, "order_id", "left_anti")
               .unionByName(fresh.select(*current.columns))
               .checkpoint(eager=True))
    months = [r["_month"] for r in touched.collect()]  # at most one row for each month of history
    lake.replace_partitions(rewrite, path, ORDER_MONTH, months)
    return lake.read_path(spark, path)


def merge_orders_extract(spark: SparkSession, new_landing_root: str, lake_root: str) -> DataFrame:
    """Upsert the orders extract found under ``new_landing_root`` into the trusted orders of ``lake_root``.

    The extract is read with its declared schema (failing on a missing
    column) and conformed exactly like a full load before the upsert.
    """
    updates = conform.conform_orders(landing.read_landing_orders(spark, new_landing_root, ORDERS))
    return merge_order_updates(spark, trusted_path(lake_root, ORDERS), updates)


def publish_curated_demand(spark: SparkSession, landing_root: str, train_date=DEFAULT_TRAIN_DATE,
                           lake_root: str | None = None, table: str = "daily_demand") -> DataFrame:
    """Write daily demand at ``train_date`` to the curated table, replacing only that cutoff's rows.

    The table is partitioned by ``train_date``; the write overwrites only the
    partition it produces, so other cutoffs stay and republishing leaves one copy.
    """
    root = _lake(spark, lake_root, "curated")
    target = lake.layer_path(root, "curated", table)
    d = demand.as_date(train_date)
    items = conform.conform_order_items(landing.read_landing_items(spark, landing_root, ORDER_ITEMS))
    orders = conform.conform_orders(landing.read_landing_orders(spark, landing_root, ORDERS))
    daily = demand.daily_demand_at(demand.order_lines(items, orders), d)
    lake.replace_partitions(daily.withColumn("train_date", F.lit(d)), target, "train_date", [d])
    out = lake.read_path(spark, target).where(F.col("train_date") == F.lit(d))
    return out.select("train_date", "product_id", "sale_date", "price", "demand")



# Reference SQL (DuckDB, tables as views under their names) for the jobs above.
_LANDING_ITEMS = ("SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, "
                  "shipping_limit_date FROM oltp_prod_order_item")
READ_LANDING_ITEMS_SQL = _LANDING_ITEMS
CONFORM_ORDERS_SQL = sql.TRUSTED_ORDERS
CONFORM_ORDER_ITEMS_SQL = sql.TRUSTED_ITEMS
REPLACE_TABLE_SQL = sql.TRUSTED_ITEMS
ONE_BIG_TABLE_SQL = f"""
SELECT i.*, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date
FROM ({sql.TRUSTED_ITEMS}) i LEFT JOIN ({sql.TRUSTED_ORDERS}) o ON i.order_id = o.order_id"""
INGEST_RAW_SQL = """
SELECT 'oltp_prod_order' AS dataset, 'oltp/prod/order' AS path, count(*) AS row_count FROM oltp_prod_order
UNION ALL
SELECT 'oltp_prod_order_item', 'oltp/prod/order_item', count(*) FROM oltp_prod_order_item"""
WEEKLY_ETL_SQL = """
SELECT l.layer, t.table_name, t.row_count
FROM (SELECT 'order' AS table_name, count(*) AS row_count FROM oltp_prod_order
      UNION ALL SELECT 'order_item', count(*) FROM oltp_prod_order_item) t
CROSS JOIN (SELECT unnest(['raw', 'trusted']) AS layer) l"""
QUARANTINE_BAD_ITEMS_SQL = f"""
WITH o AS (SELECT order_id, bool_or(order_purchase_timestamp IS NOT NULL) AS has_time
           FROM ({sql.TRUSTED_ORDERS}) GROUP BY 1),
i AS (SELECT order_id, order_item_id, product_id, seller_id, {sql.decimal('price')} AS price,
             {sql.decimal('freight_value')} AS freight_value,
             {sql.wallclock('shipping_limit_date')} AS shipping_limit_date,
             oltp_prod_order_item.price AS landing_price
      FROM oltp_prod_order_item)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, i.shipping_limit_date,
       CASE WHEN o.has_time IS NULL THEN 'orphan' WHEN NOT o.has_time THEN 'no_purchase_time'
            WHEN i.landing_price IS NOT NULL AND i.price IS NULL THEN 'bad_price'
            WHEN i.landing_price IS NULL THEN 'missing_price'
            WHEN isnan(i.price) THEN 'nan_price' END AS reason
FROM i LEFT JOIN o ON i.order_id = o.order_id"""
PUBLISH_CURATED_DEMAND_SQL = f"SELECT DATE '2018-01-01' AS train_date, * FROM ({sql.daily('2018-01-01')})"


def _column_report_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, rule in columns:
        blanks = ("0" if rule == "int" else
                  f"count(CASE WHEN {name} IS NOT NULL AND regexp_full_match({name}, '\\s*') THEN 1 END)")
        present = f"{name} IS NOT NULL AND NOT regexp_full_match({name}, '\\s*')"
        if rule == "time":
            bad = f"count(CASE WHEN {present} AND {sql.wallclock(name)} IS NULL THEN 1 END)"
        elif rule == "decimal":
            bad = f"count(CASE WHEN {present} AND {sql.decimal(name)} IS NULL THEN 1 END)"
        else:
            bad = "0"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                     f"count(*) - count({name}) AS nulls, {blanks} AS blanks, {bad} AS unparsable, "
                     f"0 AS duplicate_rows FROM {table}")
    parts.append(f"SELECT '{table}', '*', count(*), 0, 0, 0, count(*) - (SELECT count(*) FROM "
                 f"(SELECT DISTINCT * FROM {table})) FROM {table}")
    return " UNION ALL ".join(parts)


LANDING_QUALITY_REPORT_SQL = (
    _column_report_sql("oltp_prod_order", [
        ("order_id", "text"), ("customer_id", "text"), ("order_status", "text"),
        ("order_purchase_timestamp", "time"), ("order_approved_at", "time"),
        ("order_delivered_carrier_date", "time"), ("order_delivered_customer_date", "time"),
        ("order_estimated_delivery_date", "time")])
    + " UNION ALL "
    + _column_report_sql("oltp_prod_order_item", [
        ("order_id", "text"), ("order_item_id", "int"), ("product_id", "text"), ("seller_id", "text"),
        ("price", "decimal"), ("freight_value", "decimal"), ("shipping_limit_date", "time")]))
