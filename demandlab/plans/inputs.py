"""Loading the input tables a job needs, conformed and joined once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandlab.functions import parsing
from demandlab.operators import conform, demand
from demandlab.operators.models import finished_models, runs_from_tracker
from demandlab.sources import history, landing
from demandlab.sources.tables import read_table

# The weekly cutoff used when a job is not given one, and the default backfill window.
DEFAULT_TRAIN_DATE = dt.date(2018, 1, 1)
DEFAULT_WEEKS = 3
# The legacy extract ends in 2016; its default cutoff lies inside its range.
DEFAULT_LEGACY_TRAIN_DATE = dt.date(2016, 6, 1)
DEFAULT_EXPERIMENT_ID = "1"
# The name under which the training jobs log their runs.
DEFAULT_EXPERIMENT = "price_elasticity"

ORDERS = "oltp_prod_order"
ORDER_ITEMS = "oltp_prod_order_item"


def landing_orders(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_landing_orders(spark, root, ORDERS)


def landing_items(spark: SparkSession, root: str) -> DataFrame:
    return landing.read_landing_items(spark, root, ORDER_ITEMS)


def trusted_orders(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Conformed orders; with ``until`` (a cutoff date) only orders that may be purchased by then.

    The restriction is a superset filter on the raw purchase text that the
    Parquet scan applies to row-group statistics; the exact cutoff is still
    applied to the parsed time downstream.
    """
    raw = landing_orders(spark, root)
    if until is not None:
        next_day = demand.as_date(until) + dt.timedelta(days=1)
        raw = raw.where(parsing.wallclock_text_before("order_purchase_timestamp", next_day))
    return conform.conform_orders(raw)


def trusted_items(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_order_items(landing_items(spark, root))


def sales_lines(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Conformed order lines with their purchase time.

    With ``until``, lines whose orders were all purchased after that cutoff
    date may come back without a purchase time; every cutoff at or before
    ``until`` drops them anyway, so callers pass their last cutoff.
    """
    return demand.order_lines(trusted_items(spark, root), trusted_orders(spark, root, until))


def daily_at(spark: SparkSession, root: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Daily demand as it stood at ``train_date``."""
    return demand.daily_demand_at(sales_lines(spark, root, train_date), train_date)


def legacy_lines(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Legacy order lines with their purchase time, under the current column names.

    ``until`` restricts the orders as in ``sales_lines``.
    """
    pedido = read_table(spark, root, "pedido")
    if until is not None:
        next_day = demand.as_date(until) + dt.timedelta(days=1)
        pedido = pedido.where(parsing.wallclock_text_before("dtpedido", next_day))
    return demand.order_lines(
        conform.legacy_order_items(read_table(spark, root, "item_pedido")),
        conform.legacy_orders(pedido),
    )


def tracker_runs(spark: SparkSession, root: str, experiment_id: str = DEFAULT_EXPERIMENT_ID) -> DataFrame:
    return runs_from_tracker(read_table(spark, root, "model_runs"), experiment_id)


def model_runs(spark: SparkSession, root: str, experiment: str | None = None,
               history_path: str | None = None) -> DataFrame:
    """One experiment's runs: by name from the history at ``history_path``, or else by id from the tracker export."""
    if history_path is not None:
        return history.read_models(spark, history_path, experiment or DEFAULT_EXPERIMENT)
    return tracker_runs(spark, root, experiment or DEFAULT_EXPERIMENT_ID)


def models(spark: SparkSession, root: str, experiment: str | None = None,
           history_path: str | None = None) -> DataFrame:
    """Finished, complete models of one experiment."""
    return finished_models(model_runs(spark, root, experiment, history_path))


def tracked_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_products")


def price_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_grid")


def product_list(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension: one row per product with its category and the date it was listed."""
    return read_table(spark, root, "oltp_prod_product")
