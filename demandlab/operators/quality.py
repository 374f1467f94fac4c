"""Data-quality checks on the landing extracts: a per-column report and line quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.functions.parsing import (
    decimal_is_unparsable, is_present, parse_decimal, parse_wallclock, wallclock_is_unparsable,
)
from demandlab.schemas import ORDER_TIME_COLUMNS

# Columns checked by a conformance rule, per landing table.
TIME_COLUMNS = frozenset(ORDER_TIME_COLUMNS) | {"shipping_limit_date"}
DECIMAL_COLUMNS = frozenset({"price", "freight_value"})

REPORT_COLUMNS = ("table_name", "column_name", "rows", "nulls", "blanks", "unparsable", "duplicate_rows")


def _unparsable(name: str, dtype: str) -> Column:
    if dtype != "string":
        return F.lit(False)
    if name in TIME_COLUMNS:
        return wallclock_is_unparsable(name)
    if name in DECIMAL_COLUMNS:
        return decimal_is_unparsable(name)
    return F.lit(False)


def column_report(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, blanks and unparsable values; plus a ``*`` row with repeated rows.

    One scan: each row becomes its SHA-256 digest and a text of findings (one
    character for each column and check), so that only these are shuffled to
    count the copies.  Every count is then a sum over the distinct rows
    weighted by their number of copies.
    """
    dtypes = dict(df.dtypes)
    found = {}
    for name in df.columns:
        blank = ~is_present(name) if dtypes[name] == "string" else F.lit(False)
        found |= {f"{name}__nulls": F.col(name).isNull(), f"{name}__blanks": F.col(name).isNotNull() & blank,
                  f"{name}__unparsable": _unparsable(name, dtypes[name])}
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    findings = F.concat(*[F.when(condition, "1").otherwise("0") for condition in found.values()])
    copies = (df.select(F.unhex(F.sha2(row, 256)).alias("_row"), findings.alias("_findings"))
              .groupBy("_row", "_findings").agg(F.count(F.lit(1)).alias("_copies")))
    n = F.col("_copies")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    aggs = [total(n).alias("_rows"), total(n - 1).alias("_repeats"),
            *[total(F.when(F.substring("_findings", k, 1) == "1", n)).alias(name) for k, name in enumerate(found, 1)]]
    counts = copies.agg(*aggs)
    rows = F.array(
        *[F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__nulls").alias("nulls"),
            F.col(f"{name}__blanks").alias("blanks"),
            F.col(f"{name}__unparsable").alias("unparsable"),
            F.lit(0).cast("bigint").alias("duplicate_rows"),
        ) for name in df.columns],
        F.struct(
            F.lit("*").alias("column_name"),
            F.lit(0).cast("bigint").alias("nulls"),
            F.lit(0).cast("bigint").alias("blanks"),
            F.lit(0).cast("bigint").alias("unparsable"),
            F.col("_repeats").alias("duplicate_rows"),
        ),
    )
    report = counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(rows))
    return report.select(*REPORT_COLUMNS)


def landing_quality_report(orders: DataFrame, items: DataFrame,
                           orders_name: str = "oltp_prod_order",
                           items_name: str = "oltp_prod_order_item") -> DataFrame:
    """The column report of both landing tables."""
    return column_report(orders, orders_name).unionByName(column_report(items, items_name))


def quarantine_reasons(raw_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Conformed lines with ``reason``: the first rejection that applies, or null for a clean line.

    Reasons, in order: ``orphan`` (no order row), ``no_purchase_time`` (no
    order row with a purchase time), ``bad_price`` (price text that does not
    parse), ``missing_price`` (no price), ``nan_price`` (price NaN).
    ``raw_items`` are landing lines and ``orders`` conformed orders.  Orders
    are first reduced to one row per ``order_id`` (does any version carry a
    purchase time?), so repeated order rows never multiply lines.
    """
    lines = raw_items.select(
        "order_id",
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_decimal("price").alias("price"),
        parse_decimal("freight_value").alias("freight_value"),
        parse_wallclock("shipping_limit_date").alias("shipping_limit_date"),
        F.col("price").alias("_landing_price"),
    )
    timed = orders.groupBy("order_id").agg(
        F.max(F.col("order_purchase_timestamp").isNotNull()).alias("_has_time"))
    reason = (F.when(F.col("_has_time").isNull(), "orphan")
              .when(~F.col("_has_time"), "no_purchase_time")
              .when(F.col("_landing_price").isNotNull() & F.col("price").isNull(), "bad_price")
              .when(F.col("_landing_price").isNull(), "missing_price")
              .when(F.isnan("price"), "nan_price"))
    return (lines.join(timed, "order_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value", "shipping_limit_date", reason.alias("reason")))
