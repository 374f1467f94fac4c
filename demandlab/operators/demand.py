"""Sales rows and daily demand series, at one cutoff or at many.

The demand of a product on a day is its number of sold units (order-line
rows) and its price is the day's highest unit price.  A cutoff date ``D``
sees every purchase at or before ``D 00:00:00``: a purchase on ``D`` itself
counts only when it happened exactly at midnight.  That rule is kept as is,
so results agree with fits made at the time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DateLike = str | dt.date


def as_date(d: DateLike) -> dt.date:
    """A date from a date, a datetime (its calendar day) or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(d, dt.datetime):
        return d.date()
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def cutoff_timestamp(d: DateLike) -> Column:
    """Midnight at the start of ``d`` as a zone-less timestamp literal.

    Built from text: a Python datetime literal would pass through a zoned
    timestamp and shift with the session time zone.
    """
    return F.lit(f"{as_date(d).isoformat()} 00:00:00").cast("timestamp_ntz")


def weekly_cutoffs(start: DateLike, weeks: int) -> list[dt.date]:
    """``start + 7k`` days for ``k`` in ``0..weeks-1``; never snapped to a weekday."""
    s = as_date(start)
    return [s + dt.timedelta(days=7 * k) for k in range(weeks)]


def cutoff_frame(spark: SparkSession, cutoffs: Sequence[DateLike]) -> DataFrame:
    """A one-column (``train_date``) DataFrame of the given cutoffs.

    Its size is the length of the parameter list, so joins may broadcast it.
    """
    rows = [(as_date(d),) for d in sorted({as_date(d) for d in cutoffs})]
    return spark.createDataFrame(rows, T.StructType([T.StructField("train_date", T.DateType())]))


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each conformed order line with its order's purchase time (left join on ``order_id``).

    A line matching several order rows appears once per match; a line
    matching none keeps a null ``purchase_ts``.
    """
    o = orders.select("order_id", F.col("order_purchase_timestamp").alias("purchase_ts"))
    return (items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
            .join(o, "order_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "purchase_ts"))


def sales_as_of(lines: DataFrame, train_date: DateLike) -> DataFrame:
    """Lines purchased at or before midnight at the start of ``train_date``.

    Lines with no purchase time are dropped.  Catalyst turns the preceding
    left join into an inner join and pushes the bound into the order scan.
    """
    return lines.where(F.col("purchase_ts") <= cutoff_timestamp(train_date))


def daily_demand(sales: DataFrame) -> DataFrame:
    """Per product and day with a sale: the highest price (NaN above all numbers) and the unit count.

    The aggregation is partial on the map side, so a product holding a large
    share of all lines is reduced to one row per day and task before the
    shuffle.
    """
    return (sales.groupBy("product_id", F.to_date("purchase_ts").alias("sale_date"))
            .agg(F.max("price").alias("price"), F.count(F.lit(1)).alias("demand")))


def daily_demand_at(lines: DataFrame, train_date: DateLike) -> DataFrame:
    """Daily demand as it stood at ``train_date``."""
    return daily_demand(sales_as_of(lines, train_date))


def daily_parts(lines: DataFrame, last_cutoff: DateLike | None = None) -> DataFrame:
    """Per product and day: the whole day's price and demand, and those of its midnight purchases alone.

    A cutoff ``D`` sees a whole day ``d < D`` and only the midnight part of
    ``d = D``, so these four numbers give the series at any set of cutoffs
    without another pass over the lines.
    """
    sold = lines.where(F.col("purchase_ts").isNotNull())
    if last_cutoff is not None:
        sold = sold.where(F.col("purchase_ts") <= cutoff_timestamp(last_cutoff))
    day = F.to_date("purchase_ts")
    midnight = F.col("purchase_ts") == day.cast("timestamp_ntz")
    return (sold.groupBy("product_id", day.alias("sale_date"))
            .agg(F.max("price").alias("price"),
                 F.count(F.lit(1)).alias("demand"),
                 F.max(F.when(midnight, F.col("price"))).alias("midnight_price"),
                 F.count(F.when(midnight, F.lit(1))).alias("midnight_demand")))


def demand_snapshots(lines: DataFrame, cutoffs: Sequence[DateLike],
                     skip_pairs: DataFrame | None = None) -> DataFrame:
    """The daily series as it stood at every cutoff in ``cutoffs``, tagged ``train_date``.

    Each (product, day) row is matched to the cutoffs that can see it: all
    later cutoffs see the whole day, the cutoff on that day sees only its
    midnight purchases.  The cutoff table is broadcast; its size is the
    length of the ``cutoffs`` parameter.  The result is hash-partitioned by
    ``product_id``.

    ``skip_pairs`` (``product_id``, ``train_date``) lists pairs not to
    produce.  They are gathered per product and joined to the per-day rows
    before the expansion, so skipped pairs are never expanded and the
    expanded rows are never shuffled.
    """
    dates = sorted({as_date(d) for d in cutoffs})
    if not dates:
        raise ValueError("at least one cutoff is required")
    # Days are few per product (bounded by the calendar), so hashing the per-day rows by product
    # is skew-free; the cutoff expansion and any later per-(product, cutoff) aggregate then run
    # inside these tasks, and the days x cutoffs rows never cross the network.
    parts = daily_parts(lines, dates[-1]).repartition("product_id")
    c = F.broadcast(cutoff_frame(lines.sparkSession, dates))
    same_day = F.col("sale_date") == F.col("train_date")
    visible = (F.col("sale_date") < F.col("train_date")) | (same_day & (F.col("midnight_demand") > 0))
    if skip_pairs is not None:
        # Per product, the requested cutoffs to skip: at most one per cutoff, so a bounded set.
        skipped = (skip_pairs.where(F.col("train_date").isin(dates)).groupBy("product_id")
                   .agg(F.collect_set("train_date").alias("_skip")))
        parts = parts.join(skipped, "product_id", "left")
        visible = visible & ~F.coalesce(F.array_contains(F.col("_skip"), F.col("train_date")), F.lit(False))
    seen = parts.join(c, visible, "inner")
    return seen.select(
        "train_date",
        "product_id",
        "sale_date",
        F.when(same_day, F.col("midnight_price")).otherwise(F.col("price")).alias("price"),
        F.when(same_day, F.col("midnight_demand")).otherwise(F.col("demand")).alias("demand"),
    )


def for_products(daily: DataFrame, products: DataFrame | None, column: str = "product_id") -> DataFrame:
    """Rows whose product id equals (exactly) one in ``products``; all rows when ``products`` is None or empty.

    A semi join keeps each row once however often a product is listed.
    """
    if products is None:
        return daily
    ids = products.select(F.col(column).alias("product_id"))
    if ids.isEmpty():
        return daily
    return daily.join(ids, "product_id", "left_semi")


def only_products(df: DataFrame, product_ids: Iterable[str] | None) -> DataFrame:
    """Rows whose product id is in the given list; all rows when it is None."""
    if product_ids is None:
        return df
    return df.where(F.col("product_id").isin(list(product_ids)))


def log_features(daily: DataFrame) -> DataFrame:
    """Adds ``x = ln(1 + price)`` and ``y = ln(1 + demand)``; price <= -1 gives null x."""
    return daily.withColumns({
        "x": F.log1p(F.col("price")),
        "y": F.log1p(F.col("demand").cast("double")),
    })


def eligible_products(daily: DataFrame, min_days: int = 50, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Products (per ``keys``) with at least ``min_days`` selling days; ``n_days`` is that count."""
    return (daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_days"))
            .where(F.col("n_days") >= min_days))


def keep_eligible(daily: DataFrame, min_days: int = 50, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """The series of products passing ``eligible_products``; all rows of other products dropped.

    A window count per product (at most one row per day) keeps this to one
    pass over the series instead of joining it to its own aggregate.
    """
    w = Window.partitionBy(*keys)
    return (daily.withColumn("_n_days", F.count(F.lit(1)).over(w))
            .where(F.col("_n_days") >= min_days).drop("_n_days"))


def ordered_series(daily: DataFrame) -> DataFrame:
    """The series sorted by product id (binary order), then day."""
    return daily.orderBy(F.col("product_id").asc(), F.col("sale_date").asc())


def last_sale(lines: DataFrame, cutoffs: Sequence[DateLike]) -> DataFrame:
    """The latest sale date of each product at each cutoff, for products that had sales by then.

    One aggregate by product holds a maximum for each cutoff; it combines map-side.
    """
    dates = sorted({as_date(d) for d in cutoffs})
    sold = F.col("purchase_ts")
    latest = lines.groupBy("product_id").agg(*[
        F.to_date(F.max(F.when(sold <= cutoff_timestamp(d), sold))).alias(d.isoformat()) for d in dates])
    by_cutoff = F.array(*[F.struct(F.lit(d).alias("train_date"), F.col(d.isoformat()).alias("last_sale_date"))
                          for d in dates])
    return latest.select("product_id", F.inline(by_cutoff)).where(F.col("last_sale_date").isNotNull())
