"""Profiles of the daily demand series: summaries, histograms, rankings, lags, revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.ranking import global_row_number

QUARTILES = (0.25, 0.5, 0.75)


def _long_values(daily: DataFrame, keys: Sequence[str], variables: dict[str, Column]) -> DataFrame:
    """(keys..., variable, value) for every non-null, non-NaN value of the given columns."""
    pairs = F.array(*[F.struct(F.lit(name).alias("variable"), c.cast("double").alias("value"))
                      for name, c in variables.items()])
    long = daily.select(*keys, F.inline(pairs))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def describe_demand(daily: DataFrame, keys: Sequence[str] = ("product_id",), approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of daily price and demand per product.

    Exact quartiles interpolate linearly at ``q (count - 1)``, as pandas does.
    With ``approx`` they are observed values within ``1/accuracy`` of the
    requested rank, from a bounded-memory sketch.
    """
    long = _long_values(daily, keys, {"price": F.col("price"), "demand": F.col("demand")})
    qs = F.array(*[F.lit(q) for q in QUARTILES])
    pct = (F.percentile_approx("value", qs, accuracy) if approx else F.percentile("value", qs))
    out = long.groupBy(*keys, "variable").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        pct.alias("_q"),
        F.max("value").alias("max"),
    )
    return out.select(
        *keys, "variable", "count", "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        "max",
    )


def log_histogram(features: DataFrame, keys: Sequence[str] = ("product_id",), bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins of log price (``x``) and log demand (``y``) per product, empty bins included.

    The last bin is closed on the right; a constant variable spans its value
    plus and minus 0.5.
    """
    long = _long_values(features, keys, {"x": F.col("x"), "y": F.col("y")})
    grp = Window.partitionBy(*keys, "variable")
    lo0, hi0 = F.min("value").over(grp), F.max("value").over(grp)
    spanned = long.withColumns({"_lo0": lo0, "_hi0": hi0})
    flat = F.col("_lo0") == F.col("_hi0")
    spanned = spanned.withColumns({
        "_lo": F.when(flat, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")),
        "_hi": F.when(flat, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")),
    }).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    # A value's bin is one plus the number of inner edges at or below it, using the very edges
    # that are reported, so a value lying on an edge always falls in the bin that edge opens.
    edge_count = sum((F.col("value") >= F.col("_lo") + i * F.col("_w")).cast("int") for i in range(1, bins))
    b = edge_count + 1
    counted = spanned.groupBy(*keys, "variable").agg(
        F.first("_lo").alias("_lo"), F.first("_w").alias("_w"),
        *[F.count(F.when(b == i, F.lit(1))).alias(f"_c{i}") for i in range(1, bins + 1)],
    )
    grid = F.array(*[F.struct(
        F.lit(i).alias("bin"),
        (F.col("_lo") + (i - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + i * F.col("_w")).alias("upper"),
        F.col(f"_c{i}").alias("count"),
    ) for i in range(1, bins + 1)])
    return counted.select(*keys, "variable", F.inline(grid))


def product_units(daily: DataFrame) -> DataFrame:
    """Total units sold per product."""
    return daily.groupBy("product_id").agg(F.sum("demand").alias("units"))


def top_products(daily: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best sellers by units, ties by product id; ``rank`` 1..n.

    A top-``n`` per partition is merged once, so no full sort happens.
    """
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = product_units(daily).orderBy(*order).limit(n)
    return top.select("product_id", "units",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def top_share_products(daily: DataFrame, shares: tuple[float, float] = (0.1, 0.2)) -> DataFrame:
    """Products in the top ``shares[0]`` (``top10``) and top ``shares[1]`` (``top20``) of sellers by units.

    Ranks run 1..N without gaps, ties by product id; the cut is ``ceil(share * N)``.
    """
    inner, outer = shares
    units = product_units(daily)
    ranked = global_row_number(units, [F.col("units").desc(), F.col("product_id").asc()], total="_n")
    k_in = F.ceil(F.lit(inner) * F.col("_n"))
    k_out = F.ceil(F.lit(outer) * F.col("_n"))
    return (ranked.where(F.col("rank") <= k_out)
            .select("product_id", "units", F.col("rank").cast("bigint").alias("rank"),
                    F.when(F.col("rank") <= k_in, "top10").otherwise("top20").alias("tier")))


def demand_lag_features(daily: DataFrame) -> DataFrame:
    """Previous sale day's price and demand per product, their differences, the gap and calendar fields."""
    w = Window.partitionBy("product_id").orderBy("sale_date")
    prev_date = F.lag("sale_date").over(w)
    lag_price = F.lag("price").over(w)
    lag_demand = F.lag("demand").over(w)
    return daily.select(
        "product_id", "sale_date", "price", "demand",
        prev_date.alias("prev_sale_date"),
        lag_price.alias("lag_price"),
        lag_demand.alias("lag_demand"),
    ).select(
        "*",
        (F.col("price") - F.col("lag_price")).alias("price_diff"),
        (F.col("demand") - F.col("lag_demand")).alias("demand_diff"),
        F.datediff("sale_date", "prev_sale_date").alias("days_since_prev"),
        ((F.dayofweek("sale_date") + 5) % 7 + 1).alias("day_of_week"),
        F.month("sale_date").alias("month"),
    )


def marketplace_fee_revenue(lines: DataFrame, fee_rate: float = 0.10) -> DataFrame:
    """Units, gross merchandise value and fee per seller and month, over lines with a purchase time."""
    sold = lines.where(F.col("purchase_ts").isNotNull())
    valid_price = F.when(F.col("price").isNotNull() & ~F.isnan("price"), F.col("price"))
    out = sold.groupBy("seller_id", F.trunc(F.to_date("purchase_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum(valid_price), F.lit(0.0)).alias("gmv"),
    )
    return out.withColumn("fee", F.lit(float(fee_rate)) * F.col("gmv"))


__all__ = [
    "describe_demand", "log_histogram", "top_products", "top_share_products",
    "demand_lag_features", "marketplace_fee_revenue", "product_units", "promotion_days",
]


def promotion_days(daily: DataFrame, lookback_days: int = 28, min_discount: float = 0.10) -> DataFrame:
    """Flags promotion days: the day's price at least ``min_discount`` below the product's reference price.

    The reference price is the median daily price over the previous
    ``lookback_days`` calendar days (the day itself excluded), from a sliding
    range window per product; a product has at most one row per day, so each
    window is small.  Days without an earlier priced day in the window, or
    with a null or NaN price, get a null reference and are not flagged.
    """
    priced = F.col("price").isNotNull() & ~F.isnan("price")
    day_number = F.datediff("sale_date", F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("product_id").orderBy(day_number)
         .rangeBetween(-lookback_days, -1))
    ref = F.percentile(F.when(priced, F.col("price")), F.lit(0.5)).over(w)
    out = daily.select("product_id", "sale_date", "price", "demand", ref.alias("reference_price"))
    discount = F.when(priced & (F.col("reference_price") > 0),
                      1.0 - F.col("price") / F.col("reference_price"))
    return out.withColumn("discount", discount).withColumn(
        "is_promotion", F.coalesce(F.col("discount") >= F.lit(float(min_discount)), F.lit(False)))


def promotion_uplift(flagged: DataFrame) -> DataFrame:
    """Per product: promotion and regular priced days, their mean daily units and the uplift ratio.

    Reads ``promotion_days`` output; days without a reference price count as
    neither.  ``uplift`` is promotion mean over regular mean, null unless
    both kinds of day exist.
    """
    ref = F.col("reference_price").isNotNull() & F.col("discount").isNotNull()
    promo = ref & F.col("is_promotion")
    regular = ref & ~F.col("is_promotion")
    demand = F.col("demand").cast("double")
    out = flagged.groupBy("product_id").agg(
        F.count(F.when(promo, 1)).alias("promotion_days"),
        F.count(F.when(regular, 1)).alias("regular_days"),
        F.avg(F.when(promo, demand)).alias("promotion_mean_demand"),
        F.avg(F.when(regular, demand)).alias("regular_mean_demand"),
    )
    return out.withColumn("uplift", F.try_divide(F.col("promotion_mean_demand"), F.col("regular_mean_demand")))
