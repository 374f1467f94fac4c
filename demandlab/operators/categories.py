"""Elasticity of product categories: one common slope, with an own level for each product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.operators.regression import SAME_LOG_PRICE


def category_name(column: str = "category") -> Column:
    """The category without surrounding spaces and in upper case, so that spelling variants meet."""
    return F.upper(F.trim(F.col(column)))


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """``df`` with the category of each product; null for unlisted products."""
    return df.join(products.select("product_id", category_name().alias("category")), "product_id", "left")


def common_slope(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: the slope shared by its products, with their number and that of their points.

    ``moments`` hold one row per product.  Products that never changed their
    price say nothing about the slope.  It is null if no other is left, and 0
    if the demand of all others is constant.
    """
    priced = F.col("max_x") - F.col("min_x") > SAME_LOG_PRICE
    varied = F.max(F.when(priced, F.col("max_y") > F.col("min_y")))
    slope = F.try_divide(F.sum(F.when(priced, F.col("sxy"))), F.sum(F.when(priced, F.col("sxx"))))
    return moments.groupBy(*keys).agg(
        F.count_if(F.col("n_obs") > 0).alias("n_products"),
        F.sum("n_obs").alias("n_obs"),
        F.when(varied, slope).when(~varied, F.lit(0.0)).alias("elasticity"))
