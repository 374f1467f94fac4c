"""What a discount on every product would have done to the sellers' sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def discounted_sales(sales: DataFrame, fits: DataFrame, discount_pct: float = 10.0, fee_rate: float = 0.10) -> DataFrame:
    """Per seller: units, sales value and fee as they were, and as they would be with all prices cut by ``discount_pct``.

    Each product's demand moves by ``-discount_pct * elasticity`` percent and
    never falls below nothing; products without a fit of status ``ok`` keep
    theirs.  Null and NaN prices count as units, not as value.

    Sales are summed by seller and product first, so the elasticities meet one
    row for each such pair and a product sold by the million is no hot key.
    """
    price = F.when(~F.isnan("price"), F.col("price"))
    sums = sales.groupBy("seller_id", "product_id").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum(price), F.lit(0.0)).alias("gmv"))
    factor = 1.0 + F.greatest(F.col("elasticity") * -float(discount_pct), F.lit(-100.0)) / 100.0
    factors = fits.where(F.col("fit_status") == "ok").select("product_id", factor.alias("_factor"))
    factor = F.coalesce("_factor", F.lit(1.0))
    return (sums.join(factors, "product_id", "left").groupBy("seller_id").agg(
                F.sum("units").alias("units"), F.sum("gmv").alias("gmv"),
                F.sum(F.col("units") * factor).alias("new_units"),
                F.sum(F.col("gmv") * (1.0 - float(discount_pct) / 100.0) * factor).alias("new_gmv"))
            .select("seller_id", "units", "gmv", (F.lit(float(fee_rate)) * F.col("gmv")).alias("fee"),
                    "new_units", "new_gmv", (F.lit(float(fee_rate)) * F.col("new_gmv")).alias("new_fee")))
