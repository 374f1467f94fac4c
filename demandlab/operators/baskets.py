"""Products that share baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products with the number of baskets that hold both, and their lift.

    ``baskets`` has one row per ``order_id`` and ``product_id``, each once.
    Only baskets with several products are paired; the counts of single
    products and of all baskets use every one.  The result has one row per
    pair that occurs, however rare.
    """
    several = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    shared = baskets.join(several.select("order_id"), "order_id", "left_semi")
    pairs = (shared.withColumnRenamed("product_id", "product_a")
             .join(shared.withColumnRenamed("product_id", "product_b"), "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_together")))
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    n_baskets = baskets.select(F.count_distinct("order_id").alias("n")).scalar()
    return (pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
            .join(held.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
            .select("product_a", "product_b", "n_together", "n_a", "n_b",
                    (F.col("n_together").cast("double") * n_baskets / (F.col("n_a").cast("double") * F.col("n_b")))
                    .alias("lift")))
