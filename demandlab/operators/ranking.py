"""Exact global row numbers without funnelling all rows through one task.

A window with no ``partitionBy`` sorts everything in a single task.  Here the
rows are range-partitioned on the ordering (so one hot value cannot land in
one task: ties are split by the rest of the key), sorted within partitions,
and numbered from each partition's offset.  Only one row per partition ever
meets in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import ensure_checkpoint_dir

# monotonically_increasing_id puts the partition index in the bits above 33.
_PARTITION_SHIFT = 33


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "rank",
                      total: str | None = None) -> DataFrame:
    """Adds ``out``: 1..N in ``order`` (a total order: put a unique key last).

    With ``total`` also adds N under that name.  The range-partitioned,
    numbered rows are checkpointed once into the shared checkpoint folder, so
    both passes (partition sizes, then numbering) read the same rows and a
    retried task can never renumber them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("_total"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    # One row per partition of ``df``: a size fixed by the partition count, not by the data.
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                .withColumn(out, F.col("_offset") + local + 1))
    if total:
        numbered = numbered.withColumnRenamed("_total", total)
    return numbered.drop("_part", "_mid", "_offset", "_total")
