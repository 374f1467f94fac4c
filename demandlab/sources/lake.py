"""Layered Parquet tables: raw, trusted and curated.

A table is a folder under a layer root.  Replacement writes the new rows beside
the old ones and then makes them current with one commit record: readers see
all old rows or all new ones, also while a job runs or after it stopped
halfway.  A curated table partitioned by training date can instead replace only
the partitions a job writes.  Nothing here coalesces to one file: every task writes its own
part so writes scale with the cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from demandlab.sources import releases
from demandlab.sources.files import path_exists


def layer_path(lake_root: str, layer: str, name: str) -> str:
    """Folder of table ``name`` in ``layer`` (``raw``, ``trusted``, ``curated``...)."""
    return os.path.join(lake_root, layer, name)


def replace_table(df: DataFrame, path: str, options: dict[str, str] | None = None) -> None:
    """Create or fully replace the table at ``path`` with the rows and schema of ``df``.

    ``df`` may itself be read from ``path``.  The old rows' files stay, for
    readers that have begun and for :func:`releases.superseded`.  ``options``
    pass through to the Parquet writer (compression, dictionary page size, ...).
    """
    folder = releases.new_release(path)
    df.write.options(**(options or {})).parquet(folder)
    releases.commit(df.sparkSession, path, folder)


def replace_partitions(df: DataFrame, path: str, partition: str, values: list,
                       options: dict[str, str] | None = None) -> None:
    """Replace the partitions of ``path`` where column ``partition`` is one of ``values``; keep all others.

    A named partition that ``df`` has no rows for ends up empty.  Rows are
    dealt out by partition before the write, so the number of files follows
    the data and not the number of tasks.
    """
    seen = Observation()
    counts = [F.count_if(F.col(partition).eqNullSafe(F.lit(v))).alias(f"n{k}") for k, v in enumerate(values)]
    (df.hint("rebalance", F.col(partition)).observe(seen, F.count(F.lit(1)).alias("rows"), *counts)
       .write.mode("overwrite")
       .options(**(options or {}))
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition)
       .parquet(path))
    none = df.drop(partition).limit(0)
    for k, v in enumerate(values):
        if not seen.get[f"n{k}"]:
            folder = f"{partition}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}"
            none.write.mode("overwrite").options(**(options or {})).parquet(os.path.join(path, folder))


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> None:
    """Append ``df`` to the table at ``path``, creating it on first use.

    Spark's file commit protocol publishes the job's files only when every
    task has succeeded, so a failed append leaves no partial rows behind.
    """
    w = df.write.mode("append").options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Scan the current rows of the table at ``path``, or the Parquet file or folder there."""
    release = None if path.endswith(".parquet") else releases.current_release(spark, path)
    return spark.read.parquet(release or path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table."""
    return path_exists(spark, path)


def replace_catalog_table(df: DataFrame, table: str, v2: bool = False, provider: str | None = None) -> None:
    """Create or fully replace the catalog table ``table`` with the rows and schema of ``df``.

    With ``v2`` the write goes through the DataFrameWriterV2 ``createOrReplace``,
    which catalogs such as Iceberg or Delta commit atomically (readers see the
    old or the new table, never a mix).  Otherwise the session catalog's
    ``saveAsTable`` in overwrite mode is used.
    """
    if v2:
        w = df.writeTo(table)
        if provider:
            w = w.using(provider)
        w.createOrReplace()
        return
    w = df.write.mode("overwrite")
    if provider:
        w = w.format(provider)
    w.saveAsTable(table)


def replace_bucketed_table(df: DataFrame, table: str, path: str, buckets: int, key: str) -> None:
    """Create or replace catalog table ``table`` at ``path``, bucketed and sorted by ``key``.

    Tables bucketed alike on a join key are joined bucket by bucket, without
    shuffling either side; the shuffle is paid once, when the table is written.
    """
    (df.write.mode("overwrite").option("path", path)
       .bucketBy(buckets, key).sortBy(key)
       .saveAsTable(table))
