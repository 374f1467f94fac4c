"""Landing datasets: where they live and how they are read.

A landing dataset is named ``source_schema_table``.  Its folder is found by
splitting the name at its first two underscores, so ``oltp_prod_order_item``
lives under ``oltp/prod/order_item``.  Exports named ``<name>.parquet`` directly
under the landing root, single files or folders of files, are accepted too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.schemas import LANDING_ORDER_ITEMS, LANDING_ORDERS
from demandlab.sources import lake
from demandlab.sources.files import is_file, path_exists


class MissingColumnsError(ValueError):
    """A dataset lacks columns its declared schema requires."""


def landing_folder(name: str) -> str:
    """Relative folder of a landing dataset: ``a_b_c_d`` -> ``a/b/c_d``."""
    parts = name.split("_", 2)
    if len(parts) != 3 or not all(parts):
        raise ValueError(f"landing dataset name {name!r} is not of the form source_schema_table")
    return "/".join(parts)


def _exists(path: str, spark: SparkSession | None = None) -> bool:
    """Whether ``path`` exists: through Spark's file systems when a session is given, else locally."""
    if spark is None:
        local = path[len("file:"):] if path.startswith("file:") else path
        return os.path.exists(local)
    return path_exists(spark, path)


def landing_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """Absolute location of landing dataset ``name`` under ``root``.

    Raises ``FileNotFoundError`` when neither the folder nor a single-file
    export exists, so a missing extract fails the job before any write.
    Pass ``spark`` to check object stores and HDFS through Hadoop's file
    system.
    """
    folder = os.path.join(root, landing_folder(name))
    if _exists(folder, spark):
        return folder
    flat = os.path.join(root, f"{name}.parquet")
    if _exists(flat, spark):
        return flat
    raise FileNotFoundError(f"landing dataset {name!r} not found under {root}")


def stream_location(root: str, name: str, spark: SparkSession) -> tuple[str, str | None]:
    """Folder a file stream watches for dataset ``name``, and a file-name filter when it is a single file."""
    path = landing_path(root, name, spark)
    if is_file(spark, path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def require_columns(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order and types, failing on any missing one."""
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks declared columns: {', '.join(missing)}")
    by_name = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(c if by_name[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a landing dataset with the column names and types stored in its files."""
    return lake.read_path(spark, landing_path(root, name, spark))


def read_landing_orders(spark: SparkSession, root: str, name: str = "oltp_prod_order") -> DataFrame:
    """Landing orders in their declared schema; fails early on a missing column."""
    return require_columns(read_landing(spark, root, name), LANDING_ORDERS, name)


def read_landing_items(spark: SparkSession, root: str, name: str = "oltp_prod_order_item") -> DataFrame:
    """Landing order lines in their declared schema; fails early on a missing column.

    Values come back exactly as stored: nothing is trimmed, cast or validated.
    """
    return require_columns(read_landing(spark, root, name), LANDING_ORDER_ITEMS, name)


def read_landing_items_with_metadata(
    spark: SparkSession, root: str, loaded_at: str, name: str = "oltp_prod_order_item"
) -> DataFrame:
    """Landing order lines plus ``source_file`` (the file each row came from) and ``ingested_at``.

    The file path comes from the scan's hidden ``_metadata`` column, so it is
    taken before any projection hides the file relation.
    """
    scan = read_landing(spark, root, name)
    typed = require_columns(scan, LANDING_ORDER_ITEMS, name)
    return scan.select(
        *typed.columns,
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("ingested_at"),
    )
