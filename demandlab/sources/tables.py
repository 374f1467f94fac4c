"""Locating named tables in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from demandlab.sources.files import path_exists
from demandlab.sources.lake import read_path


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: a ``name.parquet`` export or a ``name`` folder, on any file system."""
    flat = os.path.join(root, f"{name}.parquet")
    return flat if path_exists(spark, flat) else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``."""
    return read_path(spark, table_path(spark, root, name))
