"""A raw table that follows the files of a landing folder, copying only what changed.

The table's folder holds the copied rows under ``data``, apart for every run
and landing file, and releases of a manifest: which landing files there were,
and which run copied each.  A file counts as changed if its size or its
modification time differs.  Readers use the newest manifest, so a run that
stops halfway leaves the table as it was and the next one does its work anew.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.sources import releases
from demandlab.sources.files import path_exists

MANIFEST = "source string, size bigint, modified timestamp, run string"


def _source() -> Column:
    return F.concat(F.lit("f"), F.md5(F.col("_metadata.file_path").cast("binary"))).alias("source")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, source, size, modified`` of each Parquet file in ``folder``; the files are not opened."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
            .load(folder).select("path", _source(), F.col("_metadata.file_size").alias("size"),
                                 F.col("_metadata.file_modification_time").alias("modified")))


def _manifest(spark: SparkSession, table: str) -> DataFrame | None:
    release = releases.current_release(spark, table)
    return release and spark.read.schema(MANIFEST).parquet(release)


def sync(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> int:
    """Bring the raw ``table`` up to date with the Parquet files in ``folder``; returns how many files were copied.

    Rows of files that are gone or were replaced are withdrawn with the same
    commit.  Without changes nothing is written.
    """
    known = _manifest(spark, table)
    files = landing_files(spark, folder)
    before = known if known is not None else spark.createDataFrame([], MANIFEST)
    states = files.join(before, ["source", "size", "modified"], "left").select("path", "source", "size", "modified", "run")
    states = states.collect()  # one row for each file, as Spark itself lists them to read a folder
    changed = [f.path for f in states if f.run is None]
    if known is not None and not changed and known.count() == len(states):
        return 0
    run = f"r{uuid.uuid4().hex}"
    if changed:
        (spark.read.schema(schema).parquet(*changed).select("*", _source())
         .write.partitionBy("source").parquet(os.path.join(table, "data", f"run={run}")))
    release = releases.new_release(table)
    rows = [(f.source, f.size, f.modified, f.run or run) for f in states]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(release)
    releases.commit(spark, table, release)
    return len(changed)


def read_synced(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table that :func:`sync` keeps."""
    manifest, data = _manifest(spark, table), os.path.join(table, "data")
    if manifest is None or not path_exists(spark, data):
        return spark.createDataFrame([], schema)
    parts = T.StructType([*schema, T.StructField("run", T.StringType()), T.StructField("source", T.StringType())])
    copied = spark.read.schema(parts).parquet(data)
    return copied.join(manifest.select("run", "source"), ["run", "source"], "left_semi").select(*schema.names)
