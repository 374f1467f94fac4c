"""Looking at files and folders on whatever file system Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or a folder, on any file system Spark reads) exists.

    Asks Hadoop's file system directly on a classic session (no listing);
    over Spark Connect, where the JVM is out of reach, probes with a
    schema-only read instead.
    """
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
    except Exception:
        jvm = None
    if jvm is not None:
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path``, which exists, is a single file and not a folder of files."""
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
    except Exception:
        jvm = None
    if jvm is not None:
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isFile())
    first = spark.read.format("binaryFile").load(path).select("path").first()
    return first is not None and first["path"].endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])
