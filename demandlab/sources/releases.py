"""Tables that change together: readers see all of one release or all of another, never a mix.

Each release writes its tables into a folder of its own and then adds one
commit record.  Readers follow the newest record, so a run that stops before
it leaves the previous release complete and current.  Older releases stay
readable by their number.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.sources.files import path_exists

RECORDS = "commits"
SCHEMA = "number bigint, folder string, committed_at timestamp_ntz"


def _records(spark: SparkSession, root: str) -> DataFrame | None:
    records = os.path.join(root, RECORDS)
    return spark.read.schema(SCHEMA).parquet(records) if path_exists(spark, records) else None


def release_at(spark: SparkSession, root: str, number: int | None = None) -> tuple[int, str | None]:
    """Number and folder of release ``number``, or of the newest one; 0 and None if there is none."""
    records = _records(spark, root)
    if records is None:
        return 0, None
    if number is not None:
        records = records.where(F.col("number") == number)
    found = records.agg(F.max(F.struct("number", "folder")).alias("r")).first().r
    return (found.number, os.path.join(root, found.folder)) if found else (0, None)


def current_release(spark: SparkSession, root: str) -> str | None:
    """Folder that holds the current tables under ``root``; None before the first release."""
    return release_at(spark, root)[1]


def new_release(root: str) -> str:
    """A new folder for the tables of one release; unseen by readers until ``commit``."""
    return os.path.join(root, f"release-{uuid.uuid4().hex}")


def commit(spark: SparkSession, root: str, release: str) -> int:
    """Make the finished tables in ``release`` the current ones, all at once; returns the release's number."""
    number = release_at(spark, root)[0] + 1
    record = spark.createDataFrame([(number, os.path.basename(release), dt.datetime.now(dt.UTC).replace(tzinfo=None))], SCHEMA)
    record.coalesce(1).write.mode("append").parquet(os.path.join(root, RECORDS))
    return number


def superseded(spark: SparkSession, root: str, before: dt.datetime) -> list[str]:
    """Folders of releases that a newer one replaced before ``before`` (UTC), oldest first.

    Nothing here deletes them: a cleanup job may, once no reader and no report needs them.
    """
    records = _records(spark, root)
    if records is None:
        return []
    rows = records.orderBy("number", "folder").collect()  # one row for each release
    return [os.path.join(root, old.folder) for old, new in zip(rows, rows[1:]) if new.committed_at and new.committed_at < before]
