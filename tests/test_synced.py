"""A raw table that follows changing landing files copies changed files only and never shows half a run."""

import os

import pytest

from demandlab.sources import releases, synced
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("note", T.StringType())])


def put(folder, name, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    table = pa.table({"k": pa.array([k for k, _ in rows], pa.int64()), "note": pa.array([n for _, n in rows], pa.string())})
    pq.write_table(table, os.path.join(folder, name))


def test_only_changed_files_are_copied(spark, tmp_path, monkeypatch):
    folder, table = str(tmp_path / "landing files"), str(tmp_path / "raw")

    def rows():
        return sorted(map(tuple, synced.read_synced(spark, table, SCHEMA).collect()), key=str)

    put(folder, "a 1.parquet", [(1, "x"), (1, "x"), (2, None)])
    put(folder, "b.parquet", [(3, "y")])
    put(folder, "c.parquet", [(4, "z")])
    assert rows() == []
    assert synced.sync(spark, folder, table, SCHEMA) == 3
    first = [(1, "x"), (1, "x"), (2, None), (3, "y"), (4, "z")]
    assert rows() == first
    release = releases.current_release(spark, table)
    assert synced.sync(spark, folder, table, SCHEMA) == 0 and releases.current_release(spark, table) == release

    size = os.path.getsize(os.path.join(folder, "b.parquet"))
    put(folder, "b.parquet", [(5, "w")])
    assert os.path.getsize(os.path.join(folder, "b.parquet")) == size
    os.remove(os.path.join(folder, "c.parquet"))
    put(folder, "d.parquet", [])
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped before the commit")
        m.setattr(releases, "commit", stop)
        with pytest.raises(RuntimeError):
            synced.sync(spark, folder, table, SCHEMA)
    assert rows() == first
    assert synced.sync(spark, folder, table, SCHEMA) == 2
    assert rows() == [(1, "x"), (1, "x"), (2, None), (5, "w")]
    os.remove(os.path.join(folder, "d.parquet"))
    assert synced.sync(spark, folder, table, SCHEMA) == 0
    assert rows() == [(1, "x"), (1, "x"), (2, None), (5, "w")]
