"""Second runs: what is published again replaces the old rows, also when there is less or nothing left."""

import datetime as dt
import os

import pytest

from demandlab.functions.parsing import parse_decimal, parse_wallclock
from demandlab.sources import history, lake

D1, D2 = dt.date(2018, 1, 1), dt.date(2018, 1, 8)


def _table(spark, rows):
    return spark.createDataFrame(rows, "product string, train_date date")


def test_named_partitions_are_replaced_even_by_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.replace_partitions(_table(spark, [("a", D1), ("b", D1), ("a", D2)]), path, "train_date", [D1, D2])
    lake.replace_partitions(_table(spark, [("c", D1)]), path, "train_date", [D1])
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a", D2), ("c", D1)]
    lake.replace_partitions(_table(spark, []), path, "train_date", [D1, D2])
    assert spark.read.parquet(path).count() == 0


def test_first_publication_may_be_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.replace_partitions(_table(spark, []), path, "train_date", [D1])
    assert spark.read.parquet(path).count() == 0


def _fits(spark, rows):
    return spark.createDataFrame(rows, "product_id string, train_date date, n_obs bigint, elasticity double, "
                                       "intercept double, fit_status string")


def test_history_shows_finished_appends_only(spark, tmp_path):
    path = str(tmp_path / "history")
    assert history.read_history(spark, path).count() == 0
    assert history.append_runs(spark, _fits(spark, []), path, "1", "2018-01-01 00:00:00").count() == 0
    fit = _fits(spark, [("p", D1, 9, -1.0, 2.0, "ok")])
    assert history.append_runs(spark, fit, path, "1", "2018-01-01 00:00:00", [D1]).count() == 1
    # An append that stopped before its commit record was written.
    lake.append_rows(history.as_runs(fit, "1", "2018-01-02 00:00:00", "stopped"), path, history.PARTITION_COLUMNS)
    assert history.read_history(spark, path, "1").count() == 1


def test_patterns_end_at_the_end_of_the_text(spark):
    df = spark.createDataFrame([("2018-01-01\n", "12.5\n"), ("2018-01-01", "12.5")], "t string, n string")
    got = df.select(parse_wallclock("t"), parse_decimal("n")).collect()
    assert tuple(got[0]) == (None, None)
    assert tuple(got[1]) == (dt.datetime(2018, 1, 1), 12.5)
