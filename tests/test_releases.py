"""Tables released together, and the restatement of past demand that uses them."""

import datetime as dt
import os

import pytest

from demandlab.operators import demand
from demandlab.plans import restatement
from demandlab.plans.inputs import sales_lines
from demandlab.sources import lake, releases


def write_pair(spark, root, value):
    folder = releases.new_release(root)
    for name in ("orders", "daily_demand"):
        lake.replace_table(spark.createDataFrame([(value,)], "v int"), os.path.join(folder, name))
    return folder


def test_readers_keep_the_old_release_until_the_new_one_is_committed(spark, tmp_path):
    root = str(tmp_path / "lake")
    assert releases.current_release(spark, root) is None
    first = write_pair(spark, root, 1)
    assert releases.current_release(spark, root) is None
    releases.commit(spark, root, first)
    second = write_pair(spark, root, 2)
    assert releases.current_release(spark, root) == first
    releases.commit(spark, root, second)
    assert releases.current_release(spark, root) == second


def test_a_table_is_replaced_at_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    lake.replace_table(spark.createDataFrame([(1,), (2,)], "v int"), path)
    reader = lake.read_path(spark, path)
    with monkeypatch.context() as m:
        m.setattr(releases, "commit", lambda *_: None)  # stopped before the commit record
        lake.replace_table(spark.createDataFrame([(3,)], "v int"), path)
    assert lake.read_path(spark, path).count() == 2
    lake.replace_table(lake.read_path(spark, path).selectExpr("v + 10 as v", "'new' as note"), path)
    assert sorted(r["v"] for r in lake.read_path(spark, path).collect()) == [11, 12]
    assert sorted(r["v"] for r in reader.collect()) == [1, 2]
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    first = releases.release_at(spark, path, 1)[1]
    assert releases.superseded(spark, path, now + dt.timedelta(seconds=1)) == [first]
    assert releases.superseded(spark, path, now - dt.timedelta(hours=1)) == []
    assert spark.read.parquet(first).count() == 2


def test_both_loads_stay_readable(spark, sf_small, tmp_path):
    rows = restatement.refit_corrected_load(spark, sf_small, lake_root=str(tmp_path)).collect()
    root = os.path.join(str(tmp_path), "trusted_loads")
    first = demand.daily_demand_at(restatement.lines_of_load(spark, root, 1), "2018-10-29")
    assert first.exceptAll(demand.daily_demand_at(sales_lines(spark, sf_small), "2018-10-29")).isEmpty()
    assert any(r["changed_days"] for r in rows)
    assert all(r["old_n_obs"] == r["new_n_obs"] and r["old_elasticity"] == r["new_elasticity"] for r in rows if not r["changed_days"])


def test_a_stopped_restatement_leaves_the_old_tables(spark, sf_small, tmp_path, monkeypatch):
    root = str(tmp_path / "lake")
    changes = {tuple(r) for r in restatement.restate_demand(spark, sf_small, root).collect()}
    released = releases.current_release(spark, os.path.join(root, "restated"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(demand, "daily_demand", stop)
        with pytest.raises(RuntimeError):
            restatement.restate_demand(spark, sf_small, root)
    assert releases.current_release(spark, os.path.join(root, "restated")) == released
    assert lake.read_path(spark, os.path.join(released, "orders")).count() > 0
    assert {tuple(r) for r in restatement.restate_demand(spark, sf_small, root).collect()} == changes
