"""Streams stopped and restarted while files arrive still count every row exactly once."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.operators import demand
from demandlab.operators.conform import conform_order_items, conform_orders
from demandlab.plans import etl, fitting, live
from demandlab.plans.inputs import landing_items, landing_orders, trusted_orders
from demandlab.sources import demand_store, landing
from demandlab.streaming import ingest
from tests.frames import compare


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate files under ``folder``, one batch of arrivals each."""
    tagged = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_landing_stream_restart_exactly_once(spark, sf_small, tmp_path):
    items = landing_items(spark, sf_small)
    first, rest = items.randomSplit([0.5, 0.5], seed=1)
    src, raw, ck = str(tmp_path / "landing"), str(tmp_path / "raw"), str(tmp_path / "ck")
    _split(spark, first, src, 3)
    ingest.stream_landing_items(spark, src, raw, ck, max_files_per_trigger=1)
    ingest.stream_landing_items(spark, src, raw, ck, max_files_per_trigger=1)
    _split(spark, rest, src, 2)
    ingest.stream_landing_items(spark, src, raw, ck, max_files_per_trigger=1)
    assert rows(spark.read.parquet(raw)) == rows(items)


def test_landing_stream_rejects_wrong_schema(spark, tmp_path):
    src = str(tmp_path / "landing")
    spark.createDataFrame([("o1", "x")], "order_id string, note string").write.parquet(src)
    with pytest.raises(Exception):
        ingest.stream_landing_items(spark, src, str(tmp_path / "raw"), str(tmp_path / "ck"))


def test_daily_demand_stream_matches_batch(spark, sf_small, tmp_path):
    items = landing_items(spark, sf_small)
    orders = trusted_orders(spark, sf_small)
    first, rest = items.randomSplit([0.6, 0.4], seed=2)
    src, known, store, ck = (str(tmp_path / n) for n in ("landing", "orders", "store", "ck"))
    _split(spark, landing_orders(spark, sf_small), known, 1)
    _split(spark, first, src, 2)
    ingest.live_demand(spark, src, known, store, ck, max_files_per_trigger=1)
    _split(spark, rest, src, 2)
    ingest.live_demand(spark, src, known, store, ck, max_files_per_trigger=1)
    lines = demand.order_lines(conform_order_items(items), orders).where(F.col("purchase_ts").isNotNull())
    assert rows(demand_store.daily_demand(spark, store)) == rows(demand.daily_demand(lines))
    compare(fitting.fits_of_stored_demand(spark, store).collect(), fitting.backfill_elasticity(spark, sf_small).collect())


def test_order_stream_equals_conformed(spark, sf_small, tmp_path):
    src, out, ck = str(tmp_path / "landing"), str(tmp_path / "trusted"), str(tmp_path / "ck")
    raw = landing_orders(spark, sf_small)
    _split(spark, raw, src, 3)
    ingest.streaming_order_ingest(spark, src, out, ck, max_files_per_trigger=2)
    ingest.streaming_order_ingest(spark, src, out, ck)
    assert rows(spark.read.parquet(out)) == rows(trusted_orders(spark, sf_small))
    assert os.path.isdir(ck)


def test_daily_demand_after_any_order_of_arrivals(spark, data_root, tmp_path, monkeypatch):
    """Lines, orders, repeated orders and corrections come in pieces, in any order, over several restarts.

    After each run the stored table equals daily demand computed from everything that is there.
    """
    monkeypatch.setattr(demand_store, "MERGE_AFTER", 3)
    tables = os.path.join(data_root, "sf0.001")
    items, orders = landing_items(spark, tables), landing_orders(spark, tables)
    updates = landing.read_landing(spark, tables, "oltp_prod_order_update")
    folders = [str(tmp_path / n) for n in ("lines", "orders", "updates")]
    store, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    for df, folder in zip((items, orders, updates), folders):
        df.limit(0).write.parquet(folder)

    def piece(df, k):
        return df.where(F.pmod(F.xxhash64(*df.columns, F.lit(df.columns[1])), F.lit(3)) == k)

    arrivals = [(piece(items, 0), piece(updates, 1)), (piece(orders, 0), piece(items, 1)), (piece(updates, 0), piece(orders, 1)),
                (piece(orders, 2).unionByName(piece(orders, 2).limit(40)), piece(items, 2)), (piece(updates, 2),)]
    for new in arrivals:
        for df in new:
            place = folders[2 if "extracted_at" in df.columns else 1 if "customer_id" in df.columns else 0]
            df.coalesce(1).write.mode("append").parquet(place)
        ingest.live_demand(spark, folders[0], folders[1], store, ck, folders[2], max_files_per_trigger=1)
        lines, known, newer = (spark.read.parquet(f) for f in folders)
        last = newer.join(newer.groupBy("order_id").agg(F.max("extracted_at").alias("extracted_at")),
                          ["order_id", "extracted_at"], "left_semi")
        merged = etl.upsert_orders(conform_orders(known), conform_orders(last))
        sold = demand.order_lines(conform_order_items(lines), merged).where("purchase_ts is not null")
        assert rows(demand_store.daily_demand(spark, store)) == rows(demand.daily_demand(sold))
        assert rows(demand_store.daily_parts(spark, store)) == rows(demand.daily_parts(sold))


def test_repeated_and_unfinished_batches_count_once(spark, tmp_path):
    store = str(tmp_path / "store")
    lines = spark.createDataFrame([("o", "p", 5.0), ("o", "p", float("nan")), ("o", "p", None)], demand_store.LINES)
    order = spark.sql("select 'o' order_id, timestamp_ntz'2018-01-01' order_purchase_timestamp")
    order = order.select(*[F.col(f.name) if f.name in order.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in T.StructType.fromDDL(demand_store.ORDERS)])
    none = order.limit(0)
    demand_store.add_batch(spark, store, 0, lines, none)
    assert demand_store.daily_demand(spark, store).count() == 0

    def stop(*args):
        raise RuntimeError("stopped before the commit")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(demand_store, "_commit", stop)
        with pytest.raises(RuntimeError):
            demand_store.add_batch(spark, store, 1, lines.limit(0), order)
    assert demand_store.daily_demand(spark, store).count() == 0
    for _ in range(2):
        demand_store.add_batch(spark, store, 1, lines.limit(0), order)
        assert [(r["demand"], str(r["price"])) for r in demand_store.daily_demand(spark, store).collect()] == [(3, "nan")]
    gone = order.withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz")).withColumn(
        "extracted_at", F.lit("2018-02-01").cast("timestamp_ntz"))
    demand_store.add_batch(spark, store, 2, lines.limit(0), gone)
    assert demand_store.daily_demand(spark, store).count() == 0


def test_landing_stream_tells_missing_columns_from_nulls(spark, sf_small, tmp_path):
    """A line without a price is kept; a file without the price column stops the stream."""
    src, raw, ck = (str(tmp_path / n) for n in ("landing", "raw", "ck"))
    lines = landing_items(spark, sf_small).limit(5)
    lines.withColumn("price", F.lit(None).cast("string")).write.parquet(src)
    ingest.stream_landing_items(spark, src, raw, ck)
    assert [r["price"] for r in spark.read.parquet(raw).collect()] == [None] * 5
    lines.drop("price").write.mode("append").parquet(src)
    with pytest.raises(Exception, match="without column price"):
        ingest.stream_landing_items(spark, src, raw, ck)
    assert spark.read.parquet(raw).count() == 5


def test_streams_read_exports_that_are_folders_of_files(spark, sf_small, tmp_path):
    """An export named like a single file may be a folder of several files; all of its rows arrive."""
    for name, df in (("oltp_prod_order_item", landing_items(spark, sf_small)), ("oltp_prod_order", landing_orders(spark, sf_small))):
        _split(spark, df, str(tmp_path / f"{name}.parquet"), 3)
    for query in (live.stream_landing_items, live.streaming_order_ingest, live.streaming_daily_demand):
        expected = rows(query(spark, sf_small))
        assert expected and rows(query(spark, str(tmp_path))) == expected
