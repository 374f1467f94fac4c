"""Writers: full replacement, partition replacement, raw ingestion, history appends and resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandlab.plans import etl, training
from demandlab.plans.inputs import sales_lines
from demandlab.sources import history, lake, landing


def test_replace_table_drops_old_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    new = spark.createDataFrame([(1.5,), (1.5,)], "w double")
    lake.replace_table(new, path)
    lake.replace_table(new, path)
    back = lake.read_path(spark, path)
    assert back.columns == ["w"] and sorted(r[0] for r in back.collect()) == [1.5, 1.5]


def test_publish_replaces_only_its_cutoff(spark, sf_small, tmp_path):
    root = str(tmp_path)
    a = etl.publish_curated_demand(spark, sf_small, "2018-01-01", lake_root=root).count()
    b = etl.publish_curated_demand(spark, sf_small, "2018-01-08", lake_root=root).count()
    again = etl.publish_curated_demand(spark, sf_small, "2018-01-01", lake_root=root).count()
    table = lake.read_path(spark, os.path.join(root, "curated", "daily_demand"))
    counts = {r["train_date"]: r["count"] for r in table.groupBy("train_date").count().collect()}
    assert a == again and counts == {dt.date(2018, 1, 1): a, dt.date(2018, 1, 8): b}


def test_ingest_raw_layout_and_missing_dataset(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    out = {r["dataset"]: r for r in etl.ingest_raw(spark, sf_small, lake_root=root).collect()}
    assert out["oltp_prod_order_item"]["path"] == "oltp/prod/order_item"
    n = spark.read.parquet(os.path.join(sf_small, "oltp_prod_order_item.parquet")).count()
    assert out["oltp_prod_order_item"]["row_count"] == n
    again = {r["dataset"]: r["row_count"] for r in etl.ingest_raw(spark, sf_small, lake_root=root).collect()}
    assert again["oltp_prod_order_item"] == n
    with pytest.raises(FileNotFoundError):
        etl.ingest_raw(spark, sf_small, ["oltp_prod_order", "oltp_prod_missing"], lake_root=str(tmp_path / "x"))
    assert not os.path.exists(tmp_path / "x" / "raw" / "oltp" / "prod" / "order")
    # The raw copy is itself a landing-style folder tree and can be read back as landing.
    assert landing.read_landing_items(spark, os.path.join(root, "raw")).count() == n


def test_landing_folder_names():
    assert landing.landing_folder("oltp_prod_order_item") == "oltp/prod/order_item"
    with pytest.raises(ValueError):
        landing.landing_folder("orders")


def test_missing_declared_column_fails_early(spark, tmp_path):
    src = tmp_path / "oltp" / "prod" / "order_item"
    spark.createDataFrame([("o1", 1, "p")], "order_id string, order_item_id bigint, product_id string") \
        .write.parquet(str(src))
    with pytest.raises(landing.MissingColumnsError):
        landing.read_landing_items(spark, str(tmp_path))


def test_quarantine_reasons(spark, tmp_path):
    # Made-up landing rows, one per rejection reason.
    items = spark.createDataFrame([
        ("o1", 1, "p", "s", "10.0", "1", "2018-01-01"), ("o9", 1, "p", "s", "10.0", "1", "2018-01-01"),
        ("o2", 1, "p", "s", "10.0", "1", "2018-01-01"), ("o1", 2, "p", "s", "1,5", "1", "2018-01-01"),
        ("o1", 3, "p", "s", "", "1", "2018-01-01"), ("o1", 4, "p", "s", None, "1", "2018-01-01"),
        ("o1", 5, "p", "s", "NaN", "1", "2018-01-01"),
    ], "order_id string, order_item_id bigint, product_id string, seller_id string, price string, "
       "freight_value string, shipping_limit_date string")
    orders = spark.createDataFrame([
        ("o1", "c", "x", "2018-01-01 10:00:00", None, None, None, None),
        ("o1", "c", "x", None, None, None, None, None),
        ("o2", "c", "x", "junk", None, None, None, None),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
       "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
       "order_estimated_delivery_date string")
    items.write.parquet(str(tmp_path / "landing" / "oltp" / "prod" / "order_item"))
    orders.write.parquet(str(tmp_path / "landing" / "oltp" / "prod" / "order"))
    out = etl.quarantine_bad_items(spark, str(tmp_path / "landing"), lake_root=str(tmp_path / "lake"))
    got = sorted((r["order_id"], r["order_item_id"], r["reason"]) for r in out.collect())
    assert got == [("o1", 1, None), ("o1", 2, "bad_price"), ("o1", 3, "bad_price"), ("o1", 4, "missing_price"),
                   ("o1", 5, "nan_price"), ("o2", 1, "no_purchase_time"), ("o9", 1, "orphan")]
    clean = lake.read_path(spark, str(tmp_path / "lake" / "trusted" / "order_item_clean"))
    assert clean.count() == 1
    items.where("order_item_id = 1 and order_id = 'o1'").write.mode("overwrite").parquet(
        str(tmp_path / "landing" / "oltp" / "prod" / "order_item"))
    assert etl.quarantine_bad_items(spark, str(tmp_path / "landing"), lake_root=str(tmp_path / "lake")).count() == 1


def test_upsert_replaces_updated_orders(spark):
    cols = ("order_id string, customer_id string, order_status string, order_approved_at timestamp_ntz, "
            "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
            "order_estimated_delivery_date timestamp_ntz, order_purchase_timestamp timestamp_ntz")
    t = dt.datetime(2018, 1, 1)
    cur = spark.createDataFrame([("a", "c", "SHIPPED", t, t, None, t, t), ("b", "c", "SHIPPED", t, t, None, t, t)],
                                cols)
    upd = spark.createDataFrame([("a", "c", "DELIVERED", t, t, t + dt.timedelta(days=3), t, t)], cols)
    out = {r["order_id"]: r["order_status"] for r in etl.upsert_orders(cur, upd).collect()}
    assert out == {"a": "DELIVERED", "b": "SHIPPED"}


def test_history_appends_never_rewrite(spark, sf_small, tmp_path):
    path = str(tmp_path / "history")
    first = training.retrain_elasticity(spark, sf_small, history_path=path).count()
    h1 = {r["run_id"]: tuple(r) for r in history.read_history(spark, path).collect()}
    second = training.append_models(spark, sf_small, history_path=path)
    h2 = {r["run_id"]: tuple(r) for r in history.read_history(spark, path).collect()}
    assert len(h2) == len(h1) + second.count() and first == second.count()
    assert all(h2[k] == v for k, v in h1.items())
    names = second.select("run_name", "product_id", "train_date").first()
    assert names["run_name"] == f"ols-{names['train_date']:%Y-%m-%d}-{names['product_id']}"


def test_retrain_restrictions(spark, sf_small, tmp_path):
    lines = sales_lines(spark, sf_small)
    all_fits = training.retrain_fits(lines, "2018-01-01")
    some = [r["product_id"] for r in all_fits.limit(2).collect()]
    assert sorted(r["product_id"] for r in training.retrain_fits(lines, "2018-01-01", some).collect()) == sorted(some)
    assert training.retrain_fits(lines, "2018-01-01", min_days=10 ** 6).count() == 0


def test_backfill_resume_is_idempotent(spark, sf_small, tmp_path):
    path = str(tmp_path / "history")
    first = training.backfill_resume(spark, sf_small, weeks=4, history_path=path)
    n1 = first.count()
    assert n1 > 0
    assert training.backfill_resume(spark, sf_small, weeks=4, history_path=path).count() == 0
    runs = spark.read.parquet(os.path.join(sf_small, "model_runs.parquet"))
    done = {(r["params_product_id"], r["params_train_date"]) for r in runs.where(
        (F.col("status") == "FINISHED") & (F.col("experiment_id") == "1")).collect()}
    assert not any((r["product_id"], f"{r['train_date']:%Y-%m-%d}") in done for r in first.collect())


def test_weekly_refresh_appends_new_run_ids(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    a = training.weekly_refresh(spark, sf_small, lake_root=root)
    ids_a = {r["run_id"] for r in a.collect()}
    b = training.weekly_refresh(spark, sf_small, lake_root=root)
    ids_b = {r["run_id"] for r in b.collect()}
    assert ids_a and len(ids_a) == len(ids_b) and not ids_a & ids_b
    assert lake.read_path(spark, os.path.join(root, "model_history")).count() == 2 * len(ids_a)


def test_ingest_with_metadata_replaces_and_stamps(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    first = etl.ingest_with_metadata(spark, sf_small, dt.datetime(2018, 1, 1, 6), lake_root=root)
    n = first.count()
    again = etl.ingest_with_metadata(spark, sf_small, dt.datetime(2018, 1, 8, 6), lake_root=root)
    assert again.count() == n
    stamps = again.select("ingested_at").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2018, 1, 8, 6)]
    files = {r[0] for r in again.select("source_file").distinct().collect()}
    assert len(files) == 1 and next(iter(files)).endswith("oltp_prod_order_item.parquet")


def test_conform_jobs_replace_trusted_tables(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    a = etl.conform_orders(spark, sf_small, lake_root=root).count()
    assert etl.conform_orders(spark, sf_small, lake_root=root).count() == a
    b = etl.one_big_table(spark, sf_small, lake_root=root).count()
    assert etl.one_big_table(spark, sf_small, lake_root=root).count() == b


def test_history_feeds_model_views(spark, sf_small, tmp_path):
    from demandlab.operators import models as M

    path = str(tmp_path / "history")
    training.retrain_elasticity(spark, sf_small, "2018-01-01", history_path=path)
    training.retrain_elasticity(spark, sf_small, "2018-01-08", history_path=path)
    models = M.finished_models(history.read_models(spark, path, training.DEFAULT_EXPERIMENT))
    fitted = history.read_history(spark, path).where(F.col("elasticity").isNotNull()).count()
    assert models.count() == fitted
    latest = M.latest_train_dates(models)
    assert {r["latest_train_date"] for r in latest.collect()} <= {dt.date(2018, 1, 1), dt.date(2018, 1, 8)}
    assert M.elasticity_week_change(models).where(F.col("prev_train_date").isNotNull()).count() > 0


def test_catalog_table_replacement(spark):
    name = "replace_probe"
    lake.replace_catalog_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    lake.replace_catalog_table(spark.createDataFrame([(2.5,), (2.5,)], "w double"), name)
    back = spark.table(name)
    assert back.columns == ["w"] and back.count() == 2
    spark.sql(f"DROP TABLE {name}")


def test_weekly_outputs_match_separate_jobs(spark, sf_small, tmp_path):
    from demandlab.plans import fitting, weekly

    root = str(tmp_path / "lake")
    first = {r["table_name"]: r["row_count"] for r in weekly.weekly_outputs(spark, sf_small, lake_root=root).collect()}
    weekly.weekly_outputs(spark, sf_small, "2018-01-08", lake_root=root)
    again = {r["table_name"]: r["row_count"] for r in weekly.weekly_outputs(spark, sf_small, lake_root=root).collect()}
    assert first == again
    assert first["elasticity_fits"] == fitting.fit_elasticity(spark, sf_small).count()
    assert first["coefficients"] == fitting.coefficient_table(spark, sf_small).count()
    assert first["residual_tests"] == fitting.residual_tests(spark, sf_small).count()
    fits = lake.read_path(spark, os.path.join(root, "curated", "elasticity_fits"))
    assert {r[0] for r in fits.select("train_date").distinct().collect()} == {dt.date(2018, 1, 1), dt.date(2018, 1, 8)}
    want = {(r["product_id"], r["fit_status"]) for r in fitting.fit_elasticity(spark, sf_small).collect()}
    got = {(r["product_id"], r["fit_status"]) for r in fits.where(F.col("train_date") == dt.date(2018, 1, 1)).collect()}
    assert got == want


def test_bucketed_trusted_tables_join_without_shuffle(spark, sf_small, tmp_path):
    from demandlab.operators import demand
    from demandlab.plans.inputs import ORDER_ITEMS, ORDERS

    root = str(tmp_path / "lake")
    out = {(r["layer"], r["table_name"]): r["row_count"]
           for r in etl.weekly_etl(spark, sf_small, root, database="lake_test", buckets=4).collect()}
    plain = {(r["layer"], r["table_name"]): r["row_count"]
             for r in etl.weekly_etl(spark, sf_small, str(tmp_path / "plain")).collect()}
    assert out == plain
    names = etl.trusted_table_names("lake_test")
    lines = demand.order_lines(spark.table(names[ORDER_ITEMS]), spark.table(names[ORDERS]))
    joined = lines.where(F.col("purchase_ts").isNotNull())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in p and "Exchange" not in p
        assert joined.count() == demand.order_lines(
            lake.read_path(spark, etl.trusted_path(root, ORDER_ITEMS)),
            lake.read_path(spark, etl.trusted_path(root, ORDERS))).where(F.col("purchase_ts").isNotNull()).count()
        runs = training.weekly_refresh(spark, sf_small, lake_root=str(tmp_path / "wr"), database="lake_test2",
                                       buckets=4)
        assert runs.count() == training.retrain_fits(sales_lines(spark, sf_small), "2018-01-01").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS lake_test.trusted_order")
        spark.sql("DROP TABLE IF EXISTS lake_test.trusted_order_item")
        spark.sql("DROP TABLE IF EXISTS lake_test2.trusted_order")
        spark.sql("DROP TABLE IF EXISTS lake_test2.trusted_order_item")


def test_writer_options_pass_through(spark, tmp_path):
    import glob

    path = str(tmp_path / "t")
    lake.replace_table(spark.range(10).toDF("k"), path, {"compression": "zstd"})
    files = glob.glob(os.path.join(path, "release-*", "*.parquet"))
    assert files and all(".zstd." in f for f in files)


def test_failed_append_leaves_history_unchanged(spark, sf_small, tmp_path):
    from pyspark.sql.types import DoubleType

    path = str(tmp_path / "history")
    training.retrain_elasticity(spark, sf_small, history_path=path)
    before = history.read_history(spark, path).count()
    fits = training.retrain_fits(sales_lines(spark, sf_small), "2018-01-08").repartition(4)

    # A task that fails part-way through the write, after other tasks have written their files.
    @F.udf(DoubleType())
    def fail_on_one(pid, v):
        if pid is not None and pid.startswith(("0", "1", "2")):
            raise RuntimeError("task lost")
        return v

    broken = fits.withColumn("elasticity", fail_on_one("product_id", "elasticity"))
    with pytest.raises(Exception):
        history.append_runs(spark, broken, path, training.DEFAULT_EXPERIMENT, dt.datetime(2018, 1, 8))
    assert history.read_history(spark, path).count() == before
    assert history.read_history(spark, path).where(F.col("train_date") == dt.date(2018, 1, 8)).count() == 0


def test_merge_orders_extract_from_landing(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    etl.weekly_etl(spark, sf_small, root)
    trusted = lake.read_path(spark, etl.trusted_path(root, "oltp_prod_order"))
    n = trusted.count()
    # A made-up newer extract: two known orders delivered, and one new order.
    raw = spark.read.parquet(os.path.join(sf_small, "oltp_prod_order.parquet"))
    picked = raw.select("order_id").distinct().orderBy("order_id").limit(2)
    updated = (raw.join(picked, "order_id", "left_semi").dropDuplicates(["order_id"])
               .withColumn("order_status", F.lit("delivered"))
               .withColumn("order_delivered_customer_date", F.lit("2018-02-01 10:00:00")))
    new = updated.limit(1).withColumn("order_id", F.lit("f" * 32))
    (updated.unionByName(new).select(*raw.columns)
     .write.parquet(str(tmp_path / "new" / "oltp" / "prod" / "order")))
    ids = [r["order_id"] for r in picked.collect()]
    copies = trusted.where(F.col("order_id").isin(ids)).count()
    merged = etl.merge_orders_extract(spark, str(tmp_path / "new"), root)
    assert merged.count() == n - copies + 3
    got = merged.where(F.col("order_id").isin(ids + ["f" * 32]))
    assert {r["order_status"] for r in got.collect()} == {"DELIVERED"}


def test_month_partitioned_upsert_rewrites_only_touched_months(spark, sf_small, tmp_path):
    import glob

    from demandlab.plans.inputs import trusted_orders

    path = str(tmp_path / "orders")
    orders = trusted_orders(spark, sf_small)
    etl.write_orders_by_month(orders, path)
    before = {d: sorted(os.listdir(d)) for d in glob.glob(os.path.join(path, "purchase_month=*"))}
    # Made-up updates: two existing orders move to DELIVERED, one of them into a new month, plus a new order.
    base = orders.where(F.col("order_purchase_timestamp").isNotNull()).dropDuplicates(["order_id"]) \
        .orderBy("order_id").limit(2).collect()
    t = dt.datetime
    cols = orders.columns
    rows = [r.asDict() for r in base]
    rows[0]["order_status"] = "DELIVERED"
    rows[1]["order_status"] = "DELIVERED"
    rows[1]["order_purchase_timestamp"] = t(2018, 9, 15, 12, 0, 0)
    new = dict(rows[0], order_id="f" * 32, order_purchase_timestamp=t(2018, 9, 16, 8, 0, 0))
    updates = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows + [new]], orders.schema)

    want = etl.upsert_orders(orders, updates)
    got = etl.upsert_orders_by_month(spark, path, updates).drop("purchase_month")
    norm = lambda df: sorted(tuple(r) for r in df.select(*cols).collect())
    assert norm(got) == norm(want)

    touched = {os.path.join(path, "purchase_month=" + str(r["order_purchase_timestamp"].date().replace(day=1)))
               for r in base} | {os.path.join(path, "purchase_month=2018-09-01")}
    after = {d: sorted(os.listdir(d)) for d in glob.glob(os.path.join(path, "purchase_month=*"))}
    for d, files in before.items():
        if d not in touched:
            assert after[d] == files, d


def test_backfill_outputs_equal_weekly_outputs(spark, sf_small, tmp_path):
    from demandlab.plans import weekly

    back = {(r["table_name"], r["train_date"]): r["row_count"]
            for r in weekly.backfill_outputs(spark, sf_small, "2018-01-01", 2, lake_root=str(tmp_path / "a")).collect()}
    one = {}
    for d in ("2018-01-01", "2018-01-08"):
        for r in weekly.weekly_outputs(spark, sf_small, d, lake_root=str(tmp_path / "b")).collect():
            if r["row_count"]:
                one[(r["table_name"], r["train_date"])] = r["row_count"]
    assert back == one
