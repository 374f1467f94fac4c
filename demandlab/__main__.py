"""Command-line entry: run the weekly jobs in one Spark application.

    python -m demandlab weekly-refresh --landing /data/landing --lake /data/lake --train-date 2018-01-08
    python -m demandlab backfill --tables /data/extracts --start 2018-01-01 --weeks 12 --out /data/curated/backfill
    python -m demandlab etl --landing /data/landing --lake /data/lake
    python -m demandlab weekly-outputs --tables /data/extracts --lake /data/lake --train-date 2018-01-08
    python -m demandlab quality --landing /data/landing --out /data/reports/landing_quality
    python -m demandlab stream --job daily-demand --landing /data/landing --lake /data/lake --continuous
"""

from __future__ import annotations

import argparse
import datetime as dt

from demandlab.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="demandlab")
    sub = p.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="landing -> raw -> trusted")
    etl.add_argument("--landing", required=True)
    etl.add_argument("--lake", required=True)
    etl.add_argument("--database", default=None, help="catalog database for bucketed trusted tables")
    etl.add_argument("--buckets", type=int, default=None, help="buckets by order_id (with --database)")

    wr = sub.add_parser("weekly-refresh", help="ETL, then fits appended to the model history")
    wr.add_argument("--landing", required=True)
    wr.add_argument("--lake", required=True)
    wr.add_argument("--train-date", required=True)
    wr.add_argument("--experiment", default="price_elasticity")
    wr.add_argument("--database", default=None, help="catalog database for bucketed trusted tables")
    wr.add_argument("--buckets", type=int, default=None, help="buckets by order_id (with --database)")

    bf = sub.add_parser("backfill", help="fits and quality for weekly cutoffs, written as Parquet")
    bf.add_argument("--tables", required=True)
    bf.add_argument("--start", required=True)
    bf.add_argument("--weeks", type=int, required=True)
    bf.add_argument("--out", required=True)

    wo = sub.add_parser("weekly-outputs", help="curated demand, fits, coefficients and diagnostics for one cutoff")
    wo.add_argument("--tables", required=True)
    wo.add_argument("--lake", required=True)
    wo.add_argument("--train-date", required=True)

    qr = sub.add_parser("quality", help="per-column quality report of the landing extracts, written as Parquet")
    qr.add_argument("--landing", required=True)
    qr.add_argument("--out", required=True)

    st = sub.add_parser("stream", help="run a streaming job until the arrived files are processed, or continuously")
    st.add_argument("--job", required=True, choices=["landing-items", "orders", "daily-demand"])
    st.add_argument("--landing", required=True)
    st.add_argument("--lake", required=True)
    st.add_argument("--continuous", action="store_true")

    args = p.parse_args(argv)
    spark = build_session()
    if args.command == "etl":
        from demandlab.plans import etl as jobs

        jobs.weekly_etl(spark, args.landing, args.lake, args.database, args.buckets).show(truncate=False)
    elif args.command == "weekly-refresh":
        from demandlab.plans import training

        runs = training.weekly_refresh(spark, args.landing, args.train_date, args.experiment,
                                       dt.datetime.now().replace(microsecond=0), lake_root=args.lake,
                                       database=args.database, buckets=args.buckets)
        print(f"appended {runs.count()} runs")
    elif args.command == "stream":
        _stream(spark, args)
    elif args.command == "weekly-outputs":
        from demandlab.plans import weekly

        weekly.weekly_outputs(spark, args.tables, args.train_date, lake_root=args.lake).show(truncate=False)
    elif args.command == "quality":
        from demandlab.plans import etl as jobs

        jobs.landing_quality_report(spark, args.landing).write.mode("overwrite").parquet(args.out)
    else:
        from demandlab.plans import fitting

        fitting.backfill_elasticity(spark, args.tables, args.start, args.weeks).write.mode("overwrite") \
            .parquet(args.out)


def _stream(spark, args) -> None:
    import os

    from demandlab.plans import live
    from demandlab.plans.inputs import ORDER_ITEMS, ORDERS
    from demandlab.sources import lake, landing
    from demandlab.streaming import ingest

    checkpoint = os.path.join(args.lake, "_checkpoints", args.job)
    if args.job == "landing-items":
        q = ingest.stream_landing_items(spark, landing.stream_location(args.landing, ORDER_ITEMS, spark),
                                        lake.layer_path(args.lake, "raw_live", landing.landing_folder(ORDER_ITEMS)),
                                        checkpoint, continuous=args.continuous)
    elif args.job == "orders":
        q = ingest.streaming_order_ingest(spark, landing.stream_location(args.landing, ORDERS, spark),
                                          lake.layer_path(args.lake, "trusted_live", landing.landing_folder(ORDERS)),
                                          checkpoint, continuous=args.continuous)
    else:
        q, _ = live.demand_stream(spark, args.landing, args.lake, continuous=args.continuous)
    if args.continuous:
        q.awaitTermination()


if __name__ == "__main__":
    main()
