"""Command line: run a monthly job or print a report.

    python -m lakegate quality   --bronze ROOT --lake ROOT --year 2024 --month 03 [--format csv]
    python -m lakegate month     --lake ROOT --database NAME --year 2024 --month 03
    python -m lakegate build     --bronze ROOT --lake ROOT --database NAME
    python -m lakegate gold      --lake ROOT --year 2024 --month 03 [--table NAME]
    python -m lakegate backfill  --bronze ROOT --lake ROOT
    python -m lakegate rebuild   --lake ROOT [--into NEW_GOLD_ROOT]
    python -m lakegate report    NAME --tables FOLDER [--limit N]
    python -m lakegate views     --lake ROOT [--lasting]
    python -m lakegate stream-gate    --bronze ROOT --lake ROOT --checkpoint DIR [--files-per-batch N]
    python -m lakegate stream-revenue --lake ROOT --out DIR --checkpoint DIR [--files-per-batch N]

Streams process the files present when they start (``availableNow``) and stop;
run them on a schedule, or as long-lived jobs by changing the trigger.

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect

from lakegate.plans import jobs, lake_queries, lake_tables, reports, views
from lakegate.plans.gold_store import live
from lakegate.session import build_session
from lakegate.sources.lake import read_bronze


def _report_functions() -> dict:
    out = {}
    for mod in (reports, views, lake_queries):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "lake_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="lakegate")
    sub = p.add_subparsers(dest="cmd", required=True)
    q = sub.add_parser("quality", help="check one Bronze month; write Silver, Quarantine and the outcome log")
    q.add_argument("--bronze", required=True)
    q.add_argument("--lake", required=True)
    q.add_argument("--year", required=True)
    q.add_argument("--month", required=True)
    q.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    q.add_argument("--job-name", default="events-bronze-to-silver")
    m = sub.add_parser("month", help="take a month that arrived in the lake's Bronze table through all layers, by table name")
    m.add_argument("--lake", required=True)
    m.add_argument("--database", required=True)
    m.add_argument("--year", required=True)
    m.add_argument("--month", required=True)
    c = sub.add_parser("build", help="build an empty lake and its catalog tables from raw CSV uploads")
    c.add_argument("--bronze", required=True)
    c.add_argument("--lake", required=True)
    c.add_argument("--database", required=True)
    g = sub.add_parser("gold", help="upsert one Silver month into versioned Gold")
    g.add_argument("--lake", required=True)
    g.add_argument("--year", required=True)
    g.add_argument("--month", required=True)
    g.add_argument("--table", help="catalog table to keep over current Gold")
    b = sub.add_parser("backfill", help="run every Bronze month not yet in Gold, oldest first")
    b.add_argument("--bronze", required=True)
    b.add_argument("--lake", required=True)
    b.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    r = sub.add_parser("rebuild", help="rebuild Gold from all Silver months into a new store")
    r.add_argument("--lake", required=True)
    r.add_argument("--into", help="a new store; without it the lake's own Gold is replaced in one switch")
    rep = sub.add_parser("report", help="print one report over a folder of <table>.parquet tables")
    rep.add_argument("name", choices=sorted(_report_functions()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--limit", type=int, default=50)
    v = sub.add_parser("views", help="register the reporting views over a lake and show them")
    v.add_argument("--lake", required=True)
    v.add_argument("--lasting", action="store_true", help="create them in the catalog, for later sessions too")
    sg = sub.add_parser("stream-gate", help="split newly landed Bronze files into Silver and Quarantine")
    sg.add_argument("--bronze", required=True)
    sg.add_argument("--lake", required=True)
    sg.add_argument("--checkpoint", required=True)
    sg.add_argument("--files-per-batch", type=int, default=64)
    sg.add_argument("--job-name", default="events-bronze-to-silver")
    sr = sub.add_parser("stream-revenue", help="keep daily revenue up to date from newly landed Silver files")
    sr.add_argument("--lake", required=True)
    sr.add_argument("--out", required=True)
    sr.add_argument("--checkpoint", required=True)
    sr.add_argument("--files-per-batch", type=int, default=64)
    a = p.parse_args(argv)

    spark = build_session()
    if a.cmd == "quality":
        lake = jobs.LakeLayout(a.lake)
        if a.format == "csv":
            log = jobs.load_raw_month(spark, a.bronze, lake, a.year, a.month, a.job_name)
            if log is None:
                raise SystemExit(f"no line of {a.year}-{a.month} is an event; see {lake.malformed_lines}")
        else:
            bronze = read_bronze(spark, a.bronze, year=a.year, month=a.month)
            log = jobs.bronze_to_silver_month(spark, bronze, lake, a.year, a.month, job_name=a.job_name, source_root=a.bronze)
        log.show(truncate=False)
    elif a.cmd == "month":
        report = lake_tables.run_month(spark, jobs.LakeLayout(a.lake), a.database, a.year, a.month)
        report.orderBy("year", "month").show(truncate=False)
    elif a.cmd == "build":
        report = lake_tables.build_from_csv(spark, a.bronze, jobs.LakeLayout(a.lake), a.database)
        report.orderBy("year", "month").show(truncate=False)
    elif a.cmd == "gold":
        lake = jobs.LakeLayout(a.lake)
        store = jobs.GoldStore(lake.gold)
        jobs.silver_to_gold_month(spark, jobs.read_silver(spark, lake), store, a.year, a.month).groupBy(
            "year", "month"
        ).count().orderBy("year", "month").show()
        if a.table:
            jobs.register_gold(spark, store, a.table)
    elif a.cmd == "backfill":
        lake = jobs.LakeLayout(a.lake)
        store = jobs.GoldStore(lake.gold)
        if a.format == "csv":
            out = jobs.raw_backfill(spark, a.bronze, lake, store)
        else:
            out = jobs.monthly_backfill(spark, read_bronze(spark, a.bronze), lake, store)
        out.groupBy("year", "month").count().orderBy("year", "month").show()
    elif a.cmd == "rebuild":
        lake = jobs.LakeLayout(a.lake)
        rebuild, root = (jobs.rebuild_gold, a.into) if a.into else (jobs.replace_gold, lake.gold)
        rebuild(spark, jobs.read_silver(spark, lake), jobs.GoldStore(root)).groupBy("year", "month").count().orderBy("year", "month").show()
    elif a.cmd == "views":
        lake = jobs.LakeLayout(a.lake)
        create = views.create_lasting_views if a.lasting else views.create_reporting_views
        create(spark, views.store_locations(lake.silver, lake.quarantine, live(spark, jobs.GoldStore(lake.gold)).current))
        for name in views.REPORTING_VIEWS:
            spark.table(name).orderBy("year", "month").show(truncate=False)
    elif a.cmd == "stream-gate":
        from lakegate.streaming import quality as stream_quality
        from lakegate.streaming.common import event_stream

        lake = jobs.LakeLayout(a.lake)
        events = event_stream(spark, a.bronze, a.files_per_batch)
        stream_quality.quality_gate(
            events, lake.silver, lake.quarantine, a.checkpoint, jobs.utc_now_iso(), a.bronze, a.job_name
        )
        stream_quality.gate_counts(spark, lake.silver, lake.quarantine).orderBy("year", "month").show()
    elif a.cmd == "stream-revenue":
        from lakegate.streaming import revenue as stream_revenue
        from lakegate.streaming.common import event_stream

        lake = jobs.LakeLayout(a.lake)
        stream_revenue.daily_revenue_stream(spark, event_stream(spark, lake.silver, a.files_per_batch), a.out, a.checkpoint)
        stream_revenue.read_daily_revenue(spark, a.out).groupBy("year", "month").count().orderBy("year", "month").show()
    else:
        _report_functions()[a.name](spark, a.tables).show(a.limit, truncate=False)


if __name__ == "__main__":
    main()
