"""Command line: run one job over a folder of tables, or the full refresh.

    python -m zonecast list
    python -m zonecast run NAME --tables DIR --out DIR [--format parquet]
    python -m zonecast refresh --tables DIR --serving DIR [--year YEAR] [--text-detail]
        [--jdbc-url URL [--jdbc-properties FILE] [--jdbc-prefix PREFIX]]
    python -m zonecast compact --serving DIR

``run`` writes the job's result with Spark's writer (never through the
driver); job names are the ``run_<name>`` functions of ``zonecast.plans``,
``zonecast.sources.sql`` and ``zonecast.streaming``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = [
    "zonecast.plans.history",
    "zonecast.plans.zones",
    "zonecast.plans.census",
    "zonecast.plans.analysis",
    "zonecast.plans.feed",
    "zonecast.plans.explain",
    "zonecast.plans.forecast",
    "zonecast.plans.refresh",
    "zonecast.plans.chance",
    "zonecast.plans.places",
    "zonecast.plans.districts",
    "zonecast.plans.risk",
    "zonecast.sources.sql",
    "zonecast.streaming.incident_streams",
]


def jobs() -> dict:
    """Every ``run_<name>(spark, data_dir)`` function, by name."""
    found = {}
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if attr.startswith("run_") and fn.__module__ == module_name and params[:2] == ["spark", "data_dir"]:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m zonecast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    refresh = sub.add_parser("refresh", help="refresh every serving table")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--serving", required=True)
    refresh.add_argument("--year", type=int, default=None)
    refresh.add_argument("--text-detail", action="store_true", help="publish every cell of the detail table as text")
    refresh.add_argument("--jdbc-url", help="also replace the tables detail, monthly and forecast of this relational store")
    refresh.add_argument("--jdbc-properties", help="file of name=value lines: user, password, driver")
    refresh.add_argument("--jdbc-prefix", default="", help="what the store's table names begin with, such as a schema and a dot")
    compact = sub.add_parser("compact", help="fold the streamed count logs into bases")
    compact.add_argument("--serving", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return

    from zonecast.session import build_session

    spark = build_session("zonecast-" + args.command)
    if args.command == "compact":
        from zonecast.streaming import incident_streams as st

        for name, schema, keys in (("monthly_counts", st.MONTHLY_SCHEMA, st.MONTHLY_KEYS),
                                   ("zone_hour_counts", st.ZONE_HOUR_SCHEMA, st.ZONE_HOUR_KEYS)):
            covered = st.compact_counts(spark, f"{args.serving}/{name}", schema, keys)
            print(name, "compacted through batch", covered)
        print("streamed_incidents compacted through batch", st.compact_current(spark, f"{args.serving}/streamed_incidents"))
    elif args.command == "run":
        table = jobs()[args.name](spark, args.tables)
        table.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        from zonecast.plans.refresh import full_refresh
        from zonecast.sources.tables import read_incidents, read_zone_attributes, read_zones

        result = full_refresh(spark, read_incidents(spark, args.tables), read_zones(spark, args.tables),
                              read_zone_attributes(spark, args.tables), args.serving, args.year, args.text_detail)
        result.report.show()
        if args.jdbc_url:
            from zonecast.plans import store

            properties = store.connection_properties(args.jdbc_properties) if args.jdbc_properties else {}
            print("replaced", *store.copy_to_store(spark, args.serving, args.jdbc_url, properties, args.jdbc_prefix))
            store.earliest_stored_year(spark, args.jdbc_url, properties, args.jdbc_prefix).show()


if __name__ == "__main__":
    main()
