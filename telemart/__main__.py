"""Command line: ``python -m telemart <command> ...`` (or through spark-submit).

Commands:

* ``daily [--source DIR] --state DIR --day YYYY-MM-DD [--lookback N]``: one daily run.
* ``backfill [--source DIR] --state DIR --start YYYY-MM-DD --end YYYY-MM-DD``: one run over [start, end),
  and another without the rows that lack identifiers if they stop it.
* ``export --source DIR --out DIR``: write the analytics table of the default window as Parquet.
* ``reload --csv-dir DIR --state DIR``: load ``<table>`` CSV exports into the state store.

Without ``--source``, runs read the tables that ``reload`` put into the state store.
"""

from __future__ import annotations

import argparse
import sys

from telemart.functions.time import Window
from telemart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="telemart")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily")
    d.add_argument("--source")
    d.add_argument("--state", required=True)
    d.add_argument("--day", required=True)
    d.add_argument("--lookback", type=int, default=2)
    b = sub.add_parser("backfill")
    b.add_argument("--source")
    b.add_argument("--state", required=True)
    b.add_argument("--start", required=True)
    b.add_argument("--end", required=True)
    e = sub.add_parser("export")
    e.add_argument("--source", required=True)
    e.add_argument("--out", required=True)
    r = sub.add_parser("reload")
    r.add_argument("--csv-dir", required=True)
    r.add_argument("--state", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    from telemart.plans import daily
    from telemart.plans.sources import Sources, load_files
    from telemart.plans.store import TableStore

    if args.command in ("daily", "backfill"):
        store = TableStore(spark, args.state)
        src = Sources.load(spark, args.source) if args.source else Sources.loaded(store)
        if args.command == "daily":
            reports = [daily.run_daily(store, src, Window.lookback(args.day, args.lookback))]
        else:
            reports = daily.backfill(store, src, Window.of(args.start, args.end))
        for report in reports:
            print(f"window [{report.window.lo_text}, {report.window.hi_text}) checks {report.checks} published {report.published}")
    elif args.command == "export":
        from telemart.plans import warehouse

        warehouse.dw_user_analytics(spark, args.source).write.mode("errorifexists").parquet(args.out)
    elif args.command == "reload":
        from telemart.schemas import SOURCE_TABLES

        exports = {t: f"{args.csv_dir.rstrip('/')}/{t}" for t in SOURCE_TABLES}
        for row in load_files(TableStore(spark, args.state), exports).collect():
            print(row["table_name"], row["rows"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
