"""Command line: ``python -m faregrid <command> ...``.

Commands:

* ``refresh INPUT`` - rebuild raw, silver, gold and marts from the Parquet tables in INPUT.
* ``refresh-csv FILES LOOKUPS`` - the same run with raw trips ingested from CSV files.
* ``incremental LANDING LOOKUPS`` - process new raw batches of a landing folder.
* ``rebuild SELECTION`` - rebuild one layer (``mart``) or table (``fct_trips``) from the stored tables.
* ``refresh-database URL SEEDS`` - the full run on a JDBC table of trips and CSV lookups
  (``SEEDS/<lookup>.csv``); the marts are stored in the database too.

Tables go to the session's catalog (``--warehouse`` sets another root).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from faregrid.plans.database import refresh_from_database
from faregrid.plans.incremental import IncrementalRun
from faregrid.plans.ingest import raw_from_files
from faregrid.plans.rebuild import rebuild
from faregrid.plans.refresh import FullRefresh, full_refresh
from faregrid.session import RECOMMENDED_CONF
from faregrid.sources.catalog import Warehouse
from faregrid.sources.seeds import SEED_TABLES, read_seed_csv
from faregrid.sources.tables import lookups, raw_trips


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("faregrid")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faregrid")
    parser.add_argument("--warehouse", help="warehouse root (default: spark.sql.warehouse.dir)")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh")
    p.add_argument("input")
    p = sub.add_parser("refresh-csv")
    p.add_argument("files")
    p.add_argument("lookups")
    p = sub.add_parser("incremental")
    p.add_argument("landing")
    p.add_argument("lookups")
    p = sub.add_parser("rebuild")
    p.add_argument("selection")
    p = sub.add_parser("refresh-database")
    p.add_argument("url")
    p.add_argument("seeds")
    p.add_argument("--table", default="taxi_trips")
    p.add_argument("--driver", help="JDBC driver class")
    args = parser.parse_args(argv)

    spark = _session()
    wh = Warehouse(spark, root=args.warehouse)
    if args.command == "refresh":
        result = full_refresh(wh, raw_trips(spark, args.input), lookups(spark, args.input))
    elif args.command == "refresh-csv":
        result = FullRefresh(wh, raw_from_files(args.files), lookups(spark, args.lookups)).run()
    elif args.command == "refresh-database":
        seeds = {name: read_seed_csv(spark, f"{args.seeds}/{name}.csv", name) for name in SEED_TABLES}
        properties = {"driver": args.driver} if args.driver else None
        result, _ = refresh_from_database(wh, args.url, seeds, args.table, properties)
    elif args.command == "rebuild":
        rebuilt = rebuild(wh, args.selection)
        rebuilt.tables_df(spark).show(truncate=False)
        print(f"verdict: {rebuilt.verdict}")
        return 0 if rebuilt.verdict == "passed" else 1
    else:
        outcomes = IncrementalRun(wh, args.landing, lookups(spark, args.lookups)).run()
        for outcome in outcomes:
            print(outcome)
        return 0 if all(o.published for o in outcomes) else 1
    result.tables_df(spark).show(truncate=False)
    result.checks_df(spark).filter("NOT passed OR passed IS NULL").show(truncate=False)
    print(f"verdict: {result.verdict}")
    return 0 if result.verdict == "passed" else 1


if __name__ == "__main__":
    sys.exit(main())
