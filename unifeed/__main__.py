"""Command line: build or refresh the unified report tables of a data folder.

    python -m unifeed refresh --data s3a://bucket/raw --targets s3a://bucket/stg
    python -m unifeed full --data DIR --target DIR/SearchAdsCampaign --report campaign
    python -m unifeed incremental --data DIR --target DIR/SearchAdsCampaign --report campaign

The Spark session comes from the environment (spark-submit settings); set
``spark.checkpoint.dir`` to a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from unifeed.plans.reports import BuildOptions, full_load, incremental_load, refresh_reports
from unifeed.sources.catalog import RAW_NAMESPACES
from unifeed.sources.warehouse import Warehouse
from unifeed.specs import ENCODINGS, NATIVE, REPORTS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="unifeed", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("full", "incremental"):
        c = sub.add_parser(name, help=f"{name} load of one report")
        c.add_argument("--data", required=True, help="folder of the raw Parquet tables")
        c.add_argument("--target", required=True, help="folder of the report's target table")
        c.add_argument("--report", choices=sorted(REPORTS), required=True)
    r = sub.add_parser("refresh", help="build missing targets, refresh existing ones")
    r.add_argument("--data", required=True)
    r.add_argument("--targets", required=True, help="folder holding one target per report")
    r.add_argument("--reports", nargs="+", choices=sorted(REPORTS), default=sorted(REPORTS))
    r.add_argument("--full-refresh", action="store_true")
    for c in (sub.choices["full"], sub.choices["incremental"], r):
        c.add_argument("--encoding", choices=ENCODINGS, default=NATIVE)
        c.add_argument("--no-rates", action="store_true", help="switch currency conversion off")
        c.add_argument("--raw-tables", help="folder holding each raw table in a folder of its own")
        c.add_argument("--raw-database", help="catalog name of the raw tables' database")
        c.add_argument("--raw-schema", help="catalog name of the raw tables' schema")
        for tag, position in (("brand", 0), ("store", 1)):
            c.add_argument(f"--{tag}-position", type=int, default=position,
                           help=f"which part of a table's name, from 0, is the {tag}")
            c.add_argument(f"--default-{tag}", help=f"the {tag} of all rows, whatever the table's name")
        c.add_argument("--run-id", default="manual")
        c.add_argument("--log-level", default="ERROR",
                       help="Spark log level (probing a missing target logs a warning)")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[dict]:
    args = _parser().parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName("unifeed").getOrCreate()
        spark.sparkContext.setLogLevel(args.log_level)
    wh = Warehouse(spark, args.data, args.raw_tables)
    database, schema = RAW_NAMESPACES[args.encoding]
    options = BuildOptions(
        encoding=args.encoding, rates=not args.no_rates, run_id=args.run_id,
        brand_position=args.brand_position if args.default_brand is None else None,
        store_position=args.store_position if args.default_store is None else None,
        default_brand=args.default_brand or "", default_store=args.default_store or "",
        namespace=(args.raw_database or database, args.raw_schema or schema))
    if args.command == "refresh":
        out = refresh_reports(wh, args.targets, tuple(args.reports), options, args.full_refresh)
    elif args.command == "full":
        rows = full_load(wh, REPORTS[args.report], args.target, options).count()
        out = [{"report": args.report, "mode": "full", "cutoff": None, "target_rows": rows}]
    else:
        result = incremental_load(wh, REPORTS[args.report], args.target, options)
        out = [{"report": args.report, "mode": "incremental", "cutoff": result.cutoff}]
    for row in out:
        print(json.dumps(row))
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
