"""Command line: build, refresh or update a warehouse, and run analyses and reports against it.

    python -m xgscope refresh FEEDS_DIR WAREHOUSE_DIR
    python -m xgscope warehouse WAREHOUSE_DIR load-csv CSV_DIR
    python -m xgscope warehouse WAREHOUSE_DIR update FEEDS_DIR
    python -m xgscope warehouse WAREHOUSE_DIR analysis situation_trend
    python -m xgscope report WAREHOUSE_DIR team-summary 2023/24
    python -m xgscope report WAREHOUSE_DIR players 2023/24 15
    python -m xgscope report WAREHOUSE_DIR lucky 2023/24
    python -m xgscope report WAREHOUSE_DIR form "Radwich Rangers" 2024/25
    python -m xgscope report WAREHOUSE_DIR situations 2023/24

The Spark session comes from the environment (``spark-submit`` settings or a
local session); results are printed with ``DataFrame.show``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from xgscope.plans import commands, pipeline, reports
from xgscope.sources.warehouse import read_warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="xgscope", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="action", required=True)
    refresh = sub.add_parser("refresh", help="clean and load the feeds into the warehouse")
    refresh.add_argument("feeds_dir")
    refresh.add_argument("warehouse_dir")
    report = sub.add_parser("report", help="run one report", epilog=reports.USAGE,
                            formatter_class=argparse.RawDescriptionHelpFormatter)
    report.add_argument("warehouse_dir")
    report.add_argument("command")
    report.add_argument("args", nargs="*")
    report.add_argument("--rows", type=int, help="rows to print; all if not given")
    warehouse = sub.add_parser("warehouse", help="load raw CSV extracts, take in newer fetches, or run one analysis by name")
    warehouse.add_argument("warehouse_dir")
    warehouse.add_argument("command")
    warehouse.add_argument("args", nargs="*")
    warehouse.add_argument("--rows", type=int, help="rows to print; all if not given")
    opts = parser.parse_args(argv)

    spark = SparkSession.builder.appName("xgscope").getOrCreate()
    if opts.action == "refresh":
        pipeline.refresh_warehouse(spark, opts.feeds_dir, opts.warehouse_dir).show(truncate=False)
        return 0
    try:
        if opts.action == "warehouse":
            result = commands.run_warehouse_command(spark, opts.warehouse_dir, opts.command, opts.args)
        else:
            result = reports.run_report_command(read_warehouse(spark, opts.warehouse_dir), opts.command, opts.args)
    except reports.UsageError as err:
        print(err, file=sys.stderr)
        return 2
    result.show(result.count() if opts.rows is None else opts.rows, truncate=False)
    return 0
