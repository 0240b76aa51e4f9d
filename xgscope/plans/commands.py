"""The warehouse's commands: load raw CSV extracts, take in newer fetches, run one analysis by name."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from xgscope.plans.analyses import ANALYSES
from xgscope.plans.live_season import update_warehouse
from xgscope.plans.pipeline import Feeds, read_feeds, table_counts
from xgscope.plans.raw_loads import CALENDAR_SCHEMA, RAW_SCHEMAS, csv_feeds
from xgscope.plans.reports import UsageError
from xgscope.sources.stage_csv import read_raw_seasons, typed_rows
from xgscope.sources.warehouse import list_names, read_warehouse

COMMANDS = {"load-csv": "CSV_DIR", "update": "FEEDS_DIR", "analysis": "NAME"}


def run_warehouse_command(spark: SparkSession, root: str, command: str, args: Sequence[str] = ()) -> DataFrame:
    """Run one command on the warehouse at ``root``; an unknown name or a missing argument changes nothing.

    ``load-csv`` and ``update`` return the row count per table, ``analysis`` the rows of one of the
    seventeen analyses with its default parameters. All see what earlier commands loaded.
    """
    if command not in COMMANDS:
        raise UsageError(f"unknown command {command!r}; one of {', '.join(COMMANDS)}")
    if len(args) != 1:
        raise UsageError(f"usage: {command} {COMMANDS[command]}")
    if command == "analysis":
        if args[0] not in ANALYSES:
            raise UsageError(f"unknown analysis {args[0]!r}; one of {', '.join(ANALYSES)}")
        return ANALYSES[args[0]](read_warehouse(spark, root))
    feeds = csv_folder_feeds(spark, args[0]) if command == "load-csv" else read_feeds(spark, args[0])
    return table_counts(update_warehouse(spark, root, feeds))


def csv_folder_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Feeds from a folder of raw extracts, one ``{dataset}_{season}.csv`` per dataset and season, and season_calendar.csv."""
    names = list_names(spark, folder)
    raw = {}
    for dataset in RAW_SCHEMAS:
        files = {m[1]: os.path.join(folder, m[0]) for name in names if (m := re.fullmatch(rf"{dataset}_([^.]+)\.csv", name))}
        if not files:
            raise UsageError(f"no {dataset}_*.csv in {folder}")
        columns = [field.split()[0] for field in RAW_SCHEMAS[dataset].split(", ")]
        raw[dataset] = read_raw_seasons(spark, files, columns)
    if "season_calendar.csv" not in names:
        raise UsageError(f"no season_calendar.csv in {folder}")
    calendar = read_raw_seasons(spark, {"": os.path.join(folder, "season_calendar.csv")})
    return csv_feeds(raw, typed_rows(calendar, CALENDAR_SCHEMA))
