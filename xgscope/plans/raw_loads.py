"""Other ways into the warehouse than the feed tables: landed JSON and raw CSV extracts.

Both give the same :class:`~xgscope.plans.pipeline.Feeds` as the feed tables do, so that
cleaning, loading and the constraint audit are the same jobs for every source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from xgscope.functions.pydict import parse_dict_columns
from xgscope.plans.pipeline import Feeds, clean_and_write, load_warehouse
from xgscope.sources import payloads
from xgscope.sources.stage_csv import typed_rows
from xgscope.sources.warehouse import Warehouse, read_warehouse

RAW_SCHEMAS = {
    "matches": (
        "id bigint, isResult boolean, datetime string, h string, a string, goals string, xG string, "
        "forecast string, season string, league string, fetched_at timestamp_ntz"
    ),
    "shots": (
        "id bigint, minute int, result string, X double, Y double, xG double, player string, player_id bigint, "
        "situation string, season string, shotType string, match_id bigint, h_team string, a_team string, "
        "h_goals int, a_goals int, date string, player_assisted string, lastAction string, h_a string, "
        "fetched_at timestamp_ntz"
    ),
    "players": (
        "id bigint, player_name string, games int, time int, xG double, xA double, npxG double, xGChain double, "
        "xGBuildup double, position string, team_title string, season string, league string, fetched_at timestamp_ntz"
    ),
    "team_stats": (
        "team_name string, league string, season string, fetched_at timestamp_ntz, h_a string, xG double, xGA double, "
        "npxG double, npxGA double, npxGD double, xpts double, deep int, deep_allowed int, scored int, missed int, "
        "wins int, draws int, loses int, pts int, result string, date string, ppda string, ppda_allowed string"
    ),
}
"""Column types of the four raw CSV datasets; dicts are Python-literal text."""

CALENDAR_SCHEMA = "league string, country string, season string, start_date date, end_date date"


def landed_feeds(
    matches: DataFrame, shots: DataFrame, players: DataFrame, teams: DataFrame, season_calendar: DataFrame
) -> Feeds:
    """Feeds from landed JSON payloads: match lists, per-match shots, player lists and team histories.

    Shots take their teams, score and date from the latest match list; those of unfinished matches are left out.
    """
    match_list = payloads.latest_match_list(payloads.ingest_matches_payload(matches))
    return Feeds(
        season_calendar=season_calendar,
        match_feed=payloads.ingest_matches_payload(matches, payloads.MATCH_MAPS_PAYLOAD),
        shot_feed=payloads.ingest_shots_payload(shots, match_list),
        player_feed=payloads.ingest_players_payload(players),
        team_history=payloads.ingest_team_history(teams),
    )


def csv_feeds(raw: dict[str, DataFrame], season_calendar: DataFrame) -> Feeds:
    """Feeds from the text rows of the four raw CSV datasets, named as in ``RAW_SCHEMAS``."""
    typed = {name: typed_rows(raw[name], schema) for name, schema in RAW_SCHEMAS.items()}
    return Feeds(
        season_calendar=season_calendar,
        match_feed=typed["matches"],
        shot_feed=typed["shots"],
        player_feed=typed["players"],
        team_history=parse_dict_columns(typed["team_stats"], ["ppda", "ppda_allowed"]),
    )


def load_feeds(spark: SparkSession, root: str, feeds: Feeds) -> Warehouse:
    """Clean feeds from any source, load them into the warehouse at ``root`` and return it."""
    load_warehouse(spark, root, clean_and_write(spark, feeds, os.path.join(root, "_processed")))
    return read_warehouse(spark, root)
