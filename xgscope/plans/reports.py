"""The five parameterised reports and the command that selects one.

These are what an analyst asks for from the command line: a team table for
a season, a player ranking, lucky matches, a team's rolling form and the
situation breakdown. Parameters become filters on the views; a team filter
on rolling form is applied by team id before the windows, a season filter
after them, so every frame still spans all seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.functions.numeric import round_ratio
from xgscope.plans import analyses, views
from xgscope.sources.warehouse import Warehouse

DEFAULT_SEASON = "2023/24"


def report_team_summary(wh: Warehouse, season: str = DEFAULT_SEASON) -> DataFrame:
    """One season's team xG table, by goals above expectation."""
    return (
        views.v_team_season_xg(wh)
        .filter(F.col("season_name") == season)
        .select("team_name", "total_shots", "total_xg", "actual_goals", "xg_delta", "conversion_ratio")
        .orderBy(F.col("xg_delta").desc(), "team_name")
    )


def report_player_ranking(wh: Warehouse, season: str = DEFAULT_SEASON, max_rank: int = 15) -> DataFrame:
    """One season's best finishers down to ``max_rank``, ties kept."""
    return (
        views.v_player_finishing(wh)
        .filter((F.col("season_name") == season) & (F.col("season_rank") <= max_rank))
        .select(
            F.col("season_rank").alias("rank"), "full_name", "team_name", "position", "shots", "goals",
            "xg", "xg_delta", "finishing_ratio",
        )
        .orderBy("rank", "full_name", "team_name")
    )


def report_lucky_matches(wh: Warehouse, season: str = DEFAULT_SEASON) -> DataFrame:
    """One season's lucky wins, home and away, by date."""
    return (
        views.v_match_shadow(wh)
        .filter((F.col("season_name") == season) & F.col("verdict").isin("home_lucky_win", "away_lucky_win"))
        .select(
            "match_id", "home_team", "away_team", "match_date", "home_goals", "away_goals",
            "home_xg", "away_xg", "verdict",
        )
        .orderBy(F.col("match_date").asc_nulls_last(), "match_id")
    )


def report_rolling_form(wh: Warehouse, team: str | None = None, season: str | None = None) -> DataFrame:
    """A team's rolling form once five matches of a season are played; optionally one season.

    Without ``team`` the team with the most rolling-form rows is shown.
    """
    rows = analyses.team_rows(wh, team).filter(F.col("match_num") >= 5)
    if season is not None:
        rows = rows.filter(F.col("season_name") == season)
    return rows.orderBy(F.col("match_date").asc_nulls_last(), "match_id").select(
        "team_id", "match_id", "season_name", "match_num", "match_date", "match_xg", "match_goals",
        "rolling_5_xg", "rolling_5_goals", "rolling_5_xg_delta",
    )


def report_situations(wh: Warehouse, season: str | None = DEFAULT_SEASON) -> DataFrame:
    """Situation and body-part conversion for a season, with the actual conversion percentage."""
    rows = views.v_shot_situations(wh)
    if season is not None:
        rows = rows.filter(F.col("season_name") == season)
    return rows.select(
        "situation", "body_part", "shots", "goals", "avg_xg_per_shot", "actual_conv_rate",
        round_ratio(F.col("goals") * 100, F.col("shots"), 2).alias("actual_conv_pct"),
        "verdict",
    ).orderBy(F.col("avg_xg_per_shot").desc(), "situation", "body_part")


class UsageError(ValueError):
    """An unknown report command or a missing argument."""


USAGE = """commands:
  team-summary SEASON
  players SEASON [MAX_RANK]
  lucky SEASON
  form TEAM [SEASON]
  situations [SEASON]"""


def run_report_command(wh: Warehouse, command: str, args: Sequence[str] = ()) -> DataFrame:
    """Run the report a command names, with its arguments as given on a command line."""
    args = list(args)

    def need(n: int) -> None:
        if len(args) < n:
            raise UsageError(f"{command}: missing argument\n{USAGE}")

    if command == "team-summary":
        need(1)
        return report_team_summary(wh, args[0])
    if command == "players":
        need(1)
        if len(args) > 1 and not args[1].isdecimal():
            raise UsageError(f"{command}: MAX_RANK must be a whole number\n{USAGE}")
        return report_player_ranking(wh, args[0], int(args[1]) if len(args) > 1 else 15)
    if command == "lucky":
        need(1)
        return report_lucky_matches(wh, args[0])
    if command == "form":
        need(1)
        return report_rolling_form(wh, args[0], args[1] if len(args) > 1 else None)
    if command == "situations":
        return report_situations(wh, *args[:1])
    raise UsageError(f"unknown command {command!r}\n{USAGE}")
