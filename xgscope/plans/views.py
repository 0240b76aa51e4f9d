"""The five analytical views over the warehouse.

All joins are inner, so a team, player or match with no shots is absent.
Views read the sums that each load stores per match, team, player, situation and
body part, not the shots themselves, and sum these further *before* they are
joined to dimension tables, so the joins see few rows and partial aggregation
absorbs hot keys such as the placeholder shooter. Figures are exact decimals; ratios are rounded with
integer arithmetic (see :mod:`xgscope.functions.numeric`).
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xgscope.functions.numeric import XG_UNITS, decimal_units, round_decimal, round_ratio
from xgscope.sources.warehouse import Warehouse

TOTALS = ("shots", "xg", "xg_units", "goals")


def shot_totals() -> list[Column]:
    """Aggregates of raw shot rows: N, X (exact decimal), X in 1e-4 units, G."""
    return [
        F.count(F.lit(1)).alias("shots"),
        F.sum("xg_value").alias("xg"),
        F.sum(decimal_units("xg_value")).alias("xg_units"),
        F.sum(F.col("is_goal").cast("int")).cast("bigint").alias("goals"),
    ]


def rollup_totals() -> list[Column]:
    """Re-aggregate already aggregated totals to a coarser grain."""
    return [F.sum(c).alias(c) for c in TOTALS]


def sum_shots(shots: DataFrame) -> DataFrame:
    """Shot totals at the finest grain that views and analyses need.

    A match's rows stay together, so that whoever sums them further per match sends few rows on.
    """
    return shots.repartition("match_id").groupBy("match_id", "team_id", "player_id", "situation", "body_part").agg(*shot_totals())


def summed_shots(wh: Warehouse) -> DataFrame:
    """The stored sums of all shots; worked out anew for tables that no load has written."""
    return sum_shots(wh.shots) if wh.totals is None else wh.totals


def with_season(df: DataFrame, wh: Warehouse) -> DataFrame:
    """Attach ``season_name`` through the shot's match."""
    matches = wh.matches.select("match_id", "season_id")
    seasons = wh.seasons.select("season_id", "season_name")
    return df.join(matches, "match_id").join(seasons, "season_id")


def finishing_columns(prefix_ratio: str = "finishing_ratio") -> list[Column]:
    """xg = r2(X), xg_delta = r2(G - X), ratio = r3(G / X); NULL ratio when X = 0."""
    return [
        round_decimal(F.col("xg"), 2).alias("xg"),
        round_decimal(F.col("goals") - F.col("xg"), 2).alias("xg_delta"),
        round_ratio(F.col("goals") * XG_UNITS, F.col("xg_units"), 3).alias(prefix_ratio),
    ]


def team_match_totals(wh: Warehouse) -> DataFrame:
    """Shot totals per (match_id, team_id): the grain of match and form analyses."""
    if wh.team_totals is not None:
        return wh.team_totals
    return summed_shots(wh).groupBy("match_id", "team_id").agg(*rollup_totals())


def v_team_season_xg(wh: Warehouse) -> DataFrame:
    """Goals against xG per team name and season name; namesake teams merge."""
    per_match = with_season(team_match_totals(wh), wh)
    teams = wh.teams.select("team_id", "team_name")
    grouped = per_match.join(teams, "team_id").groupBy("team_name", "season_name").agg(*rollup_totals())
    return grouped.select(
        "team_name",
        "season_name",
        F.col("shots").alias("total_shots"),
        round_decimal(F.col("xg"), 2).alias("total_xg"),
        F.col("goals").alias("actual_goals"),
        round_decimal(F.col("goals") - F.col("xg"), 2).alias("xg_delta"),
        round_ratio(F.col("goals") * XG_UNITS, F.col("xg_units"), 3).alias("conversion_ratio"),
    )


def player_team_season_totals(wh: Warehouse) -> DataFrame:
    """Shot totals per (player_id, team_id, season_name)."""
    if wh.player_totals is not None:
        return wh.player_totals
    per_season_id = (
        summed_shots(wh).join(wh.matches.select("match_id", "season_id"), "match_id")
        .groupBy("player_id", "team_id", "season_id")
        .agg(*rollup_totals())
    )
    seasons = wh.seasons.select("season_id", "season_name")
    return (
        per_season_id.join(seasons, "season_id")
        .groupBy("player_id", "team_id", "season_name")
        .agg(*rollup_totals())
    )


def write_sums(wh: Warehouse, folder: str) -> Warehouse:
    """Write the sums that most views start from, replacing earlier ones, for a warehouse that answers many questions in a row."""
    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    return replace(
        wh, team_totals=write("team_totals", team_match_totals(wh)), player_totals=write("player_totals", player_team_season_totals(wh))
    )


def v_player_finishing(wh: Warehouse, min_shots: int = 20) -> DataFrame:
    """Finishing per player, team and season (N >= min_shots), ranked within the season.

    ``season_rank`` orders the kept groups of a season by the rounded delta,
    descending; equal deltas share a rank and the next rank skips.
    """
    kept = player_team_season_totals(wh).filter(F.col("shots") >= min_shots)
    players = wh.players.select("player_id", "full_name", "position")
    teams = wh.teams.select("team_id", "team_name")
    named = kept.join(players, "player_id").join(teams, "team_id").select(
        "player_id", "full_name", "position", "team_id", "team_name", "season_name",
        "shots", "goals", *finishing_columns(),
    )
    rank = F.rank().over(Window.partitionBy("season_name").orderBy(F.col("xg_delta").desc()))
    return named.withColumn("season_rank", rank.cast("int"))


def _winner(home: Column, away: Column) -> Column:
    return F.when(home > away, F.lit("home")).when(away > home, F.lit("away")).otherwise(F.lit("draw"))


def verdict(home_goals: Column, away_goals: Column, home_xg: Column, away_xg: Column, draw_gap: float = 1) -> Column:
    """Luck verdict of a match; the first rule that holds wins, NULL xG falls through."""
    return (
        F.when((home_goals > away_goals) & (home_xg < away_xg), F.lit("home_lucky_win"))
        .when((away_goals > home_goals) & (away_xg < home_xg), F.lit("away_lucky_win"))
        .when((home_goals == away_goals) & (F.abs(home_xg - away_xg) > F.lit(draw_gap)), F.lit("misleading_draw"))
        .when((home_goals > away_goals) & (home_xg > away_xg), F.lit("deserved_home_win"))
        .when((away_goals > home_goals) & (away_xg > home_xg), F.lit("deserved_away_win"))
        .otherwise(F.lit("draw_matched_xg"))
    )


def match_frame(wh: Warehouse, matches: DataFrame) -> DataFrame:
    """Matches with team names, season name and kick-off date."""
    home = wh.teams.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = wh.teams.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    seasons = wh.seasons.select("season_id", "season_name")
    return (
        matches.join(home, "home_team_id").join(away, "away_team_id").join(seasons, "season_id")
        .withColumn("match_day", F.to_date("match_date"))
    )


SHADOW_COLUMNS = [
    "match_id", "home_team", "away_team", "season_name", "match_date", "home_goals", "away_goals",
    "home_xg", "away_xg", "actual_winner", "xg_winner", "verdict",
]


def match_side_xg(totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match with a shot: the exact xG sums of home shots (``hx``) and away shots (``ax``).

    A side without shots has a NULL sum. ``totals`` are first summed per (match,
    team), so the join to matches sees at most two rows per match.
    """
    per_team = totals.groupBy("match_id", "team_id").agg(F.sum("xg").alias("xg"), F.sum("shots").alias("n"))
    sides = per_team.join(matches.select("match_id", "home_team_id", "away_team_id"), "match_id")
    return sides.groupBy("match_id").agg(
        F.sum(F.when(F.col("team_id") == F.col("home_team_id"), F.col("xg"))).alias("hx"),
        F.sum(F.when(F.col("team_id") == F.col("away_team_id"), F.col("xg"))).alias("ax"),
        F.sum("n").alias("shots"),
    )


def shadow_from_sides(wh: Warehouse, per_match: DataFrame, draw_gap: float = 1) -> DataFrame:
    """The match-shadow rows for matches with side xG sums ``hx`` and ``ax``."""
    m = match_frame(wh, wh.matches).join(per_match, "match_id")
    hx = round_decimal(F.col("hx"), 2)
    ax = round_decimal(F.col("ax"), 2)
    return m.select(
        "match_id", "home_team", "away_team", "season_name",
        F.col("match_day").alias("match_date"), "home_goals", "away_goals",
        hx.alias("home_xg"), ax.alias("away_xg"),
        _winner(F.col("home_goals"), F.col("away_goals")).alias("actual_winner"),
        _winner(hx, ax).alias("xg_winner"),
        verdict(F.col("home_goals"), F.col("away_goals"), hx, ax, draw_gap).alias("verdict"),
    )


def v_match_shadow(wh: Warehouse, draw_gap: float = 1) -> DataFrame:
    """Each match with a shot: actual score beside its shot-xG score, winners and a luck verdict.

    Each side's xG is r2 of its shots' xG sum and NULL when that side took no
    shot; winners and verdict compare the rounded values.
    """
    return shadow_from_sides(wh, match_side_xg(team_match_totals(wh), wh.matches), draw_gap)


def conversion_columns() -> list[Column]:
    """avg_xg_per_shot = r4(X / N), actual_conv_rate = r4(G / N)."""
    return [
        round_ratio(F.col("xg_units"), F.col("shots") * XG_UNITS, 4).alias("avg_xg_per_shot"),
        round_ratio(F.col("goals"), F.col("shots"), 4).alias("actual_conv_rate"),
    ]


def conversion_verdict() -> Column:
    """Compare the two rounded rates."""
    return (
        F.when(F.col("actual_conv_rate") > F.col("avg_xg_per_shot"), F.lit("over_expected"))
        .when(F.col("actual_conv_rate") < F.col("avg_xg_per_shot"), F.lit("under_expected"))
        .otherwise(F.lit("on_expected"))
        .alias("verdict")
    )


def v_shot_situations(wh: Warehouse, min_shots: int = 30) -> DataFrame:
    """Predicted against actual conversion per situation, body part and season (N >= min_shots)."""
    per_match = summed_shots(wh).groupBy("match_id", "situation", "body_part").agg(*rollup_totals())
    grouped = (
        with_season(per_match, wh)
        .groupBy("situation", "body_part", "season_name")
        .agg(*rollup_totals())
        .filter(F.col("shots") >= min_shots)
    )
    return grouped.select(
        "situation", "body_part", "season_name", "shots", "goals", *conversion_columns()
    ).withColumn("verdict", conversion_verdict())


def form_order() -> list[Column]:
    """A team's matches in time order: kick-off (NULL last), then match id."""
    return [F.col("match_ts").asc_nulls_last(), F.col("match_id").asc()]


def team_match_form(wh: Warehouse, per_match: DataFrame | None = None, window: int = 5) -> DataFrame:
    """Per (team, match) xG and goals with rolling sums over the team's last ``window`` matches.

    The frame runs across seasons and counts only matches in which the team
    took a shot; ``match_num`` restarts per team and season. Both windows are
    partitioned by team, so they share one exchange.
    """
    per_match = per_match if per_match is not None else team_match_totals(wh)
    matches = wh.matches.select("match_id", "season_id", F.col("match_date").alias("match_ts"))
    seasons = wh.seasons.select("season_id", "season_name")
    teams = wh.teams.select("team_id", "team_name")
    rows = (
        per_match.join(matches, "match_id").join(seasons, "season_id").join(teams, "team_id")
        .select(
            "team_id", "match_id", "team_name", "season_name", "match_ts",
            round_decimal(F.col("xg"), 3).alias("match_xg"),
            F.col("goals").alias("match_goals"),
            F.col("shots").alias("match_shots"),
        )
    )
    ordered = Window.partitionBy("team_id").orderBy(*form_order())
    frame = ordered.rowsBetween(-(window - 1), Window.currentRow)
    per_season = Window.partitionBy("team_id", "season_name").orderBy(*form_order())
    rolling_xg = F.sum("match_xg").over(frame).cast("decimal(12,3)")
    rolling_goals = F.sum("match_goals").over(frame)
    return rows.select(
        "team_id", "match_id", "team_name", "season_name",
        F.to_date("match_ts").alias("match_date"), "match_ts",
        "match_xg", "match_goals", "match_shots",
        rolling_xg.alias("rolling_5_xg"),
        rolling_goals.alias("rolling_5_goals"),
        round_decimal(rolling_goals - rolling_xg, 3, 12).alias("rolling_5_xg_delta"),
        F.sum("match_shots").over(frame).alias("rolling_5_shots"),
        F.row_number().over(per_season).cast("int").alias("match_num"),
        F.lag("match_xg").over(ordered).alias("prev_match_xg"),
    )


ROLLING_COLUMNS = [
    "team_id", "match_id", "team_name", "season_name", "match_date", "match_xg", "match_goals",
    "match_shots", "rolling_5_xg", "rolling_5_goals", "rolling_5_xg_delta", "rolling_5_shots", "match_num",
]


def v_rolling_form(wh: Warehouse, window: int = 5) -> DataFrame:
    """Per team and match: match xG and goals with rolling sums over the last five matches with shots."""
    return team_match_form(wh, window=window).select(*ROLLING_COLUMNS)


VIEWS = {
    "v_team_season_xg": v_team_season_xg,
    "v_player_finishing": v_player_finishing,
    "v_match_shadow": v_match_shadow,
    "v_shot_situations": v_shot_situations,
    "v_rolling_form": v_rolling_form,
}


def register_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Publish the five views as temporary views for ad-hoc SQL; return each view's row count."""
    counts = []
    for name, build in VIEWS.items():
        build(wh).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows"))
    return reduce(DataFrame.unionByName, counts)
