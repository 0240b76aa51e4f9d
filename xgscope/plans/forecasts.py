"""How running seasons will end: expected final points and title chances.

Matches to play are counted per pair of teams first, so that a task gets one league season with at most one row a
pair, however many matches there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from xgscope.sources.warehouse import Warehouse

SEASON = ["league", "season_name"]


def project_final_table(wh: Warehouse, ratings: DataFrame, blocks: int = 16, draws: int = 8192) -> DataFrame:
    """Each team's expected final points and title chance in every rated season that has matches to play.

    ``ratings`` are those of :func:`xgscope.plans.performance.rate_teams`; a team without one counts as average.
    Expected points are exact. Title chances come from ``blocks * draws`` simulated ends of the season, which keeps
    their standard error below 0.0014; teams level at the top share the title.
    """
    names = wh.seasons.select("season_id", *SEASON)
    matches = wh.matches.join(names, "season_id").select(
        *SEASON, "home_team_id", "away_team_id", "home_goals", "away_goals",
        (F.col("home_goals").isNull() | F.col("away_goals").isNull()).alias("open"),
    )
    home, away = F.col("home_goals"), F.col("away_goals")
    pairs = matches.groupBy(*SEASON, "home_team_id", "away_team_id").agg(
        F.count_if("open").alias("left"),
        F.sum(F.when(~F.col("open"), _points(home, away))).alias("home_points"),
        F.sum(F.when(~F.col("open"), _points(away, home))).alias("away_points"),
    )
    levels = ratings.groupBy(*SEASON).agg(F.max("base").alias("base"), F.max("home_edge").alias("home_edge"))
    pairs = pairs.join(levels, SEASON)
    for side in ("home", "away"):
        rated = ratings.select(*SEASON, F.col("team_id").alias(f"{side}_team_id"), F.col("attack").alias(f"{side}_attack"), F.col("leak").alias(f"{side}_leak"))
        pairs = pairs.join(rated, [*SEASON, f"{side}_team_id"], "left").fillna(0.0, [f"{side}_attack", f"{side}_leak"])
    zero = F.lit(0.0)
    pairs = pairs.select(
        *SEASON, "home_team_id", "away_team_id", "left", "home_points", "away_points",
        F.greatest(zero, F.expr("base + home_edge + home_attack + away_leak")).alias("home_mean"),
        F.greatest(zero, F.expr("base + away_attack + home_leak")).alias("away_mean"),
    )
    odds = pairs.mapInPandas(_result_odds, f"{pairs.schema.simpleString()[7:-1]},home_win:double,draw:double,away_win:double")

    sides = F.inline(F.array(*[
        F.struct(F.col(f"{side}_team_id").alias("team_id"), F.coalesce(f"{side}_points", F.lit(0)).alias("points"), "left",
                 (F.col("left") * (3 * F.col(f"{side}_win") + F.col("draw"))).alias("to_come"))
        for side in ("home", "away")
    ]))
    table = odds.select(*SEASON, sides).groupBy(*SEASON, "team_id").agg(
        F.sum("points").alias("points"), F.sum("left").alias("matches_left"), F.sum("to_come").alias("to_come")
    )
    to_play = odds.where("left > 0")
    table = table.join(to_play.select(*SEASON).distinct(), SEASON, "left_semi")

    # Every block simulates the whole season, so that a season's draws are spread over tasks.
    block = F.explode(F.sequence(F.lit(1), F.lit(blocks))).alias("block")
    games = to_play.select(*SEASON, "home_team_id", "away_team_id", "left", "home_win", "draw", "away_win", block)
    games = games.toDF(*games.columns)  # fresh columns, as both sides stem from the same pairs
    titles = table.select(*SEASON, "team_id", "points", block).groupBy(*SEASON, "block").cogroup(
        games.groupBy(*SEASON, "block")
    ).applyInPandas(
        lambda teams, games: _share_titles(teams, games, draws), "league string, season_name string, team_id long, share double"
    ).groupBy(*SEASON, "team_id").agg((F.sum("share") / blocks).alias("title_chance"))
    return table.join(titles, [*SEASON, "team_id"]).join(wh.teams.select("team_id", "team_name"), "team_id").select(
        *SEASON, "team_id", "team_name", "points", "matches_left", (F.col("points") + F.col("to_come")).alias("expected_points"), "title_chance"
    )


def _points(ours: Column, theirs: Column) -> Column:
    return F.when(ours > theirs, 3).when(ours == theirs, 1).otherwise(0)


def _poisson(means: np.ndarray, most: int) -> np.ndarray:
    """Probabilities of 0 to ``most`` goals, one row a mean."""
    goals = np.arange(most + 1)
    log_factorial = np.concatenate([[0], np.cumsum(np.log(goals[1:]))])
    with np.errstate(divide="ignore", invalid="ignore"):
        powers = np.where(goals == 0, 0, goals * np.log(means)[:, None])
    return np.exp(powers - means[:, None] - log_factorial)


def _result_odds(batches):
    """Add the chances of a home win, a draw and an away win to pairs of teams with their mean goals."""
    for pairs in batches:
        home, away = pairs["home_mean"].to_numpy(), pairs["away_mean"].to_numpy()
        top = max(home.max(initial=0), away.max(initial=0))
        most = int(top + 12 * np.sqrt(top) + 30)
        home, away = _poisson(home, most), _poisson(away, most)
        fewer = np.cumsum(away, 1) - away
        win, draw = (home * fewer).sum(1), (home * away).sum(1)
        yield pairs.assign(home_win=win, draw=draw, away_win=np.maximum(0, 1 - win - draw))


def _share_titles(teams: pd.DataFrame, games: pd.DataFrame, draws: int) -> pd.DataFrame:
    """Each team's share of the titles in ``draws`` simulated ends of one season."""
    teams, games = teams.sort_values("team_id"), games.sort_values(["home_team_id", "away_team_id"])
    random = np.random.default_rng(int(teams["block"].iloc[0]))
    points = np.repeat(teams["points"].to_numpy()[:, None], draws, 1)
    home, away = (np.searchsorted(teams["team_id"], games[f"{side}_team_id"]) for side in ("home", "away"))
    for ours, theirs, left, *odds in zip(home, away, games["left"], games["home_win"], games["draw"], games["away_win"], strict=True):
        won, drawn, lost = random.multinomial(left, np.array(odds) / sum(odds), draws).T
        points[ours] += 3 * won + drawn
        points[theirs] += 3 * lost + drawn
    first = points == points.max(0)
    return teams[SEASON + ["team_id"]].assign(share=(first / first.sum(0)).mean(1))
