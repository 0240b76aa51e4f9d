"""League tables, gameweeks, match odds, and checks of one feed against another.

Shots are summed per match before any dimension join, and no group outgrows one match's shots or one league season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xgscope.functions.pydict import parse_pydict
from xgscope.operators.clean import int_member
from xgscope.operators.load import latest_per_key
from xgscope.sources.warehouse import Warehouse

FIGURE = "decimal(20,4)"


def audit_match_scores(match_feed: DataFrame, shot_feed: DataFrame) -> DataFrame:
    """Do the delivered shots account for each match's reported score?

    The latest fetch of every match and shot counts. Own goals are no shots but count in the score. ``status`` names the
    first problem found, or ``unplayed`` or ``ok``.
    """
    goals = parse_pydict("goals")
    matches = latest_per_key(match_feed.select("id", "fetched_at", "isResult", "goals"), ["id"]).select(
        F.col("id").alias("match_id"), F.lit(True).alias("known"), F.col("isResult").alias("is_result"),
        (int_member(goals, "h") + int_member(goals, "a")).cast("int").alias("reported_goals"),
    )
    own = F.col("result").eqNullSafe("OwnGoal")
    shots = latest_per_key(shot_feed.select("id", "fetched_at", "match_id", "result"), ["id"]).groupBy("match_id").agg(
        F.count_if(~own).alias("shots"), F.count_if(F.col("result") == "Goal").alias("shot_goals"),
        F.count_if(own).alias("own_goals"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("shots", "shot_goals", "own_goals")]
    unplayed, delivered = ~F.col("is_result"), F.col("shots") + F.col("own_goals") > 0
    agrees = F.col("reported_goals").eqNullSafe(F.col("shot_goals") + F.col("own_goals"))
    status = (
        F.when(F.col("known").isNull(), "no_match").when(unplayed & delivered, "unplayed_with_shots")
        .when(unplayed, "unplayed").when(~delivered, "no_shots").when(~agrees, "score_differs").otherwise("ok")
    )
    joined = matches.join(shots, "match_id", "full").select("match_id", "known", "is_result", "reported_goals", *counts)
    return joined.withColumn("status", status).drop("known")


def derive_gameweeks(wh: Warehouse) -> DataFrame:
    """Number each season's fixtures by gameweek: in date order, as many matches a week as there are pairs of teams."""
    teams = wh.matches.select("season_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team")).groupBy(
        "season_id"
    ).agg(F.greatest(F.lit(1), F.floor(F.count_distinct("team") / 2)).alias("per_week"))
    place = F.row_number().over(
        Window.partitionBy("season_id").orderBy(F.col("match_date").asc_nulls_last(), "match_id")
    )
    week = F.when(F.col("match_date").isNotNull(), F.floor((F.col("place") - 1) / F.col("per_week")) + 1)
    return (
        wh.matches.select("match_id", "season_id", "match_date", place.alias("place"))
        .join(teams, "season_id").join(wh.seasons.select("season_id", "league", "season_name"), "season_id")
        .select("match_id", "league", "season_name", "match_date", week.cast("int").alias("gw"))
    )


def expected_points_table(wh: Warehouse) -> DataFrame:
    """Each season's table by points beside the table by expected points; equal figures share a rank."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    points = F.when(F.col("result") == "w", 3).when(F.col("result") == "d", 1).otherwise(0)
    grouped = (
        wh.team_match_stats.join(wh.matches.select("match_id", "season_id"), "match_id").groupBy("season_id", "team_id")
        .agg(F.count("*").alias("played"), F.sum(points).alias("points"), total("scored").alias("scored"),
             total("missed").alias("missed"), total("xpts").cast(FIGURE).alias("xpts"))
    )
    rank = lambda c: F.rank().over(Window.partitionBy("season_id").orderBy(F.desc(c))).cast("int").alias(f"{c}_rank")
    ranked = grouped.select(
        "*", (F.col("points") - F.col("xpts")).cast(FIGURE).alias("points_delta"), rank("points"), rank("xpts")
    )
    return ranked.join(wh.seasons.select("season_id", "league", "season_name"), "season_id").join(
        wh.teams.select("team_id", "team_name"), "team_id"
    ).select(
        "league", "season_name", "team_id", "team_name", "played", "points", "scored", "missed", "xpts", "points_delta",
        "points_rank", "xpts_rank",
    )


def player_xg_vs_provider(wh: Warehouse, players: DataFrame) -> DataFrame:
    """Per player and season, the shots' xG beside the provider's season figures, over all leagues.

    ``players`` are processed player rows; a (player, league, season) counts once. The provider's figures and the gaps
    are NULL where it has no such season.
    """
    taken = F.when(F.col("situation").eqNullSafe("Penalty"), F.lit(0)).otherwise(F.col("xg_value"))
    per_match = wh.shots.groupBy("match_id", "player_id").agg(
        F.count("*").alias("shots"), F.sum("xg_value").alias("shot_xg"), F.sum(taken).alias("shot_npxg")
    )
    ours = per_match.join(wh.matches.select("match_id", "season_id"), "match_id").join(
        wh.seasons.select("season_id", "season_name"), "season_id"
    ).select("player_id", "season_name", "shots", "shot_xg", "shot_npxg")
    theirs = latest_per_key(
        players.select("player_id", "league", "season_name", "fetched_at", "xG", "npxG"), ["player_id", "league", "season_name"]
    ).select("player_id", "season_name", F.col("xG").cast(FIGURE).alias("provider_xg"), F.col("npxG").cast(FIGURE).alias("provider_npxg"))
    # One grouping of both sides' rows takes the place of an outer join, and keeps seasons without a name.
    both = ours.unionByName(theirs, allowMissingColumns=True).groupBy("player_id", "season_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("shots", "shot_xg", "shot_npxg")],
        *[F.sum(c).cast(FIGURE).alias(c) for c in ("provider_xg", "provider_npxg")],
    )
    gap = lambda a, b: (F.col(a) - F.col(b)).cast(FIGURE)
    return both.join(wh.players.select("player_id", "full_name"), "player_id", "left").select(
        "player_id", "season_name", "full_name", "shots", F.col("shot_xg").cast(FIGURE).alias("shot_xg"), "provider_xg",
        gap("shot_xg", "provider_xg").alias("xg_gap"), F.col("shot_npxg").cast(FIGURE).alias("shot_npxg"), "provider_npxg",
        gap("shot_npxg", "provider_npxg").alias("npxg_gap"),
    )


def goal_chances(chances: Column) -> Column:
    """For shots that score independently with these chances: the probabilities of 0, 1, 2, ... goals."""
    def add(goals: Column, p: Column) -> Column:
        missed = F.transform(goals, lambda g: g * (1 - p))
        scored = F.transform(goals, lambda g: g * p)
        none = F.array(F.lit(0.0))
        return F.zip_with(F.concat(missed, none), F.concat(none, scored), lambda a, b: a + b)

    return F.aggregate(chances, F.array(F.lit(1.0)), add)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _more(ours: Column, theirs: Column) -> Column:
    """The probability of more goals by one side than by the other."""
    return _sum(F.transform(ours, lambda p, goals: p * _sum(F.slice(theirs, 1, goals))))


def match_outcome_odds(wh: Warehouse) -> DataFrame:
    """Exact probabilities of win, draw and loss from the quality of every shot, beside the score.

    Has the matches with a shot by one of their sides; a side without shots scores no goal.
    """
    chance = F.coalesce(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("xg_value").cast("double"))), F.lit(0.0))
    # One match's shots of one team; sorted, so that sums don't depend on the rows' order.
    sides = wh.shots.groupBy("match_id", "team_id").agg(F.sort_array(F.collect_list(chance)).alias("chances"))
    matches = wh.matches.select("match_id", "home_team_id", "away_team_id", "home_goals", "away_goals")
    of = lambda side: F.max(F.when(F.col("team_id") == F.col(f"{side}_team_id"), F.col("chances")))
    none = F.array().cast("array<double>")
    both = (
        sides.join(matches, "match_id").where("team_id in (home_team_id, away_team_id)")
        .groupBy("match_id", "home_goals", "away_goals").agg(of("home").alias("home"), of("away").alias("away"))
        .withColumns({side: goal_chances(F.coalesce(side, none)) for side in ("home", "away")})
    )
    home, away = F.col("home"), F.col("away")
    odds = both.select(
        "match_id", "home_goals", "away_goals", _more(home, away).alias("home_win"),
        _sum(F.zip_with(home, away, lambda a, b: F.coalesce(a * b, F.lit(0.0)))).alias("draw"),
        _more(away, home).alias("away_win"),
    )
    return odds.select(
        "*", (3 * F.col("home_win") + F.col("draw")).alias("home_xpts"), (3 * F.col("away_win") + F.col("draw")).alias("away_xpts")
    )
