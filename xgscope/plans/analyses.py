"""The seventeen analysis queries: team, player, match, situation and rolling-form questions.

Each takes the warehouse and returns a DataFrame ordered as the report
expects. Top-k queries order by a full key, so ties at the cut are settled
the same way on every run; Spark plans ``orderBy().limit()`` as a top-k that
keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from xgscope.functions.numeric import XG_UNITS, round_decimal, round_ratio
from xgscope.plans import views
from xgscope.sources.warehouse import Warehouse

TEAM_SEASON_COLUMNS = [
    "team_name", "season_name", "total_shots", "total_xg", "actual_goals", "xg_delta", "conversion_ratio",
]


def team_xg_summary(wh: Warehouse) -> DataFrame:
    """All team-season summaries by season, then goals above expectation (descending)."""
    return views.v_team_season_xg(wh).orderBy("season_name", F.col("xg_delta").desc(), "team_name")


def team_overperformers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k team-seasons that scored most above their expected goals."""
    return views.v_team_season_xg(wh).orderBy(F.col("xg_delta").desc(), "team_name", "season_name").limit(k)


def team_underperformers(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k team-seasons that scored furthest below their expected goals."""
    return views.v_team_season_xg(wh).orderBy(F.col("xg_delta").asc(), "team_name", "season_name").limit(k)


def best_conversion_per_season(wh: Warehouse) -> DataFrame:
    """Per season, the team with the highest goals-to-xG ratio; a NULL ratio ranks above every number."""
    best = Window.partitionBy("season_name").orderBy(F.col("conversion_ratio").desc_nulls_first(), "team_name")
    return (
        views.v_team_season_xg(wh)
        .withColumn("_n", F.row_number().over(best))
        .filter(F.col("_n") == 1)
        .select("season_name", "team_name", "conversion_ratio")
        .orderBy("season_name")
    )


def top_finishers_per_season(wh: Warehouse, max_rank: int = 10, underperformers: bool = False) -> DataFrame:
    """Per season, players ranked ``max_rank`` or better by goals above xG, ties kept.

    With ``underperformers`` the rank runs the other way (lowest delta first).
    """
    fin = views.v_player_finishing(wh)
    if underperformers:
        fin = fin.withColumn(
            "season_rank",
            F.rank().over(Window.partitionBy("season_name").orderBy(F.col("xg_delta").asc())).cast("int"),
        )
    return (
        fin.filter(F.col("season_rank") <= max_rank)
        .select(
            "season_name", F.col("season_rank").alias("rank"), "full_name", "team_name", "position",
            "shots", "goals", "xg", "xg_delta", "finishing_ratio",
        )
        .orderBy("season_name", "rank", "full_name", "team_name")
    )


def worst_finishers(wh: Warehouse, k: int = 10, min_shots: int = 20) -> DataFrame:
    """The k lowest goals-minus-xG groups by name, position, team and season; namesakes merge."""
    totals = views.player_team_season_totals(wh)
    players = wh.players.select("player_id", "full_name", "position")
    teams = wh.teams.select("team_id", "team_name")
    grouped = (
        totals.join(players, "player_id").join(teams, "team_id")
        .groupBy("full_name", "position", "team_name", "season_name")
        .agg(*views.rollup_totals())
        .filter(F.col("shots") >= min_shots)
    )
    return (
        grouped.select(
            "full_name", "position", "team_name", "season_name", "shots", "goals", *views.finishing_columns()
        )
        .orderBy(F.col("xg_delta").asc(), "full_name", "team_name", "season_name", "position")
        .limit(k)
    )


def consistent_finishers(wh: Warehouse, n_seasons: int = 3, k: int = 10, min_shots: int = 20) -> DataFrame:
    """Players over their xG in total across exactly ``n_seasons`` qualifying seasons, with a breakdown.

    A season qualifies with at least ``min_shots`` shots (all clubs together).
    ``season_breakdown`` lists 'season: delta' in season order.
    """
    per_season = (
        views.player_team_season_totals(wh)
        .groupBy("player_id", "season_name")
        .agg(*views.rollup_totals())
        .filter(F.col("shots") >= min_shots)
        .select("player_id", "season_name", round_decimal(F.col("goals") - F.col("xg"), 2).alias("d"))
    )
    per_player = per_season.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("seasons_played"),
        F.sum("d").cast("decimal(12,2)").alias("total_xg_delta"),
        F.array_sort(F.collect_list(F.struct("season_name", "d"))).alias("_seasons"),
    )
    kept = per_player.filter((F.col("seasons_played") == n_seasons) & (F.col("total_xg_delta") > 0))
    breakdown = F.array_join(
        F.transform("_seasons", lambda s: F.concat(s["season_name"], F.lit(": "), s["d"].cast("string"))),
        " | ",
    )
    players = wh.players.select("player_id", "full_name")
    return (
        kept.join(players, "player_id")
        .select(
            "full_name",
            F.col("seasons_played").cast("bigint").alias("seasons_played"),
            "total_xg_delta",
            round_ratio(
                (F.col("total_xg_delta") * 100).cast("bigint"), F.col("seasons_played") * 100, 2, 12
            ).alias("avg_xg_delta_per_season"),
            breakdown.alias("season_breakdown"),
            "player_id",
        )
        .orderBy(F.col("total_xg_delta").desc(), "full_name", "player_id")
        .limit(k)
        .drop("player_id")
    )


def match_shadow_reported(wh: Warehouse, k: int = 20, draw_gap: float = 1) -> DataFrame:
    """The k earliest matches with shots, judged by the match table's own xG.

    Winners and verdict compare the stored, unrounded match xG; the columns
    show it rounded to two places. Only the existence of a shot is needed, so
    shots enter through a semi join.
    """
    with_shots = wh.matches.join(views.summed_shots(wh).select("match_id").distinct(), "match_id", "left_semi")
    m = views.match_frame(wh, with_shots)
    hx, ax = F.col("home_xg"), F.col("away_xg")
    return (
        m.select(
            "match_id", "home_team", "away_team", "season_name",
            F.col("match_day").alias("match_day"), F.col("match_date").alias("match_ts"),
            "home_goals", "away_goals",
            round_decimal(hx, 2).alias("home_xg_r2"), round_decimal(ax, 2).alias("away_xg_r2"),
            _winner(F.col("home_goals"), F.col("away_goals")).alias("actual_winner"),
            _winner(hx, ax).alias("xg_winner"),
            views.verdict(F.col("home_goals"), F.col("away_goals"), hx, ax, draw_gap).alias("verdict"),
        )
        .orderBy(F.col("match_ts").asc_nulls_last(), "match_id")
        .limit(k)
        .select(
            "match_id", "home_team", "away_team", "season_name", F.col("match_day").alias("match_date"),
            "home_goals", "away_goals", F.col("home_xg_r2").alias("home_xg"),
            F.col("away_xg_r2").alias("away_xg"), "actual_winner", "xg_winner", "verdict",
        )
    )


def _winner(home: Column, away: Column) -> Column:
    return F.when(home > away, F.lit("home")).when(away > home, F.lit("away")).otherwise(F.lit("draw"))


def lucky_wins_by_team(wh: Warehouse, k: int = 15) -> DataFrame:
    """Teams with the most wins in which they created less shot xG than the loser."""
    shadow = views.v_match_shadow(wh)
    home_win = (F.col("actual_winner") == "home") & (F.col("home_xg") < F.col("away_xg"))
    away_win = (F.col("actual_winner") == "away") & (F.col("away_xg") < F.col("home_xg"))
    lucky = shadow.filter(home_win | away_win).select(
        F.when(home_win, F.col("home_team")).otherwise(F.col("away_team")).alias("team_name")
    )
    return (
        lucky.groupBy("team_name").agg(F.count(F.lit(1)).alias("lucky_wins"))
        .orderBy(F.col("lucky_wins").desc(), "team_name")
        .limit(k)
    )


def verdict_distribution(wh: Warehouse, total: int | None = None) -> DataFrame:
    """How often each verdict occurs and its share of all classified matches (or of ``total``)."""
    counts = views.v_match_shadow(wh).groupBy("verdict").agg(F.count(F.lit(1)).alias("matches"))
    denominator = F.lit(total) if total is not None else F.sum("matches").over(Window.partitionBy())
    return counts.select(
        "verdict", "matches", round_ratio(F.col("matches") * 100, denominator, 1).alias("pct")
    ).orderBy(F.col("matches").desc(), "verdict")


def situation_body_part(wh: Warehouse, min_shots: int = 50) -> DataFrame:
    """Model against actual conversion per situation and body part over all seasons (N >= min_shots)."""
    grouped = (
        views.summed_shots(wh).groupBy("situation", "body_part").agg(*views.rollup_totals()).filter(F.col("shots") >= min_shots)
    )
    return grouped.select(
        "situation", "body_part", "shots", "goals", *views.conversion_columns(),
        round_ratio(F.col("xg_units") * 100, F.col("shots") * XG_UNITS, 2).alias("model_conv_pct"),
        round_ratio(F.col("goals") * 100, F.col("shots"), 2).alias("actual_conv_pct"),
    ).withColumn("verdict", views.conversion_verdict()).orderBy(
        F.col("avg_xg_per_shot").desc(), "situation", "body_part"
    )


def situation_danger(wh: Warehouse) -> DataFrame:
    """Shot volume, average xG, conversion and share of all shots per situation."""
    grouped = views.summed_shots(wh).groupBy("situation").agg(*views.rollup_totals())
    all_shots = F.sum("shots").over(Window.partitionBy())
    return grouped.select(
        "situation",
        F.col("shots").alias("total_shots"),
        round_ratio(F.col("xg_units"), F.col("shots") * XG_UNITS, 4).alias("avg_xg"),
        "goals",
        round_ratio(F.col("goals") * 100, F.col("shots"), 2).alias("conversion_pct"),
        round_decimal(F.col("xg"), 1, 12).alias("total_xg"),
        round_ratio(F.col("shots") * 100, all_shots, 1).alias("shot_share_pct"),
    ).orderBy(F.col("avg_xg").desc(), "situation")


def penalty_takers(wh: Warehouse, min_penalties: int = 3) -> DataFrame:
    """Penalty record per player name (namesakes and the placeholder included), N >= min_penalties."""
    per_player = views.summed_shots(wh).filter(F.col("situation") == "Penalty").groupBy("player_id").agg(*views.rollup_totals())
    players = wh.players.select("player_id", "full_name")
    grouped = (
        per_player.join(players, "player_id").groupBy("full_name").agg(*views.rollup_totals())
        .filter(F.col("shots") >= min_penalties)
    )
    return grouped.select(
        "full_name",
        F.col("shots").alias("penalties"),
        F.col("goals").alias("scored"),
        round_decimal(F.col("xg"), 3).alias("total_xg"),
        round_ratio(F.col("goals") * 100, F.col("shots"), 1).alias("conversion_pct"),
        round_decimal(F.col("goals") - F.col("xg"), 2).alias("xg_delta"),
    ).orderBy(F.col("conversion_pct").desc(), F.col("penalties").desc(), "full_name")


def situation_trend(wh: Warehouse) -> DataFrame:
    """Average xG and conversion per season and situation, with no minimum."""
    per_match = views.summed_shots(wh).groupBy("match_id", "situation").agg(*views.rollup_totals())
    grouped = views.with_season(per_match, wh).groupBy("season_name", "situation").agg(*views.rollup_totals())
    return grouped.select(
        "season_name", "situation", "shots",
        round_ratio(F.col("xg_units"), F.col("shots") * XG_UNITS, 4).alias("avg_xg"),
        round_ratio(F.col("goals") * 100, F.col("shots"), 2).alias("conversion_pct"),
    ).orderBy("season_name", F.col("avg_xg").desc(), "situation")


def busiest_team(wh: Warehouse) -> DataFrame:
    """One-row frame: the team name with the most rolling-form rows, ties to the smallest name."""
    per_team = views.team_match_totals(wh).join(wh.teams.select("team_id", "team_name"), "team_id")
    return (
        per_team.groupBy("team_name").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "team_name").limit(1).select("team_name")
    )


def team_rows(wh: Warehouse, team: str | None) -> DataFrame:
    """Rolling-form rows (lag included) of the teams with the given name, or of the busiest team.

    The team filter is a semi join on team id applied *before* the windows:
    the windows are partitioned by team id, so this prunes whole partitions
    without changing any frame.
    """
    names = busiest_team(wh) if team is None else wh.teams.sparkSession.createDataFrame(
        [(team,)], "team_name string"
    )
    ids = wh.teams.join(names, "team_name", "left_semi").select("team_id")
    per_match = views.team_match_totals(wh).join(ids, "team_id", "left_semi")
    return views.team_match_form(wh, per_match)


def team_form_timeline(wh: Warehouse, team: str | None = None) -> DataFrame:
    """One team's match-by-match rolling form with the previous match's xG (across seasons)."""
    return team_rows(wh, team).select(
        "team_id", "match_id", "match_num", "match_date", "season_name", "match_xg", "match_goals",
        "rolling_5_xg", "rolling_5_goals", "rolling_5_xg_delta", "prev_match_xg",
    ).orderBy(F.col("match_date").asc_nulls_last(), "match_id")


def _mature_form(wh: Warehouse, min_match_num: int = 5) -> DataFrame:
    return views.team_match_form(wh).filter(F.col("match_num") >= min_match_num).withColumn(
        "rolling_xg_r2", round_decimal(F.col("rolling_5_xg"), 2, 12)
    )


def peak_form(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k strongest five-match runs by rolling xG (to 2 places); overlapping runs all count."""
    return (
        _mature_form(wh)
        .orderBy(F.col("rolling_xg_r2").desc(), "team_name", "match_date", "match_id")
        .limit(k)
        .select(
            "team_name", "season_name", "match_date", "match_num",
            F.col("rolling_xg_r2").alias("rolling_5_xg"), "rolling_5_goals",
        )
    )


def form_volatility(wh: Warehouse, k: int = 15) -> DataFrame:
    """Team-seasons whose rolling xG swung most between peak and trough (namesakes merge)."""
    grouped = _mature_form(wh).groupBy("team_name", "season_name").agg(
        F.max("rolling_xg_r2").alias("peak_rolling_xg"), F.min("rolling_xg_r2").alias("trough_rolling_xg")
    )
    return (
        grouped.select(
            "team_name", "season_name", "peak_rolling_xg", "trough_rolling_xg",
            (F.col("peak_rolling_xg") - F.col("trough_rolling_xg")).cast("decimal(12,2)").alias("xg_volatility"),
        )
        .orderBy(F.col("xg_volatility").desc(), "team_name", "season_name")
        .limit(k)
    )


ANALYSES = {
    "team_xg_summary": team_xg_summary,
    "team_overperformers": team_overperformers,
    "team_underperformers": team_underperformers,
    "best_conversion_per_season": best_conversion_per_season,
    "top_finishers_per_season": top_finishers_per_season,
    "worst_finishers": worst_finishers,
    "consistent_finishers": consistent_finishers,
    "match_shadow_reported": match_shadow_reported,
    "lucky_wins_by_team": lucky_wins_by_team,
    "verdict_distribution": verdict_distribution,
    "situation_body_part": situation_body_part,
    "situation_danger": situation_danger,
    "penalty_takers": penalty_takers,
    "situation_trend": situation_trend,
    "team_form_timeline": team_form_timeline,
    "peak_form": peak_form,
    "form_volatility": form_volatility,
}
"""The seventeen analyses with their default parameters, by name."""


def team_match_xg_gap(wh: Warehouse) -> DataFrame:
    """Per team and season: the provider's team-history xG beside the summed xG of the team's shots.

    Over the team-matches that have a stored team-history row, ``stats_xg`` sums
    the history's ``xg_for`` and ``shot_xg`` the warehouse shots of that team in
    those matches (0 when it took none); ``xg_gap = stats_xg - shot_xg``. All
    three are exact sums rounded to two places. Large gaps point at shots the
    load could not place, or at disagreement between the provider's figures.
    """
    shots = views.team_match_totals(wh).select("match_id", "team_id", F.col("xg").alias("shot_xg"))
    per_match = (
        wh.team_match_stats.select("match_id", "team_id", "xg_for")
        .join(shots, ["match_id", "team_id"], "left")
        .withColumn("shot_xg", F.coalesce(F.col("shot_xg"), F.lit(0)))
    )
    named = views.with_season(per_match, wh).join(wh.teams.select("team_id", "team_name"), "team_id")
    grouped = named.groupBy("team_name", "season_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("xg_for").alias("stats_xg"),
        F.sum("shot_xg").alias("shot_xg"),
    )
    return grouped.select(
        "team_name", "season_name", "matches",
        round_decimal(F.col("stats_xg"), 2, 12).alias("stats_xg"),
        round_decimal(F.col("shot_xg"), 2, 12).alias("shot_xg"),
        round_decimal(F.col("stats_xg") - F.col("shot_xg"), 2, 12).alias("xg_gap"),
    ).orderBy(F.abs(F.col("xg_gap")).desc(), "team_name", "season_name")
