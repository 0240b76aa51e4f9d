"""Cleaning: raw feed rows into the processed shot, player, match, team-stat, team and season layouts.

Every function is a narrow projection or filter over its input except
:func:`build_teams`, which needs one grouped aggregation per team id. No
cleaning step deduplicates; choosing one row per key is the loader's job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from xgscope.functions.dates import parse_kickoff
from xgscope.functions.numeric import round_float
from xgscope.functions.pydict import MAP_TYPE, parse_pydict
from xgscope.functions.seasons import season_label, season_name
from xgscope.functions.text import last_team, null_if_missing, simplify_position

SHOT_COLUMNS = [
    "shot_id", "match_id", "player_id", "player", "home_team_name", "away_team_name", "h_a",
    "xg_value", "is_goal", "result", "situation", "body_part", "minute", "x_coord", "y_coord",
    "h_goals", "a_goals", "match_date", "season", "season_name", "player_assisted", "last_action",
    "fetched_at",
]

PLAYER_COLUMNS = [
    "player_id", "full_name", "xG", "xA", "npxG", "xGChain", "xGBuildup", "position", "team_name",
    "season_name", "games", "time", "league", "fetched_at",
]

MATCH_COLUMNS = [
    "match_id", "home_team_id", "home_team_name", "home_team_short", "away_team_id",
    "away_team_name", "away_team_short", "home_goals", "away_goals", "home_xg", "away_xg",
    "forecast_w", "forecast_d", "forecast_l", "match_date", "season_name", "league", "fetched_at",
]

TEAM_STAT_COLUMNS = [
    "team_name", "season", "season_name", "league", "fetched_at", "h_a", "match_date", "xG", "xGA",
    "npxG", "npxGA", "npxGD", "xpts", "deep", "deep_allowed", "scored", "missed", "wins", "draws",
    "loses", "pts", "result", "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def",
]

DICT_COLUMNS = ["h", "a", "goals", "xG", "forecast"]


def label_seasons(df: DataFrame, col: str = "season") -> DataFrame:
    """Add ``season_label`` ('2023_24') and ``season_name`` ('2023/24') derived from a start year."""
    return df.withColumns({"season_label": season_label(col), "season_name": season_name(col)})


def is_shot() -> Column:
    """Whether a raw row is a shot of the side it names, not an own goal; a NULL result counts."""
    return ~F.col("result").eqNullSafe("OwnGoal")


def clean_shots(raw: DataFrame) -> DataFrame:
    """Processed shots from raw shot rows.

    Own goals are dropped (a NULL result is kept); ``is_goal`` is true exactly
    when the result is 'Goal'. xG and coordinates are rounded to four places,
    the kick-off text is parsed, and missing-value tokens in text become NULL.
    Repeats stay.
    """
    txt = null_if_missing
    kept = raw.filter(is_shot())
    return kept.select(
        F.col("id").alias("shot_id"),
        "match_id",
        "player_id",
        txt("player").alias("player"),
        txt("h_team").alias("home_team_name"),
        txt("a_team").alias("away_team_name"),
        txt("h_a").alias("h_a"),
        round_float("xG").alias("xg_value"),
        F.col("result").eqNullSafe("Goal").alias("is_goal"),
        txt("result").alias("result"),
        txt("situation").alias("situation"),
        txt("shotType").alias("body_part"),
        "minute",
        round_float("X").alias("x_coord"),
        round_float("Y").alias("y_coord"),
        "h_goals",
        "a_goals",
        parse_kickoff("date").alias("match_date"),
        txt("season").alias("season"),
        season_name(txt("season")).alias("season_name"),
        txt("player_assisted").alias("player_assisted"),
        txt("lastAction").alias("last_action"),
        "fetched_at",
    )


def clean_players(raw: DataFrame) -> DataFrame:
    """Processed players: primary position, last club, season name, provider figures to four places."""
    return raw.select(
        F.col("id").alias("player_id"),
        F.col("player_name").alias("full_name"),
        *[round_float(c).alias(c) for c in ("xG", "xA", "npxG", "xGChain", "xGBuildup")],
        simplify_position("position").alias("position"),
        last_team("team_title").alias("team_name"),
        season_name("season").alias("season_name"),
        "games",
        "time",
        "league",
        "fetched_at",
    )


def _member(m: Column, key: str) -> Column:
    """Map member: NULL when the key holds None; the caller supplies the missing-key default."""
    return F.try_element_at(m, F.lit(key))


def int_member(m: Column, key: str) -> Column:
    value = _member(m, key).try_cast("decimal(38,6)").cast("bigint")
    return F.when(F.map_contains_key(m, key), value).otherwise(F.lit(0).cast("bigint"))


def _float_member(m: Column, key: str) -> Column:
    value = round_float(_member(m, key).try_cast("double"))
    return F.when(F.map_contains_key(m, key), value).otherwise(F.lit(0.0))


def _text_member(m: Column, key: str) -> Column:
    return F.when(F.map_contains_key(m, key), _member(m, key)).otherwise(F.lit(""))


def _members(raw: DataFrame, name: str) -> Column:
    """A dict column as a string map, whether it is text or a map already; never NULL."""
    if isinstance(raw.schema[name].dataType, MapType):
        return F.coalesce(F.col(name), F.create_map().cast(MAP_TYPE)).alias(name)
    return parse_pydict(name).alias(name)


def clean_matches(raw: DataFrame) -> DataFrame:
    """Flatten the match feed's dicts into typed columns, one row per fetched fixture.

    The dict columns hold Python-literal text or, from landed JSON, string maps.
    A missing key gives 0 for numbers and '' for text; a key holding None gives
    NULL. Numeric text such as '1.0' reads as its number.
    """
    parsed = raw.select("id", "datetime", "season", "league", "fetched_at", *[_members(raw, c) for c in DICT_COLUMNS])
    h, a, goals, xg, fc = (F.col(c) for c in DICT_COLUMNS)
    return parsed.select(
        F.col("id").alias("match_id"),
        int_member(h, "id").alias("home_team_id"),
        _text_member(h, "title").alias("home_team_name"),
        _text_member(h, "short_title").alias("home_team_short"),
        int_member(a, "id").alias("away_team_id"),
        _text_member(a, "title").alias("away_team_name"),
        _text_member(a, "short_title").alias("away_team_short"),
        int_member(goals, "h").cast("int").alias("home_goals"),
        int_member(goals, "a").cast("int").alias("away_goals"),
        _float_member(xg, "h").alias("home_xg"),
        _float_member(xg, "a").alias("away_xg"),
        _float_member(fc, "w").alias("forecast_w"),
        _float_member(fc, "d").alias("forecast_d"),
        _float_member(fc, "l").alias("forecast_l"),
        parse_kickoff("datetime").alias("match_date"),
        season_name("season").alias("season_name"),
        "league",
        "fetched_at",
    )


def _pressing(m: str, key: str) -> Column:
    value = F.try_element_at(F.col(m), F.lit(key)).try_cast("decimal(38,6)").cast("int")
    return F.coalesce(F.when(F.map_contains_key(F.col(m), key), value), F.lit(0))


def clean_team_stats(history: DataFrame) -> DataFrame:
    """Processed team stats from flattened team-history rows.

    ``ppda`` and ``ppda_allowed`` split into four integers (0 when a member is
    missing), the date is parsed, xG figures rounded to four places.
    ``team_name`` keeps the payload key text, which holds the team id.
    """
    return history.select(
        "team_name",
        "season",
        season_name("season").alias("season_name"),
        "league",
        "fetched_at",
        "h_a",
        parse_kickoff("date").alias("match_date"),
        *[round_float(c).alias(c) for c in ("xG", "xGA", "npxG", "npxGA", "npxGD", "xpts")],
        "deep", "deep_allowed", "scored", "missed", "wins", "draws", "loses", "pts", "result",
        _pressing("ppda", "att").alias("ppda_att"),
        _pressing("ppda", "def").alias("ppda_def"),
        _pressing("ppda_allowed", "att").alias("ppda_allowed_att"),
        _pressing("ppda_allowed", "def").alias("ppda_allowed_def"),
    )


def first_team_names(matches: DataFrame) -> DataFrame:
    """Per team id the first name seen in cleaned matches, with where it was seen.

    Candidates are each row's home and away (id, name, short name) with the
    row's league; NULL ids are left out. The first candidate per id is chosen
    in the order side (home first), season_name, match_date (NULL last),
    match_id, fetched_at, by a grouped ``min`` that aggregates map-side.
    Results of several batches combine by :func:`earliest_names`.
    """
    def side(prefix: str, rank: int) -> DataFrame:
        return matches.select(
            F.col(f"{prefix}_team_id").alias("team_id"),
            F.col(f"{prefix}_team_name").alias("team_name"),
            F.col(f"{prefix}_team_short").alias("short_name"),
            "league",
            F.struct(
                F.lit(rank).alias("side"), "season_name",
                F.col("match_date").isNull().alias("no_date"), "match_date", "match_id", "fetched_at",
            ).alias("seen"),
        )

    candidates = side("home", 0).unionByName(side("away", 1)).filter(F.col("team_id").isNotNull())
    return earliest_names(candidates.select("team_id", F.struct("seen", "team_name", "short_name", "league").alias("t")))


def earliest_names(names: DataFrame) -> DataFrame:
    """One row per team id: the name seen first."""
    return names.groupBy("team_id").agg(F.min("t").alias("t"))


def build_teams(matches: DataFrame, season_calendar: DataFrame) -> DataFrame:
    """Team dimension from cleaned matches: one row per team id, the first name seen wins."""
    return name_teams(first_team_names(matches), season_calendar)


def name_teams(first: DataFrame, season_calendar: DataFrame) -> DataFrame:
    """Team dimension from first names; ``country`` is the league's country from the season calendar."""
    countries = season_calendar.groupBy("league").agg(F.min("country").alias("country"))
    return (
        first.select("team_id", "t.team_name", "t.short_name", "t.league")
        .join(countries, "league", "left")
        .select("team_id", "team_name", "short_name", "country", "league")
    )


def build_seasons(season_calendar: DataFrame) -> DataFrame:
    """Season dimension: one row per (season, league) with its name, country and dates."""
    return (
        season_calendar.select(
            season_name("season").alias("season_name"), "league", "country", "start_date", "end_date"
        )
        .groupBy("season_name", "league")
        .agg(
            F.min("country").alias("country"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
    )


def simplify_positions(players: DataFrame, col: str = "position") -> DataFrame:
    """Each distinct raw position with its primary role and row count."""
    return players.groupBy(F.col(col).alias("position_raw")).agg(F.count(F.lit(1)).alias("rows")).select(
        "position_raw", simplify_position("position_raw").alias("position"), "rows"
    )


def resolve_last_teams(players: DataFrame, col: str = "team_title") -> DataFrame:
    """Each distinct team text with the club it resolves to and its row count."""
    return players.groupBy(F.col(col).alias("team_title")).agg(F.count(F.lit(1)).alias("rows")).select(
        "team_title", last_team("team_title").alias("team_name"), "rows"
    )
