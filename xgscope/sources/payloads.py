"""Flatten landed provider payloads (JSON text) into feed rows.

The provider answers with nested JSON: a match list per league season, a
team map whose values hold each team's match history, a player list, and a
shot list per match split by side. Payloads are landed as text columns with
an envelope (league, season, fetch time, and the match id for shots); these
functions give them their schema with ``from_json`` and flatten them with
``explode`` / ``inline``, so the work is spread over payload rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_ENTRY = (
    "struct<h_a:string,xG:double,xGA:double,npxG:double,npxGA:double,npxGD:double,xpts:double,"
    "deep:int,deep_allowed:int,scored:int,missed:int,wins:int,draws:int,loses:int,pts:int,"
    "result:string,date:string,ppda:map<string,string>,ppda_allowed:map<string,string>>"
)
TEAM_PAYLOAD = f"map<string,struct<id:string,title:string,history:array<{HISTORY_ENTRY}>>>"

SIDE = "struct<id:string,title:string,short_title:string>"
MATCH_ELEMENT = (
    f"struct<id:bigint,isResult:boolean,datetime:string,h:{SIDE},a:{SIDE},"
    "goals:struct<h:string,a:string>,xG:struct<h:string,a:string>,"
    "forecast:struct<w:string,d:string,l:string>>"
)
MATCH_PAYLOAD = f"array<{MATCH_ELEMENT}>"
MATCH_MAPS_PAYLOAD = (
    "array<struct<id:bigint,isResult:boolean,datetime:string,h:map<string,string>,a:map<string,string>,"
    "goals:map<string,string>,xG:map<string,string>,forecast:map<string,string>>>"
)

PLAYER_ELEMENT = (
    "struct<id:bigint,player_name:string,games:int,time:int,xG:double,xA:double,npxG:double,"
    "xGChain:double,xGBuildup:double,position:string,team_title:string>"
)
PLAYER_PAYLOAD = f"array<{PLAYER_ELEMENT}>"

SHOT_ELEMENT = (
    "struct<id:bigint,minute:int,result:string,X:double,Y:double,xG:double,player:string,"
    "player_id:bigint,situation:string,shotType:string,player_assisted:string,lastAction:string>"
)
SHOT_PAYLOAD = f"struct<h:array<{SHOT_ELEMENT}>,a:array<{SHOT_ELEMENT}>>"

HISTORY_COLUMNS = [
    "team_name", "league", "season", "fetched_at", "h_a", "xG", "xGA", "npxG", "npxGA", "npxGD",
    "xpts", "deep", "deep_allowed", "scored", "missed", "wins", "draws", "loses", "pts", "result",
    "date", "ppda", "ppda_allowed",
]


def ingest_team_history(payloads: DataFrame) -> DataFrame:
    """One row per team history entry and fetch.

    ``payloads`` has ``league, season, fetched_at, payload``; the payload maps a
    team key (normally the team id as text) to ``{id, title, history: [...]}``.
    ``team_name`` is the key text as written. An invalid payload or an empty
    history yields no rows; repeated payloads yield repeated rows.

    A payload holds a league's whole season, so a single small file has many of them; they are dealt out before they are parsed.
    """
    teams = payloads.repartition("league", "season", "fetched_at").select(
        "league", "season", "fetched_at",
        F.explode(F.from_json("payload", TEAM_PAYLOAD)).alias("team_name", "team"),
    )
    entries = teams.select(
        "team_name", "league", "season", "fetched_at", F.explode("team.history").alias("e")
    )
    return entries.select("team_name", "league", "season", "fetched_at", "e.*").select(*HISTORY_COLUMNS)


def ingest_matches_payload(payloads: DataFrame, schema: str = MATCH_PAYLOAD) -> DataFrame:
    """One row per fixture of landed match-list payloads, with sides, goals, xG and forecast nested.

    ``payloads`` has ``league, season, fetched_at, payload`` where the payload is a
    JSON array of fixtures. Missing members are NULL. With ``MATCH_MAPS_PAYLOAD`` the
    nested objects are maps, which tell a missing member from one that is null.
    """
    fixtures = payloads.select(
        "league", "season", "fetched_at", F.explode(F.from_json("payload", schema)).alias("m")
    )
    return fixtures.select(
        "m.id", "m.isResult", "m.datetime", "m.h", "m.a", "m.goals", "m.xG", "m.forecast",
        "league", "season", "fetched_at",
    )


def ingest_players_payload(payloads: DataFrame) -> DataFrame:
    """One row per player and season of landed player-list payloads."""
    players = payloads.select(
        "league", "season", "fetched_at", F.explode(F.from_json("payload", PLAYER_PAYLOAD)).alias("p")
    )
    return players.select(
        "p.id", "p.player_name", "p.games", "p.time", "p.xG", "p.xA", "p.npxG", "p.xGChain",
        "p.xGBuildup", "p.position", "p.team_title", "season", "league", "fetched_at",
    )


def latest_match_list(matches: DataFrame) -> DataFrame:
    """The latest-fetched row per match id of a nested match list.

    The greatest ``struct(fetched_at, *row)`` per id is a grouped ``max``, a
    partial (map-side) aggregation, so a fixture fetched many times never
    gathers in one task; equal fetch times are settled by the rest of the row.
    """
    cols = [c for c in matches.columns if c not in ("id", "fetched_at")]
    latest = matches.groupBy("id").agg(F.max(F.struct("fetched_at", *cols)).alias("m"))
    return latest.select("id", *[F.col(f"m.{c}") for c in cols], "m.fetched_at")


def ingest_shots_payload(shot_payloads: DataFrame, match_list: DataFrame) -> DataFrame:
    """Shot rows of finished matches from per-match shot payloads.

    ``shot_payloads`` has ``match_id, fetched_at, payload`` with payload
    ``{h: [...], a: [...]}``. ``match_list`` is one nested match row per id (see
    :func:`latest_match_list`). Only matches present with ``isResult`` true give
    rows; match fields (teams, score, kick-off text, season) come from the match
    row and ``h_a`` names the side list. A missing side list gives no rows and
    an unparseable payload none.

    Payloads meet their match before they are parsed: a match's many shots are
    never exchanged for the join, and payloads of unfinished matches are not parsed.
    """
    finished = match_list.filter(F.col("isResult")).select(
        F.col("id").alias("match_id"),
        F.col("h.title").alias("h_team"),
        F.col("a.title").alias("a_team"),
        F.col("goals.h").try_cast("double").cast("int").alias("h_goals"),
        F.col("goals.a").try_cast("double").cast("int").alias("a_goals"),
        F.col("datetime").alias("date"),
        F.col("season"),
    )
    match_fields = ["match_id", "h_team", "a_team", "h_goals", "a_goals", "date", "season", "fetched_at"]
    parsed = shot_payloads.select("match_id", "fetched_at", "payload").join(finished, "match_id").select(
        *match_fields, F.from_json("payload", SHOT_PAYLOAD).alias("p")
    )
    sides = parsed.select(
        *match_fields,
        F.inline(F.array(
            F.struct(F.lit("h").alias("h_a"), F.col("p.h").alias("shots")),
            F.struct(F.lit("a").alias("h_a"), F.col("p.a").alias("shots")),
        )),
    )
    return sides.select(*match_fields, "h_a", F.explode("shots").alias("s")).select(
        "s.id", "s.minute", "s.result", "s.X", "s.Y", "s.xG", "s.player", "s.player_id",
        "s.situation", "season", "s.shotType", "match_id", "h_team", "a_team", "h_goals",
        "a_goals", "date", "s.player_assisted", "s.lastAction", "h_a", "fetched_at",
    )
