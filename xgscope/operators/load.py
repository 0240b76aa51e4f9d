"""Loading: merge processed rows into warehouse tables.

Every loader is "insert if absent": a key already stored keeps its stored row,
and one incoming row per key survives (the latest fetch). Players are the one
upsert. Key lookups that a row-at-a-time loader would do through dicts are
joins here; Spark picks broadcast or sort-merge from the tables' sizes, and
adaptive execution splits a hot join key (such as the placeholder shooter id)
across tasks. The stored-key check runs right after the latest-row
aggregation on the same key, so it reuses that shuffle.

A loader returns a :class:`LoadResult`: one *marked* row per incoming key,
holding its ``outcome`` (inserted, already_present or skipped), the skip
``reason`` and the typed columns of the row to insert. A load writes only the
rows marked inserted, and counts all outcomes on the way, so that each merge runs
once and a repeated load writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INSERTED = "inserted"
PRESENT = "already_present"
SKIPPED = "skipped"


SKIP_REASONS = ("no_season", "no_team", "no_match", "no_player", "null_xg")


@dataclass(frozen=True)
class LoadResult:
    """Marked incoming rows of one table and how the new table follows from them.

    ``existing`` is None where the marked rows hold the whole new table; ``changed`` tells which of them
    make a difference to the stored one.
    """

    marked: DataFrame
    columns: list[str]
    keys: tuple[str, ...] = ()
    existing: DataFrame | None = None
    changed: str = f"outcome = '{INSERTED}'"

    def new_rows(self, marked: DataFrame) -> DataFrame:
        """The rows to write: those inserted, or the whole table."""
        rows = marked if self.existing is None else marked.filter(F.col("outcome") == INSERTED)
        return rows.select(*self.columns)

    def whole(self, marked: DataFrame) -> DataFrame:
        new = self.new_rows(marked)
        return new if self.existing is None else self.existing.select(*self.columns).unionByName(new)

    @property
    def table(self) -> DataFrame:
        """The table after the merge."""
        return self.whole(self.marked)

    @property
    def outcomes(self) -> DataFrame:
        """One row per incoming key: its key columns, outcome and reason."""
        return self.marked.filter(F.col("outcome").isNotNull()).select(*self.keys, "outcome", "reason")

    def counts(self) -> dict[str, Column]:
        """Aggregates over the marked rows: changes, each outcome and skip reason, and values that don't fit their column."""
        counts = {"changed": F.expr(self.changed), INSERTED: F.col("outcome") == INSERTED, PRESENT: F.col("outcome") == PRESENT}
        counts |= {reason: F.col("reason") == reason for reason in SKIP_REASONS}
        if TOO_LARGE in self.marked.columns:
            decimals = [f.name for f in self.marked.schema.fields if isinstance(f.dataType, DecimalType)]
            counts |= {f"{TOO_LARGE}.{c}": F.array_contains(TOO_LARGE, c) for c in decimals}
        return {name: F.count_if(F.coalesce(test, F.lit(False))) for name, test in counts.items()}


def _flagged(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Distinct keys of ``df`` with a true ``flag`` column, for presence tests by left join."""
    return df.select(*keys).distinct().withColumn(flag, F.lit(True))


def _outcome(present: Column, reason: Column) -> tuple[Column, Column]:
    outcome = F.when(present, F.lit(PRESENT)).when(reason.isNotNull(), F.lit(SKIPPED)).otherwise(F.lit(INSERTED))
    return outcome.alias("outcome"), F.when(~present, reason).cast("string").alias("reason")


def latest_per_key(df: DataFrame, keys: list[str], order: str = "fetched_at") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    The greatest ``struct(order, *row)`` is taken with a grouped ``max``. Rows are dealt
    out by key before, since most keys come once: a maximum of rows with text has to
    sort them, and sorting before the exchange as well would spill the whole table.
    Rows tied on ``order`` for one key are copies of each other; the
    rest of the row settles any remaining tie the same way on every run.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.repartition(*keys).groupBy(*keys).agg(F.max(F.struct(F.col(order).alias("_order"), *rest)).alias("r"))
    return picked.select(*keys, F.col("r._order").alias(order), *[F.col(f"r.{c}") for c in rest]).select(
        *df.columns
    )


def load_seasons(existing: DataFrame, incoming: DataFrame) -> LoadResult:
    """Insert new (season_name, league) pairs, numbering them above the largest stored id.

    The season dimension holds one row per league and year, so numbering the
    new rows with one ordered window is cheap.
    """
    key = ["season_name", "league"]
    cols = ["season_id", "season_name", "league", "country", "start_date", "end_date"]
    inc = latest_per_key(incoming.withColumn("_o", F.lit(0)), key, "_o").drop("_o")
    marked = inc.join(_flagged(existing, key, "_present"), key, "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    marked = marked.select(*key, "country", "start_date", "end_date", *_outcome(present, F.lit(None)))
    top = existing.agg(F.coalesce(F.max("season_id"), F.lit(0)).cast("bigint")).scalar()
    number = F.row_number().over(Window.partitionBy("outcome").orderBy(*key)).cast("bigint")
    return LoadResult(marked.withColumn("season_id", top + number), cols, tuple(key), existing)


def load_teams(existing: DataFrame, incoming: DataFrame) -> LoadResult:
    """Insert teams whose id is not stored yet; stored rows win."""
    key = ["team_id"]
    cols = ["team_id", "team_name", "short_name", "country", "league"]
    marked = incoming.join(_flagged(existing, key, "_present"), key, "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    marked = marked.select(*cols, *_outcome(present, F.lit(None)))
    return LoadResult(marked, cols, tuple(key), existing)


def latest_players(clean_players: DataFrame) -> DataFrame:
    """Each player's latest row: greatest season_name, then latest fetch, then greatest league."""
    latest = F.max(F.struct("season_name", "fetched_at", "league", "full_name", "position", "team_name"))
    return clean_players.groupBy("player_id").agg(latest.alias("p")).select(
        "player_id", "p.full_name", "p.position", "p.team_name", "p.season_name", "p.league"
    )


def load_players(existing: DataFrame, latest: DataFrame) -> LoadResult:
    """Upsert: incoming name and position replace stored ones, even when NULL; nationality is kept.

    Stored players that are not incoming keep their row and have no outcome.
    """
    inc = latest.select("player_id", "full_name", "position", F.lit(True).alias("_in"))
    old = existing.select(
        "player_id",
        F.col("full_name").alias("_old_name"),
        F.col("position").alias("_old_position"),
        "nationality",
        F.lit(True).alias("_stored"),
    )
    both = inc.join(old, "player_id", "full_outer")
    incoming = F.coalesce(F.col("_in"), F.lit(False))
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    outcome, reason = _outcome(stored, F.lit(None))
    marked = both.select(
        "player_id",
        F.when(incoming, F.col("full_name")).otherwise(F.col("_old_name")).alias("full_name"),
        F.when(incoming, F.col("position")).otherwise(F.col("_old_position")).alias("position"),
        "nationality",
        F.when(incoming, outcome).alias("outcome"),
        reason,
        (incoming & ~(stored & F.col("full_name").eqNullSafe(F.col("_old_name")) & F.col("position").eqNullSafe(F.col("_old_position")))).alias("_changed"),
    )
    return LoadResult(marked, ["player_id", "full_name", "position", "nationality"], ("player_id",), changed="_changed")


TOO_LARGE = "_too_large"
"""Names of a row's decimal columns whose incoming value does not fit; the stored value is NULL and the load is refused."""


def _decimals(columns: dict[str, tuple[str, str]]) -> list[Column]:
    """Cast incoming doubles: each new column's source and decimal type; and the list of those that don't fit."""
    cast = {new: F.col(source).try_cast(kind) for new, (source, kind) in columns.items()}
    lost = {new: F.col(source).isNotNull() & ~F.isnan(source) & cast[new].isNull() for new, (source, _) in columns.items()}
    names = F.array_compact(F.array(*[F.when(is_lost, F.lit(new)) for new, is_lost in lost.items()]))
    # Nearly all rows fit; only others get a list.
    return [*(c.alias(new) for new, c in cast.items()), F.when(reduce(Column.__or__, lost.values()), names).alias(TOO_LARGE)]


MATCH_COLUMNS = [
    "match_id", "season_id", "home_team_id", "away_team_id", "match_date", "gw", "home_goals",
    "away_goals", "home_xg", "away_xg", "forecast_w", "forecast_d", "forecast_l",
]


def load_matches(existing: DataFrame, clean_matches: DataFrame, seasons: DataFrame, teams: DataFrame) -> LoadResult:
    """Insert fixtures: latest fetch per match id, season id resolved, unknown seasons or teams skipped."""
    latest = latest_per_key(clean_matches, ["match_id"]).join(
        _flagged(existing, ["match_id"], "_present"), "match_id", "left"
    )
    season_ids = seasons.select("season_name", "league", "season_id")
    known = teams.select("team_id").distinct()
    resolved = (
        latest.join(season_ids, ["season_name", "league"], "left")
        .join(known.select(F.col("team_id").alias("home_team_id"), F.lit(True).alias("_home")), "home_team_id", "left")
        .join(known.select(F.col("team_id").alias("away_team_id"), F.lit(True).alias("_away")), "away_team_id", "left")
    )
    reason = (
        F.when(F.col("season_id").isNull(), F.lit("no_season"))
        .when(F.col("_home").isNull() | F.col("_away").isNull(), F.lit("no_team"))
    )
    present = F.coalesce(F.col("_present"), F.lit(False))
    marked = resolved.select(
        "match_id", "season_id", "home_team_id", "away_team_id", "match_date",
        F.lit(None).cast("int").alias("gw"), "home_goals", "away_goals",
        *_decimals({
            "home_xg": ("home_xg", "decimal(6,4)"),
            "away_xg": ("away_xg", "decimal(6,4)"),
            "forecast_w": ("forecast_w", "decimal(5,4)"),
            "forecast_d": ("forecast_d", "decimal(5,4)"),
            "forecast_l": ("forecast_l", "decimal(5,4)"),
        }),
        *_outcome(present, reason),
    )
    return LoadResult(marked, MATCH_COLUMNS, ("match_id",), existing)


def team_ids_by_name(teams: DataFrame) -> DataFrame:
    """Name → team id lookup; when several teams share a name the greatest id wins."""
    return teams.groupBy("team_name").agg(F.max("team_id").alias("team_id"))


SHOT_COLUMNS = [
    "shot_id", "match_id", "player_id", "team_id", "xg_value", "is_goal", "result", "situation",
    "body_part", "minute", "x_coord", "y_coord", "player_assisted", "last_action",
]


SHOT_SOURCE = [*[c for c in SHOT_COLUMNS if c != "team_id"], "h_a", "home_team_name", "away_team_name", "fetched_at"]
"""The columns of cleaned shots that the table is made from."""


def load_shots(
    existing: DataFrame, clean_shots: DataFrame, teams: DataFrame, matches: DataFrame, players: DataFrame, reduced: bool = False
) -> LoadResult:
    """Insert shots: latest fetch per shot id, shooting team resolved by name, unplaceable shots skipped.

    Skip reasons, first that holds: no_team, null_xg, no_match, no_player. ``reduced`` says that
    ``clean_shots`` has one row per shot id already.
    """
    side = F.when(F.col("h_a") == "h", F.col("home_team_name")).otherwise(F.col("away_team_name"))
    # Only what the table needs is carried through the exchange.
    needed = clean_shots.select(*[c for c in SHOT_COLUMNS if c != "team_id"], side.alias("_team_name"), "fetched_at")
    named = (needed if reduced else latest_per_key(needed, ["shot_id"])).join(
        _flagged(existing, ["shot_id"], "_present"), "shot_id", "left"
    )
    by_name = team_ids_by_name(teams).withColumnRenamed("team_name", "_team_name")
    resolved = (
        named.join(by_name, "_team_name", "left")
        .join(_flagged(matches, ["match_id"], "_match"), "match_id", "left")
        .join(_flagged(players, ["player_id"], "_player"), "player_id", "left")
    )
    reason = (
        F.when(F.col("team_id").isNull(), F.lit("no_team"))
        .when(F.col("xg_value").isNull() | F.isnan("xg_value"), F.lit("null_xg"))
        .when(F.col("_match").isNull(), F.lit("no_match"))
        .when(F.col("_player").isNull(), F.lit("no_player"))
    )
    present = F.coalesce(F.col("_present"), F.lit(False))
    marked = resolved.select(
        "shot_id", "match_id", "player_id", "team_id",
        *_decimals({
            "xg_value": ("xg_value", "decimal(6,4)"),
            "x_coord": ("x_coord", "decimal(5,4)"),
            "y_coord": ("y_coord", "decimal(5,4)"),
        }),
        "is_goal", "result", "situation", "body_part", "minute",
        "player_assisted", "last_action",
        *_outcome(present, reason),
    )
    return LoadResult(marked, SHOT_COLUMNS, ("shot_id",), existing)


def match_day_lookup(matches: DataFrame) -> DataFrame:
    """(calendar day, side, team id) → smallest match id, from stored matches.

    This turns "the first match that day where the team played on that side"
    into an equi-join key instead of an OR condition.
    """
    day = F.to_date("match_date").alias("_day")
    home = matches.select(day, F.lit("h").alias("h_a"), F.col("home_team_id").alias("_team_id"), "match_id", "match_date")
    away = matches.select(day, F.lit("a").alias("h_a"), F.col("away_team_id").alias("_team_id"), "match_id", "match_date")
    return (
        home.unionByName(away)
        .filter(F.col("_day").isNotNull() & F.col("_team_id").isNotNull())
        .groupBy("_day", "h_a", "_team_id")
        .agg(F.min("match_id").alias("match_id"), F.min_by("match_date", "match_id").alias("_kickoff"))
    )


STAT_COLUMNS = [
    "stat_id", "match_id", "team_id", "h_a", "xg_for", "xg_against", "npxg_for", "npxg_against",
    "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def", "deep", "deep_allowed", "xpts",
    "result", "scored", "missed",
]

STAT_ENTRY_KEY = ["team_name", "league", "season", "h_a", "match_date"]
"""Identity of a team-history entry that could not be placed, for counting skips once per entry."""


def load_team_match_stats(
    existing: DataFrame, clean_stats: DataFrame, matches: DataFrame, teams: DataFrame
) -> LoadResult:
    """Attach team-history rows to fixtures and insert them once per (match, team).

    ``team_name`` must be the decimal text of a known team id (else no_team);
    the fixture is the smallest match that calendar day with the team on the
    row's side (else no_match). The latest fetch wins per (match, team); when
    one fetch holds several entries for the same fixture (an entry dated onto
    another match's day), the one whose kick-off equals the fixture's wins, then
    the latest kick-off, then the greatest xG and xGA.
    """
    tid = F.col("team_name").try_cast("bigint")
    with_id = clean_stats.withColumn(
        "_team_id", F.when(tid.cast("string") == F.col("team_name"), tid)
    )
    known = teams.select(F.col("team_id").alias("_team_id"), F.lit(True).alias("_known")).distinct()
    located = (
        with_id.join(known, "_team_id", "left")
        .withColumn("_day", F.to_date("match_date"))
        .join(match_day_lookup(matches), ["_day", "h_a", "_team_id"], "left")
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit("no_team"))
        .when(F.col("match_id").isNull(), F.lit("no_match"))
    )
    located = located.withColumn("_reason", reason)

    candidates = (
        located.filter(F.col("_reason").isNull())
        .withColumnRenamed("_team_id", "team_id")
        .withColumn("_pick", F.struct(
            "fetched_at", F.coalesce(F.col("match_date") == F.col("_kickoff"), F.lit(False)), F.col("match_date"), F.col("xG"), F.col("xGA")
        ))
        .drop("_known", "_day", "_reason", "_kickoff")
    )
    placed = latest_per_key(candidates, ["match_id", "team_id"], "_pick").drop("_pick")
    placed = placed.join(_flagged(existing, ["match_id", "team_id"], "_present"), ["match_id", "team_id"], "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    skipped = (
        located.filter(F.col("_reason").isNotNull())
        .groupBy(*STAT_ENTRY_KEY)
        .agg(F.max_by("_reason", "fetched_at").alias("reason"))
        .select(F.lit(SKIPPED).alias("outcome"), "reason")
    )
    marked = placed.select(
        (F.col("match_id") * 2 + F.when(F.col("h_a") == "a", 1).otherwise(0)).cast("bigint").alias("stat_id"),
        "match_id", "team_id", "h_a",
        *_decimals({
            "xg_for": ("xG", "decimal(6,4)"),
            "xg_against": ("xGA", "decimal(6,4)"),
            "npxg_for": ("npxG", "decimal(6,4)"),
            "npxg_against": ("npxGA", "decimal(6,4)"),
            "xpts": ("xpts", "decimal(5,4)"),
        }),
        "ppda_att", "ppda_def", "ppda_allowed_att", "ppda_allowed_def", "deep", "deep_allowed",
        "result", "scored", "missed",
        *_outcome(present, F.lit(None)),
    ).unionByName(skipped, allowMissingColumns=True)
    return LoadResult(marked, STAT_COLUMNS, existing=existing)
