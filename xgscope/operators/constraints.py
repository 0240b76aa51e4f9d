"""Audit a warehouse against its declared keys, foreign keys, not-null and length rules.

Parquet enforces none of these, so a load computes the audit before it publishes. Every table
is read once: each row names the rules it breaks by itself, its own key and the keys it refers to.
One grouping then finds keys that occur more than once and references without a parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from xgscope.sources.warehouse import Warehouse

PRIMARY_KEYS: dict[str, list[str]] = {
    "seasons": ["season_id"],
    "teams": ["team_id"],
    "players": ["player_id"],
    "matches": ["match_id"],
    "shots": ["shot_id"],
    "team_match_stats": ["match_id", "team_id"],
}

FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    # (child table, child column, parent table, parent column)
    ("matches", "season_id", "seasons", "season_id"),
    ("matches", "home_team_id", "teams", "team_id"),
    ("matches", "away_team_id", "teams", "team_id"),
    ("shots", "match_id", "matches", "match_id"),
    ("shots", "team_id", "teams", "team_id"),
    ("shots", "player_id", "players", "player_id"),
    ("team_match_stats", "match_id", "matches", "match_id"),
    ("team_match_stats", "team_id", "teams", "team_id"),
]

NOT_NULL: dict[str, list[str]] = {
    "seasons": ["season_name", "league", "country"],
    "teams": ["team_name"],
    "players": ["full_name"],
    "matches": ["season_id", "home_team_id", "away_team_id"],
    "shots": ["match_id", "player_id", "team_id", "xg_value", "is_goal"],
    "team_match_stats": ["match_id", "team_id", "h_a"],
}

# Declared maximum text lengths, in characters, per table and column.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "seasons": {"season_name": 10, "league": 50, "country": 50},
    "teams": {"team_name": 100, "short_name": 10, "country": 50, "league": 50},
    "players": {"full_name": 100, "position": 10, "nationality": 50},
    "shots": {"result": 20, "situation": 30, "body_part": 20, "player_assisted": 100, "last_action": 30},
    "team_match_stats": {"h_a": 1, "result": 1},
}


def check_constraints(wh: Warehouse, too_large: dict[tuple[str, str], int] | None = None) -> DataFrame:
    """One row per (table, constraint) with its violation count, zero included.

    ``too_large`` has the number of incoming values that a decimal column can't hold, by table and column.
    """
    marks = reduce(DataFrame.unionByName, [_marks(table, df) for table, df in wh.tables().items()])
    references = [f"{child}.fk_{column}" for child, column, _, _ in FOREIGN_KEYS]
    keys = marks.groupBy("subject", "id", "id2", "name").agg(
        F.count_if(F.col("rule") == F.col("subject")).alias("own"), *[F.count_if(F.col("rule") == r).alias(r) for r in references]
    )
    # Marks without a key are violations themselves; a key's rows are if it has several, its references if it has none.
    no_key = F.col("id").isNull() & F.col("name").isNull()
    found = [F.struct(F.col("subject").alias("rule"), F.when(no_key | (F.col("own") > 1), F.col("own")).alias("n"))]
    found += [F.struct(F.lit(r).alias("rule"), F.when(F.col("own") == 0, F.col(f"`{r}`")).alias("n")) for r in references]
    violations = keys.select(F.inline(F.array(*found))).where("n > 0").groupBy("rule").agg(F.sum("n").alias("n"))
    rules = [(t, c, (too_large or {}).get((t, c.removeprefix("precision_")), 0) if c.startswith("precision_") else 0) for t, c in _constraints(wh)]
    rules = wh.seasons.sparkSession.createDataFrame(rules, "table string, constraint string, unfit bigint")
    return rules.join(violations, F.concat("table", F.lit("."), "constraint") == F.col("rule"), "left").select(
        "table", "constraint", (F.col("unfit") + F.coalesce("n", F.lit(0))).alias("violations")
    )


def _constraints(wh: Warehouse) -> list[tuple[str, str]]:
    """Every rule as (table, constraint)."""
    rules = [(t, "primary_key") for t in PRIMARY_KEYS] + [("seasons", "unique_season_league")]
    rules += [(child, f"fk_{column}") for child, column, _, _ in FOREIGN_KEYS]
    rules += [(t, f"not_null_{c}") for t, columns in NOT_NULL.items() for c in columns]
    rules += [(t, f"max_length_{c}") for t, columns in MAX_LENGTH.items() for c in columns]
    return rules + [
        (t, f"precision_{f.name}") for t, df in wh.tables().items() for f in df.schema.fields if isinstance(f.dataType, DecimalType)
    ]


def _marks(table: str, df: DataFrame) -> DataFrame:
    """What each row has to say: its own key, the keys that it refers to, and the rules that it breaks by itself.

    ``subject`` is the key's rule in its own table; for a reference, ``rule`` is the foreign key's.
    """

    def mark(subject: str, when: Column | None = None, rule: str | None = None, id: Column | None = None,
             id2: Column | None = None, name: Column | None = None) -> Column:
        none = F.lit(None)
        marked = F.struct(
            F.lit(subject).alias("subject"), F.lit(rule or subject).alias("rule"), (none if id is None else id).cast("bigint").alias("id"),
            (none if id2 is None else id2).cast("bigint").alias("id2"), (none if name is None else name).cast("string").alias("name"),
        )
        return marked if when is None else F.when(when, marked)

    keys = [F.col(k) for k in PRIMARY_KEYS[table]]
    whole = reduce(lambda a, b: a & b, [k.isNotNull() for k in keys])
    marks = [mark(f"{table}.primary_key", id=F.when(whole, keys[0]), id2=F.when(whole, keys[1]) if keys[1:] else None)]
    if table == "seasons":
        both = F.col("season_name").isNotNull() & F.col("league").isNotNull()
        marks.append(mark("seasons.unique_season_league", both, name=F.to_json(F.array("season_name", "league"))))
    marks += [
        mark(f"{parent}.primary_key", F.col(column).isNotNull(), f"{child}.fk_{column}", id=F.col(column))
        for child, column, parent, _ in FOREIGN_KEYS if child == table
    ]
    marks += [mark(f"{table}.not_null_{c}", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    marks += [mark(f"{table}.max_length_{c}", F.char_length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    return df.select(F.inline(F.array(*marks))).where("subject is not null")
