"""Keep the warehouse of a running season current from newer fetches.

A plain load never changes a stored match or shot. While a season runs, fixtures get their
scores and shots are corrected, so here the newest fetch wins, and rows that could not be placed
are tried again. For this the warehouse keeps, beside each version, the latest cleaned row per
match, shot and team-history entry, placed or not, and the first name seen per team; of a shot, the columns its table needs. They grow
with the number of matches and shots, not with the number of fetches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xgscope.operators import clean
from xgscope.operators.load import SHOT_SOURCE, STAT_ENTRY_KEY, latest_per_key
from xgscope.plans.pipeline import Feeds, Processed, publish_staged, stage_load
from xgscope.sources.warehouse import Warehouse, latest, read_dataset, read_warehouse

KEPT = "_latest_rows"


def update_warehouse(spark: SparkSession, root: str, feeds: Feeds) -> Warehouse:
    """Take new fetches into the warehouse at ``root``; one that was last loaded in another way is refused.

    However the fetches are split over calls, the tables are those of one load of them all,
    apart from season ids. ``feeds`` holds only new rows of matches, shots and team histories;
    the season calendar comes whole each time. All six tables are published together if they pass the
    constraint audit; otherwise the earlier version stays current and the fetches can be given again.
    """
    while True:
        base, folder, beside = latest(spark, root), os.path.join("data", uuid.uuid4().hex), {}
        if base.number and f"{KEPT}/shots" not in base.folders:
            raise ValueError("the warehouse's last load kept no fetched rows, so it can't be updated")

        def keep(name: str, rows: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
            """The rows kept so far and the new ones, reduced to those worth keeping."""
            name = f"{KEPT}/{name}"
            rows = rows.unionByName(read_dataset(spark, root, base, name, rows.schema))
            beside[name] = [os.path.join(folder, name)]
            reduce(rows).write.parquet(os.path.join(root, *beside[name]))
            return spark.read.parquet(os.path.join(root, *beside[name]))

        matches = clean.clean_matches(feeds.match_feed)
        names = keep("team_names", clean.first_team_names(matches), clean.earliest_names)
        newest = Processed(
            shots=keep("shots", clean.clean_shots(feeds.shot_feed).select(*SHOT_SOURCE), lambda df: latest_per_key(df, ["shot_id"])),
            players=clean.clean_players(feeds.player_feed),
            matches=keep("matches", matches, lambda df: latest_per_key(df, ["match_id"])),
            team_stats=keep(
                "team_stats", clean.clean_team_stats(feeds.team_history), lambda df: latest_per_key(df, STAT_ENTRY_KEY)
            ),
            teams=clean.name_teams(names, feeds.season_calendar),
            seasons=clean.build_seasons(feeds.season_calendar),
        )
        staged = stage_load(spark, root, newest, rebuild=True, beside=beside)
        # Another update may have published since the kept rows were read.
        if staged.version.number == base.number + 1 and publish_staged(spark, root, staged):
            return read_warehouse(spark, root)


def fetched(feeds: Feeds, since: str | None = None, before: str | None = None) -> Feeds:
    """The matches, shots and team histories fetched in a span of time; players and calendar whole."""
    def span(df: DataFrame) -> DataFrame:
        if since is not None:
            df = df.filter(F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz"))
        if before is not None:
            df = df.filter(F.col("fetched_at") < F.lit(before).cast("timestamp_ntz"))
        return df

    return Feeds(
        season_calendar=feeds.season_calendar, player_feed=feeds.player_feed, match_feed=span(feeds.match_feed),
        shot_feed=span(feeds.shot_feed), team_history=span(feeds.team_history),
    )


def match_totals(wh: Warehouse) -> DataFrame:
    """Each match's score and xG beside the number, goals and exact xG of its stored shots."""
    shots = wh.shots.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if("is_goal").alias("goals"), F.sum("xg_value").alias("shot_xg")
    )
    return wh.matches.join(shots, "match_id", "left").select(
        "match_id", "home_goals", "away_goals", "home_xg", "away_xg",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shots", "goals")],
        F.coalesce("shot_xg", F.lit(0)).cast("decimal(20,4)").alias("shot_xg"),
    )
