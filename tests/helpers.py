"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oracle import key


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def frame(spark: SparkSession, ddl: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of the given schema from dicts; missing fields are NULL."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=key)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SHOT_DDL = (
    "shot_id bigint, match_id bigint, player_id bigint, player string, home_team_name string, "
    "away_team_name string, h_a string, xg_value double, is_goal boolean, result string, situation string, "
    "body_part string, minute int, x_coord double, y_coord double, h_goals int, a_goals int, "
    "match_date timestamp_ntz, season string, season_name string, player_assisted string, "
    "last_action string, fetched_at timestamp_ntz"
)

STAT_DDL = (
    "team_name string, season string, season_name string, league string, fetched_at timestamp_ntz, "
    "h_a string, match_date timestamp_ntz, xG double, xGA double, npxG double, npxGA double, npxGD double, "
    "xpts double, deep int, deep_allowed int, scored int, missed int, wins int, draws int, loses int, pts int, "
    "result string, ppda_att int, ppda_def int, ppda_allowed_att int, ppda_allowed_def int"
)
