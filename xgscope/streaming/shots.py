"""Keep warehouse shots and per-match xG verdicts current from a stream of raw shot rows.

The shot feed re-delivers shots (a later fetch with a changed xG), repeats
rows exactly and lands some rows weeks late. Nothing may be dropped for
lateness, so a watermark cannot bound the state; instead each micro-batch is
cleaned and written as its own partition of an append-only *shot log*
(``batch=N``). The current shot table is the latest version of every shot id
across the log, placed against the fixed teams, matches and players exactly
as a batch load would place it.

Each micro-batch also revises the matches it touches: it looks up the earlier
versions of its own shots and writes, per match and team, by how much shots
and xG change, to a *match log* partition. The changes of a match add up to
its current scoreline. A batch takes files up to a size, not up to a number, so
that many small files do not make as many lookups.

Writing a batch's partitions with ``overwrite`` makes a replayed batch (after
a failure between the write and the checkpoint commit) idempotent, and the
stream's checkpoint records which source files were consumed, so a restart
resumes without losing or doubling a shot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from xgscope.operators import load
from xgscope.operators.clean import clean_shots
from xgscope.plans import views
from xgscope.sources.warehouse import Warehouse, no_rows, schema_of

SHOT_LOG = "shot_log"
MATCH_LOG = "match_log"

NOT_SCORED = ("is_goal", "result", "situation", "body_part", "minute", "x_coord", "y_coord", "player_assisted", "last_action")
"""Columns of a shot that its match's xG scoreline doesn't depend on."""


def read_shot_stream(spark: SparkSession, path: str, schema, batch_size: int = 1 << 30) -> DataFrame:
    """Raw shot rows as a stream of Parquet files landing under ``path`` (a folder or glob).

    A micro-batch takes files up to ``batch_size`` bytes in all, and one file at least.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size).parquet(path)


def _partition(root: str, log: str, batch_id: int) -> str:
    return os.path.join(root, log, f"batch={batch_id}")


def _log(spark: SparkSession, root: str, log: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, log))


def place_shots(versions: DataFrame, wh: Warehouse) -> DataFrame:
    """Warehouse shot rows for the latest versions of cleaned shots."""
    empty = no_rows(versions.sparkSession, schema_of("shots"))
    return load.load_shots(empty, versions, wh.teams, wh.matches, wh.players).table


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, wh: Warehouse, root: str) -> None:
    """Fold one micro-batch of raw shot rows into the shot log and revise the matches it touches."""
    clean_shots(batch).write.mode("overwrite").parquet(_partition(root, SHOT_LOG, batch_id))

    # Scorelines need no more of a shot than its place and xG; the other columns stay out of the exchange.
    log = _log(spark, root, SHOT_LOG)
    log = log.withColumns({c: F.lit(None).cast(log.schema[c].dataType) for c in NOT_SCORED})
    new = log.where(F.col("batch") == batch_id).drop("batch")
    earlier = log.where(F.col("batch") < batch_id).drop("batch").join(new.select("shot_id"), "shot_id", "left_semi")

    def scored(versions: DataFrame, sign: int) -> DataFrame:
        placed = place_shots(versions, wh)
        return placed.select("match_id", "team_id", F.lit(sign).alias("shots"), (sign * F.col("xg_value")).alias("xg"))

    # A re-delivery may move a shot to another match, which then loses what the first one gains.
    changes = scored(earlier.unionByName(new), 1).unionByName(scored(earlier, -1)) if batch_id else scored(new, 1)
    _sum_changes(changes).where("shots != 0 or xg != 0").write.mode("overwrite").parquet(_partition(root, MATCH_LOG, batch_id))


def _sum_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("match_id", "team_id").agg(
        F.sum("shots").alias("shots"), F.sum("xg").cast("decimal(16,4)").alias("xg")
    )


def start_shot_stream(
    spark: SparkSession, stream: DataFrame, wh: Warehouse, root: str, checkpoint: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that maintains the shot and match logs under ``root``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running on a processing-time trigger.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, batch_id, wh, root)
    ).option("checkpointLocation", checkpoint or os.path.join(root, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_shots(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """The shot table now: the latest fetched version of every shot id, placed like a batch load."""
    return place_shots(_log(spark, root, SHOT_LOG).drop("batch"), wh)


def current_match_shadow(spark: SparkSession, root: str, wh: Warehouse, draw_gap: float = 1) -> DataFrame:
    """Each match's shot-xG scoreline and verdict after all revisions."""
    totals = _sum_changes(_log(spark, root, MATCH_LOG)).where("shots > 0")
    return views.shadow_from_sides(wh, views.match_side_xg(totals, wh.matches), draw_gap)
