"""Every version of each shot and fixture that the provider has delivered.

Deliveries are only ever added, each run's in a folder of its own, so a run costs what it brings.
Versions follow from the deliveries when they are read: a late delivery may split an earlier
version in two, and a delivery that repeats the one before becomes a version of its own if another
turns up between them, so none can be thrown away.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xgscope.operators.load import latest_per_key
from xgscope.sources.warehouse import Version, latest, publish


def keep_deliveries(spark: SparkSession, root: str, feeds: dict[str, DataFrame]) -> None:
    """Add delivered rows of some feeds, by name, to the history at ``root``; all of them become visible together.

    Each feed needs id and fetched_at. Rows may come late, again or in any order; of two runs at once both are kept.
    """
    folder = os.path.join("data", uuid.uuid4().hex)
    for name, rows in feeds.items():
        rows.write.parquet(os.path.join(root, folder, name))
    while True:
        before = latest(spark, root)
        folders = before.folders | {name: [*before.folders.get(name, []), os.path.join(folder, name)] for name in feeds}
        if publish(spark, root, Version(before.number + 1, folders)):
            return


def feed_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The history of one feed: a row per id and version, with the feed's columns.

    ``valid_to`` is the start of the next version, NULL for the last; ``changed`` names the columns that differ
    from the version before.
    """
    folders = [os.path.join(root, folder) for folder in latest(spark, root).folders.get(name, [])]
    if not folders:
        raise ValueError(f"no deliveries of {name}")
    return versions_of(spark.read.parquet(*folders))


def versions_of(deliveries: DataFrame) -> DataFrame:
    """Versions from delivered rows; rows equal in id and fetched_at count once."""
    once = latest_per_key(deliveries.withColumn("_order", F.lit(0)), ["id", "fetched_at"], "_order").drop("_order")
    columns = sorted(c for c in deliveries.columns if c not in ("id", "fetched_at"))
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    before = F.lag(F.struct(*columns)).over(by_time)
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in columns]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    versions = once.withColumn("_before", before).withColumn("changed", changed).where(F.col("_before").isNull() | (F.size("changed") > 0))
    return versions.select(
        "id", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"), "changed", *columns,
    )


def feed_as_of(spark: SparkSession, root: str, name: str, time: str) -> DataFrame:
    """The feed as it stood at a time: the version of each id that was valid then."""
    at: Column = F.lit(time).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return feed_versions(spark, root, name).where(valid).drop("version", "valid_to", "changed").withColumnRenamed("valid_from", "fetched_at")
