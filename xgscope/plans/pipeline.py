"""The feed → processed → warehouse pipeline.

:func:`clean_feeds` turns the five raw feeds into the six processed datasets,
:func:`stage_load` merges them into a warehouse and writes what is new, and
:func:`load_warehouse` gates that merge on the constraint audit and
publishes it as a new committed version. :func:`warehouse_from_feeds`
gives the analyses a published warehouse for a feeds folder, building it once
per session.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from xgscope.operators import clean, load, profile
from xgscope.plans import analyses, views
from xgscope.operators.constraints import check_constraints
from xgscope.sources.feeds import FEEDS, feed_path, read_feed
from xgscope.sources.payloads import ingest_team_history
from xgscope.sources.warehouse import (
    SORT_KEYS,
    TABLES,
    Version,
    Warehouse,
    conform,
    empty_warehouse,
    latest,
    new_folder,
    publish,
    read_dataset,
    read_version,
    read_warehouse,
    schema_of,
    totals_folder,
)


@dataclass(frozen=True)
class Processed:
    """The six processed datasets."""

    shots: DataFrame
    players: DataFrame
    matches: DataFrame
    team_stats: DataFrame
    teams: DataFrame
    seasons: DataFrame

    def datasets(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass(frozen=True)
class Feeds:
    """The five raw feeds, team histories flattened to one row per entry and fetch."""

    season_calendar: DataFrame
    match_feed: DataFrame
    shot_feed: DataFrame
    player_feed: DataFrame
    team_history: DataFrame


def read_feeds(spark: SparkSession, feeds_dir: str) -> Feeds:
    feeds = {name: read_feed(spark, feeds_dir, name) for name in FEEDS}
    return Feeds(team_history=ingest_team_history(feeds.pop("team_payloads")), **feeds)


def clean_feeds(feeds: Feeds) -> Processed:
    """All six processed datasets; nothing is deduplicated, only own goals are dropped."""
    matches = clean.clean_matches(feeds.match_feed)
    return Processed(
        shots=clean.clean_shots(feeds.shot_feed),
        players=clean.clean_players(feeds.player_feed),
        matches=matches,
        team_stats=clean.clean_team_stats(feeds.team_history),
        teams=clean.build_teams(matches, feeds.season_calendar),
        seasons=clean.build_seasons(feeds.season_calendar),
    )


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that don't need each other at the same time and return their results in order.

    Small jobs then use the cores that the last tasks of a large one leave idle.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in started]


class ConstraintViolation(RuntimeError):
    """A load was refused because the merged warehouse breaks a declared constraint."""


@dataclass(frozen=True)
class Staged:
    """A merge that is written but not yet published, with the number of values that no column could hold."""

    version: Version
    warehouse: Warehouse
    too_large: dict[tuple[str, str], int]

    def audit(self) -> DataFrame:
        """Violations per constraint of the six tables about to be published."""
        return check_constraints(self.warehouse, self.too_large)


MAX_FOLDERS = 32
"""Folders a table may have; the load that finds so many writes the table anew, as one."""


def stage_load(
    spark: SparkSession, root: str, processed: Processed, rebuild: bool = False, beside: dict[str, list[str]] | None = None
) -> Staged:
    """Merge processed data into the current warehouse at ``root`` and write what is new, without publishing it.

    Tables are merged in dependency order (seasons, teams, players, matches, shots, team match stats); each later
    one joins against the earlier ones as written. The sums of new shots are written beside them. ``beside`` has the folders of datasets to keep with the version.
    ``rebuild`` makes matches, shots and team stats anew; ``processed`` then has one row per shot.
    """
    base = latest(spark, root)
    existing = read_version(spark, root, base)
    # What is kept beside the tables belongs to one version; a load that doesn't renew it drops it.
    folders = {t: f for t, f in base.folders.items() if t in TABLES}
    if rebuild:
        existing = replace(empty_warehouse(spark), seasons=existing.seasons, players=existing.players)
        folders = {t: f for t, f in folders.items() if t in ("seasons", "players")}
    load_folder = os.path.join("data", uuid.uuid4().hex)
    reports, too_large = {t: [] for t in TABLES}, {}

    def stage(name: str, result: load.LoadResult) -> DataFrame:
        old, seen = folders.get(name, []), Observation()
        marked = result.marked.observe(seen, *[c.alias(n) for n, c in result.counts().items()])
        anew = result.existing is None or len(old) >= MAX_FOLDERS
        out = conform(result.whole(marked) if anew else result.new_rows(marked), name)
        if name in SORT_KEYS:
            out = out.sortWithinPartitions(*SORT_KEYS[name])
        folder = os.path.join(load_folder, name)
        out.write.parquet(os.path.join(root, folder))
        counts = seen.get
        if counts["changed"]:
            folders[name] = [folder] if anew else [*old, folder]
            if name == "shots":
                added = spark.read.schema(schema_of(name)).parquet(os.path.join(root, folder))
                views.sum_shots(added).write.parquet(os.path.join(root, totals_folder(folder)))
        for outcome, reason in [(load.INSERTED, None), (load.PRESENT, None), *[(load.SKIPPED, r) for r in load.SKIP_REASONS]]:
            if n := counts[reason or outcome]:
                reports[name].append([name, outcome, reason, n])
        too_large.update({(name, c.partition(".")[2]): n for c, n in counts.items() if c.startswith(load.TOO_LARGE)})
        return read_dataset(spark, root, Version(folders=folders), name, schema_of(name))

    seasons, teams, players = side_by_side(
        spark,
        lambda: stage("seasons", load.load_seasons(existing.seasons, processed.seasons)),
        lambda: stage("teams", load.load_teams(existing.teams, processed.teams)),
        lambda: stage("players", load.load_players(existing.players, load.latest_players(processed.players))),
    )
    matches = stage("matches", load.load_matches(existing.matches, processed.matches, seasons, teams))
    shots, stats = side_by_side(
        spark,
        lambda: stage("shots", load.load_shots(existing.shots, processed.shots, teams, matches, players, reduced=rebuild)),
        lambda: stage(
            "team_match_stats",
            load.load_team_match_stats(existing.team_match_stats, processed.team_stats, matches, teams),
        ),
    )
    report = [row for rows in reports.values() for row in rows]
    written = Warehouse(seasons, teams, players, matches, shots, stats)
    return Staged(Version(base.number + 1, folders | (beside or {}), report), written, too_large)


def publish_staged(spark: SparkSession, root: str, staged: Staged) -> bool:
    """Publish a staged merge if its audit is clean; False if another load has published in the meantime."""
    bad = staged.audit().filter(F.col("violations") > 0).collect()
    if bad:
        raise ConstraintViolation(
            "load refused: " + ", ".join(f"{r['table']}.{r['constraint']}={r['violations']}" for r in bad)
        )
    return publish(spark, root, staged.version)


def load_warehouse(spark: SparkSession, root: str, processed: Processed) -> DataFrame:
    """Merge processed data into the warehouse at ``root`` and publish it if it passes the audit.

    Only new rows are written; the stored files stay part of the next version. On any violation the load
    is refused with :class:`ConstraintViolation` and the previous version stays current. Loading the same
    input again changes no table. If another load publishes first, the merge is done again on top of it,
    so that both are kept. Returns this run's load report.
    """
    while not publish_staged(spark, root, staged := stage_load(spark, root, processed)):
        pass
    return load_report(spark, staged.version)


def load_report(spark: SparkSession, version: Version) -> DataFrame:
    """Rows per table, outcome and skip reason of the load that made a version."""
    return spark.createDataFrame(version.report, "table string, outcome string, reason string, rows bigint")


def write_processed(spark: SparkSession, folder: str, processed: Processed) -> Processed:
    """Write the six processed datasets as Parquet, replacing earlier output, and read them back."""
    for name, df in processed.datasets().items():
        df.write.mode("overwrite").parquet(os.path.join(folder, name))
    return Processed(**{n: spark.read.parquet(os.path.join(folder, n)) for n in processed.datasets()})


def clean_and_write(spark: SparkSession, feeds: Feeds, folder: str) -> Processed:
    """Clean the feeds and write the six processed datasets, replacing earlier output.

    The team dimension is built from the *written* matches, so the match
    feed's dict texts are parsed once. Returns the datasets read back.
    """
    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def matches_and_teams() -> tuple[DataFrame, DataFrame]:
        matches = write("matches", clean.clean_matches(feeds.match_feed))
        return matches, write("teams", clean.build_teams(matches, feeds.season_calendar))

    shots, (matches, teams), players, team_stats, seasons = side_by_side(
        spark,
        lambda: write("shots", clean.clean_shots(feeds.shot_feed)),
        matches_and_teams,
        lambda: write("players", clean.clean_players(feeds.player_feed)),
        lambda: write("team_stats", clean.clean_team_stats(feeds.team_history)),
        lambda: write("seasons", clean.build_seasons(feeds.season_calendar)),
    )
    return Processed(shots, players, matches, team_stats, teams, seasons)


_BUILT: dict[tuple[str, str, int], tuple[str, Staged]] = {}
_LOCK = threading.Lock()


def _files_mark(spark: SparkSession, feeds_dir: str) -> int:
    """A number that changes with the feeds' files; lists them without reading their content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [feed_path(feeds_dir, name) for name in FEEDS]
    )
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def staged_from_feeds(spark: SparkSession, feeds_dir: str) -> tuple[str, Staged]:
    """A first load of a feeds folder, written but not published, and its root; written once per session and state of the feeds."""
    key = (spark.sparkContext.applicationId, feeds_dir, _files_mark(spark, feeds_dir))
    with _LOCK:
        if key not in _BUILT:
            root = new_folder(spark, "warehouse")
            processed = clean_and_write(spark, read_feeds(spark, feeds_dir), os.path.join(root, "_processed"))
            _BUILT[key] = root, stage_load(spark, root, processed)
        return _BUILT[key]


def warehouse_from_feeds(spark: SparkSession, feeds_dir: str) -> Warehouse:
    """The published warehouse for a feeds folder, built once per Spark session and state of the feeds.

    The first call cleans and loads the feeds into an empty warehouse under
    the checkpoint folder; later calls in the same session read it back, unless
    a feed's files have changed.
    """
    root, staged = staged_from_feeds(spark, feeds_dir)
    with _LOCK:
        if latest(spark, root).number == 0:
            publish_staged(spark, root, staged)
    return read_warehouse(spark, root)


def refresh_warehouse(spark: SparkSession, feeds_dir: str, root: str) -> DataFrame:
    """Clean the feeds and load them into the warehouse at ``root``, as one restartable job.

    The processed datasets are rewritten in full (never appended) and the
    load publishes all six tables together or not at all, so a run stopped
    anywhere leaves either the previous warehouse or the new one visible, and
    running again gives the same tables as one uninterrupted run. Returns
    each table's row count in the current warehouse.
    """
    staged = clean_and_write(spark, read_feeds(spark, feeds_dir), os.path.join(root, "_processed"))
    load_warehouse(spark, root, staged)
    return table_counts(read_warehouse(spark, root))


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count per warehouse table."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in wh.tables().items()
    ]
    return reduce(DataFrame.unionByName, counts)


def categorical_columns(feeds: Feeds) -> list[tuple[str, DataFrame, list[str]]]:
    """The categorical columns whose distinct values are profiled."""
    return [
        ("shots", feeds.shot_feed, ["result", "situation", "shotType", "h_a"]),
        ("players", feeds.player_feed, ["position"]),
    ]


def counted_columns(feeds: Feeds) -> list[tuple[str, DataFrame, list[str]]]:
    """The columns whose value frequencies are profiled, raw and cleaned."""
    return [
        ("matches", feeds.match_feed, ["season", "isResult"]),
        ("shots", feeds.shot_feed, ["result", "h_a"]),
        ("shots", clean.clean_shots(feeds.shot_feed), ["is_goal"]),
        ("players", clean.clean_players(feeds.player_feed), ["position"]),
    ]


def xg_columns(feeds: Feeds) -> list[tuple[str, DataFrame, str]]:
    """The xG columns whose ranges are profiled."""
    return [("shots", feeds.shot_feed, "xG"), ("players", feeds.player_feed, "xG")]


def profile_raw_feeds(feeds: Feeds, folder: str) -> DataFrame:
    """Column profiles of the raw matches, shots, players and team stats.

    The exploration side outputs (distinct values, value counts, xG ranges,
    multi-club players, dict keys and parse failures, first rows of each
    dataset) are written as Parquet tables under ``folder``.
    """
    history = feeds.team_history
    datasets = {"matches": feeds.match_feed, "shots": feeds.shot_feed, "players": feeds.player_feed,
                "team_stats": history}
    side = {
        "distinct_values": profile.profile_distinct_values(categorical_columns(feeds)),
        "value_counts": profile.profile_value_counts(counted_columns(feeds)),
        "xg_ranges": profile.profile_ranges(xg_columns(feeds)),
        "multi_team_players": profile.multi_team_players(feeds.player_feed),
        "dict_keys": profile.profile_dict_keys(feeds.match_feed, clean.DICT_COLUMNS),
        "sample_matches": profile.profile_sample(feeds.match_feed, ["id", "fetched_at"]),
        "sample_shots": profile.profile_sample(feeds.shot_feed, ["id", "fetched_at"]),
        "sample_players": profile.profile_sample(feeds.player_feed, ["id", "season", "league", "fetched_at"]),
        "sample_team_stats": profile.profile_sample(
            history.drop("ppda", "ppda_allowed"), ["league", "season", "team_name", "date", "fetched_at"]
        ),
    }
    for name, df in side.items():
        profile.write_side_output(df, folder, name)
    columns = [
        profile.profile_columns(df).select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    ]
    return reduce(DataFrame.unionByName, columns)


def run_analysis_scripts(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Write each of the seventeen analyses (default parameters) as its own Parquet table.

    A rerun into the same folder replaces the results. Sums that several analyses start from
    are written beside them, once. Returns one row per analysis with the row count of its written table.
    """
    wh = views.write_sums(wh, os.path.join(folder, "_sums"))
    counts = []
    for name, build in analyses.ANALYSES.items():
        path = os.path.join(folder, name)
        build(wh).write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("query"), "rows")
        )
    return reduce(DataFrame.unionByName, counts)
