"""The six typed warehouse tables, stored as Parquet with atomic, versioned publishing.

Parquet has no transactions, so a load never changes files that others read. It writes
what is new into a folder of its own, and then a marker ``_commits/N.json`` that lists, for
every table, the folders that make up version N. Most folders are those of the version
before, so a load costs what it adds. Readers take the highest marker; a stopped or refused
load leaves none. Only one load can create a version's marker: of two at once, the second
finds it taken and merges again, into the version that the first one made.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from dataclasses import dataclass, field, fields

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_SCHEMAS: dict[str, str] = {
    "seasons": (
        "season_id bigint, season_name string, league string, country string, "
        "start_date date, end_date date"
    ),
    "teams": "team_id bigint, team_name string, short_name string, country string, league string",
    "players": "player_id bigint, full_name string, position string, nationality string",
    "matches": (
        "match_id bigint, season_id bigint, home_team_id bigint, away_team_id bigint, "
        "match_date timestamp_ntz, gw int, home_goals int, away_goals int, home_xg decimal(6,4), "
        "away_xg decimal(6,4), forecast_w decimal(5,4), forecast_d decimal(5,4), forecast_l decimal(5,4)"
    ),
    "shots": (
        "shot_id bigint, match_id bigint, player_id bigint, team_id bigint, xg_value decimal(6,4), "
        "is_goal boolean, result string, situation string, body_part string, minute int, "
        "x_coord decimal(5,4), y_coord decimal(5,4), player_assisted string, last_action string"
    ),
    "team_match_stats": (
        "stat_id bigint, match_id bigint, team_id bigint, h_a string, xg_for decimal(6,4), "
        "xg_against decimal(6,4), npxg_for decimal(6,4), npxg_against decimal(6,4), ppda_att int, "
        "ppda_def int, ppda_allowed_att int, ppda_allowed_def int, deep int, deep_allowed int, "
        "xpts decimal(5,4), result string, scored int, missed int"
    ),
}
TABLES = tuple(TABLE_SCHEMAS)

SORT_KEYS: dict[str, list[str]] = {
    "matches": ["season_id", "match_id"],
    "shots": ["match_id", "shot_id"],
    "team_match_stats": ["match_id", "team_id"],
}
"""Within-file order, so that Parquet min/max statistics prune row groups on the join keys."""


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[table])


TOTALS_SCHEMA = (
    "match_id bigint, team_id bigint, player_id bigint, situation string, body_part string, "
    "shots bigint, xg decimal(16,4), xg_units bigint, goals bigint"
)
"""Shots summed per match, team, player, situation and body part; sums of several loads add up."""


def totals_folder(shots_folder: str) -> str:
    """Where the sums of a folder of shots lie: beside it."""
    return os.path.join(os.path.dirname(shots_folder), "shot_totals")


@dataclass(frozen=True)
class Warehouse:
    """The six warehouse tables as DataFrames, and the stored sums of the shots, if there are any.

    ``team_totals`` and ``player_totals`` are further sums that :func:`xgscope.plans.views.write_sums` has written.
    """

    seasons: DataFrame
    teams: DataFrame
    players: DataFrame
    matches: DataFrame
    shots: DataFrame
    team_match_stats: DataFrame
    totals: DataFrame | None = None
    team_totals: DataFrame | None = None
    player_totals: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in TABLES}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a frame to a warehouse table's exact columns and types."""
    schema = schema_of(table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so that joins with it need no exchange."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def empty_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse with six empty typed tables, as before a first load."""
    return Warehouse(**{t: no_rows(spark, schema_of(t)) for t in TABLES})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session may run
    without one; it then gets a fresh private folder, set as its checkpoint
    directory, so that later calls share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="xgscope-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Version:
    """A state of the warehouse: for each table, and each dataset kept beside them, its folders below the root."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    report: list[list] = field(default_factory=list)


def _commits(root: str) -> str:
    return os.path.join(root, "_commits")


def file_system(spark: SparkSession, path: str):
    """A path as Hadoop has it, and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    path, files = file_system(spark, folder)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version of the warehouse at ``root``; None before the first commit."""
    names = list_names(spark, _commits(root))
    return max((int(name[:-5]) for name in names if name.endswith(".json")), default=None)


def latest(spark: SparkSession, root: str) -> Version:
    """The committed version of the warehouse at ``root``; number 0, without folders, before the first commit."""
    number = current_version(spark, root)
    if number is None:
        return Version()
    marker = spark.read.text(os.path.join(_commits(root), f"{number}.json"), wholetext=True).first()
    return Version(**json.loads(marker["value"]))


def read_dataset(spark: SparkSession, root: str, version: Version, name: str, schema: StructType) -> DataFrame:
    """A table of a version, or a dataset kept beside them; empty if it has no folders."""
    folders = [os.path.join(root, folder) for folder in version.folders.get(name, [])]
    return spark.read.schema(schema).parquet(*folders) if folders else no_rows(spark, schema)


def read_version(spark: SparkSession, root: str, version: Version) -> Warehouse:
    """The six tables of one version, published or only written."""
    tables = {t: read_dataset(spark, root, version, t, schema_of(t)) for t in TABLES}
    sums = Version(folders={"totals": [totals_folder(folder) for folder in version.folders.get("shots", [])]})
    return Warehouse(**tables, totals=read_dataset(spark, root, sums, "totals", StructType.fromDDL(TOTALS_SCHEMA)))


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The committed warehouse at ``root``, or an empty one if nothing is committed."""
    return read_version(spark, root, latest(spark, root))


def publish(spark: SparkSession, root: str, version: Version) -> bool:
    """Make a written version the current warehouse; False if another load has published that number before."""
    marker, files = file_system(spark, os.path.join(_commits(root), f"{version.number}.json"))
    files.mkdirs(marker.getParent())
    text = json.dumps({f.name: getattr(version, f.name) for f in fields(version)})
    draft = f"{marker.getName()}.{uuid.uuid4().hex}.draft"
    if files.getScheme() == "file":
        return _link_new(marker.getParent().toUri().getPath(), draft, marker.getName(), text)
    return _rename_new(spark, files, marker, draft, text)


def _link_new(folder: str, draft: str, name: str, text: str) -> bool:
    """Create a local file with its whole text, unless it exists; a link can't replace a file."""
    draft = os.path.join(folder, draft)
    with open(draft, "x", encoding="utf-8") as file:
        file.write(text)
    try:
        os.link(draft, os.path.join(folder, name))
        return True
    except FileExistsError:
        return False
    finally:
        os.remove(draft)


def _rename_new(spark: SparkSession, files, marker, draft: str, text: str) -> bool:
    """The same in a shared file system, which must refuse to rename onto an existing file, as HDFS does."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    draft = jvm.org.apache.hadoop.fs.Path(marker.getParent(), draft)
    out = files.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), files.getConf())
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(draft, marker, no_options)
        return True
    except Py4JJavaError as err:
        files.delete(draft, False)
        if "FileAlreadyExistsException" in err.java_exception.getClass().getName():
            return False
        raise
