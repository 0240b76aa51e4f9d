"""Intermediate tables and plain files in the folder that the cluster shares."""

from __future__ import annotations

from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from xgscope.sources.warehouse import new_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to a fresh shared folder and read it back.

    What follows reads the files, so a lost executor costs no earlier work, and
    several readers don't repeat it.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_folder(spark: SparkSession, name: str) -> str:
    """The full address of a fresh shared folder, for files that tasks write and read themselves."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(new_folder(spark, name))
    hadoop = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop.makeQualified(path).toString()


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of an address such as file:/a, hdfs://h/a or s3://b/a."""
    parts = urlparse(address)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(address)
