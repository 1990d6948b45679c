"""Reading the stored input tables, and keeping derived tables that many studies share."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.config import checkpoint_dir

BAR_TABLES = ("price_bars", "vol_bars", "instruments")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write a result table, replacing what a previous run left there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true").option("dateFormat", "yyyy-MM-dd")
    writer.save(path)
    return path


def input_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the present state of the bar tables: it changes with the path, size and time of their files."""
    files = spark.read.format("binaryFile").load([f"{data_dir}/{t}.parquet" for t in BAR_TABLES])
    version = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return hashlib.sha1(f"{data_dir} {version}".encode()).hexdigest()[:12]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job has finished writing the table at ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def shared_table(spark: SparkSession, version: str, name: str, build: Callable[[], DataFrame], partition_by: list[str]) -> DataFrame:
    """A derived table that is written by the first study to need it and read by all later ones.

    It lies under ``rangewise.tables.dir``, else under the shared checkpoint folder, in a folder for
    each ``version`` of its inputs, so changed inputs give a new table.
    """
    base = spark.conf.get("rangewise.tables.dir", None) or f"{checkpoint_dir(spark)}/rangewise-tables"
    path = f"{base}/{version}/{name}"
    if not is_complete(spark, path):
        table = build()
        # An empty table keeps the types that folder names alone would lose.
        spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(f"{path}-columns")
        write_table(table, path, partition_by)
    schema = spark.read.parquet(f"{path}-columns").schema
    return spark.read.schema(schema).parquet(path).select(schema.names)
