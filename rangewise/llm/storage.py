"""Tables and folders that operators write to the shared checkpoint folder of the session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from rangewise.config import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """The path of a folder that doesn't exist yet, where every executor can write."""
    return f"{checkpoint_dir(spark).rstrip('/')}/llm-{uuid4().hex}"


def written(df: DataFrame, **options: str) -> DataFrame:
    """Write a table and read it again, so that later steps survive lost executors without redoing it."""
    path = new_folder(df.sparkSession)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_key(rows: DataFrame, columns: str) -> StructType:
    """The schema of a result that carries ``key`` of ``rows`` before the given columns.

    The key may be a struct of a whole row, so that a result needs no join to find its row again.
    """
    return StructType([rows.schema["key"], *DataType.fromDDL(columns).fields])
