"""Tables that are updated batch by batch: a later version of a row replaces the earlier one.

Every batch is a folder of its own, named by its number, and readers keep the newest version
of each row. A batch that is repeated after a failure replaces its folder, so its rows count once,
and nothing that was written before is ever changed. To bound what a reader has to merge, every
``fold_every``-th batch holds the whole table as it stands then, and readers begin there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class UpsertTable:
    """Rows of ``schema``, unique by ``key``; the greatest ``newest`` wins, then the latest batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], newest: str | None = None, fold_every: int = 200):
        self.spark, self.path, self.key, self.newest, self.fold_every = spark, path, key, newest, fold_every
        self.schema = StructType.fromDDL(schema)
        for kind in ("whole", "changes"):  # so that the table can be read before its first batch
            spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{path}/{kind}/batch=-1")

    def _versions(self, kind: str) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema.fields, StructField("batch", LongType())])).parquet(f"{self.path}/{kind}")

    def _newest(self, versions: DataFrame) -> DataFrame:
        order = [F.col(self.newest).desc_nulls_last()] if self.newest else []
        latest = Window.partitionBy(*self.key).orderBy(*order, F.col("batch").desc())
        return versions.withColumn("version", F.row_number().over(latest)).where("version = 1").select(*self.schema.names)

    def changes(self, after: int = -1) -> DataFrame:
        """The rows that each batch after a given one brought, with its number in ``batch``."""
        return self._versions("changes").where(F.col("batch") > after)

    def read(self, condition: F.Column | None = None) -> DataFrame:
        """The newest version of every row. A ``condition`` on key columns is applied to the files."""
        start = self._versions("whole").agg(F.max("batch")).first()[0]
        start = -1 if start is None else start
        versions = self._versions("whole").where(F.col("batch") == start).unionByName(self.changes(start))
        return self._newest(versions if condition is None else versions.where(condition))

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Write one batch. ``rows`` may hold several versions of a row."""
        changed = self._newest(rows.select(*self.schema.names, F.lit(batch).cast("long").alias("batch")))
        changed.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch}")
        if (batch + 1) % self.fold_every == 0:
            # A repeated batch must not read the folder that it is about to replace.
            start = self._versions("whole").where(F.col("batch") < batch).agg(F.max("batch")).first()[0]
            start = -1 if start is None else start
            versions = self._versions("whole").where(F.col("batch") == start).unionByName(self.changes(start).where(F.col("batch") <= batch))
            self._newest(versions).write.mode("overwrite").parquet(f"{self.path}/whole/batch={batch}")
