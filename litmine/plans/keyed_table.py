"""A table of rows by key, kept in buckets, of which a load rewrites only those that it touches.

Each load adds new files for its buckets under the next version number; the newest version of a bucket counts.
Nothing is deleted, so readers and repeated loads never meet a half-written bucket, and old versions can be cleared
away at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """The table at ``path`` with rows of ``schema``, found by its columns ``keys``.

    ``buckets`` must stay the same for a table; choose it so that a bucket suits one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int = 32):
        self.spark, self.path, self.keys, self.buckets = spark, path, keys, buckets
        self.schema = spark.createDataFrame([], schema).schema
        self._newest = self._versions()

    def _versions(self) -> dict[int, int]:
        """The newest version of each bucket that an earlier run has left."""
        try:
            found = self.spark.read.parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.bucket: r.version for r in found.groupBy("bucket").agg(F.max("version").alias("version")).collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows of the whole table or of some buckets; no others are read."""
        wanted = [f"{self.path}/bucket={b}/version={v}" for b, v in self._newest.items() if buckets is None or b in buckets]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        # Each version of a bucket has one row without keys, which keeps an emptied bucket in the table.
        return self.spark.read.schema(self.schema).parquet(*wanted).where(F.coalesce(*self.keys).isNotNull())

    def apply(self, keys: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of ``keys`` by ``merge(their current rows)``; returns their numbers."""
        touched = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
        if touched:
            version = max(self._newest.values(), default=0) + 1
            merged = merge(self.rows(touched)).select(*self.schema.names).withColumn("bucket", self._bucket())
            markers = self.spark.createDataFrame([(b,) for b in touched], "bucket int").select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema], "bucket")
            (merged.union(markers).withColumn("version", F.lit(version)).repartition("bucket")
             .write.partitionBy("bucket", "version").mode("append").parquet(self.path))
            self._newest.update({b: version for b in touched})
        return touched
