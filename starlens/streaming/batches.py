"""Keyed tables maintained by ``foreachBatch`` streams, without a table format.

Every micro-batch appends the new values of the keys it changed, labelled with
its batch id; the table is the newest value of each key. A batch may run again
after a failure (same id, same input, same state), which appends the same
values once more and so changes nothing. A batch's work follows the keys it
changed, and nothing is overwritten, deleted or listed on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
BUCKET = "bucket"
#: Folders that a log with a bucket column is spread over.
BUCKETS = 16


class ChangeLog:
    """The table below ``path`` with the columns of ``schema``, one row per ``keys``.

    With ``bucket_by``, one of the keys, its values are spread over folders, so
    that what belongs to a few of them can be read without the rest.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], bucket_by: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.bucket_by = bucket_by

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(BUCKETS)).cast("int").alias(BUCKET)

    def append(self, changed: DataFrame, batch_id: int) -> None:
        """Add the new values of the keys that ``batch_id`` changed."""
        labelled = changed.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH))
        if self.bucket_by is None:
            labelled.write.mode("append").parquet(self.path)
        else:
            spread = labelled.withColumn(BUCKET, self._bucket()).repartition(BUCKET)
            spread.write.mode("append").partitionBy(BUCKET).parquet(self.path)

    def read_with(self, changed: DataFrame) -> DataFrame:
        """The newest value of every key in the folders that appended rows ``changed`` belong to."""
        buckets = [r[0] for r in changed.select(self._bucket()).distinct().collect()]
        return self._newest([f"{self.path}/{BUCKET}={b}" for b in buckets])

    def read(self) -> DataFrame:
        """The newest value of every key. The folder exists once a batch has run."""
        return self._newest([self.path])

    def _newest(self, paths: list[str]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        values = F.struct(*[c for c in self.schema.fieldNames() if c not in self.keys])
        rows = self.spark.read.schema(stored).parquet(*paths) if paths else self.spark.createDataFrame([], stored)
        newest = rows.groupBy(*self.keys).agg(F.max_by(values, BATCH).alias("v"))
        return newest.select(*self.keys, "v.*").select(*self.schema.fieldNames())
