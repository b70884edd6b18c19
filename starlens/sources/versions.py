"""Tables that a batch job merges into and replaces as a whole.

Each merge writes the complete new table to a fresh folder and then commits
it to a log; readers take the latest committed version. A merge that dies
midway leaves an uncommitted folder that is never read, and nothing is
overwritten in place, so the job can simply be rerun. Suited to tables keyed
by (repository, login) or by login, which grow with users, not with events.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A Parquet table below ``root`` kept as committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, str | None]:
        """Number and folder of the latest committed version; (0, None) before the first."""
        try:
            log = self.spark.read.schema("version long, path string").json(f"{self.root}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None
        last = log.agg(F.max(F.struct("version", "path")).alias("last")).first()["last"]
        return (0, None) if last is None else (last["version"], last["path"])

    def current(self) -> DataFrame | None:
        """The latest committed version, or None before the first commit."""
        path = self._latest()[1]
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; returns its folder."""
        version = self._latest()[0] + 1
        path = f"{self.root}/data/{version:012d}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        record = self.spark.createDataFrame([(version, path)], "version long, path string")
        record.coalesce(1).write.mode("append").json(f"{self.root}/commits")
        return path
