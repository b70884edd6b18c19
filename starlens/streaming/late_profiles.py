"""Enrich star events while their users' profiles are still arriving.

Events and profile responses are two streams, joined with each other on the
login. Spark keeps the rows of both sides in the join's state, so a match is
found by whichever row comes second. A second query writes the events as they
are. Reading takes, for each login, the matches of its first successful
attempt, and the plain events of logins without any.

State grows with the events and profiles seen, since any profile may still
come. On a cluster it belongs in the RocksDB state store (see ``jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.operators import events as ev
from starlens.session import work_path
from starlens.sources import profiles as pr
from starlens.sources.tables import table_path
from starlens.streaming.jobs import _await, _trigger, stream_source


def run_stream_late_profiles(
    spark: SparkSession,
    events_path: str,
    responses_path: str,
    out_path: str,
    once: bool = True,
    files_per_batch: int | None = None,
) -> list:
    """Append events and their matches with profiles below ``out_path``; returns the two running queries."""
    events = stream_source(spark, events_path, files_per_batch)
    # A saved response may be there twice, which must not double its events.
    responses = pr.usable_responses(stream_source(spark, responses_path, files_per_batch)).dropDuplicates(["login", "attempt"])
    profiles = responses.select(F.col("login").alias("_login"), "attempt", pr.parse_profile("body").alias("_profile"))
    matches = events.join(profiles, F.col("user.login") == F.col("_login"))
    enriched = matches.select(*[F.col("_profile").alias(c) if c == "user" else c for c in events.columns], "_login", "attempt")

    def append(rows: DataFrame, name: str):
        writer = (
            rows.writeStream.format("parquet")
            .option("checkpointLocation", f"{out_path}/_checkpoint_{name}")
            .option("path", f"{out_path}/{name}")
            .outputMode("append")
        )
        return _trigger(writer, once).start()

    return [append(events, "events"), append(enriched, "matches")]


def read_late_profiles(spark: SparkSession, out_path: str, event_schema: T.StructType) -> DataFrame:
    """Every event so far, its ``user`` replaced by the first profile that has arrived, with ``enriched``.

    An event whose match is still being written shows up once it is.
    """
    events = spark.read.schema(event_schema).parquet(f"{out_path}/events")
    match_schema = T.StructType([*event_schema.fields, T.StructField("_login", T.StringType()), T.StructField("attempt", T.IntegerType())])
    matches = spark.read.schema(match_schema).parquet(f"{out_path}/matches")
    first = matches.groupBy("_login").agg(F.min("attempt").alias("attempt"))
    enriched = matches.join(first, ["_login", "attempt"]).drop("_login", "attempt").withColumn("enriched", F.lit(True))
    plain = events.join(first, F.col("user.login") == F.col("_login"), "left_anti").withColumn("enriched", F.lit(False))
    return enriched.unionByName(plain)


def stream_enrich_late_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Star events enriched while profile responses arrive as well."""
    out = work_path(spark, "stream-late-profiles")
    paths = table_path(folder, "star_events"), table_path(folder, "profile_responses")
    for query in run_stream_late_profiles(spark, *paths, out):
        _await(query)
    return ev.enriched_summary(read_late_profiles(spark, out, spark.read.parquet(paths[0]).schema))
