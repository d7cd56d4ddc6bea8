"""Incidents: each user's visits to suspect domains, grouped by the time between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions import timefmt
from enrichflow.operators.running import with_last
from enrichflow.sources.sinks import materialize

DEFAULT_GAP_MS = 1_800_000

_ORDER = ["event_time", "partition", "offset"]
_CONTACTS = ["cn", "email", "room_number"]


def suspect_incidents(asof: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """One row per incident: suspect visits of a user, each at most ``gap_ms`` after the one before.

    ``asof`` has activities with the verdict of their time, and the contact columns. Visits to other
    domains neither end nor extend an incident. ``came_from`` is the domain visited directly before the
    incident; contacts are the newest known at its end. Activities without a user take no part.
    """
    spark = asof.sparkSession
    visits = materialize(spark, asof.where(F.col("user_id").isNotNull())
                         .select("user_id", *_ORDER, "domain", "suspect", *_CONTACTS), "visits")
    suspect_time = F.when(F.col("suspect"), F.col("event_time"))
    seen = with_last(visits, "user_id", _ORDER,
                     before={"_came_from": F.col("domain"), "_last_suspect": suspect_time},
                     so_far={f"_{c}": F.col(c) for c in _CONTACTS}).where("suspect")
    gap = timefmt.to_millis(F.col("event_time")) - timefmt.to_millis(F.col("_last_suspect"))
    starts = F.col("_last_suspect").isNull() | (gap > gap_ms)
    seen = materialize(spark, seen.withColumn("_start", F.when(starts, F.col("event_time"))), "suspect-visits")
    grouped = with_last(seen, "user_id", _ORDER, so_far={"started_at": F.col("_start")})
    place = F.struct(*_ORDER)
    return grouped.groupBy("user_id", "started_at").agg(
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("domain").alias("domains"),
        F.min_by("_came_from", place).alias("came_from"),
        *[F.max_by(f"_{c}", place).alias(c) for c in _CONTACTS])
