"""Joining activities to the verdict cache.

* :func:`enrich_left_join` marks each activity by the current verdict of its exact
  domain (the stream–table join of a live pipeline, on one snapshot).
* :func:`enrich_asof` replays history: each activity sees the verdict in force at
  its event time. The verdict history is turned into per-key validity spans, and the
  join is an equi-join on domain plus a range condition, so Spark can plan it as a
  hash or sort-merge join (with AQE skew splitting for hot domains) instead of a
  window over all rows of a domain.

Activities are the big, skewed side; the verdict side has one row per key (or a few
spans per key) and is written before the join. Spark then knows its size: it broadcasts
a small one, and shuffles a large one anew for the join, which is what lets it split a
domain that holds many of the activities over several tasks. It can't split a side that
comes grouped by key out of an aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.sources.sinks import materialize


def enrich_left_join(activities: DataFrame, live: DataFrame) -> DataFrame:
    """Add ``suspect`` and ``lookup_complete`` from the live table (key = domain).

    Without a verdict: suspect false, lookup_complete false. Never adds or drops
    rows: the live table has one row per key.
    """
    v = materialize(live.sparkSession, live.select(F.col("key").alias("_vkey"), F.col("suspect").alias("_vsuspect")), "verdicts")
    joined = activities.join(v, activities["domain"] == v["_vkey"], "left")
    hit = F.col("_vkey").isNotNull()
    return (joined.withColumn("lookup_complete", hit)
            .withColumn("suspect", F.when(hit, F.coalesce("_vsuspect", F.lit(False)))
                        .otherwise(F.lit(False)))
            .drop("_vkey", "_vsuspect"))


def enrich_asof(activities: DataFrame, intervals: DataFrame,
                time_col: str = "event_time") -> DataFrame:
    """Add ``suspect`` and ``lookup_complete`` as of each activity's time.

    ``intervals`` come from :func:`enrichflow.operators.verdicts.verdict_intervals`.
    A verdict span gives lookup_complete true and its suspect; a delete span or no
    span gives false and false. A verdict at the same instant as the activity applies.
    """
    iv = materialize(intervals.sparkSession, intervals.select(
        F.col("key").alias("_ikey"), F.col("is_verdict").alias("_iver"), F.col("suspect").alias("_isus"),
        F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")), "verdict-spans")
    t = activities[time_col]
    cond = ((activities["domain"] == iv["_ikey"]) & (t >= iv["_from"])
            & (iv["_to"].isNull() | (t < iv["_to"])))
    joined = activities.join(iv, cond, "left")
    complete = F.coalesce(F.col("_iver"), F.lit(False))
    return (joined.withColumn("lookup_complete", complete)
            .withColumn("suspect", F.when(complete, F.coalesce("_isus", F.lit(False)))
                        .otherwise(F.lit(False)))
            .drop("_ikey", "_iver", "_isus", "_from", "_to"))


def write_by_day(asof: DataFrame, path: str, days: list[str] | None = None) -> None:
    """Write as-of results partitioned by the UTC day of their event time, replacing only days that occur.

    ``days`` (yyyy-mm-dd) restricts a rerun to those days; all others stay as they are.
    """
    rows = asof.withColumn("day", F.to_date("event_time"))
    if days is not None:
        rows = rows.where(F.col("day").isin([date.fromisoformat(d) for d in days]))
    # Even files, whatever a day's share of the rows.
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
