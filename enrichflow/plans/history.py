"""Replay the enrichment job over stored history, with arrival time as the clock.

A record of the verdict log replaces or removes whatever the cache holds for its key, so the
time between two records of a key is a cache life of its own: it starts with the logged verdict
(or empty, after a delete) and goes on as the self-filling cache does.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichflow.functions import timefmt
from enrichflow.functions.domains import has_usable_domain
from enrichflow.operators import cache_replay
from enrichflow.operators import service as svc
from enrichflow.operators import verdicts as vds
from enrichflow.schemas import ROUTE_DLQ, ROUTE_ENRICHED, ROUTE_QUARANTINE, ROUTE_RETRY
from enrichflow.sources.sinks import materialize

#: Start of the life before a key's first record in the log.
_BEFORE_LOG = -(1 << 62)


def _usable() -> Column:
    return F.col("reason").isNull() & has_usable_domain(F.col("domain"))


def _expires_at_ms(since_ms: Column, ttl_ms: int, sweep_period_ms: int) -> Column:
    return timefmt.ceil_to_period_ms(since_ms + ttl_ms, sweep_period_ms)


def _lives(decoded_verdicts: DataFrame) -> DataFrame:
    """Per key and record of the verdict log, the time until the key's next record."""
    # Of several records at one instant only the last has a life of its own.
    lasts = F.col("valid_to").isNull() | (timefmt.to_millis(F.col("valid_to")) > timefmt.to_millis(F.col("valid_from")))
    return vds.verdict_intervals(decoded_verdicts).where(lasts).select(
        F.col("key").alias("_key"), "is_verdict", F.coalesce("suspect", F.lit(False)).alias("_logged"), "valid_from", "valid_to",
        timefmt.to_millis(F.col("valid_from")).alias("_since"))


def _replay_cache(records: DataFrame, lives: DataFrame, service, ttl_ms: int, sweep_period_ms: int,
                  start: DataFrame | None) -> DataFrame:
    """The records that reach the cache, with what it and the service answer; ``domain`` is a struct of name and life."""
    within = ((F.col("domain") == F.col("_key")) & (F.col("timestamp") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))))
    rows = (records.where(_usable()).select("domain", "partition", "offset", "timestamp").join(lives, within, "left")
            .select(F.struct(F.col("domain").alias("name"), F.coalesce("_since", F.lit(_BEFORE_LOG)).alias("since")).alias("domain"),
                    "partition", "offset", "timestamp"))
    entries = lives.where("is_verdict").select(
        F.struct(F.col("_key").alias("name"), F.col("_since").alias("since")).alias("domain"),
        _expires_at_ms(F.col("_since"), ttl_ms, sweep_period_ms).alias("expires_at_ms"), F.col("_logged").alias("suspect"))
    if start is not None:
        entries = entries.union(start.select(
            F.struct(F.col("domain").alias("name"), F.lit(_BEFORE_LOG).alias("since")),
            timefmt.to_millis(F.col("expires_at")), "suspect"))

    missed = cache_replay.domains_needing_calls(rows, "timestamp", sweep_period_ms, entries)
    replies = materialize(records.sparkSession, svc.resolve_and_classify(
        missed.select(F.col("domain.name").alias("domain")).distinct(), service), "lookups")
    outcomes = (missed.join(replies.withColumnRenamed("domain", "_asked"), F.col("domain.name") == F.col("_asked"))
                .select("domain", "outcome", "suspect"))
    return cache_replay.replay_cache(rows, outcomes, "timestamp", ttl_ms, sweep_period_ms, entries)[0]


def replay_history(records: DataFrame, decoded_verdicts: DataFrame, service,
                   ttl_ms: int = cache_replay.DEFAULT_TTL_MS,
                   sweep_period_ms: int = cache_replay.DEFAULT_SWEEP_PERIOD_MS,
                   start: DataFrame | None = None) -> DataFrame:
    """One row per record: partition, offset, domain, route, source, suspect.

    ``records`` has partition, offset, timestamp, domain and reason (null unless quarantined).
    ``source`` says whether the cache or the service gave the verdict; it and ``suspect`` are
    null unless the record is enriched. The cache is empty at first, or holds ``start``, one snapshot
    of :func:`cache_snapshots`; then give only records and verdicts from its time on.
    """
    replayed = _replay_cache(records, _lives(decoded_verdicts), service, ttl_ms, sweep_period_ms, start)

    source = F.when(F.col("hit"), F.lit("cache")).when(F.col("outcome") == svc.OUTCOME_OK, F.lit("service"))
    answered = replayed.withColumn("source", source).select(
        "partition", "offset", F.col("domain.name").alias("domain"),
        F.when(F.col("source").isNotNull(), F.lit(ROUTE_ENRICHED)).otherwise(F.lit(ROUTE_RETRY)).alias("route"),
        "source", F.when(F.col("source").isNotNull(), F.col("suspect")).alias("suspect"))
    aside = records.where(~_usable()).select(
        "partition", "offset", "domain",
        F.when(F.col("reason").isNotNull(), F.lit(ROUTE_QUARANTINE)).otherwise(F.lit(ROUTE_DLQ)).alias("route"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("boolean").alias("suspect"))
    return answered.unionByName(aside)


def cache_snapshots(records: DataFrame, decoded_verdicts: DataFrame, service, first_day: str, last_day: str,
                    ttl_ms: int = cache_replay.DEFAULT_TTL_MS,
                    sweep_period_ms: int = cache_replay.DEFAULT_SWEEP_PERIOD_MS) -> DataFrame:
    """What the cache of :func:`replay_history` holds at 00:00 UTC of each day from ``first_day`` to ``last_day``.

    One row per snapshot and domain: snapshot_at, domain, suspect, source ('log' or 'service'), set_at,
    expires_at. Records of the very instant don't count yet, expiry due at it does.
    """
    lives = _lives(decoded_verdicts)
    asked = _replay_cache(records, lives, service, ttl_ms, sweep_period_ms, None).where(~F.col("hit") & (F.col("outcome") == svc.OUTCOME_OK))
    written = (lives.select(F.col("_key").alias("domain"), F.col("valid_from").alias("set_at"), F.lit("log").alias("source"),
                            F.when(F.col("is_verdict"), F.col("_logged")).alias("suspect"))
               .union(asked.select("domain.name", "timestamp", F.lit("service"), "suspect")))
    # At one instant the log is read before the service is asked. A domain has at most one lookup per time-to-live.
    following = F.lead("set_at").over(Window.partitionBy("domain").orderBy("set_at", "source"))
    entries = written.withColumn("replaced_at", following).where(F.col("suspect").isNotNull()).withColumn(
        "expires_at", timefmt.from_millis(_expires_at_ms(timefmt.to_millis(F.col("set_at")), ttl_ms, sweep_period_ms)))
    night = F.expr("INTERVAL 1 DAY")
    first = F.greatest(F.date_trunc("day", "set_at") + night, F.to_timestamp(F.lit(first_day)))
    last = F.least("replaced_at", F.col("expires_at") - F.expr("INTERVAL 1 MILLISECOND"), F.to_timestamp(F.lit(last_day)))
    return (entries.where(first <= last).withColumn("snapshot_at", F.explode(F.sequence(first, last, night)))
            .select("snapshot_at", "domain", "suspect", "source", "set_at", "expires_at"))


def write_snapshots(snapshots: DataFrame, path: str, first_day: str, last_day: str) -> None:
    """Write the snapshot of each night to a folder of its own, ``night=<date>``.

    Nights from ``first_day`` to ``last_day`` are replaced, also by an empty snapshot; all others stay as they are.
    """
    rows = materialize(snapshots.sparkSession, snapshots.withColumn("night", F.to_date("snapshot_at")), "snapshots")
    (rows.hint("rebalance", "night").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("night").parquet(path))
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    nights = {first + timedelta(days=n) for n in range((last - first).days + 1)}
    for night in nights - {r["night"] for r in rows.select("night").distinct().collect()}:
        rows.drop("night").limit(0).write.mode("overwrite").parquet(f"{path}/night={night}")


def read_snapshot(spark: SparkSession, path: str, night: str) -> DataFrame:
    """One written snapshot (yyyy-mm-dd), to start :func:`replay_history` from."""
    return spark.read.parquet(path).where(F.col("night") == F.lit(night).cast("date")).drop("night")
