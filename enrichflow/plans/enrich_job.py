"""The enrichment job: activities and the verdict log in; enriched, dead-letter,
retry and quarantine records, verdict write-backs and route counts out.

Plan of one batch (a backfill, or one micro-batch of a stream):

1. Ingest the activity records (de-duplicate, decode, event time, quarantine).
2. Build the live cache: the newest verdict per key of the verdict log (base log
   plus write-backs of *earlier* batches only), optionally expired.
3. Lookup stage: distinct usable domains (map-side aggregate) that the live cache
   lacks are resolved once each at the service and classified. Its result is
   written once, so no later step calls the service again.
4. The live cache and the lookup results form one table with a row per domain;
   every usable activity joins it once on the exact domain.
5. Each record gets exactly one route: quarantine, dlq, enriched or retry.

The decoded activities are written once. Steps 1 to 5 then shuffle only the columns that decide a
record's route, and whole records move once, when they meet their routes. The table of step 4 is
written first, so that Spark can split a domain with many rows over several tasks; quarantined and
dead-letter rows are spread by offset. Every output is written to its own
``batch=<id>`` folder with overwrite, so rerunning a batch replaces its output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions import timefmt, wire
from enrichflow.functions.domains import has_usable_domain
from enrichflow.operators import activities as acts
from enrichflow.operators import log_append
from enrichflow.operators import service as svc
from enrichflow.operators import verdicts as vds
from enrichflow.schemas import ROUTE_DLQ, ROUTE_ENRICHED, ROUTE_QUARANTINE, ROUTE_RETRY
from enrichflow.sources import sinks
from enrichflow.sources.topics import read_topic

ON_MISS_RESOLVED = "resolved"
ON_MISS_PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class EnrichOptions:
    """Parameters of one enrichment batch.

    ``on_miss``: 'resolved' gives an activity that caused a lookup the fresh
    verdict; 'placeholder' sends it out unflagged and incomplete (only later
    activities see the verdict). ``http_errors``: 'suspect' treats a non-2xx reply
    as a suspect verdict; 'retry' treats it as a failure. ``ttl_ms`` expires the
    live cache at the latest sweep before ``now`` (None: no expiry).
    """
    now: str = vds.DEFAULT_NOW
    on_miss: str = ON_MISS_RESOLVED
    http_errors: str = "suspect"
    ttl_ms: int | None = None
    sweep_period_ms: int | None = vds.DEFAULT_SWEEP_PERIOD_MS
    template_id: int = 1


def _now_text(now: str):
    return timefmt.iso_millis(F.to_timestamp(F.lit(now)))


def live_cache(decoded_verdicts: DataFrame, options: EnrichOptions,
               order_cols: tuple[str, ...] = ("offset",)) -> DataFrame:
    """Newest verdict per key, expired by the options' TTL when one is set."""
    latest = vds.latest_verdicts(decoded_verdicts, order_cols)
    return vds.expire_verdicts(latest, options.now, options.ttl_ms, options.sweep_period_ms)


def usable(records: DataFrame) -> DataFrame:
    """Records that reach the cache: not quarantined and with a usable domain."""
    return records.where(F.col("reason").isNull() & has_usable_domain(F.col("domain")))


def lookup_stage(records: DataFrame, live: DataFrame, service, templates: DataFrame,
                 options: EnrichOptions) -> DataFrame:
    """One row per distinct usable domain missing from the live cache.

    Columns: domain, misses (records), request, status, body, error, raised,
    outcome, suspect (null on KO), stamp (now as ISO text on OK, else null).
    """
    domains = usable(records).groupBy("domain").agg(F.count(F.lit(1)).alias("misses"))
    missing = domains.join(live.select(F.col("key").alias("domain")), "domain", "left_anti")
    requests = svc.with_request(missing, templates, options.template_id)
    return svc.resolve_and_classify(requests, service, options.http_errors,
                                    now_text=_now_text(options.now))


def route_records(records: DataFrame, live: DataFrame, lookups: DataFrame,
                  options: EnrichOptions) -> DataFrame:
    """Every record with its route, output key and flags.

    Adds: route, out_key, hit (null unless usable), suspect and lookup_complete
    (null unless enriched).
    """
    return with_output_key(decide_routes(records, live, lookups, options))


def with_output_key(routed: DataFrame) -> DataFrame:
    """Add ``out_key``: the original key of a dead letter, the activity id of enriched and retry records."""
    r = F.col("route")
    return routed.withColumn("out_key", F.when(r == F.lit(ROUTE_DLQ), F.col("key"))
                             .when(r != F.lit(ROUTE_QUARANTINE), F.col("activity_id")))


def decide_routes(records: DataFrame, live: DataFrame, lookups: DataFrame,
                  options: EnrichOptions) -> DataFrame:
    """:func:`route_records` without the output key. Of the records it needs offset, domain and reason."""
    table = (live.select(F.col("key").alias("_jk"), F.lit(True).alias("_hit"),
                         F.col("suspect").alias("_vs"), F.lit(None).cast("string").alias("_oc"))
             .unionByName(lookups.select(F.col("domain").alias("_jk"),
                                         F.lit(False).alias("_hit"),
                                         F.col("suspect").alias("_vs"),
                                         F.col("outcome").alias("_oc"))))
    if options.on_miss not in (ON_MISS_RESOLVED, ON_MISS_PLACEHOLDER):
        raise ValueError("on_miss must be 'resolved' or 'placeholder'")
    # Written, so that the join shuffles it anew and Spark can split the partition of a hot domain.
    table = sinks.materialize(records.sparkSession, table.withColumn("_lot", F.lit(-1).cast("long")), "domains")
    # One pass: every record joins the per-domain table once. Records that never
    # reach the cache have lots that the table lacks.
    reaches = F.col("reason").isNull() & has_usable_domain(F.col("domain"))
    keyed = records.withColumn("_use", reaches) \
        .withColumn("_jk", F.when(F.col("_use"), F.col("domain")).otherwise(F.lit(""))) \
        .withColumn("_lot", F.when(F.col("_use"), F.lit(-1).cast("long")).otherwise(F.col("offset")))
    joined = keyed.join(table, ["_jk", "_lot"], "left")

    hit = F.coalesce(F.col("_hit"), F.lit(False))
    ok = F.col("_oc") == F.lit(svc.OUTCOME_OK)
    resolved = options.on_miss == ON_MISS_RESOLVED
    miss_suspect = F.col("_vs") if resolved else F.lit(False)
    miss_complete = F.lit(True) if resolved else F.lit(False)
    route = (F.when(F.col("reason").isNotNull(), F.lit(ROUTE_QUARANTINE))
             .when(~F.col("_use"), F.lit(ROUTE_DLQ))
             .when(hit | ok, F.lit(ROUTE_ENRICHED))
             .otherwise(F.lit(ROUTE_RETRY)))
    routed = joined.withColumn("route", route)
    enriched = F.col("route") == F.lit(ROUTE_ENRICHED)
    return routed.withColumns({
        "hit": F.when(F.col("_use"), hit),
        "suspect": F.when(enriched & hit, F.coalesce(F.col("_vs"), F.lit(False)))
                    .when(enriched, F.coalesce(miss_suspect, F.lit(False))),
        "lookup_complete": F.when(enriched & hit, F.lit(True)).when(enriched, miss_complete),
    }).drop("_jk", "_lot", "_use", "_hit", "_vs", "_oc")


ROUTED_COLUMNS = ["partition", "offset", "route", "out_key", "activity_id", "domain",
                  "suspect", "lookup_complete"]


def sink_records(routed: DataFrame) -> DataFrame:
    """The records each output receives: (route, key, value) plus identity.

    enriched: the enriched wire object keyed by activity id; dlq: the activity under
    its original key; retry: the bare activity keyed by activity id; quarantine: the
    raw value with its reason.
    """
    value = (F.when(F.col("route") == F.lit(ROUTE_ENRICHED),
                    wire.encode_enriched(F.col("suspect"), F.col("lookup_complete")))
             .when(F.col("route") == F.lit(ROUTE_QUARANTINE), F.col("value"))
             .otherwise(wire.encode_activity()))
    return routed.select(
        "route", F.col("out_key").alias("key"), value.alias("value"), "reason",
        "partition", "offset", "timestamp", "event_time", "activity_id", "domain", "suspect",
        "lookup_complete", "hit")


def route_counts(routed: DataFrame) -> DataFrame:
    """The job's counters for one batch, in one row."""
    r = F.col("route")
    counts = routed.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(r == F.lit(ROUTE_QUARANTINE)).alias("quarantine"),
        F.count_if(r == F.lit(ROUTE_DLQ)).alias("dlq"),
        F.count_if(r == F.lit(ROUTE_ENRICHED)).alias("enriched"),
        F.count_if(r == F.lit(ROUTE_RETRY)).alias("retry"),
        F.count_if(F.col("hit") == F.lit(False)).alias("cache_misses"),
        # One call per distinct domain that missed the cache.
        F.count_distinct(F.when(F.col("hit") == F.lit(False), F.col("domain"))).alias("calls"))
    return counts


def writeback_records(lookups: DataFrame, log: DataFrame, now: str) -> DataFrame:
    """One verdict-log record per domain resolved OK, keyed by the domain and placed
    behind the records of ``log`` in the partition of its key."""
    ok = lookups.where(F.col("outcome") == F.lit(svc.OUTCOME_OK))
    placed = log_append.place_records(ok.select(F.col("domain").alias("key"), "suspect", "stamp"), log)
    return placed.select(
        "key", wire.encode_verdict(F.col("key"), F.col("suspect"), F.col("stamp")).alias("value"),
        "partition", "offset", F.to_timestamp(F.lit(now)).alias("timestamp"))


#: A verdict log: a folder of Parquet files, or a function that reads the topic as a batch.
VerdictLog = str | Callable[[SparkSession], DataFrame]

_RECORD = ["key", "kind", "domain", "suspect", "stamp", "record_time", "partition", "offset"]


def log_tail(spark: SparkSession, verdict_log: VerdictLog, out_root: str, before_batch: int | None = None) -> DataFrame:
    """The decoded records that the verdict log received since the batch before.

    Each batch stores how far it read every partition, so only later offsets are read and decoded.
    """
    log = verdict_log(spark) if callable(verdict_log) else read_topic(spark, verdict_log)
    reached = sinks.last_version(spark, out_root, "_log_reached", before_batch)
    if reached is not None:
        ends = reached.select("partition", "max_offset").collect()  # as many as the topic has partitions
        new = ~F.col("partition").isin([r["partition"] for r in ends])
        for r in ends:
            new = new | ((F.col("partition") == r["partition"]) & (F.col("offset") > r["max_offset"]))
        log = log.where(new)
    return vds.decode_verdicts(log)


def newest_records(spark: SparkSession, tail: DataFrame, out_root: str, before_batch: int | None = None) -> DataFrame:
    """The newest record per key, deletes included, of all that was logged or learned so far.

    The write-backs of a batch rank after what the log held when it ran, and before ``tail``.
    """
    rows = tail.where(F.col("kind") != F.lit(wire.KIND_CORRUPT)).select(*_RECORD, F.lit(2).alias("rank"))
    stored = sinks.last_version(spark, out_root, "_verdicts", before_batch)
    learned = sinks.last_version(spark, out_root, "verdict_writeback", before_batch)
    if stored is not None:
        rows = rows.union(stored.select(*_RECORD, F.lit(0)))
    if learned is not None:
        rows = rows.union(vds.decode_verdicts(learned).select(*_RECORD, F.lit(1)))
    return (rows.groupBy("key").agg(F.max_by(F.struct(*_RECORD[1:]), F.struct("rank", "offset")).alias("r"))
            .select("key", "r.*"))


def _write_packed(df: DataFrame, path: str, *folders: str) -> str:
    """Write a table with a row per activity under the denser compression."""
    df.write.mode("overwrite").option("compression", "zstd").partitionBy(*folders).parquet(path)
    return path


def run_batch(spark: SparkSession, activities: DataFrame, verdict_log: VerdictLog, service,
              templates: DataFrame, out_root: str, batch_id: int,
              options: EnrichOptions = EnrichOptions(),
              carried: DataFrame | None = None,
              known_times: DataFrame | None = None) -> dict[str, str]:
    """Run one enrichment batch and write every output under ``out_root``.

    ``activities`` is the activity envelope of this batch. Written, each in
    ``<output>/batch=<batch_id>``: ``_stage`` (decoded records, so the JSON is
    parsed once), ``_distinct`` (what decides the route of each distinct one), ``lookups`` (service results, the only place the service is
    called), ``records`` (all outputs, one folder per route), ``verdict_writeback``
    (new verdict-log records), ``counts`` and ``_partition_time`` (state carried
    to the next micro-batch), and in ``_verdicts`` and ``_log_reached`` the newest verdict record
    per key and how far the log was read. Rerunning a batch id replaces what it wrote.
    ``known_times`` (partition, offset, event_time) holds the times that undated records
    got in an earlier batch, for records that come back.
    """
    paths: dict[str, str] = {}
    paths["stage"] = _write_packed(acts.numbered_rows(activities), sinks.batch_path(out_root, "_stage", batch_id))
    rows = spark.read.parquet(paths["stage"])
    stage = acts.first_copies(rows.select("_row", "partition", "offset", "domain", "corrupt", "no_value", "date_state", "event_time"))
    if known_times is not None:
        known = known_times.select("partition", "offset", F.col("event_time").alias("_known"))
        undated = (F.col("date_state") == F.lit(timefmt.DATE_MISSING)) & F.col("_known").isNotNull()
        stage = (stage.join(known, ["partition", "offset"], "left")
                 .withColumn("event_time", F.when(undated, F.col("_known")).otherwise(F.col("event_time")))
                 .withColumn("date_state", F.when(undated, F.lit(timefmt.DATE_VALID)).otherwise(F.col("date_state")))
                 .drop("_known"))
    distinct = _write_packed(stage, sinks.batch_path(out_root, "_distinct", batch_id))
    records = acts.apply_partition_time(spark.read.parquet(distinct), carried)

    tail = log_tail(spark, verdict_log, out_root, batch_id)
    tail = spark.read.parquet(sinks.write_batch(tail, out_root, "_log_tail", batch_id))
    newest = newest_records(spark, tail, out_root, batch_id)
    newest = spark.read.parquet(sinks.write_batch(newest, out_root, "_verdicts", batch_id))
    live = vds.expire_verdicts(newest.where(F.col("kind") == F.lit(wire.KIND_VERDICT)), options.now, options.ttl_ms, options.sweep_period_ms)

    lookups = lookup_stage(records, live, service, templates, options)
    paths["lookups"] = sinks.write_batch(lookups, out_root, "lookups", batch_id)
    lookups = spark.read.parquet(paths["lookups"])

    routes = (decide_routes(records.select("_row", "offset", "domain", "reason", "event_time"), live, lookups, options)
              .select("_row", "reason", "event_time", "route", "hit", "suspect", "lookup_complete"))
    routed = sink_records(with_output_key(rows.drop("event_time").join(routes, "_row")))
    paths["records"] = _write_packed(routed, sinks.batch_path(out_root, "records", batch_id), "route")
    written = spark.read.schema(routed.schema).parquet(paths["records"])  # no file where all were copies

    # How far the log was read, and the last offset taken in each partition, write-backs included.
    ends = tail.select("partition", F.col("offset").alias("max_offset"), F.col("offset").alias("last_offset"))
    before = sinks.last_version(spark, out_root, "_log_reached", batch_id)
    ends = ends if before is None else ends.union(before.select(ends.columns))
    taken = newest.select("key", "partition", "offset").union(ends.groupBy("partition").agg(F.max("last_offset").alias("offset"))
                                                              .select(F.lit(None).cast("string"), "partition", "offset"))
    paths["verdict_writeback"] = sinks.write_batch(writeback_records(lookups, taken, options.now), out_root, "verdict_writeback", batch_id)
    ends = ends.union(spark.read.parquet(paths["verdict_writeback"]).select("partition", F.lit(-1).cast("long"), "offset"))
    sinks.write_batch(ends.groupBy("partition").agg(F.max("max_offset").alias("max_offset"), F.max("last_offset").alias("last_offset")),
                      out_root, "_log_reached", batch_id)
    paths["counts"] = sinks.write_batch(route_counts(written), out_root, "counts", batch_id)
    paths["partition_time"] = sinks.write_batch(
        acts.partition_time_state(records, carried), out_root, "_partition_time", batch_id)
    return paths
