"""Ready-made jobs over a folder of tables.

Each function takes a session and a folder holding ``activity_log``,
``verdict_log``, ``lookup_replies`` and ``request_templates`` (Parquet, one file or
folder each) and returns the job's result as a lazy DataFrame. The recorded replies
stand in for the reputation service. Nothing is collected to the driver except the
request templates, a size-checked configuration table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions import wire
from enrichflow.functions.domains import has_usable_domain
from enrichflow.operators import activities as acts
from enrichflow.operators import cache_replay, lookup, routing
from enrichflow.operators import service as svc
from enrichflow.operators import verdicts as vds
from enrichflow.plans import enrich_job, history, incidents, maintenance, repair, reports, ttl_tradeoff
from enrichflow.schemas import ACTIVITY_COLUMNS, ROUTE_DLQ, ROUTE_ENRICHED, ROUTE_RETRY
from enrichflow.session import ensure_utc, new_work_dir
from enrichflow.sources import sinks
from enrichflow.sources.topics import read_table, read_topic, table_path


# ---------------------------------------------------------------- inputs

def activity_envelope(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, table_path(tables, "activity_log"))


def verdict_envelope(spark: SparkSession, tables: str) -> DataFrame:
    ensure_utc(spark)
    return read_topic(spark, table_path(tables, "verdict_log"))


def reply_service(spark: SparkSession, tables: str) -> svc.ReplyTableService:
    return svc.ReplyTableService(read_table(spark, tables, "lookup_replies"))


def request_templates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "request_templates")


def records(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Ingested activity records (all of them, quarantined ones with a reason).

    The decode stage is written once to the shared folder, so the JSON is parsed
    once however many branches read the records. Of the envelope's and the activity's
    columns only ``columns`` are written.
    """
    stage = acts.decode_stage(activity_envelope(spark, tables)).select(
        "partition", "offset", "_blk", "corrupt", "no_value", "date_state", "event_time", "_run_max", *columns)
    return acts.apply_partition_time(sinks.materialize(spark, stage, "activity-stage"))


def decoded_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return vds.decode_verdicts(verdict_envelope(spark, tables))


def live_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return vds.latest_verdicts(decoded_verdicts(spark, tables))


def _decoded(spark: SparkSession, tables: str) -> DataFrame:
    return acts.decode_activities(activity_envelope(spark, tables))


# ---------------------------------------------------------------- ingest

def decode_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct activity record, decoded, with the corrupt flag."""
    return _decoded(spark, tables).select(*acts.DECODED_COLUMNS)


def event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Event time of each decoded activity from its DATE text."""
    stamped = acts.stamp_event_time(_decoded(spark, tables))
    return (stamped.where(~F.col("corrupt"))
            .select("partition", "offset", "date", "date_state", "event_time"))


def event_time_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Event time with the partition-time fallback for activities without DATE."""
    return (records(spark, tables).where(~F.col("corrupt"))
            .select("partition", "offset", "date_state", "event_time", "has_time"))


def ingest_activities(spark: SparkSession, tables: str) -> DataFrame:
    """The typed activity table: decoded records with a time."""
    return (records(spark, tables, "key", *ACTIVITY_COLUMNS).where(F.col("reason").isNull())
            .select("partition", "offset", "key", *ACTIVITY_COLUMNS, "event_time"))


def quarantine_reasons(spark: SparkSession, tables: str) -> DataFrame:
    return reports.quarantine_reasons(records(spark, tables))


def unknown_field_counts(spark: SparkSession, tables: str) -> DataFrame:
    env = activity_envelope(spark, tables)
    decoded = wire.decode_activity(env.dropDuplicates(["partition", "offset"]))
    return reports.unknown_field_counts(decoded)


def redelivery_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.redelivery_counts(activity_envelope(spark, tables), _decoded(spark, tables))


def encode_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded activities rendered back to wire JSON."""
    return (_decoded(spark, tables).where(~F.col("corrupt"))
            .select("partition", "offset", "activity_id", wire.encode_activity().alias("json")))


def lateness_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.lateness_quantiles(acts.stamp_event_time(_decoded(spark, tables)))


# ---------------------------------------------------------------- verdict log

def decode_verdict(spark: SparkSession, tables: str) -> DataFrame:
    return decoded_verdicts(spark, tables).select(
        "partition", "offset", "key", "kind", "domain", "suspect", "stamp", "record_time")


def ingest_verdict_log(spark: SparkSession, tables: str) -> DataFrame:
    """The typed verdict history, as written; corrupt records go to quarantine beside it."""
    return maintenance.ingest_verdicts(verdict_envelope(spark, tables), new_work_dir(spark, "verdict-history"), 0).select(
        "partition", "offset", "key", "kind", "domain", "suspect", "stamp", "record_time")


def latest_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return live_verdicts(spark, tables)


def expire_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return vds.expire_verdicts(live_verdicts(spark, tables))


def eviction_counts(spark: SparkSession, tables: str) -> DataFrame:
    return vds.eviction_counts(live_verdicts(spark, tables))


def eviction_series(spark: SparkSession, tables: str) -> DataFrame:
    return vds.eviction_series(decoded_verdicts(spark, tables))


def verdict_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Periods in which each domain counted as suspect or clean."""
    return vds.verdict_periods(decoded_verdicts(spark, tables))


def recheck_expired_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Ask again about expired verdicts of visited domains; reports those that flipped."""
    return maintenance.recheck_expired(
        spark, live_verdicts(spark, tables), _valid_domains(spark, tables), verdict_envelope(spark, tables),
        reply_service(spark, tables), request_templates(spark, tables), new_work_dir(spark, "recheck"))


def writeback_partitions(spark: SparkSession, tables: str) -> DataFrame:
    """The records that one batch appends to the verdict log, as written."""
    root = new_work_dir(spark, "writebacks")
    lookups = resolve_missing_domains(spark, tables)
    written = sinks.write_batch(enrich_job.writeback_records(lookups, verdict_envelope(spark, tables), vds.DEFAULT_NOW),
                                root, "verdict_writeback", 0)
    return vds.decode_verdicts(read_topic(spark, written)).select(
        "key", "partition", "offset", "suspect", "stamp", "record_time")


def compact_verdict_log(spark: SparkSession, tables: str) -> DataFrame:
    """The live verdicts, from a snapshot written as a new version of the log."""
    path = maintenance.write_snapshot(live_verdicts(spark, tables), new_work_dir(spark, "snapshots"), 1)
    return vds.decode_verdicts(read_topic(spark, path)).select(*maintenance.SNAPSHOT_COLUMNS)


def merge_verdict_writebacks(spark: SparkSession, tables: str) -> DataFrame:
    """The snapshot after one batch's fresh verdicts were merged into it."""
    run = _run_job(spark, tables)
    return maintenance.merge_batch(spark, verdict_envelope(spark, tables), spark.read.parquet(run["lookups"]),
                                   new_work_dir(spark, "merged"), 0)


# ---------------------------------------------------------------- routing and joins

def filter_blank_domain(spark: SparkSession, tables: str) -> DataFrame:
    return (routing.blank_domain_rows(_decoded(spark, tables))
            .select("partition", "offset", "key", "activity_id", "domain"))


def filter_valid_domain(spark: SparkSession, tables: str) -> DataFrame:
    return (routing.valid_domain_rows(_decoded(spark, tables))
            .select("partition", "offset", "key", "activity_id", "user_id", "domain"))


def _left_joined(spark: SparkSession, tables: str) -> DataFrame:
    valid = routing.valid_domain_rows(_decoded(spark, tables))
    return lookup.enrich_left_join(valid, live_verdicts(spark, tables))


def split_hit_miss(spark: SparkSession, tables: str) -> DataFrame:
    return _left_joined(spark, tables).select(
        "partition", "offset", "domain", F.col("lookup_complete").alias("hit"))


def enrich_left_join(spark: SparkSession, tables: str) -> DataFrame:
    return _left_joined(spark, tables).select(
        "partition", "offset", "activity_id", "domain", "suspect", "lookup_complete")


def decode_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Enriched wire records of the left join, decoded again."""
    enc = _left_joined(spark, tables).select(
        "partition", "offset",
        wire.encode_enriched(F.col("suspect"), F.col("lookup_complete")).alias("value"))
    return wire.decode_enriched(enc).select(
        "partition", "offset", "activity_id", "domain", "suspect", "lookup_complete")


def _valid_timed(spark: SparkSession, tables: str, *more: str) -> DataFrame:
    r = records(spark, tables, "activity_id", "user_id", "domain", *more)
    return r.where(~F.col("corrupt") & F.col("has_time") & has_usable_domain(F.col("domain")))


def _asof(spark: SparkSession, tables: str, *more: str) -> DataFrame:
    intervals = vds.verdict_intervals(decoded_verdicts(spark, tables))
    return lookup.enrich_asof(_valid_timed(spark, tables, *more), intervals)


def enrich_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Each activity with the verdict of its time, from output written by UTC day."""
    columns = ["partition", "offset", "event_time", "domain", "suspect", "lookup_complete"]
    path = new_work_dir(spark, "asof")
    lookup.write_by_day(_asof(spark, tables).select(columns), path)
    return spark.read.schema("partition int, offset long, event_time timestamp, domain string, suspect boolean, "
                             "lookup_complete boolean, day date").parquet(path).select(columns)


def cache_hit_ratio_daily(spark: SparkSession, tables: str) -> DataFrame:
    return reports.cache_hit_ratio_daily(_asof(spark, tables))


def suspect_domain_reach(spark: SparkSession, tables: str) -> DataFrame:
    return reports.suspect_domain_reach(_asof(spark, tables))


def suspect_activity_per_user(spark: SparkSession, tables: str) -> DataFrame:
    return reports.suspect_activity_per_user(_asof(spark, tables))


def suspect_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visits to suspect domains as incidents, with contacts and where they came from."""
    return incidents.suspect_incidents(_asof(spark, tables, "cn", "email", "room_number"))


def late_suspect_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Activities whose domain was declared suspect only after they had passed."""
    return reports.late_suspect_activities(_asof(spark, tables), decoded_verdicts(spark, tables),
                                           live_verdicts(spark, tables))


def host_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Hosts cached under several spellings, and suspect ones that pass under another."""
    return reports.host_spellings(routing.valid_domain_rows(_decoded(spark, tables)), live_verdicts(spark, tables))


# ---------------------------------------------------------------- service

def _valid_domains(spark: SparkSession, tables: str) -> DataFrame:
    valid = routing.valid_domain_rows(_decoded(spark, tables))
    return valid.groupBy("domain").agg(F.count(F.lit(1)).alias("records"))


def render_request(spark: SparkSession, tables: str) -> DataFrame:
    return svc.render_requests(_valid_domains(spark, tables).select("domain"),
                               request_templates(spark, tables))


def resolve_external(spark: SparkSession, tables: str) -> DataFrame:
    replies = reply_service(spark, tables).resolve(_valid_domains(spark, tables).select("domain"))
    return replies.select("domain", "status", "body", "raised")


def classify_response(spark: SparkSession, tables: str) -> DataFrame:
    r = read_table(spark, tables, "lookup_replies")
    outcome, suspect = svc.classify(F.col("status"), F.col("body"), F.col("error").isNotNull())
    return r.select("domain", "status", outcome.alias("outcome"), suspect.alias("suspect"))


def reply_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    classified = svc.resolve_and_classify(_valid_domains(spark, tables),
                                          reply_service(spark, tables))
    # A raised call has no suspect from classify; the class test handles it first.
    return reports.reply_outcome_counts(
        classified.withColumn("suspect", F.coalesce("suspect", F.lit(True))))


# ---------------------------------------------------------------- the enrichment job

ROUTING_INPUT = ("key", "timestamp", "activity_id", "domain")


def _routed(spark: SparkSession, tables: str, options: enrich_job.EnrichOptions,
            columns: tuple[str, ...] = ROUTING_INPUT) -> DataFrame:
    recs = records(spark, tables, *columns).withColumn("value", F.lit(None).cast("string"))
    live = enrich_job.live_cache(decoded_verdicts(spark, tables), options)
    lookups = enrich_job.lookup_stage(recs, live, reply_service(spark, tables), request_templates(spark, tables), options)
    return enrich_job.route_records(recs, live, lookups, options)


def _run_job(spark: SparkSession, tables: str, options: enrich_job.EnrichOptions = enrich_job.EnrichOptions()) -> dict[str, str]:
    """Run the job as one batch that writes all its outputs; returns where they are."""
    ensure_utc(spark)
    return enrich_job.run_batch(spark, activity_envelope(spark, tables), table_path(tables, "verdict_log"), reply_service(spark, tables),
                                request_templates(spark, tables), new_work_dir(spark, "enrich"), 0, options)


def _written_records(spark: SparkSession, tables: str, options: enrich_job.EnrichOptions = enrich_job.EnrichOptions()) -> DataFrame:
    return spark.read.parquet(_run_job(spark, tables, options)["records"]).withColumnRenamed("key", "out_key")


def enrich_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Every record with its route, from the outputs that the job wrote."""
    return _written_records(spark, tables).select(*enrich_job.ROUTED_COLUMNS)


def enrich_activities_placeholder(spark: SparkSession, tables: str) -> DataFrame:
    """The same, where an activity that caused a lookup goes out incomplete."""
    opts = enrich_job.EnrichOptions(on_miss=enrich_job.ON_MISS_PLACEHOLDER)
    return _written_records(spark, tables, opts).select(*enrich_job.ROUTED_COLUMNS)


def enrich_activities_retry_errors(spark: SparkSession, tables: str) -> DataFrame:
    """The same, where HTTP errors are failures to retry."""
    return _written_records(spark, tables, enrich_job.EnrichOptions(http_errors="retry")).select(*enrich_job.ROUTED_COLUMNS)


def resolve_missing_domains(spark: SparkSession, tables: str) -> DataFrame:
    """What the service said of each domain that the live cache lacks; asked once, then stored."""
    opts = enrich_job.EnrichOptions()
    recs = records(spark, tables, "domain")
    live = enrich_job.live_cache(decoded_verdicts(spark, tables), opts)
    lookups = enrich_job.lookup_stage(recs, live, reply_service(spark, tables), request_templates(spark, tables), opts)
    return sinks.materialize(spark, lookups.select("domain", "misses", "request", "outcome", "suspect", "stamp"), "lookups")


def _sink_rows(spark: SparkSession, tables: str, route: str) -> DataFrame:
    return (_written_records(spark, tables).where(F.col("route") == F.lit(route))
            .select("partition", "offset", "out_key", F.col("value").alias("json")))


def enriched_records(spark: SparkSession, tables: str) -> DataFrame:
    return _sink_rows(spark, tables, ROUTE_ENRICHED)


def dead_letter_records(spark: SparkSession, tables: str) -> DataFrame:
    return _sink_rows(spark, tables, ROUTE_DLQ)


def retry_records(spark: SparkSession, tables: str) -> DataFrame:
    return _sink_rows(spark, tables, ROUTE_RETRY)


def reprocess_rejected_activities(spark: SparkSession, tables: str) -> DataFrame:
    """Dead letters and quarantined records, mended where possible and enriched after all."""
    written = spark.read.parquet(_run_job(spark, tables)["records"])
    return repair.reprocess_rejected(spark, activity_envelope(spark, tables), written, verdict_envelope(spark, tables),
                                     reply_service(spark, tables), request_templates(spark, tables), new_work_dir(spark, "repair"))


def route_counts(spark: SparkSession, tables: str) -> DataFrame:
    routed = _routed(spark, tables, enrich_job.EnrichOptions())
    return enrich_job.route_counts(routed)


def route_counts_daily(spark: SparkSession, tables: str) -> DataFrame:
    routed = _routed(spark, tables, enrich_job.EnrichOptions())
    return reports.route_counts_daily(routed)


def enriched_throughput(spark: SparkSession, tables: str) -> DataFrame:
    routed = _routed(spark, tables, enrich_job.EnrichOptions())
    return reports.enriched_throughput(routed)


# ---------------------------------------------------------------- cache replay and load

def _replay(spark: SparkSession, tables: str) -> DataFrame:
    rows = _valid_timed(spark, tables).select("domain", "partition", "offset", "event_time")
    domains = rows.select("domain").distinct()
    outcomes = svc.resolve_and_classify(domains, reply_service(spark, tables))
    replayed, _ = cache_replay.replay_cache(rows, outcomes, "event_time")
    return replayed


def read_through_cache(spark: SparkSession, tables: str) -> DataFrame:
    return _replay(spark, tables).select(
        "partition", "offset", "domain", "event_time", "hit", "outcome", "suspect")


def enrich_history(spark: SparkSession, tables: str) -> DataFrame:
    """The enrichment job replayed by arrival time: logged and learned verdicts share one cache and expire."""
    return history.replay_history(records(spark, tables, "timestamp", "domain"), decoded_verdicts(spark, tables),
                                  reply_service(spark, tables))


#: The nights for which a snapshot of the cache is kept.
FIRST_NIGHT, LAST_NIGHT = "2026-03-02", "2026-03-29"


def nightly_cache_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """The cache of :func:`enrich_history` as it stands each night, as written."""
    path = new_work_dir(spark, "cache-snapshots")
    found = history.cache_snapshots(records(spark, tables, "timestamp", "domain"), decoded_verdicts(spark, tables),
                                    reply_service(spark, tables), FIRST_NIGHT, LAST_NIGHT)
    history.write_snapshots(found, path, FIRST_NIGHT, LAST_NIGHT)
    return (spark.read.schema("snapshot_at timestamp, domain string, suspect boolean, source string, set_at timestamp, "
                              "expires_at timestamp, night date").parquet(path).drop("night"))


def cache_ttl_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """Service calls, outdated answers and peak load of the cache under several times-to-live."""
    visits = routing.valid_domain_rows(_decoded(spark, tables)).select("domain", "partition", "offset", "timestamp")
    return ttl_tradeoff.cache_ttl_tradeoff(visits, vds.verdict_periods(decoded_verdicts(spark, tables)))


def service_calls_per_domain(spark: SparkSession, tables: str) -> DataFrame:
    return reports.service_calls_per_domain(_replay(spark, tables))


def top_domains(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_domains(routing.valid_domain_rows(_decoded(spark, tables)))


def lookup_call_estimate(spark: SparkSession, tables: str) -> DataFrame:
    return reports.lookup_call_estimate(routing.valid_domain_rows(_decoded(spark, tables)))


