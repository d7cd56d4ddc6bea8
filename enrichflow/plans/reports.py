"""Reports over the job's inputs and outputs: producer quality, routing profiles,
cache effectiveness, service load and the suspect-activity use case.

Every report is a grouped aggregate with map-side partial aggregation, so a hot
domain or user never gathers its rows in one task. Approximate statistics use
Spark's sketches (HyperLogLog++ for distinct counts, the Greenwald-Khanna summary
for quantiles) with error bounds far inside what each report promises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichflow.functions import timefmt
from enrichflow.functions.wire import JSON_OPTIONS
from enrichflow.operators.service import OUTCOME_KO, OUTCOME_OK
from enrichflow.schemas import (ACTIVITY_WIRE_NAMES, ROUTE_DLQ, ROUTE_ENRICHED,
                                ROUTE_QUARANTINE, ROUTE_RETRY)


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records set aside by ingest, per reason: count and partitions touched."""
    return (records.where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("partition").alias("partitions")))


def unknown_field_counts(decoded_with_value: DataFrame) -> DataFrame:
    """Top-level JSON fields outside the wire schema, and how many records carry
    each. Names are case-sensitive, so ``domain`` is unknown."""
    # Standard JSON lists its keys directly (duplicates allowed); only records with
    # lenient syntax such as unquoted names go through the map parse.
    lenient = F.map_keys(F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()),
                                     JSON_OPTIONS))
    keys = F.coalesce(F.json_object_keys(F.col("value")), lenient)
    names = decoded_with_value.where(~F.col("corrupt")).select(
        F.explode(F.array_distinct(keys)).alias("field"))
    return (names.where(~F.col("field").isin(*ACTIVITY_WIRE_NAMES))
            .groupBy("field").agg(F.count(F.lit(1)).alias("records")))


def redelivery_counts(envelope: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, redelivered copies, and offsets
    whose activity id already appeared at a smaller offset (messages sent twice)."""
    raw = envelope.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("offset").alias("offsets"))
    ids = (decoded.where(~F.col("corrupt") & F.col("activity_id").isNotNull())
           .groupBy("partition", "activity_id")
           .agg(F.count(F.lit(1)).alias("n")))
    resent = ids.groupBy("partition").agg(F.sum(F.col("n") - F.lit(1)).alias("resent"))
    return (raw.join(resent, "partition", "left")
            .select("partition", "records", "offsets",
                    (F.col("records") - F.col("offsets")).alias("redelivered"),
                    F.coalesce(F.col("resent"), F.lit(0)).cast("long").alias("resent")))


def route_counts_daily(routed: DataFrame) -> DataFrame:
    """Routing profile per UTC arrival day."""
    r = F.col("route")
    return (routed.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(r == F.lit(ROUTE_QUARANTINE)).alias("quarantine"),
                 F.count_if(r == F.lit(ROUTE_DLQ)).alias("dlq"),
                 F.count_if(r == F.lit(ROUTE_ENRICHED)).alias("enriched"),
                 F.count_if(r == F.lit(ROUTE_RETRY)).alias("retry"),
                 F.count_if((r == F.lit(ROUTE_ENRICHED)) & F.col("suspect")).alias("suspect")))


def enriched_throughput(routed: DataFrame, width_seconds: int = 60) -> DataFrame:
    """Enriched records per fixed arrival-time window, and per second with integer
    division (0 below one per second)."""
    win = F.window("timestamp", f"{width_seconds} seconds")
    return (routed.where(F.col("route") == F.lit(ROUTE_ENRICHED))
            .groupBy(win.alias("w"))
            .agg(F.count(F.lit(1)).alias("enriched"))
            .select(F.col("w.start").alias("window_start"), "enriched",
                    F.floor(F.col("enriched") / F.lit(width_seconds)).cast("long")
                    .alias("per_second")))


def top_domains(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest exact domains (ties by domain, byte order) with their share
    of all rows. A top-k: Spark keeps only ``n`` candidates per task."""
    counts = valid.groupBy("domain").agg(F.count(F.lit(1)).alias("records"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("records").desc(), F.col("domain").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("domain").asc()))
    return top.select(rank.cast("int").alias("rank"), "domain", "records",
                      (F.col("records") / total).alias("share"))


def lookup_call_estimate(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC arrival day: records and the (approximate) distinct domains a cold
    cache would look up."""
    return (valid.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("domain", rsd).cast("double").alias("distinct_domains")))


def lateness_quantiles(stamped: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """How far event time trails arrival, per topic partition (valid DATE only)."""
    late = (stamped.where(F.col("date_state") == F.lit(timefmt.DATE_VALID))
            .select("partition",
                    (timefmt.to_millis(F.col("timestamp"))
                     - timefmt.to_millis(F.col("event_time"))).alias("ms")))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return (late.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("ms").alias("max_ms"))
            .select("partition", "rows",
                    F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p90_ms"),
                    F.col("q")[2].cast("long").alias("p99_ms"),
                    F.col("max_ms").cast("long").alias("max_ms")))


def cache_hit_ratio_daily(asof: DataFrame) -> DataFrame:
    """Per UTC event day: activities, those the verdict table answered, suspects."""
    return (asof.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_if(F.col("lookup_complete")).alias("hits"),
                 F.count_if(F.col("suspect")).alias("suspect"))
            .withColumn("hit_ratio", F.col("hits") / F.col("activities")))


def suspect_domain_reach(asof: DataFrame) -> DataFrame:
    """Per domain that was suspect when visited: activities, users, first and last."""
    s = asof.where(F.col("suspect")).select("domain", "user_id", "event_time")
    # The join before left each domain in one task: deal its users out before counting.
    users = s.repartition("domain", "user_id").groupBy("domain", "user_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return users.groupBy("domain").agg(
        F.sum("activities").alias("activities"),
        F.count("user_id").alias("users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def late_suspect_activities(asof: DataFrame, decoded_verdicts: DataFrame, live: DataFrame) -> DataFrame:
    """Activities let through whose domain a later record declares suspect.

    ``flagged_at`` is the earliest such record's time. Each domain's suspect records cut time
    into spans, so an activity meets exactly the one record that comes next.
    """
    flags = (decoded_verdicts.where((F.col("kind") == "verdict") & F.col("suspect"))
             .select(F.col("key").alias("domain"), F.col("record_time").alias("flagged_at")).distinct())
    before = F.lag("flagged_at").over(Window.partitionBy("domain").orderBy("flagged_at"))
    flags = flags.withColumn("_since", before).alias("f")
    passed = asof.where(~F.col("suspect")).alias("a")
    follows = ((F.col("a.domain") == F.col("f.domain")) & (F.col("event_time") < F.col("flagged_at"))
               & (F.col("_since").isNull() | (F.col("event_time") >= F.col("_since"))))
    found = passed.join(flags, follows).select("a.*", "flagged_at")
    still = live.where("suspect").select(F.col("key").alias("domain"), F.lit(True).alias("_still"))
    return (found.join(still, "domain", "left")
            .select("partition", "offset", "activity_id", "user_id", "domain", "event_time", "lookup_complete",
                    "flagged_at", F.coalesce("_still", F.lit(False)).alias("still_suspect")))


def host_spellings(valid: DataFrame, live: DataFrame) -> DataFrame:
    """Hosts that occur in two spellings or more, among activities and cached verdicts.

    A host is a spelling without the white space around it (no-break spaces included) and
    one final dot, in lower case. ``passed`` counts activities under a spelling that is not
    suspect while another one is.
    """
    used = valid.groupBy("domain").agg(F.count("*").alias("n"))
    known = live.select(F.col("key").alias("domain"), "suspect", F.lit(True).alias("known"))
    bare = F.regexp_replace("domain", r"^[\x{00}-\x{20}\x{A0}]+|[\x{00}-\x{20}\x{A0}]+\z", "")
    host = F.lower(F.regexp_replace(bare, r"\.\z", ""))
    suspect, n = F.coalesce("suspect", F.lit(False)), F.coalesce("n", F.lit(0))
    hosts = (used.join(known, "domain", "full").groupBy(host.alias("host"))
             .agg(F.count("*").alias("spellings"), F.count_if(suspect).alias("suspect"),
                  F.count_if(F.col("known") & ~suspect).alias("clean"),
                  F.count_if(F.col("known").isNull()).alias("unknown"), F.sum(n).alias("activities"),
                  F.sum(F.when(~suspect, n).otherwise(0)).alias("_others")))
    return (hosts.where("spellings > 1")
            .withColumn("passed", F.when(F.col("suspect") > 0, F.col("_others")).otherwise(F.lit(0).cast("long")))
            .drop("_others"))


def suspect_activity_per_user(asof: DataFrame) -> DataFrame:
    """Users with activity on domains that were suspect at the time."""
    sus = F.col("suspect")
    return (asof.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("activities"),
                 F.count_if(sus).alias("suspect_activities"),
                 F.count_distinct(F.when(sus, F.col("domain"))).alias("suspect_domains"),
                 F.min(F.when(sus, F.col("event_time"))).alias("first_suspect_at"))
            .where(F.col("suspect_activities") > 0))


def service_calls_per_domain(replayed: DataFrame) -> DataFrame:
    """Per domain of a cache replay: rows, hits, service calls and failed calls."""
    return replayed.groupBy("domain").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("hit")).alias("hits"),
        F.count_if(~F.col("hit")).alias("calls"),
        F.count_if(~F.col("hit") & (F.col("outcome") == F.lit(OUTCOME_KO))).alias("failed"))


def reply_classes(classified: DataFrame) -> DataFrame:
    """Add ``reply_class``: ko, clean, suspect_body or suspect_status."""
    ok = F.col("outcome") == F.lit(OUTCOME_OK)
    two_xx = F.col("status").between(200, 299)
    cls = (F.when(F.col("raised") | ~ok, F.lit("ko"))
           .when(~F.col("suspect"), F.lit("clean"))
           .when(two_xx, F.lit("suspect_body"))
           .otherwise(F.lit("suspect_status")))
    return classified.withColumn("reply_class", cls)


def reply_outcome_counts(classified_with_counts: DataFrame) -> DataFrame:
    """Per reply class: distinct domains and the activities carrying them."""
    return (reply_classes(classified_with_counts).groupBy("reply_class")
            .agg(F.count(F.lit(1)).alias("domains"),
                 F.sum("records").cast("long").alias("activities")))
