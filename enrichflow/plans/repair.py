"""Send activities that the enrichment job set aside through it again, mended where the raw record allows it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichflow.functions import wire
from enrichflow.functions.domains import has_usable_domain
from enrichflow.operators import verdicts as vds
from enrichflow.plans import enrich_job
from enrichflow.schemas import ROUTE_DLQ, ROUTE_ENRICHED, ROUTE_QUARANTINE, ROUTE_RETRY
from enrichflow.sources import sinks
from enrichflow.sources.topics import distinct_records

REASON_BLANK_DOMAIN = "blank_domain"


def misspelt_domain(value: Column) -> Column:
    """The text of the one top-level field named DOMAIN in other letter case; null without one, or with several."""
    fields = F.from_json(value, T.MapType(T.StringType(), T.VariantType()), wire.JSON_OPTIONS)
    others = F.filter(F.map_entries(fields), lambda e: (F.upper(e["key"]) == "DOMAIN") & (e["key"] != "DOMAIN"))
    only = F.get(others, F.lit(0))["value"]
    return F.when((F.size(others) == 1) & (F.schema_of_variant(only) == "STRING"), F.try_variant_get(only, "$", "string"))


def reprocess_rejected(spark: SparkSession, activities: DataFrame, written: DataFrame, log: DataFrame, service,
                       templates: DataFrame, out_root: str, batch_id: int = 0,
                       options: enrich_job.EnrichOptions = enrich_job.EnrichOptions()) -> DataFrame:
    """One row per dead letter or quarantined record: partition, offset, reason, event_time, domain, route, suspect.

    ``written`` has the records that the enrichment job wrote, ``activities`` the topic they came from.
    A blank domain is taken from a field whose name differs from DOMAIN in case only, and a record
    without a usable date counts at its arrival. Written under ``out_root``, each as ``batch=<batch_id>``:
    ``records`` (those that now reach the enriched or retry output), ``verdict_writeback`` (verdicts learned on
    the way, placed behind ``log``) and ``repaired`` (the result). Records that an earlier batch sent take no part;
    running a batch again replaces what it wrote.
    """
    aside = written.where(F.col("route").isin(ROUTE_DLQ, ROUTE_QUARANTINE)).select(
        "partition", "offset", "event_time", F.coalesce("reason", F.lit(REASON_BLANK_DOMAIN)).alias("rejected_for"))
    sent = sinks.read_output(spark, out_root, "records", batch_id)
    if sent is not None:
        aside = aside.join(sent.select("partition", "offset"), ["partition", "offset"], "left_anti")
    raw = distinct_records(activities.join(aside.select("partition", "offset"), ["partition", "offset"], "left_semi"))
    corrupt, other = F.col("corrupt"), misspelt_domain(F.col("value"))
    mended = (wire.decode_activity(raw).join(aside, ["partition", "offset"])
              .withColumn("domain", F.when(~corrupt, F.when(~has_usable_domain(F.col("domain")) & has_usable_domain(other), other)
                                           .otherwise(F.col("domain"))))
              .withColumn("event_time", F.when(~corrupt, F.coalesce("event_time", "timestamp")))
              .withColumn("reason", F.when(corrupt, F.col("rejected_for"))))
    mended = sinks.materialize(spark, mended, "mended")

    live = enrich_job.live_cache(vds.decode_verdicts(log), options)
    lookups = enrich_job.lookup_stage(mended, live, service, templates, options)
    lookups = spark.read.parquet(sinks.write_batch(lookups, out_root, "lookups", batch_id))
    routed = sinks.materialize(spark, enrich_job.route_records(mended, live, lookups, options), "routed")
    again = enrich_job.sink_records(routed.where(F.col("route").isin(ROUTE_ENRICHED, ROUTE_RETRY)))
    sinks.write_batch(again, out_root, "records", batch_id)
    sinks.write_batch(enrich_job.writeback_records(lookups, log, options.now), out_root, "verdict_writeback", batch_id)
    result = routed.select("partition", "offset", F.col("rejected_for").alias("reason"), "event_time", "domain", "route", "suspect")
    return spark.read.parquet(sinks.write_batch(result, out_root, "repaired", batch_id))
