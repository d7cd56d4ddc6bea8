"""What a time-to-live of the verdict cache costs: service calls against outdated answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions import timefmt
from enrichflow.operators.cache_replay import DEFAULT_SWEEP_PERIOD_MS
from enrichflow.operators.lookup import enrich_asof
from enrichflow.sources.sinks import materialize

DEFAULT_TTLS_MS = (1_800_000, 3_600_000, 21_600_000, 86_400_000, 604_800_000)


def cache_ttl_tradeoff(visits: DataFrame, periods: DataFrame, ttls_ms: tuple[int, ...] = DEFAULT_TTLS_MS,
                       sweep_period_ms: int = DEFAULT_SWEEP_PERIOD_MS) -> DataFrame:
    """One row per time-to-live: activities, calls, outdated hits, those that hid a suspect, peak calls a second.

    ``periods`` (see :func:`enrichflow.operators.verdicts.verdict_periods`) say what the service would
    answer at each time; ``visits`` (domain, partition, offset, timestamp) without an answer take no part.

    Entries expire at sweeps only, so of the visits between two sweeps just a domain's first can miss.
    The replay therefore runs over one summary per domain and sweep, however many visits it stands for.
    """
    spark = visits.sparkSession
    answered = enrich_asof(visits, periods.withColumn("is_verdict", F.lit(True)), "timestamp").where("lookup_complete")
    t = timefmt.to_millis(F.col("timestamp"))
    between = (answered.withColumns({"t": t, "b": F.floor(t / sweep_period_ms)})
               .groupBy("domain", "b")
               .agg(F.min(F.struct("t", "partition", "offset", "suspect")).alias("first"),
                    F.count_if("suspect").alias("suspects"), F.count_if(~F.col("suspect")).alias("cleans")))
    per_domain = between.groupBy("domain").agg(F.array_sort(F.collect_list(
        F.struct("b", F.col("first.t").alias("t"), F.col("first.suspect").alias("answer"), "suspects", "cleans"))).alias("seq"))

    def step(acc, x):
        call = x["b"] >= acc["until"]
        entry = F.when(call, x["answer"]).otherwise(acc["entry"])
        return F.struct(
            F.when(call, F.ceil((x["t"] + F.col("ttl_ms")) / sweep_period_ms)).otherwise(acc["until"]).alias("until"),
            entry.alias("entry"),
            (acc["outdated"] + F.when(entry, x["cleans"]).otherwise(x["suspects"])).alias("outdated"),
            (acc["missed"] + F.when(entry, F.lit(0)).otherwise(x["suspects"])).alias("missed"),
            F.when(call, F.array_append(acc["seconds"], F.floor(x["t"] / 1000))).otherwise(acc["seconds"]).alias("seconds"))

    none = F.lit(0).cast("long")
    start = F.struct(F.lit(-(1 << 60)).alias("until"), F.lit(False).alias("entry"), none.alias("outdated"),
                     none.alias("missed"), F.array().cast("array<long>").alias("seconds"))
    settings = F.explode(F.array(*[F.lit(ttl).cast("long") for ttl in ttls_ms])).alias("ttl_ms")
    replayed = materialize(spark, per_domain.select("domain", "seq", settings)
                           .withColumn("end", F.aggregate("seq", start, step))
                           .select("ttl_ms", "end.outdated", "end.missed", "end.seconds",
                                   F.aggregate("seq", none, lambda n, x: n + x["suspects"] + x["cleans"]).alias("activities")), "replayed")
    totals = replayed.groupBy("ttl_ms").agg(
        F.sum("activities").alias("activities"), F.sum(F.size("seconds")).alias("calls"),
        F.sum("outdated").alias("outdated"), F.sum("missed").alias("missed"))
    peaks = (replayed.select("ttl_ms", F.explode("seconds").alias("second")).groupBy("ttl_ms", "second").count()
             .groupBy("ttl_ms").agg(F.max("count").alias("peak_calls")))
    return (spark.range(1).select(settings).join(totals, "ttl_ms", "left").join(peaks, "ttl_ms", "left")
            .na.fill(0, ["activities", "calls", "outdated", "missed", "peak_calls"]))
