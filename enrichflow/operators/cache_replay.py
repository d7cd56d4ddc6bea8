"""Replay of the self-filling lookup cache, per domain, in time order.

The cache semantics: a row at time ``t`` hits when its domain holds an entry and
``t`` is before the entry's ``expires_at``. Otherwise it misses and asks the
service. A successful (OK) reply stores its verdict with ``expires_at`` = the first
sweep (multiple of the sweep period since the epoch) at or after ``t + ttl``; a
failed (KO) reply stores nothing. Hits never extend an entry.

Why this is a small computation even for a hot domain: ``expires_at`` is always a
sweep time ``K * period``, and a row in period bucket ``b = floor(t / period)``
hits exactly when ``b < K``. So only the *first* row of a bucket can ever miss.
Per domain the recurrence therefore runs over its distinct buckets (bounded by the
time span, not by the row count), as a ``aggregate`` fold over a sorted array,
after a map-side ``min`` per (domain, bucket). The verdicts are joined back to the
rows on (domain, bucket), which spreads a hot domain over its buckets.

With a deterministic service (the same answer for a domain throughout), a KO
domain misses on every row and an OK domain follows the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions import timefmt
from enrichflow.operators.service import OUTCOME_KO, OUTCOME_OK

DEFAULT_TTL_MS = 3_600_000
DEFAULT_SWEEP_PERIOD_MS = 1_800_000

# Smallest expiry bucket: "no entry".
_NO_ENTRY = -(1 << 60)


def _fold(buckets_col: str, k0_col: str, ttl_ms: int, period_ms: int) -> F.Column:
    """Fold over a sorted array of (b, t) firsts: the miss buckets and the final K."""
    init = F.struct(F.col(k0_col).alias("k"),
                    F.array().cast("array<long>").alias("misses"))

    def step(acc, x):
        refill = F.struct(
            F.ceil((x["t"] + F.lit(ttl_ms)) / F.lit(period_ms)).cast("long").alias("k"),
            F.array_append(acc["misses"], x["b"]).alias("misses"))
        return F.when(x["b"] >= acc["k"], refill).otherwise(acc)

    return F.aggregate(F.col(buckets_col), init, step)


def replay_cache(rows: DataFrame, domain_outcomes: DataFrame,
                 time_col: str = "event_time", ttl_ms: int = DEFAULT_TTL_MS,
                 sweep_period_ms: int | None = DEFAULT_SWEEP_PERIOD_MS,
                 state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay the cache over ``rows`` (domain, partition, offset, ``time_col``).

    ``domain_outcomes`` has one row per domain with ``outcome`` ('OK'/'KO') and
    ``suspect``. ``state`` optionally holds entries from earlier input
    (domain, expires_at_ms, suspect); it is where a stream resumes.

    Returns (rows with ``hit``, ``outcome``, ``suspect``; new state). Rows are
    ordered within a domain by (time, partition, offset).
    """
    p = sweep_period_ms or 1
    t_ms = timefmt.to_millis(F.col(time_col))
    r = rows.withColumns({"_t": t_ms, "_b": F.floor(t_ms / F.lit(p)).cast("long")})

    firsts = (r.groupBy("domain", "_b")
              .agg(F.min(F.struct(F.col("_t"), F.col("partition"), F.col("offset"))).alias("_f")))

    per_domain = firsts.groupBy("domain").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_b").alias("b"),
                                             F.col("_f._t").alias("t")))).alias("_seq"))
    if state is not None:
        st = state.select("domain",
                          (F.col("expires_at_ms") / F.lit(p)).cast("long").alias("_k0"),
                          F.col("suspect").alias("_stored"))
        per_domain = per_domain.join(st, "domain", "left")
    else:
        per_domain = per_domain.withColumns({"_k0": F.lit(None).cast("long"),
                                             "_stored": F.lit(None).cast("boolean")})
    per_domain = per_domain.withColumn("_k0", F.coalesce("_k0", F.lit(_NO_ENTRY)))
    outcomes = domain_outcomes.select("domain", F.col("outcome").alias("_outcome"),
                                      F.col("suspect").alias("_reply"))
    per_domain = per_domain.join(outcomes, "domain", "left")
    folded = per_domain.withColumn("_acc", _fold("_seq", "_k0", ttl_ms, p))
    is_ok = F.col("_outcome") == F.lit(OUTCOME_OK)
    folded = folded.select(
        "domain", "_outcome", "_reply", "_stored", "_k0",
        F.when(is_ok, F.col("_acc.misses"))
         .otherwise(F.transform(F.filter("_seq", lambda x: x["b"] >= F.col("_k0")),
                                lambda x: x["b"])).alias("_misses"),
        F.when(is_ok, F.col("_acc.k")).otherwise(F.col("_k0")).alias("_k_end"))

    first_miss = F.array_min("_misses")
    miss_buckets = folded.select("domain", F.explode("_misses").alias("_b"),
                                 F.lit(True).alias("_miss_bucket"))
    info = (firsts.join(miss_buckets, ["domain", "_b"], "left")
            .join(folded.select("domain", "_outcome", "_reply", "_stored",
                                first_miss.alias("_first_miss")), "domain")
            .select("domain", "_b", "_outcome", "_reply", "_stored", "_first_miss",
                    F.when(F.col("_miss_bucket"), F.col("_f.partition")).alias("_mp"),
                    F.when(F.col("_miss_bucket"), F.col("_f.offset")).alias("_mo")))

    out = r.join(info, ["domain", "_b"])
    ko = F.col("_outcome") != F.lit(OUTCOME_OK)
    is_miss_row = (F.col("partition") == F.col("_mp")) & (F.col("offset") == F.col("_mo"))
    # On KO every row from the first bucket without a live entry misses.
    ko_miss = F.col("_b") >= F.col("_first_miss")
    miss = F.when(ko, F.coalesce(ko_miss, F.lit(False))) \
        .otherwise(F.coalesce(is_miss_row, F.lit(False)))
    before_refill = F.col("_first_miss").isNull() | (F.col("_b") < F.col("_first_miss"))
    hit_suspect = F.when(before_refill, F.col("_stored")).otherwise(F.col("_reply"))
    result = out.withColumns({
        "hit": ~miss,
        "outcome": F.when(miss, F.col("_outcome")),
        "suspect": F.when(~miss, hit_suspect)
                    .when(F.col("_outcome") == F.lit(OUTCOME_OK), F.col("_reply")),
    }).drop("_t", "_b", "_outcome", "_reply", "_stored", "_first_miss", "_mp", "_mo")

    new_state = folded.where(F.col("_k_end") > F.lit(_NO_ENTRY)).select(
        "domain", (F.col("_k_end") * F.lit(p)).alias("expires_at_ms"),
        F.when(F.col("_outcome") == F.lit(OUTCOME_OK), F.col("_reply"))
         .otherwise(F.col("_stored")).alias("suspect"))
    return result, new_state


def domains_needing_calls(rows: DataFrame, time_col: str, sweep_period_ms: int | None,
                          state: DataFrame | None) -> DataFrame:
    """Distinct domains with at least one row past their stored entry's expiry."""
    p = sweep_period_ms or 1
    b = F.floor(timefmt.to_millis(F.col(time_col)) / F.lit(p)).cast("long")
    last = rows.groupBy("domain").agg(F.max(b).alias("_last_b"))
    if state is None:
        return last.select("domain")
    st = state.select("domain", (F.col("expires_at_ms") / F.lit(p)).cast("long").alias("_k0"))
    return (last.join(st, "domain", "left")
            .where(F.col("_k0").isNull() | (F.col("_last_b") >= F.col("_k0")))
            .select("domain"))


__all__ = ["replay_cache", "domains_needing_calls", "OUTCOME_KO", "OUTCOME_OK"]
