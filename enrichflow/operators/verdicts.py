"""Verdict changelog operators: decode, latest value per key, expiry, maintenance.

The verdict log is keyed by the exact domain string that was looked up. The newest
record of a key wins; a delete (null, empty or JSON-null value) removes the key.
Corrupt records are ignored. Expiry compares a sweep time with the *record* time
(envelope timestamp), never the ``timestamp`` text inside the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions import timefmt, wire
from enrichflow.sources.topics import distinct_records

DEFAULT_NOW = "2026-03-29T00:00:00Z"
DEFAULT_TTL_MS = 86_400_000
DEFAULT_SWEEP_PERIOD_MS = 1_800_000


def decode_verdicts(envelope: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per distinct (partition, offset) with ``kind``, ``domain``,
    ``suspect``, ``stamp`` and ``record_time``, and the raw ``value`` if asked for. Extra
    envelope columns (such as a log segment number) are kept."""
    extra = [c for c in envelope.columns
             if c not in ("key", "value", "partition", "offset", "timestamp")]
    decoded = wire.decode_verdict(distinct_records(envelope, extra))
    return decoded.select("partition", "offset", "key", "kind", "domain", "suspect", "stamp",
                          F.col("timestamp").alias("record_time"), *extra, *(["value"] if keep_value else []))


def _order_key(order_cols: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def latest_verdicts(decoded: DataFrame, order_cols: tuple[str, ...] = ("offset",)) -> DataFrame:
    """The live lookup table: per key the newest non-corrupt record, if a verdict.

    ``order_cols`` decide "newest": the offset for one log; (segment, offset) when
    write-back segments follow the base log. The aggregate is a map-side ``max_by``
    per key, so a key with many records never gathers them in one place.
    """
    kept = decoded.where(F.col("kind") != F.lit(wire.KIND_CORRUPT))
    rec = F.struct("kind", "domain", "suspect", "stamp", "record_time", "partition", "offset")
    latest = (kept.groupBy("key")
              .agg(F.max_by(rec, _order_key(order_cols)).alias("r")))
    return (latest.where(F.col("r.kind") == F.lit(wire.KIND_VERDICT))
            .select("key", "r.domain", "r.suspect", "r.stamp", "r.record_time",
                    "r.partition", "r.offset"))


def expire_verdicts(latest: DataFrame, now: str = DEFAULT_NOW,
                    ttl_ms: int | None = DEFAULT_TTL_MS,
                    sweep_period_ms: int | None = DEFAULT_SWEEP_PERIOD_MS) -> DataFrame:
    """Keep verdicts younger than ``ttl_ms`` at the latest sweep at or before ``now``.

    Exactly ``ttl_ms`` old expires. With ``ttl_ms=None`` nothing expires.
    """
    if ttl_ms is None:
        return latest
    sweep = _sweep_ms(now, sweep_period_ms)
    age = F.lit(sweep) - timefmt.to_millis(F.col("record_time"))
    return latest.where(age < F.lit(ttl_ms))


def _sweep_ms(now: str, sweep_period_ms: int | None) -> int:
    import datetime as _dt
    t = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    now_ms = int(t.timestamp() * 1000)
    return timefmt.sweep_floor_ms(now_ms, sweep_period_ms)


def eviction_counts(latest: DataFrame, now: str = DEFAULT_NOW,
                    ttl_ms: int = DEFAULT_TTL_MS,
                    sweep_period_ms: int | None = DEFAULT_SWEEP_PERIOD_MS) -> DataFrame:
    """One row: the sweep time, how many verdicts it evicts and keeps, and how many
    of the evicted were suspect."""
    sweep = _sweep_ms(now, sweep_period_ms)
    expired = (F.lit(sweep) - timefmt.to_millis(F.col("record_time"))) >= F.lit(ttl_ms)
    return latest.agg(
        F.count_if(expired).alias("evicted"),
        F.count_if(~expired).alias("kept"),
        F.count_if(expired & F.col("suspect")).alias("suspect_evicted"),
    ).select(timefmt.from_millis(F.lit(sweep)).alias("sweep_at"),
             "evicted", "kept", "suspect_evicted")


def verdict_intervals(decoded: DataFrame) -> DataFrame:
    """Per key, the time span each record is in force: [valid_from, valid_to).

    Records apply in (record_time, offset) order; a record stamped early but written
    late counts at its stamp. A later record at the same instant makes the earlier
    span empty. Deletes produce spans with ``is_verdict`` false. Keys hold a handful
    of records, so the window per key stays small.
    """
    kept = decoded.where(F.col("kind") != F.lit(wire.KIND_CORRUPT))
    w = Window.partitionBy("key").orderBy("record_time", "offset")
    return kept.select(
        "key",
        (F.col("kind") == F.lit(wire.KIND_VERDICT)).alias("is_verdict"),
        "suspect",
        F.col("record_time").alias("valid_from"),
        F.lead("record_time").over(w).alias("valid_to"),
    )


def verdict_periods(decoded: DataFrame) -> DataFrame:
    """Per key, each longest unbroken period with one verdict: valid_from, valid_to, suspect.

    Equal verdicts in a row make one period; a delete ends it. ``valid_to`` is the first
    instant after the period, null while it lasts. Of several records at one instant only
    the last counts.
    """
    kept = decoded.where(F.col("kind") != F.lit(wire.KIND_CORRUPT))
    state = F.when(F.col("kind") == F.lit(wire.KIND_VERDICT), F.col("suspect"))
    instants = (kept.groupBy("key", "record_time")
                .agg(F.max_by(F.struct(state.alias("suspect")), F.col("offset")).alias("r"))
                .select("key", F.col("record_time").alias("valid_from"), "r.suspect"))
    w = Window.partitionBy("key").orderBy("valid_from")
    changes = (instants.withColumn("_before", F.lag("suspect").over(w))
               .where(~F.col("suspect").eqNullSafe(F.col("_before"))).drop("_before"))
    return (changes.withColumn("valid_to", F.lead("valid_from").over(w))
            .where(F.col("suspect").isNotNull())
            .select("key", "valid_from", "valid_to", "suspect"))


def eviction_series(decoded: DataFrame, until: str = DEFAULT_NOW,
                    ttl_ms: int = 3_600_000,
                    sweep_period_ms: int = DEFAULT_SWEEP_PERIOD_MS) -> DataFrame:
    """Replay the expiry sweeps over the verdict history.

    Records apply in (record_time, partition, offset) order. Sweeps fall on every
    multiple of the period after the earliest record time, up to ``until``. At a
    sweep, records stamped before it have been applied, and every entry at least
    ``ttl_ms`` old is removed. One row per sweep: ``sweep_at``, ``evicted``,
    ``live`` (entries left after it).

    Each verdict record is one cache entry with a known life: it is evicted at the
    first sweep at or after ``record_time + ttl`` unless the key's next record comes
    strictly before that sweep. Counting is then a per-sweep histogram of evictions
    and a prefix sum of +1/-1 life events, not a record-by-record simulation.
    """
    until_ms = _sweep_ms(until, None)
    p = sweep_period_ms
    kept = decoded.where(F.col("kind") != F.lit(wire.KIND_CORRUPT))
    w = Window.partitionBy("key").orderBy("record_time", "partition", "offset")
    recs = kept.select(
        "key", "kind",
        timefmt.to_millis(F.col("record_time")).alias("r"),
        timefmt.to_millis(F.lead("record_time").over(w)).alias("r_next"),
    ).where(F.col("kind") == F.lit(wire.KIND_VERDICT))
    # First sweep at or after r + ttl (ttl > 0, so strictly after r).
    evict_at = timefmt.ceil_to_period_ms(F.col("r") + F.lit(ttl_ms), p)
    evicted = F.col("r_next").isNull() | (F.col("_evict_at") <= F.col("r_next"))
    # Live after sweep s when r < s, s <= r_next and s < evict_at.
    first_live = timefmt.floor_to_period_ms(F.col("r"), p) + F.lit(p)
    after_next = timefmt.floor_to_period_ms(F.col("r_next"), p) + F.lit(p)
    end_live = F.when(F.col("r_next").isNull(), F.col("_evict_at")) \
        .otherwise(F.least(F.col("_evict_at"), after_next))
    life = recs.withColumn("_evict_at", evict_at)
    events = life.select(F.explode(F.array(
        F.struct(first_live.alias("s"), F.lit(1).alias("d"), F.lit(0).alias("e")),
        F.struct(end_live.alias("s"), F.lit(-1).alias("d"), F.lit(0).alias("e")),
        F.struct(F.col("_evict_at").alias("s"), F.lit(0).alias("d"),
                 F.when(evicted, F.lit(1)).otherwise(F.lit(0)).alias("e")),
    )).alias("ev")).select("ev.*")
    per_sweep = events.groupBy("s").agg(F.sum("d").alias("d"), F.sum("e").alias("e"))

    bounds = kept.agg(F.min(timefmt.to_millis(F.col("record_time"))).alias("lo"))
    first_sweep = timefmt.floor_to_period_ms(F.col("lo"), p) + F.lit(p)
    sweeps = bounds.select(F.explode(F.sequence(
        first_sweep, F.greatest(first_sweep, F.lit(until_ms)), F.lit(p))).alias("s")) \
        .where(F.col("s") <= F.lit(until_ms))
    # One row per sweep: the series spans time, not data, so it stays small.
    joined = sweeps.join(per_sweep, "s", "left").na.fill(0, ["d", "e"])
    order = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        timefmt.from_millis(F.col("s")).alias("sweep_at"),
        F.col("e").cast("long").alias("evicted"),
        F.sum("d").over(order).cast("long").alias("live"),
    )


def snapshot_envelope(rows: DataFrame) -> DataFrame:
    """Verdict rows (key, domain, suspect, stamp, record_time, partition, offset) as
    changelog records, so a snapshot can be read like any verdict log."""
    return rows.select(
        "key",
        wire.encode_verdict(F.col("domain"), F.col("suspect"), F.col("stamp")).alias("value"),
        "partition", "offset", F.col("record_time").alias("timestamp"))
