"""Activity ingest operators: de-duplicate, decode, stamp event time, quarantine.

Partition time. An activity without DATE takes the *partition time*: the highest
valid event time among earlier offsets of its input partition. A plain window over
the input partition would put a whole Kafka partition (a quarter of the topic with
four partitions) into one task. Instead offsets are cut into fixed blocks:

* the running maximum inside a block is a window over (partition, block), bounded
  by the block size;
* the maximum of all earlier blocks comes from a small per-block aggregate and a
  window over the blocks of each partition (one row per block);
* for streams, the maxima of blocks from earlier micro-batches join in.

De-duplication and the block window share one exchange: the decoded rows are
hash-partitioned by (partition, block), which also clusters every (partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions import timefmt, wire
from enrichflow.functions.domains import is_blank_domain
from enrichflow.schemas import (ACTIVITY_COLUMNS, REASON_BAD_DATE, REASON_BAD_JSON,
                                REASON_NO_TIME, REASON_NO_VALUE)
from enrichflow.sources.topics import distinct_records

# Offsets per block for the partition-time computation. It bounds the rows one
# window group holds, whatever the size of a Kafka partition.
DEFAULT_OFFSET_BLOCK = 1 << 14

DECODED_COLUMNS = ["partition", "offset", "key"] + ACTIVITY_COLUMNS + ["corrupt"]


def decode_activities(envelope: DataFrame) -> DataFrame:
    """One row per distinct (partition, offset): typed fields, the corrupt flag and ``timestamp``.

    Copies of a record are equal, so they are dropped after decoding: only the columns that
    a caller uses are shuffled, never the JSON text.
    """
    return distinct_records(wire.decode_activity(envelope).select(*DECODED_COLUMNS, "timestamp"))


def stamp_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``date_state`` and ``event_time`` (valid DATE only) to decoded rows.

    Corrupt rows get null for both.
    """
    ok = ~F.col("corrupt")
    stamped = decoded.withColumn("event_time", F.when(ok, timefmt.parse_instant(F.col("date"))))
    return stamped.withColumn("date_state", F.when(ok, timefmt.date_state(F.col("date"), F.col("event_time"))))


def _with_block(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col("offset") / F.lit(block_size)).cast("long"))


def _valid_time() -> "F.Column":
    return F.when(F.col("date_state") == F.lit(timefmt.DATE_VALID), F.col("event_time"))


def _typed_rows(envelope: DataFrame, keep_raw: bool, *more: str) -> DataFrame:
    """Decoded and stamped records, where they are read; copies are still among them."""
    decoded = stamp_event_time(wire.decode_activity(envelope))
    columns = ["partition", "offset", *more, "key", "timestamp", *ACTIVITY_COLUMNS, "corrupt", "no_value", "date_state", "event_time"]
    if keep_raw:
        doubtful = F.col("corrupt") | (F.col("date_state") != F.lit(timefmt.DATE_VALID))
        decoded = decoded.withColumn("value", F.when(doubtful, F.col("value")))
        columns.append("value")
    return decoded.select(*columns)


def numbered_rows(envelope: DataFrame) -> DataFrame:
    """Decode and stamp an activity topic without any exchange; copies of a record are kept.

    ``_row`` tells the rows apart. It holds once the rows are written, so steps that need few columns
    can shuffle only those and find the rest again by it. Records that may end in quarantine keep
    their ``value``, and those without a usable domain, which may be dead letters, their ``key``.
    """
    return _typed_rows(envelope, True).withColumns({
        "_row": F.monotonically_increasing_id(),
        "key": F.when(is_blank_domain(F.col("domain")), F.col("key"))})


def first_copies(rows: DataFrame, block_size: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """One of each record's :func:`numbered_rows`, with ``_blk`` and ``_run_max`` as :func:`decode_stage` adds them.

    Only records without DATE use the running maximum, so the others have none.
    """
    undated = F.col("date_state") == F.lit(timefmt.DATE_MISSING)
    in_order = Window.partitionBy("partition", "_blk").orderBy("offset", "_row")
    return (_with_block(rows, block_size)
            .withColumns({"_before": F.lag("offset").over(in_order),
                          "_run_max": F.when(undated, F.max(_valid_time()).over(in_order.rowsBetween(Window.unboundedPreceding, -1)))})
            .where(~F.col("_before").eqNullSafe(F.col("offset"))).drop("_before"))


def decode_stage(envelope: DataFrame, block_size: int = DEFAULT_OFFSET_BLOCK,
                 keep_raw: bool = False) -> DataFrame:
    """Decode, stamp and de-duplicate an activity topic in one exchange.

    Records are decoded where they are read. The typed rows are then hash-partitioned by
    (partition, offset block); the de-duplication and the in-block running maximum of valid
    event times (``_run_max``, over earlier offsets) both run inside that partitioning. Keeps
    ``_blk`` for :func:`apply_partition_time`. With ``keep_raw``, records that may end in
    quarantine keep their ``value``.
    """
    decoded = _typed_rows(_with_block(envelope, block_size), keep_raw, "_blk")
    deduped = (decoded.repartition("partition", "_blk")
               .dropDuplicates(["partition", "_blk", "offset"]))
    in_block = Window.partitionBy("partition", "_blk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return deduped.withColumn("_run_max", F.max(_valid_time()).over(in_block))


def apply_partition_time(staged: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Fill ``event_time`` of rows without DATE with the partition time; add
    ``has_time`` and ``reason``.

    The maximum of earlier blocks comes from a per-block aggregate (one row per
    block) and a window over each partition's blocks; ``carried`` is the
    :func:`partition_time_state` of earlier micro-batches. When ``staged`` is a
    written table the aggregate reads three columns only.
    """
    blocks = staged.groupBy("partition", "_blk").agg(F.max(_valid_time()).alias("_blk_max"))
    if carried is not None:
        blocks = (blocks.unionByName(carried.select("partition", "_blk", F.col("max_event_time").alias("_blk_max")))
                  .groupBy("partition", "_blk").agg(F.max("_blk_max").alias("_blk_max")))
    earlier = Window.partitionBy("partition").orderBy("_blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select("partition", "_blk", F.max("_blk_max").over(earlier).alias("_prior_max"))
    out = staged.join(prior, ["partition", "_blk"], "left")
    if carried is not None:
        # What earlier batches hold of the same block counts where all of it lies before the record.
        same = carried.select("partition", "_blk", F.col("max_event_time").alias("_same"), F.col("max_offset").alias("_same_end"))
        out = (out.join(same, ["partition", "_blk"], "left")
               .withColumn("_prior_max", F.greatest("_prior_max", F.when(F.col("offset") > F.col("_same_end"), F.col("_same"))))
               .drop("_same", "_same_end"))
    fallback = F.greatest(F.col("_prior_max"), F.col("_run_max"))
    event_time = (F.when(F.col("date_state") == F.lit(timefmt.DATE_VALID), F.col("event_time"))
                  .when(F.col("date_state") == F.lit(timefmt.DATE_MISSING), fallback))
    out = (out.withColumn("event_time", event_time)
           .withColumn("has_time", F.col("event_time").isNotNull()))
    return out.withColumn("reason", quarantine_reason()).drop("_run_max", "_prior_max", "_blk")


def quarantine_reason() -> "F.Column":
    """First reason that applies: no_value, bad_json, bad_date, no_time; else null."""
    return (F.when(F.col("no_value"), F.lit(REASON_NO_VALUE))
            .when(F.col("corrupt"), F.lit(REASON_BAD_JSON))
            .when(F.col("date_state") == F.lit(timefmt.DATE_INVALID), F.lit(REASON_BAD_DATE))
            .when(F.col("event_time").isNull(), F.lit(REASON_NO_TIME)))


def activity_records(envelope: DataFrame, block_size: int = DEFAULT_OFFSET_BLOCK,
                     carried: DataFrame | None = None,
                     keep_raw: bool = False) -> DataFrame:
    """The whole ingest of an activity topic, one row per distinct (partition, offset).

    Columns: envelope key and timestamp, the decoded activity, ``corrupt``,
    ``no_value``, ``date_state``, ``event_time`` (with partition-time fallback),
    ``has_time`` and ``reason`` (null unless the record is quarantined). With
    ``keep_raw`` the raw ``value`` is kept for the quarantine output.

    As one lazy plan the per-block aggregate re-reads the topic; jobs that write
    :func:`decode_stage` first and read it back decode every record once.
    """
    return apply_partition_time(decode_stage(envelope, block_size, keep_raw), carried)


def has_own_time() -> "F.Column":
    """False for records whose time depends on others: usable ones without DATE."""
    return F.coalesce(F.col("date_state") != F.lit(timefmt.DATE_MISSING), F.lit(True))


def settle_undated(staged: DataFrame) -> DataFrame:
    """Give the undated records of a whole decoded stage their partition time.

    Only offsets and times take part in the running maximum, not the messages.
    """
    in_block = Window.partitionBy("partition", "_blk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    narrow = (staged.select("partition", "offset", "_blk", "date_state", "event_time", "no_value", "corrupt")
              .withColumn("_run_max", F.max(_valid_time()).over(in_block)))
    times = apply_partition_time(narrow).where(~has_own_time()).select("partition", "offset", "event_time", "reason")
    return (staged.where(~has_own_time()).drop("event_time", "_run_max", "_blk")
            .join(times, ["partition", "offset"]))


def partition_time_state(records: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """(partition, _blk, max_event_time, max_offset) to carry into the next micro-batch."""
    cur = (_with_block(records, DEFAULT_OFFSET_BLOCK).groupBy("partition", "_blk")
           .agg(F.max(_valid_time()).alias("max_event_time"), F.max("offset").alias("max_offset")))
    if carried is None:
        return cur
    return (cur.unionByName(carried.select(*cur.columns)).groupBy("partition", "_blk")
            .agg(F.max("max_event_time").alias("max_event_time"), F.max("max_offset").alias("max_offset")))
