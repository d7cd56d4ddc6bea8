"""Placing new records behind those of a keyed log.

A log keeps only the order inside each partition, so a key must stay in its partition for
its newest record to win. Keys new to the log go where a broker's default partitioner puts
them: the MurmurHash2 of the key's bytes, modulo the number of partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The seed and multiplier of the brokers' 32-bit MurmurHash2.
MURMUR_SEED = 0x9747B28C
MURMUR_FACTOR = 0x5BD1E995
_MASK = 0xFFFFFFFF
#: Groups in which the new records of one partition are numbered.
_GROUPS = 1024


def _times(x: Column) -> Column:
    return (x * F.lit(MURMUR_FACTOR)).bitwiseAND(F.lit(_MASK))


def _fold(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftrightunsigned(x, bits))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def key_hash(key: Column) -> Column:
    """MurmurHash2 of a text's UTF-8 bytes with the top bit cleared, as a long."""
    size = F.octet_length(key)
    whole = F.floor(size / 4).cast("int")

    def hashed(digits: Column) -> Column:
        def word(start: Column, n_bytes: Column) -> Column:
            """Up to four bytes from ``start`` as one little-endian number."""
            text = F.substring(digits, start * 2 + 1, n_bytes * 2)
            turned = F.concat(F.lit("0"), *[F.substring(text, i, 2) for i in (7, 5, 3, 1)])
            return F.conv(turned, 16, 10).cast("long")

        def mix(h: Column, i: Column) -> Column:
            return _times(h).bitwiseXOR(_let(_times(word(i * 4, F.lit(4))), lambda w: _times(_fold(w, 24))))

        def finish(h: Column) -> Column:
            ended = F.when(size % 4 == 0, h).otherwise(_times(h.bitwiseXOR(word(whole * 4, size % 4))))
            return _let(_let(ended, lambda e: _times(_fold(e, 13))), lambda e: _fold(e, 15).bitwiseAND(F.lit(0x7FFFFFFF)))

        starts = F.filter(F.sequence(F.lit(0), whole), lambda i: i < whole)
        return F.aggregate(starts, F.lit(MURMUR_SEED).bitwiseXOR(size.cast("long")), mix, finish)

    return _let(F.hex(key.cast("binary")), hashed)


def place_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``partition`` and ``offset`` to records with distinct ``key``.

    A key that ``log`` holds keeps the partition of its largest offset there; offsets go on
    from the partition's largest without gaps. An empty log counts as one partition, 0.
    """
    known = log.groupBy("key").agg(F.max(F.struct("offset", "partition"))["partition"].alias("_known"))
    ends = log.groupBy("partition").agg(F.max("offset").alias("_end"))
    numbers = sorted(r["partition"] for r in ends.select("partition").collect()) or [0]  # as many as the topic has
    new = F.get(F.array(*map(F.lit, numbers)), F.pmod(key_hash(F.col("key")), F.lit(len(numbers))).cast("int"))
    # New keys often come from one small file, which would be hashed and joined in one task.
    placed = (records.repartition("key").join(known, "key", "left")
              .withColumn("partition", F.coalesce("_known", new).cast("int"))
              .withColumn("_group", F.pmod(F.xxhash64("key"), F.lit(_GROUPS))).drop("_known"))
    # Numbered inside small groups; the groups before it tell where each one starts.
    before = Window.partitionBy("partition").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = (placed.groupBy("partition", "_group").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy("partition", "_group").orderBy("key"))
    return (placed.withColumn("_inside", inside).join(groups, ["partition", "_group"]).join(ends, "partition", "left")
            .withColumn("offset", F.coalesce("_end", F.lit(-1)) + F.col("_before") + F.col("_inside"))
            .drop("_group", "_before", "_inside", "_end"))
