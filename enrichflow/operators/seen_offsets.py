"""Which offsets of a topic were read before, as one bit per offset.

Offsets are cut into runs of 32,768. A run is one row with a bitmap, so a batch looks up only the
runs that it touches, and the table stays about a thousandth of the records' own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_offsets(seen: DataFrame | None, records: DataFrame) -> DataFrame:
    """(partition, run, bits) for the offsets in ``seen`` and those of ``records``."""
    new = (records.groupBy("partition", F.bitmap_bucket_number("offset").alias("run"))
           .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")))
    if seen is None:
        return new
    return new.union(seen.select(new.columns)).groupBy("partition", "run").agg(F.bitmap_or_agg("bits").alias("bits"))


def not_seen(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The records whose partition and offset are not in ``seen``."""
    if seen is None:
        return records
    at = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (at % 8).cast("int") + 1)) != 0
    joined = records.withColumn("run", F.bitmap_bucket_number("offset")).join(seen, ["partition", "run"], "left")
    return joined.where(~F.coalesce(known, F.lit(False))).select(records.columns)
