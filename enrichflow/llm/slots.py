"""Shard records through fixed virtual slots.

A record's id hashes to one of thousands of slots for good. A small table maps slots to shards;
rebalancing edits that table and writes it as a new version, so only the records of the moved
slots change their shard, and earlier versions still tell where records used to be.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from its id alone (null ids share one slot)."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(virtual_slot, rows, bytes) of records with columns virtual_slot and size; empty slots too."""
    sizes = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(sizes, "virtual_slot", "left").fillna(0, ["rows", "bytes"])


def rebalance(sizes: np.ndarray, shards: int, current: np.ndarray | None = None) -> np.ndarray:
    """Edit a slot-to-shard map until the shards' sizes are near equal.

    Slots whose shard no longer exists are spread first. Then the fullest and the emptiest
    shard exchange a slot for a smaller one, or for none, whichever comes closest to levelling
    the two, until no exchange helps. Without a current map, slots start out dealt in turn.
    """
    n = len(sizes)
    shard = np.arange(n) % shards if current is None else np.where(current < shards, current, np.arange(n) % shards)
    load = np.bincount(shard, sizes, shards)
    for _ in range(n * 4):
        full, empty = int(load.argmax()), int(load.argmin())
        gap = load[full] - load[empty]
        give, take = np.flatnonzero(shard == full), np.flatnonzero(shard == empty)
        take = take[np.argsort(sizes[take], kind="stable")]
        back = np.append(0, sizes[take])
        k = np.clip(np.searchsorted(back, sizes[give] - gap / 2), 1, len(back) - 1) if len(take) else np.zeros(len(give), int)
        k = np.where(np.abs(sizes[give] - back[k - 1] - gap / 2) < np.abs(sizes[give] - back[k] - gap / 2), k - 1, k) if len(take) else k
        moved = sizes[give] - back[k]
        best = int(np.abs(moved - gap / 2).argmin())
        if not 0 < moved[best] < gap:
            break
        shard[give[best]] = empty
        if k[best]:
            shard[take[k[best] - 1]] = full
        load[full] -= moved[best]
        load[empty] += moved[best]
    return shard


def write_map(spark: SparkSession, path: str, version: int, shard: np.ndarray) -> None:
    """Store a version of the slot-to-shard map; a version is never overwritten."""
    rows = [(slot, int(s)) for slot, s in enumerate(shard)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def assign(records: DataFrame, slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each record's shard, and its place there (``slot``, gapless from 0 in every shard).

    Places follow virtual slot and id, so only the records of one slot are ever ranked together.
    slot_map and sizes have a row per virtual slot, a fixed number, and are broadcast.
    """
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(sizes, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id"))
    return (records.withColumn("rank", rank).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("before") + F.col("rank") - 1).drop("rank", "before"))


def shard_by_slots(docs: DataFrame, shards: int, map_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, virtual_slot, shard and slot.

    The size is the text's UTF-8 bytes plus 1; a null text has no bytes. Version 1 of the map
    deals slots in turn; version 2 is edited by the measured sizes and used. Both are stored
    under map_path, which must not hold them yet. Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    records = docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                          F.crc32(text).alias("text_crc32"), slot_of(F.col(id_col)).alias("virtual_slot"))
    measured = slot_sizes(records).toPandas().sort_values("virtual_slot")
    even = np.arange(SLOTS) % shards
    write_map(spark, map_path, 1, even)
    write_map(spark, map_path, 2, rebalance(measured["bytes"].to_numpy(np.float64), shards, even))
    sizes = spark.createDataFrame(measured[["virtual_slot", "rows"]])
    return assign(records, read_map(spark, map_path, 2), sizes).withColumnRenamed("id", id_col)
