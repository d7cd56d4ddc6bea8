"""Join documents whose word shingles overlap, small sets and large sets each in their way.

Two documents link if 100 * |A and B| >= percent * |A or B| for their sets of shingles.
The join is exact and returns classes of linked documents:

1. Equal sets collapse to the document with the smallest id.
2. Shingles have one order for all documents: those that occur once in the corpus first (a
   count-min sketch names them; they can link nothing), then rare before frequent. Two linked
   sets share at least k shingles among their first n - ceil(n * percent / 100) + k.
3. Light-weight sets are filed under every *pair* of those first shingles (k = 2); for heavy ones
   the inverted lists of the single shingles (k = 1) are scanned. Pairs are selective but their
   number grows with the square of the size, so the boundary is set where the estimated rows
   filed and scanned are fewest.
4. The sets that share a key form a group under the key's smallest document. Groups are dealt in
   blocks of bounded size, compared inside tasks, and only links that join classes leave a task.
   In a group of several blocks, one document of each block's classes then meets those of the other
   blocks, which unites a large group of near copies; only what is still apart from the largest
   class meets the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm import sketch
from enrichflow.llm.components import connected_components
from enrichflow.llm.words import Hasher, find_words, slices, window_starts
from enrichflow.sources.sinks import materialize

#: Sets larger than this are always scanned by list: a set has 45 pairs at most.
LARGEST_LIGHT = 40
#: Sets compared with each other in one task at most, on average half as many.
BLOCK = 512
#: Rows that say who meets whom are broadcast up to this number, about 70 MB.
BROADCAST_MEETINGS = 1_000_000
#: One in so many shingles is looked up in the sketch; a fifth of a set is enough to rule it out.
SKETCHED = 3
_FREQUENCY_BITS = 16


@cache
def _hasher() -> Hasher:
    return Hasher(3, fold_case=True)


def shingle_sets(texts: pa.Array, hasher: Hasher, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as one shingle; without words, none.
    """
    for i, j in slices(texts):
        words = find_words(texts.slice(i, j - i))
        hashes = hasher.words(words)
        runs, starts = hasher.windows(hashes, size), window_starts(words, size)
        edges = np.searchsorted(starts, words.first)
        for k, n in enumerate(words.counts):
            if n >= size:
                yield np.unique(runs[starts[edges[k]:edges[k + 1]]])
            else:
                yield hasher.windows(hashes[words.first[k]:words.first[k + 1]], int(n)) if n else np.zeros(0, np.uint64)


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    component_id is the smallest id that links reach from the document, its own included.
    Letters A to Z count as a to z. Null texts and texts without a word have no shingles and
    link with nothing. Ids must be distinct whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = sketch.row_bits(n_bytes / 6 / SKETCHED, cells_per_key=3)

    def sketched(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        sets = [s[s % np.uint64(SKETCHED) == 0] for s in shingle_sets(batch.column("text"), _hasher(), size)]
        if sets:
            yield np.concatenate(sets)

    repeats = spark.sparkContext.broadcast(sketch.count_repeats(docs.select("text"), sketched, bits))
    frequency = spark.sparkContext.broadcast(_frequencies(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, shrink = frequency.value, zstandard.ZstdCompressor().compress
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                rows = [_signature(s, repeats.value, bits, often, percent) for s in shingle_sets(part.column("text"), _hasher(), size)]
                n, fp1, fp2, first, keys, load = zip(*rows, strict=True)
                texts = part.column("text").cast(pa.binary())
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(n, pa.int64()), pa.array(fp1, pa.int64()), pa.array(fp2, pa.int64()),
                    pa.array(first, pa.int32()), pa.array(keys, pa.list_(pa.int64())), pa.array(load, pa.float64()),
                    pa.array([shrink(x.as_py()) if len(k) else None for k, x in zip(keys, texts, strict=True)], pa.binary()),
                ], names=["id", "n", "fp1", "fp2", "first", "keys", "load", "packed"])

    # Only the few documents that may link at all go to the comparison: as packed texts, which take
    # a third of the space of their hashed shingles.
    signed = materialize(spark, docs.mapInArrow(
        sign, "id long, n long, fp1 long, fp2 long, first int, keys array<long>, load double, packed binary"), "signatures")
    # Written before the join, so that Spark can split or broadcast it: one text may have very many copies.
    copies = materialize(spark, signed.where("n > 0").groupBy("fp1", "fp2").agg(F.min("id").alias("same"), F.max("id").alias("last"))
                         .where("same < last").drop("last"), "copied-sets")
    same = materialize(spark, signed.select("id", "n", "fp1", "fp2").join(copies, ["fp1", "fp2"], "left")
                       .select("id", "n", F.coalesce("same", "id").alias("same")), "classes")
    copied = materialize(spark, same.where("same < id").select("id"), "copies")  # so that Spark sees how few they are
    distinct = signed.where(F.size("keys") > 0).join(copied, "id", "left_anti")
    members = materialize(spark, _groups(distinct, percent), "groups")

    links = _compare(signed.where("packed is not null").select("id", "packed"), members, size, percent)
    reached = connected_components(links)
    return (same.join(reached, same["same"] == reached["node"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "same").alias("component_id")))


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often shingles occur, summed over 2 ** 16 classes of hashes; it only orders them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _FREQUENCY_BITS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column("text"), _hasher(), size):
                counts += 0 if not len(s) else np.bincount(_class(s), minlength=len(counts))
        yield pa.RecordBatch.from_pydict({"c": pa.array(np.arange(len(counts), dtype=np.int32)), "n": counts})

    rows = docs.select("text").mapInArrow(count, "c int, n long").groupBy("c").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << _FREQUENCY_BITS, np.int64)
    out[rows["c"]] = rows["n"]
    return out


def _class(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FREQUENCY_BITS)).astype(np.int64)


def _signature(s: np.ndarray, repeats: np.ndarray, bits: int, often: np.ndarray, percent: int) -> tuple:
    """Size, fingerprint and first shingles of a set: how many of those count for k = 1, and all for k = 2."""
    n = len(s)
    fp = [int(np.sum(x, dtype=np.uint64).view(np.int64)) for x in (s * np.uint64(0x9E3779B97F4A7C15) ^ (s >> np.uint64(29)), s * s)]
    if n < 2:  # a set of one shingle links with equal sets only
        return n, *fp, 0, [], 0.0
    once = (s % np.uint64(SKETCHED) == 0) & ~sketch.may_repeat(repeats, s, bits)
    single = n - (n * percent + 99) // 100 + 1 - int(once.sum())
    if single <= 0:  # more of its shingles occur nowhere else than a link allows
        return n, *fp, 0, [], 0.0
    s = s[~once]
    count = often[_class(s)]
    s = s[np.argsort(count, kind="stable")][:single + 1]
    load = np.maximum(often[_class(s[:single])] - often.mean(), 0).sum() + single
    return n, *fp, min(single, len(s)), s.view(np.int64), float(load)


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(leader, id): the sets that share a key, under the smallest of them."""
    sizes = (sets.where(F.col("n") <= LARGEST_LIGHT)
             .groupBy("n").agg(F.sum(F.expr("size(keys) * (size(keys) - 1) / 2")).alias("pairs"), F.sum("load").alias("load"))
             .toPandas().set_index("n").reindex(range(LARGEST_LIGHT + 1)).fillna(0.0))
    saved = (sizes["load"] - sizes["pairs"]).cumsum()
    boundary = int(saved.idxmax()) if saved.max() > 0 else 0

    pairs = F.expr("flatten(transform(keys, (x, i) -> transform(slice(keys, i + 2, size(keys)), y -> xxhash64(least(x, y), greatest(x, y)))))")
    light = sets.where(F.col("n") <= boundary).select("id", F.explode(pairs).alias("key"))
    # Sets just below the boundary may link with sets above it, so the lists hold them too.
    listed = (sets.where(F.col("n") * 100 >= percent * (boundary + 1))
              .select("id", F.explode(F.slice("keys", F.lit(1), F.col("first"))).alias("key")))
    filed = light.union(listed)
    leaders = (filed.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where("leader < last").drop("last"))
    return filed.join(leaders, "key").select("leader", "id").distinct()


def _deal(members: DataFrame) -> DataFrame:
    """(leader, block, id): groups (leader, id) in blocks of bounded size, each with the group's leader."""
    blocks = members.groupBy("leader").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("blocks"))
    dealt = members.join(blocks, "leader").select("leader", F.expr("pmod(xxhash64(id, leader), blocks)").alias("block"), "id")
    leaders = blocks.select("leader", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.col("leader").alias("id"))
    return dealt.union(leaders).distinct()


def _classes(packed: DataFrame, cells: DataFrame, size: int, percent: int) -> DataFrame:
    """(leader, block, id, class): the smallest id that each document reaches by links inside its cell."""
    cells = materialize(packed.sparkSession, cells, "meetings")
    found = _with_texts(cells, packed).groupBy("leader", "block").applyInPandas(
        lambda g: _linked(g, size, percent), "leader long, block long, id long, class long")
    return materialize(packed.sparkSession, found, "classes")


def _with_texts(cells: DataFrame, packed: DataFrame) -> DataFrame:
    """Add the packed texts to written rows (leader, block, id).

    A row here is a hundredth of a text or less. Broadcast, it spares the texts one of two shuffles: they
    find their cells where they are read. Spark's own limit is on bytes and often far lower.
    """
    few = cells.count() <= BROADCAST_MEETINGS
    return packed.join(F.broadcast(cells) if few else cells, "id")


def _compare(packed: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the same documents as all links within the groups do."""
    links_of = lambda found: found.where("id != class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    first = _classes(packed, _deal(members), size, percent)
    links = links_of(first)
    blocks = first.groupBy("leader").agg((F.max("block") + 1).alias("blocks")).where("blocks > 1")
    split = materialize(packed.sparkSession, first.join(blocks, "leader"), "split-groups")
    if split.isEmpty():
        return links
    # The smallest document of each class stands for it among the classes of the other blocks.
    inside = links_of(split).union(links_of(_classes(packed, _deal(split.where("id = class").select("leader", "id").distinct()), size, percent)))
    links = links.union(inside)
    reached = connected_components(inside)
    placed = (split.where("id != leader or block = 0").join(reached, F.col("id") == F.col("node"), "left")
              .select("leader", "block", "blocks", "id", F.coalesce("component", "id").alias("component")))
    largest = (placed.groupBy("leader", "component").count().groupBy("leader")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    apart = materialize(packed.sparkSession, placed.join(largest, "leader").where("component != largest"), "apart")
    # What is apart is dealt into lots, and each lot meets each block.
    lots = apart.groupBy("leader").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("lots"))
    block, lot = F.explode(F.expr("sequence(0L, blocks - 1)")), F.explode(F.expr("sequence(0L, lots - 1)"))
    guests = (apart.join(lots, "leader").withColumn("lot", F.expr("pmod(xxhash64(id), lots)"))
              .select("leader", "lot", "blocks", block.alias("block"), "id"))
    hosts = placed.join(lots, "leader").select("leader", lot.alias("lot"), "blocks", "block", "id")
    cells = guests.union(hosts).select("leader", F.expr("lot * blocks + block").alias("block"), "id").distinct()
    return links.union(links_of(_classes(packed, cells, size, percent)))


def _linked(group: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    group = group.sort_values("id", ignore_index=True)
    unpack = zstandard.ZstdDecompressor().decompress
    sets = list(shingle_sets(pa.array([unpack(x) for x in group["packed"]], pa.binary()).cast(pa.string()), _hasher(), size))
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.append(True, column[1:] != column[:-1])) - 1 if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        i, j = np.searchsorted(column, [at, at + 8192])
        part = np.zeros((len(sets), min(8192, int(column[j - 1]) + 1 - at)), np.float32)
        part[owner[i:j], column[i:j] - at] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(linked, True)
    reach = np.arange(len(sets))
    while True:
        least = np.where(linked, reach[None], len(sets)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == reach).all():
            break
        reach = least
    return pd.DataFrame({"leader": group["leader"], "block": group["block"], "id": group["id"], "class": group["id"].to_numpy()[reach]})
