"""How text filters interact: what each removes, in every order in which they may run.

A document's failures are one bit per filter. All but one filter judge a text by itself; the
last drops texts that a document with a smaller id holds too. Equal texts are found in radix
tries:

1. Texts are dealt by an adaptive prefix: the shortest of 2, 4, 8, ... bytes under which no more
   than a bounded amount of text lies, counted over the whole table.
2. Each task first inserts its own texts into a compressed trie whose terminals hold the smallest
   id, so a text with any number of copies leaves it once. The other copies need no text any more.
3. The texts of one prefix meet in one trie; a look at every document's terminal tells whether a
   smaller id has the same text.
4. Failures are counted by part and combination. Those few counts give the figures of all orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.text_trie import TextTrie
from enrichflow.llm.words import slices

#: Bytes of text under one prefix at most, unless it is a single text.
PREFIX_BYTES = 64 << 20
#: Bytes of text in the trie that a task builds over its own rows.
OWN_BYTES = 32 << 20
#: Groups over which copies found inside a task are spread.
_LOTS = 256

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def heavy_prefixes(texts: DataFrame, limit: int = PREFIX_BYTES) -> set[bytes]:
    """Prefixes of 2, 4, 8, ... bytes with over ``limit`` bytes of several texts below them.

    texts has one binary column, ``text``. There are no more prefixes of one length than the
    table's size divided by ``limit``.
    """
    found, length = set(), 2
    rows = texts.select("text", F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash"))
    while True:
        head = F.substring("text", 1, length)
        heavy = (rows.groupBy(head.alias("head"))
                 .agg(F.sum("size").alias("size"), F.min("hash").alias("least"), F.max("hash").alias("most"))
                 .where((F.col("size") > limit) & (F.col("least") < F.col("most"))).select("head"))
        new = [bytes(r["head"]) for r in heavy.collect()]
        if not new:
            return found
        found.update(new)
        below = texts.sparkSession.createDataFrame([(h,) for h in new], "head binary")
        # Few enough to be broadcast, so the texts stay where they are.
        rows = rows.join(F.broadcast(below), F.substring("text", 1, length) == F.col("head"), "left_semi")
        length *= 2


def _prefix(text: bytes, heavy: set[bytes]) -> bytes:
    length = 2
    while text[:length] in heavy and length < len(text):
        length *= 2
    return text[:length]


def failures(docs: DataFrame, rules: Mapping[str, Callable[[bytes], bool]], prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """One row per document: id, part, failed.

    docs has id, part and text (binary). Bit k of ``failed`` is set if rule k fails the text; the
    bit after the last rule, if a row with a smaller id has the same text.
    """
    checks, copied = list(rules.values()), 1 << len(rules)
    heavy = docs.sparkSession.sparkContext.broadcast(heavy_prefixes(docs.select("text"), prefix_bytes))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text"), OWN_BYTES):
                part = batch.slice(i, j - i)
                trie, ids, texts = TextTrie(), part.column("id").to_pylist(), part.column("text").to_pylist()
                ends = [trie.insert(*row) for row in zip(texts, ids, strict=True)]
                for text, end in zip(texts, ends, strict=True):
                    if end.failed is None:
                        end.failed = sum(fails(text) << k for k, fails in enumerate(checks))
                later = [end.least < k for end, k in zip(ends, ids, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("part"),
                    pa.array([end.failed | copied * late for end, late in zip(ends, later, strict=True)], pa.int32()),
                    pa.array([None if late else x for x, late in zip(texts, later, strict=True)], pa.binary()),
                    pa.array([None if late else _prefix(x, heavy.value) for x, late in zip(texts, later, strict=True)], pa.binary()),
                    pa.array([k % _LOTS if late else 0 for k, late in zip(ids, later, strict=True)], pa.int32()),
                ], names=["id", "part", "failed", "text", "prefix", "lot"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, ends = TextTrie(), [], []
        for batch in batches:
            if batch.column("text").null_count:  # copies that their own task found
                yield batch.select(["id", "part", "failed"])
                continue
            ends += [trie.insert(*row) for row in zip(batch.column("text").to_pylist(), batch.column("id").to_pylist(), strict=True)]
            held.append(batch.select(["id", "part", "failed"]))
        for batch in held:
            own, ends = ends[:len(batch)], ends[len(batch):]
            later = np.array([end.least < k for end, k in zip(own, batch.column("id").to_pylist(), strict=True)], bool)
            yield batch.set_column(2, "failed", pa.array(batch.column("failed").to_numpy() | np.where(later, copied, 0), pa.int32()))

    return (docs.mapInArrow(judge, "id long, part string, failed int, text binary, prefix binary, lot int")
            .groupBy("prefix", "lot").applyInArrow(compare, "id long, part string, failed int"))


def order_figures(counts: pd.DataFrame, letters: str) -> pd.DataFrame:
    """The figures of every order and step for one part, from its documents per combination of failures."""
    combination = np.arange(1 << len(letters))
    n, good, toxic = (np.bincount(counts["failed"], counts[c], len(combination)).astype(np.int64) for c in ("n", "good", "toxic"))
    rows, shapley = [], dict.fromkeys(letters, 0)
    for order in permutations(letters):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            fails, passed = combination & bit > 0, combination & earlier == 0
            removed = fails & passed
            shapley[letter] += int(n[removed].sum())
            rows.append(("".join(order), step, n[passed & ~fails].sum(), n[removed].sum(), n[fails & ~passed].sum(),
                         n[combination == bit].sum(), good[removed].sum(), toxic[removed].sum()))
            earlier |= bit
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out.insert(0, "part", counts["part"].iloc[0])
    out["shapley"] = [shapley[order[step - 1]] for order, step in zip(out["filter_order"], out["step"], strict=True)]
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, rules: Mapping[str, Callable[[bytes], bool]], copies: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
                  prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """One row per part, order of the filters and step.

    ``rules`` maps a letter to a function that tells whether a text (UTF-8 bytes) fails; ``copies``
    is the letter of the filter for texts that a smaller id holds anywhere in the table, removed or
    not. There are as many orders as permutations of the letters, so use few. Per step: documents
    kept after it, removed by it, failing its filter but removed before (redundant), failing its
    filter only (unique_fails), removed though good or toxic, and removed by its filter over all
    orders together (shapley).

    labels has the ids, and booleans ``good`` and ``toxic``; documents without a label are neither,
    several labels of one id count as one that is good or toxic if any is. Null texts are empty
    texts, null parts the empty string; rows without an id count as later than all others. Rows
    with equal ids and texts are not copies of each other. No documents give no rows; other columns
    are ignored.
    """
    if len(rules) > 6:
        raise ValueError(f"{factorial(len(rules) + 1)} orders are too many to list")
    letters = "".join(rules) + copies
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    marks = (labels.groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.max(F.col("good").cast("int")).alias("good"), F.max(F.col("toxic").cast("int")).alias("toxic")))
    counts = (failures(rows, rules, prefix_bytes).join(marks, "id", "left").groupBy("part", "failed")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return counts.groupBy("part").applyInPandas(lambda c: order_figures(c, letters), RESULT)
