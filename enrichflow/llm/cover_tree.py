"""Exact search for the k largest inner products, with cover trees over queries and data.

Both sides are cut into blocks of bounded size, and every pair of blocks is one group of rows.
There, a tree covers each side with balls within balls. A pair of balls is skipped if even the
closest vectors that they could hold score below what every query of the one has found already.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that a leaf holds at least, if there are so many.
LEAF = 64
#: Vectors in a block: a share of all within these bounds. Queries in a block.
SMALLEST, LARGEST, QUERIES = 512, 16_384, 4096
_NONE = np.iinfo(np.int64).max


@dataclass
class Ball:
    """A centre, the distance to its farthest vector, and the span of its vectors in tree order."""
    centre: np.ndarray
    radius: float
    start: int
    end: int
    inner: list[Ball] = field(default_factory=list)
    norm: float = 0.0


def cover(points: np.ndarray) -> tuple[Ball, np.ndarray]:
    """Build the tree; returns its root and the order in which spans count the points."""
    order = np.arange(len(points))

    def ball(start: int, end: int) -> Ball:
        own = points[order[start:end]]
        far = np.linalg.norm(own - own[0], axis=1)
        out = Ball(own[0], float(far.max()), start, end, norm=float(np.linalg.norm(own[0])))
        if end - start <= LEAF or out.radius == 0:
            return out
        left, parts, limit = np.arange(end - start), [], out.radius / 2
        while len(left):
            near = np.linalg.norm(own[left] - own[left[0]], axis=1) <= limit
            parts.append(left[near])
            left = left[~near]
        # Balls of a few vectors share a leaf, with its true radius, rather than have one each.
        large = [part for part in parts if len(part) >= LEAF]
        small = np.concatenate([np.zeros(0, int), *(part for part in parts if len(part) < LEAF)])
        order[start:end] = order[start:end][np.concatenate([*large, small])]
        at = start
        for part in large:
            out.inner.append(ball(at, at + len(part)))
            at += len(part)
        for leaf in range(at, end, LEAF):
            some = points[order[leaf:min(end, leaf + LEAF)]]
            out.inner.append(Ball(some[0], float(np.linalg.norm(some - some[0], axis=1).max()), leaf, min(end, leaf + LEAF),
                                  norm=float(np.linalg.norm(some[0]))))
        return out

    return ball(0, len(points)), order


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, data ids and scores: the k best of each query, equal scores by smaller id, never itself."""
    by_id = np.argsort(data_ids, kind="stable")
    data, data_ids, n = data[by_id], data_ids[by_id], len(data_ids)
    (query_root, query_order), (data_root, data_order) = cover(queries), cover(data)
    queries, query_ids = queries[query_order], query_ids[query_order]
    # A candidate is one number, smaller if better: its place by id less n times its score.
    best = np.full((len(queries), k), _NONE)
    pairs = [(query_root, data_root)]
    while pairs:
        q, d = pairs.pop()
        worst = best[q.start:q.end, -1].max()
        most = q.centre @ d.centre + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius
        if worst != _NONE and most + 0.5 < -(worst // n):
            continue
        if q.inner and (not d.inner or q.radius > d.radius):
            pairs += [(x, d) for x in q.inner]
        elif d.inner:
            pairs += sorted(((q, x) for x in d.inner), key=lambda pair: pair[0].centre @ pair[1].centre)
        else:
            found = data_order[d.start:d.end]
            scores = np.rint(queries[q.start:q.end] @ data[found].T).astype(np.int64)
            keys = found[None] - scores * n
            keys[query_ids[q.start:q.end, None] == data_ids[found][None]] = _NONE
            best[q.start:q.end] = np.sort(np.concatenate([best[q.start:q.end], keys], axis=1), axis=1)[:, :k]
    row, column = np.nonzero(best != _NONE)
    keys = best[row, column]
    return query_ids[row], data_ids[keys % n], -(keys // n)


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best rows for each row that fulfils the condition is_query: query_id, rank, vec_id, score.

    Each component x counts as floor(256 * x); the score is the inner product of these whole
    numbers, exact while it stays below 2 ** 48. Equal scores rank by the smaller id. Vectors that
    are null or empty, or hold null, NaN or infinity, take no part; vectors meet those of their own
    length only. Ids are distinct whole numbers. Other columns are ignored.
    """
    x = F.col(vector_col)
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    rows = (vectors.where((F.size(x) > 0) & ~F.exists(x, bad))
            .select(F.col(id_col).cast("long").alias("id"), x.cast("array<double>").alias("x"), F.size(x).alias("length"),
                    F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = -(-n // min(LARGEST, max(SMALLEST, n // 64))) or 1
    query_blocks = -(-asking // QUERIES) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    data = rows.select("id", "x", "length", dealt(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("id", "x", "length", dealt(query_blocks).alias("query_block"), every(blocks).alias("block"))

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(asked) and len(held):
            whole = lambda t: np.floor(256 * t.column("x").combine_chunks().flatten().to_numpy().reshape(len(t), -1))
            columns = search(whole(asked), asked.column("id").to_numpy(), whole(held), held.column("id").to_numpy(), k)
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    key = ["length", "block", "query_block"]
    found = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
