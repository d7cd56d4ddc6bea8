"""Runs in texts: stretches of words that repeat with one period, and what is left without the repeats.

A run is a longest stretch in which words ``q`` apart are equal, ``q`` being its smallest period, and
which is at least twice as long as ``q``. Runs are found as maximal pairs:

1. A maximal pair is two places where the same words begin, with different words before and after
   them. If the places are no further apart than the common words are long, the whole stretch from
   the first place to the end of the second has that distance as a period and reaches as far as it
   can. So each such pair is a run and needs no extension; of several distances for one stretch, the
   smallest is its period.
2. Places are merged by their common words, longest first, which walks the tree of
   longest-common-prefix intervals of the suffix array from below. Each interval keeps its places
   in lists by the word before them, and only places from different lists make pairs.
3. A run of ``shortest`` words has at least half as many common words, so smaller intervals are
   left out, and texts in which no such sequence occurs twice need no suffix array at all.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import Hasher, find_words, mix, slices, window_starts

SHORTEST = 12
RUNS = "array<struct<start:long,length:long,period:long>>"


class Interval:
    """Places where the same words begin: all of them, and by the word before each."""

    __slots__ = ("places", "by_left")

    def __init__(self, place: int, left: int):
        self.places = [place]
        self.by_left = {left: [place]}

    def partners(self, place: int, left: int, reach: int) -> Iterator[int]:
        """Places at most ``reach`` away that have another word before them."""
        def near(places: list[int]) -> tuple[int, int]:
            return bisect_left(places, place - reach), bisect_right(places, place + reach)

        i, j = near(self.places)
        own = self.by_left.get(left)
        if own:
            a, b = near(own)
            if b - a == j - i:
                return
        if j - i <= len(self.by_left):
            own = set(own[a:b]) if own else ()
            yield from (x for x in self.places[i:j] if x not in own)
            return
        for word, places in self.by_left.items():
            if word != left:
                a, b = near(places)
                yield from places[a:b]

    def add(self, other: Interval) -> None:
        for word, places in other.by_left.items():
            mine = self.by_left.setdefault(word, [])
            for place in places:
                insort(mine, place)
                insort(self.places, place)


def common_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a sequence, and how many words each suffix shares with the one before it."""
    n, width = len(codes), 1
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    while width < n and ranks[-1].max() < n - 1:
        after = np.zeros(n, np.int64)
        after[:-width] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1].astype(np.int64))
        width *= 2
    order = np.argsort(ranks[-1])
    shared, left, right = np.zeros(n, np.int64), order[:-1].copy(), order[1:].copy()
    for rank in reversed(ranks):
        inside = np.maximum(left, right) + width <= n
        same = np.flatnonzero(inside)
        same = same[rank[left[same]] == rank[right[same]]]
        shared[same + 1] += width
        left[same] += width
        right[same] += width
        # A suffix may end here; it then shares nothing more.
        left, right = np.minimum(left, n), np.minimum(right, n)
        width //= 2
    return order, shared


def find_runs(codes: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words, by start and period."""
    order, shared = common_words(codes)
    deep = np.flatnonzero(2 * shared >= shortest)
    lefts = np.append(-1, codes[:-1]).tolist()
    periods: dict[tuple[int, int], int] = {}
    member: dict[int, Interval] = {}
    for k in deep[np.argsort(-shared[deep], kind="stable")].tolist():
        a, b, depth = int(order[k - 1]), int(order[k]), int(shared[k])
        large, small = (member.get(x) or Interval(x, lefts[x]) for x in (a, b))
        if len(large.places) < len(small.places):
            large, small = small, large
        for word, places in small.by_left.items():
            for place in places:
                for other in large.partners(place, word, depth):
                    distance = abs(place - other)
                    if depth + distance >= shortest:
                        stretch = min(place, other), depth + distance
                        periods[stretch] = min(distance, periods.get(stretch, distance))
        large.add(small)
        member[a] = member[b] = large
        for place in small.places:
            member[place] = large
    return sorted(((start, length, q) for (start, length), q in periods.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that repeat a run's first period, joined by single spaces."""
    kept, at = [], 0
    for start, end in sorted((start + q, start + length) for start, length, q in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def _repeating(texts: pa.Array, size: int) -> np.ndarray:
    """Texts in which some sequence of ``size`` words may occur twice."""
    words, hasher = find_words(texts), Hasher(5)
    starts = window_starts(words, size)
    if not len(starts):
        return np.zeros(len(texts), bool)
    owner = np.searchsorted(words.first, starts, "right") - 1
    keys = hasher.windows(hasher.words(words), size)[starts] ^ mix(owner.astype(np.uint64))
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    out = np.zeros(len(texts), bool)
    out[owner[order[same]]] = True
    return out


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per document: id, n_words, runs and the text without repeats.

    ``runs`` lists start (a word's number, from 0), length and period in words, by start, then
    period. Every run keeps its first period in ``text``, unless another run drops it; words are
    joined by single spaces. Words are maximal runs of bytes other than ASCII white space. Null
    texts have no words. Rows with equal ids are judged each by itself; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                counts, runs, left = [], [], []
                doubtful = _repeating(part.column("text"), (shortest + 1) // 2)
                for text, may_run in zip(part.column("text").cast(pa.binary()).to_pylist(), doubtful, strict=True):
                    words = text.split()
                    own = []
                    if may_run:
                        numbers: dict[bytes, int] = {}
                        own = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]), shortest)
                    counts.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in own])
                    left.append(collapse(words, own))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(counts, pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    pa.array(left, pa.binary()).cast(pa.string()),
                ], names=["id", "n_words", "runs", "text"])

    return (rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, text string")
            .withColumnRenamed("id", id_col))
