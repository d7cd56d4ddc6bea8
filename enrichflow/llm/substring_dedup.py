"""Remove passages that an earlier document holds already.

A window is ``size`` successive words of one document. A window repeats if the same words
also start in a document with a smaller id; every word that a repeating window covers is
removed. Windows are judged on the given texts, not on what is left of them.

1. Each window is named by an anchor, the smallest hash among its eight-word runs, so equal
   windows have equal anchors. A count-min sketch, merged from all partitions, counts the
   anchors: it may overestimate, so it loses no repeating window.
2. Only windows whose anchor is estimated to repeat are grouped, by a 96-bit hash of their
   words, to find the first document of each.
3. Each document gets back the windows of which it is the first, and drops its other windows
   that were grouped. So a passage that a third of all documents share gives one row per
   partition, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm import sketch
from enrichflow.llm.words import Hasher, Words, find_words, slices, window_starts

#: Words in a run: long enough that few repeat by chance, short enough that windows share anchors.
RUN = 8
#: Bytes of text for one anchor, roughly; only the sketch's size follows from it.
BYTES_PER_ANCHOR = 21


def _anchors(hasher: Hasher, hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For the window at each start, the smallest hash of the runs in it."""
    run = min(RUN, size)
    least, width, want = hasher.windows(hashes, run), 1, size - run + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least[starts]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 13) -> DataFrame:
    """One row per document: id, n_words, n_removed and the text without repeated passages.

    A removed run of words goes with the white space after it; the rest of the text stays
    as it is. Ids must be distinct whole numbers. Null texts, and texts shorter than
    a window, lose nothing (null gives an empty text). Other columns of docs are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = sketch.row_bits(n_bytes / BYTES_PER_ANCHOR)

    def anchors_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        hasher, texts = Hasher(1), batch.column("text")
        for i, j in slices(texts):
            words = find_words(texts.slice(i, j - i))
            starts = window_starts(words, size)
            if len(starts):
                anchors = _anchors(hasher, hasher.words(words), starts, size)
                # Windows side by side share their anchor: it counts once, and anew in the next text.
                new = np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1))
                yield anchors[new]

    repeats = spark.sparkContext.broadcast(sketch.count_repeats(docs.select("text"), anchors_of, bits))

    def estimated(words: Words, hashes: np.ndarray, hasher: Hasher) -> np.ndarray:
        starts = window_starts(words, size)
        return starts[sketch.may_repeat(repeats.value, _anchors(hasher, hashes, starts, size), bits)] if len(starts) else starts

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, other = Hasher(1), Hasher(2)
        for batch in batches:
            ids, texts = batch.column("id").to_numpy(), batch.column("text")
            for i, j in slices(texts):
                words = find_words(texts.slice(i, j - i))
                hashes = hasher.words(words)
                starts = estimated(words, hashes, hasher)
                if len(starts):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(hasher.windows(hashes, size)[starts].view(np.int64)),
                        pa.array(other.windows(other.words(words), size)[starts].astype(np.uint32).view(np.int32)),
                        pa.array(ids[i:j][np.searchsorted(words.first, starts, "right") - 1]),
                    ], names=["h1", "h2", "id"])

    first = (docs.mapInArrow(candidates, "h1 long, h2 int, id long").groupBy("h1", "h2").agg(F.min("id").alias("id"))
             .groupBy("id").agg(F.collect_list("h1").alias("first")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(1)
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                words = find_words(part.column("text"))
                hashes = hasher.words(words)
                starts = estimated(words, hashes, hasher)
                windows = hasher.windows(hashes, size)[starts].view(np.int64) if len(starts) else starts
                edges, own = np.searchsorted(starts, words.first), part.column("first")
                later = np.ones(len(starts), bool)
                for k in np.flatnonzero(np.diff(edges)):
                    if own[k].is_valid:
                        later[edges[k]:edges[k + 1]] = ~np.isin(windows[edges[k]:edges[k + 1]], own[k].values.to_numpy())
                yield _without(part, words, starts[later], size)

    return (docs.join(first, "id", "left")
            .mapInArrow(cut, "id long, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_col))


def _without(batch: pa.RecordBatch, words: Words, starts: np.ndarray, size: int) -> pa.RecordBatch:
    """Cut the words that the windows at ``starts`` cover from the texts."""
    n = len(words.starts)
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    gone = np.cumsum(change[:n]) > 0
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    borders = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # Each word owns the bytes up to the next word of its text.
    next_start = np.append(words.starts[1:], len(words.data))
    last = words.first[1:][words.counts > 0] - 1
    next_start[last] = borders[1:][words.counts > 0]
    drop = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(drop, words.starts[gone], 1)
    np.add.at(drop, next_start[gone], -1)
    keep = np.cumsum(drop[:-1]) == 0
    ends = np.concatenate([[0], np.cumsum(keep)])[borders]
    text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes()))
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words.counts), pa.array(removed), text.cast(pa.string())],
                                      names=["id", "n_words", "n_removed", "text"])
