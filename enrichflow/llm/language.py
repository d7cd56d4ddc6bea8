"""Identify the language of texts in two steps: its family, then the language within it.

Both steps use linear support vector machines over hashed runs of three bytes. One machine per
family decides against the rest; within a family, one machine per pair of languages votes, since
close relatives differ in features that matter little between families. Each machine is trained in a
task of its own, from a broadcast sample; only its weights return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.words import LOWER, slices, text_bytes

#: Language codes by family; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
}
#: Training texts for each language, at most; a hash of the text draws them, and copies count once.
SAMPLE = 1000
UNKNOWN = "und"
_BITS = 12
_ENTRY = np.dtype([("place", ">u2"), ("value", "<f2")])


def features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed runs of three bytes, for whole texts, at length one.

    Letters A to Z count as a to z, and everything in ASCII but letters counts as a space.
    """
    data, offsets = text_bytes(texts)
    plain = LOWER.copy()
    plain[[i for i in range(128) if not chr(i).isalpha()]] = 32
    x = plain[data].astype(np.uint32)
    out = np.zeros((len(texts), 1 << _BITS), np.float32)
    if len(x) < 3:
        return out
    runs = ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
    for k, (i, j) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if j - i > 2:
            out[k] = np.sqrt(np.bincount(runs[i:j - 2], minlength=1 << _BITS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pack_row(row: np.ndarray) -> bytes:
    """The features that are not zero, in half precision: most of a text's are.

    Places count down, so that packed rows sort like the whole ones.
    """
    half = row.astype(np.float16)
    places = np.flatnonzero(half)
    out = np.empty(len(places), _ENTRY)
    out["place"], out["value"] = 0xFFFF - places, half[places]
    return out.tobytes()


def unpack_rows(rows: list[bytes]) -> np.ndarray:
    """Whole rows of features, and a last column of ones for the bias."""
    out = np.zeros((len(rows), (1 << _BITS) + 1), np.float32)
    out[:, -1] = 1
    for k, row in enumerate(rows):
        entries = np.frombuffer(row, _ENTRY)
        out[k, 0xFFFF - entries["place"].astype(np.int64)] = entries["value"]
    return out


def train_machine(x: np.ndarray, y: np.ndarray, steps: int = 300, cost: float = 50.0) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss; y is -1 or 1.

    The last column of x is 1. Both classes weigh the same. Accelerated gradient descent from zero:
    no chance is involved.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    y = y.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (1 + 4 * cost))
    for t in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - np.float32(2 * cost) * ((share * short * y) @ x))
        w, ahead = new, new + np.float32(t / (t + 3)) * (new - w)
    return w


class LanguageModel:
    """Machines for families, and for each pair of languages within a family."""

    def __init__(self, spark: SparkSession, rows: list[bytes], langs: np.ndarray):
        listed = {lang: family for family, members in FAMILIES.items() for lang in members}
        every = sorted(set(langs))
        self.families = sorted({listed.get(lang, lang) for lang in every})
        self.members = {f: [lang for lang in every if listed.get(lang, lang) == f] for f in self.families}
        pairs = [pair for members in self.members.values() for pair in combinations(members, 2)]
        weights = _train_machines(spark, rows, langs, [(self.members[f], every) for f in self.families] + [([a], [a, b]) for a, b in pairs])
        self.family = np.array(weights[:len(self.families)])
        self.pairs = dict(zip(pairs, weights[len(self.families):], strict=True))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A language and a score from 0 to 1 for each row: the family's share times the language's."""
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        odds = 1 / (1 + np.exp(-4 * np.clip(x @ self.family.T, -50, 50)))
        odds /= odds.sum(axis=1, keepdims=True)
        best, lang, score = odds.argmax(axis=1), np.full(len(x), UNKNOWN, object), odds.max(axis=1)
        for k, family in enumerate(self.families):
            rows, members = np.flatnonzero(best == k), self.members[family]
            votes = np.zeros((len(rows), len(members)))
            for (i, a), (j, b) in combinations(enumerate(members), 2):
                p = 1 / (1 + np.exp(-4 * np.clip(x[rows] @ self.pairs[a, b], -50, 50)))
                votes[:, i] += p
                votes[:, j] += 1 - p
            if len(rows):
                lang[rows] = np.array(members, object)[votes.argmax(axis=1)]
                score[rows] *= votes.max(axis=1) / (len(members) - 1) if len(members) > 1 else 1
        return lang, score


def _train_machines(spark: SparkSession, rows: list[bytes], langs: np.ndarray, machines: list[tuple[list[str], list[str]]]) -> list[np.ndarray]:
    """Weights of machines (own, all), each of which tells its own languages among all those that it knows.

    Whole rows take several times the space of packed ones, so only tasks unpack them.
    """
    shared = spark.sparkContext.broadcast((rows, langs))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, langs = shared.value
        for batch in batches:
            for k in batch.column("id").to_pylist():
                own, known = machines[k]
                mine = np.flatnonzero(np.isin(langs, known))
                weights = train_machine(unpack_rows([rows[i] for i in mine]), np.where(np.isin(langs[mine], own), 1, -1))
                yield pa.RecordBatch.from_pydict({"id": [k], "weights": [weights.tobytes()]})

    found = spark.range(0, len(machines), 1, len(machines)).mapInArrow(fit, "id long, weights binary").collect()
    shared.destroy()
    return [np.frombuffer(r.weights, np.float32) for r in sorted(found, key=lambda r: r.id)]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on at most about ``sample`` texts of each language; None if there are none.

    Rows without a language or without a letter in the text are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    # Copies are drawn together, so the share to draw depends on the number of different texts.
    texts = rows.select("lang", F.xxhash64("text")).distinct()
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, sample / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).distinct()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([pack_row(x) for x in features(part.column("text"))], pa.binary())],
                                                 names=["lang", "x"])

    found = drawn.mapInArrow(describe, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    return LanguageModel(labelled.sparkSession, found["x"].to_list(), found["lang"].to_numpy(object).astype(str))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred and score, from its whole text alone.

    Texts that are null or hold no letter are ``und`` with score 0, as are all without a model.
    Other columns of docs are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("written"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                for at in range(0, len(part), 2048):
                    yield _predicted(part.slice(at, 2048), shared.value)

    return (rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def _predicted(part: pa.RecordBatch, model: LanguageModel | None) -> pa.RecordBatch:
    written = part.column("written").to_numpy(zero_copy_only=False).astype(bool)
    lang, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
    if model is not None and written.any():
        lang, score = model.predict(features(part.column("text")))
        lang, score = np.where(written, lang, UNKNOWN), np.where(written, score, 0.0)
    return pa.RecordBatch.from_arrays([part.column("id"), pa.array(pd.Series(lang, dtype=object), pa.string()), pa.array(score, pa.float64())],
                                      names=["id", "lang_pred", "score"])
