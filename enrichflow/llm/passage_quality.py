"""Document quality from passages, learned from labels of whole documents only.

A document is a bag of passages, of which the label says nothing singly. Each passage is encoded by
a small network; gated attention weighs the passages, and the weighted sum of their codes is scored:

    code = relu(features W)      weight = softmax over the document of v (tanh(code T) * sigmoid(code S))

All weights are learned together from the documents' labels, so attention goes to the passages
that tell good documents from bad ones. Every passage of every document takes part in its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import Hasher, find_words, slices

#: Labelled documents of each kind that are learned from, at most about so many.
SAMPLE = 1500
PASSAGE_WORDS = 50
#: Passages of one document that are learned from at most, evenly spread over it; all are scored.
LEARNED_PASSAGES = 200
_WORD_BUCKETS, _SIGNS = 256, 129
N_FEATURES = _WORD_BUCKETS + _SIGNS + 3
_BLOCK = 8192


class Passages:
    """The passages of many texts, and their features a block at a time, so that long texts take little memory."""

    def __init__(self, texts: pa.Array):
        self.words = find_words(texts)
        self.hashes = Hasher(7, fold_case=True).words(self.words)
        counts = self.words.counts
        #: Each text's first passage, and the number of passages. A text without words has one.
        self.first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-counts // PASSAGE_WORDS)))])
        owner = np.repeat(np.arange(len(counts)), counts)
        self.of_word = self.first[owner] + (np.arange(len(owner)) - self.words.first[owner]) // PASSAGE_WORDS

    def features(self, start: int, end: int) -> np.ndarray:
        """Shares of hashed words and of ASCII characters, how often any two words and any two
        neighbours are equal, and the mean word length.

        All features of a passage shrink with the evidence: one of few words is near zero, like that
        of a text without any.
        """
        n = end - start
        i, j = np.searchsorted(self.of_word, [start, end])
        passage, hashes = self.of_word[i:j] - start, self.hashes[i:j]
        hashed = np.bincount(passage * _WORD_BUCKETS + (hashes >> np.uint64(56)).astype(np.int64), minlength=n * _WORD_BUCKETS)
        hashed = hashed.reshape(n, -1).astype(np.float32)
        echoes = np.flatnonzero((hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
        begins, size = self.words.starts[i:j], self.words.ends[i:j] - self.words.starts[i:j]
        at = np.repeat(begins - np.concatenate([[0], np.cumsum(size)])[:-1], size) + np.arange(size.sum())
        signs = np.minimum(self.words.data[at], 128).astype(np.int64)
        signs = np.bincount(np.repeat(passage, size) * _SIGNS + signs, minlength=n * _SIGNS).reshape(n, -1).astype(np.float32)
        n_words, n_bytes = np.maximum(1, hashed.sum(axis=1, keepdims=True)), np.maximum(1, signs.sum(axis=1, keepdims=True))
        hashed /= n_words
        found = np.hstack([np.sqrt(hashed), np.sqrt(signs / n_bytes), (hashed ** 2).sum(axis=1, keepdims=True),
                           np.bincount(passage[echoes], minlength=n)[:, None] / n_words, np.log1p(n_bytes / n_words) / 4])
        return (found * np.sqrt(n_words / (n_words + 8))).astype(np.float32)


class AttentionModel:
    """Passage encoder, gated attention and scorer."""

    def __init__(self, codes: int = 24, gates: int = 12, seed: int = 3):
        draw = np.random.default_rng(seed)
        make = lambda a, b: (draw.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.parts = {"encode": make(N_FEATURES, codes) * 3, "shift": np.zeros(codes, np.float32), "tanh": make(codes, gates),
                      "gate": make(codes, gates), "attend": make(gates, 1)[:, 0], "score": make(codes, 1)[:, 0], "bias": np.zeros(1, np.float32)}

    def encode(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(0, x @ self.parts["encode"] + self.parts["shift"])

    def _judge(self, code: np.ndarray, first: np.ndarray) -> tuple:
        p, starts, sizes = self.parts, first[:-1], np.diff(first)
        turned, gate = np.tanh(code @ p["tanh"]), 1 / (1 + np.exp(-(code @ p["gate"])))
        level = (turned * gate) @ p["attend"]
        weight = np.exp(level - np.repeat(np.maximum.reduceat(level, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        document = np.add.reduceat(weight[:, None] * code, starts)
        return turned, gate, weight, document, 1 / (1 + np.exp(-np.clip(document @ p["score"] + p["bias"][0], -30, 30)))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """The probability of a good document, for each text."""
        found = Passages(texts)
        n = int(found.first[-1])
        code = [self.encode(found.features(at, min(n, at + _BLOCK))) for at in range(0, n, _BLOCK)]
        return self._judge(np.concatenate(code), found.first)[-1]

    def gradients(self, x: np.ndarray, first: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the mean log-loss."""
        p, sizes = self.parts, np.diff(first)
        code = self.encode(x)
        turned, gate, weight, document, score = self._judge(code, first)
        error = ((score - good) / len(good)).astype(np.float32)
        to_document = np.repeat(error[:, None] * p["score"], sizes, axis=0)
        pull = (code * to_document).sum(axis=1)
        level = weight * (pull - np.repeat(np.add.reduceat(weight * pull, first[:-1]), sizes))
        through = level[:, None] * p["attend"]
        to_turned, to_gate = through * gate * (1 - turned ** 2), through * turned * gate * (1 - gate)
        to_code = (weight[:, None] * to_document + to_turned @ p["tanh"].T + to_gate @ p["gate"].T) * (code > 0)
        return {"encode": x.T @ to_code, "shift": to_code.sum(axis=0), "tanh": code.T @ to_turned, "gate": code.T @ to_gate,
                "attend": (turned * gate).T @ level, "score": document.T @ error, "bias": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], good: np.ndarray, steps: int = 900, batch: int = 64, rate: float = 0.004) -> AttentionModel:
    """Learn from bags of passage features and their labels by Adam's method."""
    model, draw = AttentionModel(), np.random.default_rng(5)
    mean = {k: np.zeros_like(v) for k, v in model.parts.items()}
    square, step = {k: np.zeros_like(v) for k, v in model.parts.items()}, 0
    while step < steps:
        order = draw.permutation(len(bags))
        for at in range(0, len(order), batch):
            rows, step = order[at:at + batch], step + 1
            first = np.concatenate([[0], np.cumsum([len(bags[k]) for k in rows])])
            x = np.concatenate([bags[k] for k in rows]).astype(np.float32)
            slope = model.gradients(x, first, good[rows])
            for k, g in slope.items():
                g = g + 1e-4 * model.parts[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                model.parts[k] = (model.parts[k] - rate * max(0.05, 1 - step / steps) * change).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> AttentionModel | None:
    """Learn from about ``sample`` labelled texts of each kind at most; None unless there are both kinds.

    labels has the ids and a boolean ``good``; rows without either are left out. Copies of a text
    count once, as good if most of them are.
    """
    marks = labels.where("good is not null").select(F.col(id_col).alias("id"), F.col("good").cast("int").alias("good"))
    texts = (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")).join(marks, "id")
             .groupBy("hash").agg(F.min("id").alias("id"), (F.avg("good") > 0.5).alias("good")))
    counts = {r["good"]: r["count"] for r in texts.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    share = F.when(F.col("good"), min(1.0, sample / counts[True])).otherwise(min(1.0, sample / counts[False]))
    drawn = texts.where(F.pmod("hash", F.lit(1_000_003)) < share * 1_000_003).select("id", "good")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part, bags = batch.slice(i, j - i), []
                found = Passages(part.column("text"))
                for a, b in zip(found.first[:-1], found.first[1:], strict=True):
                    chosen = np.unique(np.linspace(a, b - 1, LEARNED_PASSAGES).astype(int))
                    bags.append(np.concatenate([found.features(k, k + 1) for k in chosen]).astype(np.float16).tobytes())
                yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(bags, pa.binary())], names=["good", "bag"])

    # The sample is bounded, so its ids can go to where the texts are.
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(drawn), "id")
    found = rows.select("good", "text").mapInArrow(describe, "good boolean, bag binary").toPandas().sort_values(["good", "bag"])
    return fit([np.frombuffer(x, np.float16).reshape(-1, N_FEATURES) for x in found["bag"]], found["good"].to_numpy(float))


def score_documents(docs: DataFrame, model: AttentionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and score, the probability from 0 to 1 that it is good, from its whole text alone.

    Null texts count as empty; those without words get what the model says of a document without
    evidence. Without a model all score 0.5. Rows with equal ids are scored each by itself; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                found = np.full(len(part), 0.5) if shared.value is None else shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.float64())], names=["id", "score"])

    return (rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
            .withColumnRenamed("id", id_col))
