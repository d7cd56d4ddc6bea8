"""Pack tokenised examples into training sequences under several limits at once.

A sequence has limits on its tokens, on the number of segments in it, and on the tokens that
bear loss. Sequences are filled one after another: of the waiting examples that fit, the one
whose demands point most in the direction of the room left (the largest dot product, each
dimension as a share of its limit) goes in. Where none fits whole, one is cut to fill the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enrichflow.llm.words import slices

#: Examples, and tokens in them, that wait in a task while more are read.
WAITING, WAITING_TOKENS = 512, 2_000_000
LONG_SPACE = re.compile(r"\s{10000}")


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Holds waiting examples and fills sequences from them."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.ids: list[np.ndarray] = []
        self.about: list[tuple] = []       # (example id, start of what is left, first token with loss)
        self.demand = np.zeros((0, 3))

    def add(self, examples: list[tuple]) -> None:
        """examples: (id, token ids, number of leading tokens without loss)."""
        self.ids += [ids for _, ids, _ in examples]
        self.about += [(key, 0, prompt) for key, _, prompt in examples]
        new = [(len(ids), 1, max(0, len(ids) - prompt)) for _, ids, prompt in examples]
        self.demand = np.concatenate([self.demand, np.array(new, np.float64).reshape(-1, 3)])

    def waiting(self) -> tuple[int, float]:
        return len(self.ids), self.demand[:, 0].sum()

    def sequence(self) -> list[tuple]:
        """Fill one sequence: (example id, start, ids, tokens of the example, offset)."""
        room, pieces, used = self.limits.copy(), [], np.zeros(len(self.ids), bool)
        while room[0] >= 1 and room[1] >= 1 and not used.all():
            gain = (self.demand / self.limits) @ (room / self.limits)
            fits = ~used & (self.demand <= room).all(axis=1)
            if fits.any():
                i = int(np.argmax(np.where(fits, gain, -1)))
                take = len(self.ids[i]) - self.about[i][1]
            else:
                i = int(np.argmax(np.where(used, -1, gain)))
                key, start, prompt = self.about[i]
                take = int(min(room[0], max(0, prompt - start) + room[2], len(self.ids[i]) - start))
                if not take:
                    break
            key, start, prompt = self.about[i]
            pieces.append((key, start, self.ids[i][start:start + take], len(self.ids[i]), int(self.limits[0] - room[0])))
            room -= (take, 1, max(0, start + take - max(start, prompt)))
            start += take
            left = len(self.ids[i]) - start
            used[i] = not left
            self.about[i], self.demand[i] = (key, start, prompt), (left, 1, max(0, len(self.ids[i]) - max(start, prompt)))
        keep = np.flatnonzero(~used)
        self.ids, self.about, self.demand = [self.ids[i] for i in keep], [self.about[i] for i in keep], self.demand[keep]
        return pieces


class Encoder:
    """Gives texts the ids of a byte-level tokenizer file, whose merges must be numbered in their order.

    tiktoken applies the file's vocabulary about three times as fast as the file's own library.
    Its pattern matching gives up on very long runs of white space; texts with such a run go to
    that library.
    """

    def __init__(self, model: bytes, pattern: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.library = Tokenizer.from_buffer(model)
        special = {token.content: i for i, token in self.library.get_added_tokens_decoder().items()}
        # The file writes bytes that print as themselves, and the others as characters from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(x): x for x in plain} | {chr(0x100 + i): x for i, x in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in self.library.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=1)
def encoder(model: bytes, pattern: str) -> Encoder:
    """The encoder that all tasks of a worker process share."""
    return Encoder(model, pattern)


def pack(examples: DataFrame, model: bytes, pattern: str, end_id: int, limits: Limits = Limits(), id_col: str = "doc_id",
         text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """One row per piece of an example: id, start, length, ids, example_tokens, sequence_id, offset.

    An example is the tokens of its prompt (without loss), of its text, and end_id; null counts
    as empty. Each token lies in exactly one piece, and ids holds little-endian unsigned 32-bit
    integers. ``model`` is the content of a byte-level tokenizer file, and
    ``pattern`` the one by which it splits texts. Each partition is packed by itself as
    it is read, so nothing is shuffled, and at most its last sequences have room left.
    """
    shared = examples.sparkSession.sparkContext.broadcast(model)
    rows = examples.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                           F.coalesce(F.col(prompt_col) if prompt_col else F.lit(""), F.lit("")).alias("prompt"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, example_tokens long, sequence_id long, offset long"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, end = encoder(shared.value, pattern), Packer(limits), np.array([end_id], "<u4")
        number, pieces = TaskContext.get().partitionId() << 32, []

        def table() -> pa.RecordBatch:
            key, start, ids, total, offset, sequence = zip(*pieces, strict=True)
            columns = [pa.array(key, rows_type), start, [len(x) for x in ids], [x.tobytes() for x in ids], total, sequence, offset]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns],
                                              names=["id", "start", "length", "ids", "example_tokens", "sequence_id", "offset"])

        rows_type = None
        for batch in batches:
            rows_type = batch.column("id").type
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                prompts = map(tokenizer.encode, part.column("prompt").to_pylist()) if prompt_col else [end[:0]] * len(part)
                texts = map(tokenizer.encode, part.column("text").to_pylist())
                packer.add([(key, np.concatenate([a, b, end]), len(a)) for key, a, b in
                            zip(part.column("id").to_pylist(), prompts, texts, strict=True)])
                while packer.waiting()[0] > WAITING or packer.waiting()[1] > WAITING_TOKENS:
                    pieces += [(*piece, number) for piece in packer.sequence()]
                    number += 1
                if pieces:
                    yield table()
                    pieces = []
        while packer.waiting()[0]:
            pieces += [(*piece, number) for piece in packer.sequence()]
            number += 1
        if pieces:
            yield table()

    return rows.mapInArrow(fill, schema).withColumnRenamed("id", id_col)
