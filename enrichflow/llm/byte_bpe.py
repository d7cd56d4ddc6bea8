"""Byte-level byte-pair encoding in linear time, and decoding.

Byte-pair merging gives the one sequence of tokens whose neighbours are all compatible: two
tokens are compatible if merging their joined bytes gives the same two tokens back. So a piece
is encoded by walking from its start, trying the longest token first and stepping back where no
compatible token follows. Each position is left for good once it fails. An Aho-Corasick
automaton over bytes, written as Latin-1 characters, finds the tokens at all positions at once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import slices

#: Distinct pieces, and pairs of tokens, that a worker remembers before it starts anew.
REMEMBERED = 600_000


def read_ranks(data: bytes) -> list[bytes]:
    """The tokens of a rank file, by id: each line holds a token in base 64 and its rank."""
    lines = [line.split() for line in data.splitlines() if line]
    tokens = [b""] * len(lines)
    for token, rank in lines:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairs(dict):
    """Remembers the ids of each piece of text, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokens: list[bytes], pattern: str):
        import ahocorasick
        import regex
        self.tokens, self.pieces = tokens, regex.compile(pattern).findall
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.lengths = [len(token) for token in tokens]
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ids.get(data)
        ids = np.array([whole] if whole is not None else self._walk(data), "<u4").tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def _walk(self, data: bytes) -> list[int]:
        lengths, untried = self.lengths, [[] for _ in data]
        for end, token in self.automaton.iter(data.decode("latin-1")):
            untried[end + 1 - lengths[token]].append(token)  # ends only grow, so the longest comes last
        out: list[int] = []
        at, failed = 0, set()
        while at < len(data):
            while untried[at]:
                token = untried[at].pop()
                if at + lengths[token] not in failed and (not out or self._fit(out[-1], token)):
                    out.append(token)
                    at += lengths[token]
                    break
            else:
                failed.add(at)
                at -= lengths[out.pop()]
        return out

    def _fit(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > REMEMBERED:
                self.compatible.clear()
            known = self.compatible[left, right] = self._merged(self.tokens[left] + self.tokens[right]) == [self.tokens[left], self.tokens[right]]
        return known

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge the lowest-ranked pair again and again; only ever applied to two tokens."""
        parts, none = [data[i:i + 1] for i in range(len(data))], len(self.ids)
        while len(parts) > 1:
            rank, i = min((self.ids.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
            if rank == none:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts


@lru_cache(maxsize=1)
def byte_pairs(ranks: bytes, pattern: str) -> BytePairs:
    """The encoder that all tasks of a worker process share."""
    return BytePairs(read_ranks(ranks), pattern)


def encode_and_decode(docs: DataFrame, ranks: bytes, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ids (little-endian unsigned 32-bit integers), decoded bytes.

    ``ranks`` is the content of a rank file; ``pattern`` cuts a text into the pieces that are
    encoded separately. Null texts count as empty. Other columns of docs are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(shared.value, pattern)
        for batch in batches:
            for i, j in slices(batch.column("text")):
                ids = [pairs.encode(x or "") for x in batch.column("text").slice(i, j - i).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.binary())],
                    names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(code, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded binary")
            .withColumnRenamed("id", id_col))
