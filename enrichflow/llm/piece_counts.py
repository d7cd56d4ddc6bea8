"""Count the tokens of texts under a byte-pair vocabulary of pieces, without making them.

A text starts as one symbol per character. The adjacent pair that forms the lowest-ranked
piece merges first (ties: the leftmost), until no pair forms a piece. Each merge takes one
symbol away, so the count is the number of symbols at the start less the number of merges;
characters outside the vocabulary count one per UTF-8 byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.words import slices

SPACE = "▁"
#: Distinct words whose counts a task remembers; beyond it, it starts anew.
REMEMBERED = 1_000_000


class PieceCounter(dict):
    """Remembers the token count of each part of a text; a missing one is merged."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.vocab_size())
                 if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.rank = {pieces.id_to_piece(i): int(-pieces.get_score(i)) for i in plain}
        # Texts are counted in parts: words and what stands between them. No piece may reach
        # from one part into the next, so letters that pieces join to other characters count as such.
        joined = {a + b for piece in self.rank for a, b in zip(piece, piece[1:])}
        if any(b == SPACE != a for a, b in joined):
            raise ValueError("a piece holds a space after another character")
        letters = {c for pair in joined for c in pair if re.match(r"[^\W\d_]", c)}
        others: set[str] = set()
        while crossing := {c for a, b in joined if a != SPACE and (a in letters) != (b in letters) for c in (a, b) if c in letters}:
            letters -= crossing
            others |= crossing
        rest = re.escape("".join(sorted(others)))
        self.parts = re.compile(rf"{SPACE}*[^\W\d_{rest}]+|{SPACE}*(?:(?!{SPACE})[\W\d_{rest}])+|{SPACE}+").findall

    def count(self, text: str | None) -> int:
        """The number of tokens, without begin, end or padding; null counts as empty."""
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.parts(SPACE + text.replace(" ", SPACE))))

    def __missing__(self, part: str) -> int:
        symbols = list(part)
        count = sum(1 if c in self.rank else len(c.encode()) for c in symbols) - self._merges(symbols)
        if len(part) < 64:
            self[part] = count
        return count

    def _merges(self, symbols: list[str]) -> int:
        """Merge adjacent symbols, lowest rank first; the heap holds rank * n + position."""
        rank, n, merges = self.rank.get, len(symbols), 0
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i in range(n - 1) if (r := rank(symbols[i] + symbols[i + 1])) is not None]
        heapify(heap)
        while heap:
            r, left = divmod(heappop(heap), n)
            right = following[left]
            if right == n or not symbols[left] or rank(pair := symbols[left] + symbols[right]) != r:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = pair, ""
            merges += 1
            after = following[left] = following[right]
            if after < n:
                previous[after] = left
                if (r := rank(pair + symbols[after])) is not None:
                    heappush(heap, r * n + left)
            before = previous[left]
            if before >= 0 and (r := rank(symbols[before] + pair)) is not None:
                heappush(heap, r * n + before)
        return merges


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter that all tasks of a worker process share."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes and n_tokens of its whole text (null: empty).

    ``model`` is the content of a sentencepiece model file of byte-pair type whose only
    normalisation is a leading space. Other columns of docs are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(shared.value)
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                counts = [counter.count(x) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                                                 names=["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
