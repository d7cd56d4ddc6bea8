"""A count-min sketch over a whole table, merged from the sketches of its partitions.

Counters stop at two: all that callers ask is whether a key may occur more than once.
Every key is counted in ``ROWS`` rows of cells; the estimate is the smallest of its
cells and never falls below the true count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from enrichflow.llm import gaps

ROWS = 2
BLOCK_BITS = 20
#: Bytes that hold a cell's place in its block.
CELL_BYTES = 3
#: Cells in each row at most: two rows of bits are then 128 MB, the most that is broadcast.
MAX_BITS = 29


def row_bits(expected_keys: float, cells_per_key: int = 4) -> int:
    """Cells in each row, as a power of two, for about so many keys."""
    need = max(1.0, expected_keys * cells_per_key)
    return int(min(MAX_BITS, max(BLOCK_BITS, np.ceil(np.log2(need)))))


def cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """Each key's cell in each row, from different bits of its hash."""
    first = keys >> np.uint64(64 - bits)
    second = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    return [first, second + np.uint64(1 << bits)]


def count_repeats(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Bits of all cells that hold two counts or more, over the keys that keys_of yields.

    Partitions send their occupied cells, by block of cells; each block is merged as a
    stream. The result has 2 ** (bits - 2) bytes, whatever the table's size.
    """

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for keys in keys_of(batch):
                held += cells(keys, bits)
                if sum(map(len, held)) > 4_000_000:
                    yield from _blocks(held)
                    held = []
        if held:
            yield from _blocks(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, block = np.zeros(1 << BLOCK_BITS, np.uint8), 0
        for batch in batches:
            for block, once, more in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                at = gaps.unpack(once, CELL_BYTES)
                counts[at] = np.minimum(counts[at] + 1, 2)
                counts[gaps.unpack(more, CELL_BYTES)] = 2
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": [np.packbits(counts > 1).tobytes()]})

    merged = (df.mapInArrow(partition, "block int, once binary, more binary")
              .groupBy("block").applyInArrow(merge, "block int, bits binary"))
    out = np.zeros((ROWS << bits - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for row in merged.collect():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _blocks(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    at = np.sort(np.concatenate(held))
    if not len(at):
        return
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    at, more = at[new], np.diff(np.append(new, len(at))) > 1
    block = (at >> np.uint64(BLOCK_BITS)).astype(np.int32)
    local = at & np.uint64((1 << BLOCK_BITS) - 1)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
    spans = list(zip(edges[:-1], edges[1:], strict=True))
    yield pa.RecordBatch.from_pydict({
        "block": pa.array(block[edges[:-1]], pa.int32()),
        "once": [gaps.pack(local[i:j][~more[i:j]], CELL_BYTES) for i, j in spans],
        "more": [gaps.pack(local[i:j][more[i:j]], CELL_BYTES) for i, j in spans],
    })


def may_repeat(repeats: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """False only for keys that were counted once or never."""
    out = np.ones(len(keys), bool)
    for at in cells(keys, bits):
        out &= (repeats[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
    return out
