"""Virtual slots: sizes, places, and what rebalancing moves."""
import zlib
from collections import defaultdict

import numpy as np

from enrichflow.llm.slots import read_map, rebalance, shard_by_slots


def test_documents_fill_shards_evenly_and_without_gaps(docs, texts, workdir, spark):
    rows = shard_by_slots(docs, 4, f"{workdir}/map").collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        k: (len((x or "").encode()) + 1, zlib.crc32((x or "").encode())) for k, x in texts.items()}
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    versions = [{r.virtual_slot: r.shard for r in read_map(spark, f"{workdir}/map", v).collect()} for v in (1, 2)]
    assert versions[0] != versions[1] and all(versions[1][r.virtual_slot] == r.shard for r in rows)


def test_no_documents(no_docs, workdir):
    assert shard_by_slots(no_docs, 4, f"{workdir}/map").collect() == []


def test_rebalancing_levels_sizes_and_moves_little():
    sizes = np.random.default_rng(1).lognormal(10, 1, 4096).round()
    shard = rebalance(sizes, 16)
    load = np.bincount(shard, sizes, 16)
    assert load.max() - load.min() < 0.001 * load.mean()
    grown = sizes.copy()
    grown[shard == 3] *= 1.1
    moved = rebalance(grown, 16, shard)
    load = np.bincount(moved, grown, 16)
    assert load.max() - load.min() < 0.001 * load.mean() and (moved != shard).mean() < 0.1
    fewer = rebalance(sizes, 12, shard)
    assert set(fewer) == set(range(12))
    assert (rebalance(np.zeros(32), 4) == np.arange(32) % 4).all()
