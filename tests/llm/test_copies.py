"""Near copies and repeated passages, against plain loops over the same texts."""
import re

import pytest

from enrichflow.llm import jaccard_join
from enrichflow.llm.components import connected_components
from enrichflow.llm.jaccard_join import link_similar
from enrichflow.llm.substring_dedup import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected_classes(texts):
    sets = {}
    for key, text in texts.items():
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {key: key for key in sets}
    keys = sorted(sets)
    for a in keys:
        for b in keys:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize("block", [512, 8])
def test_classes_equal_all_pairs(docs, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)  # small blocks spread each group over several tasks
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert found == expected_classes(texts)


@pytest.mark.parametrize("most, shuffles", [(2, 0), (1, 2)])
def test_texts_find_their_cells_without_a_shuffle(spark, monkeypatch, most, shuffles):
    monkeypatch.setattr(jaccard_join, "BROADCAST_MEETINGS", most)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        cells = spark.createDataFrame([(1, 0, 1), (1, 0, 2)], "leader long, block long, id long")
        packed = spark.createDataFrame([(i, bytes([i])) for i in (1, 2, 3)], "id long, packed binary")
        found = jaccard_join._with_texts(cells, packed)
        assert sorted((r.leader, r.block, r.id, bytes(r.packed)) for r in found.collect()) == [(1, 0, 1, b"\x01"), (1, 0, 2, b"\x02")]
        plan = found._jdf.queryExecution().executedPlan().initialPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles
    finally:
        spark.conf.set(setting, before)


def test_no_documents_no_classes(no_docs):
    assert link_similar(no_docs).collect() == []
    assert remove_repeated_passages(no_docs).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60) if i != 30] + [(5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert all(found[i] == 0 for i in range(1, 31)) and all(found[i] == 31 for i in range(32, 61))


def test_repeated_passages_equal_a_plain_search(docs, texts):
    first, expected = {}, {}
    for key in sorted(texts):
        w = WORDS.findall(texts[key] or "")
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), key) < key:
                gone[k:k + 13] = [True] * 13
        expected[key] = (len(w), sum(gone), [x for x, g in zip(w, gone, strict=True) if not g])
    rows = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORDS.findall(r.text)) for r in rows} == expected
    untouched = {r.doc_id: r.text for r in rows if not r.n_removed}
    assert all(text == (texts[key] or "") for key, text in untouched.items())
