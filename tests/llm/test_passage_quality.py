"""The passage model: derivatives, odd rows, and accuracy on documents that it did not learn from."""
import random

import numpy as np
import pyarrow as pa

from enrichflow.llm import jobs
from enrichflow.llm.passage_quality import N_FEATURES, AttentionModel, Passages, score_documents, train


def test_derivatives_equal_small_differences():
    draw = np.random.default_rng(1)
    model, first = AttentionModel(codes=4, gates=3), np.array([0, 1, 4, 9])
    x, good = draw.random((9, N_FEATURES)), np.array([1.0, 0.0, 1.0])
    model.parts = {k: v.astype(np.float64) for k, v in model.parts.items()}

    def loss():
        p = model._judge(model.encode(x), first)[-1]
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    for name, slope in model.gradients(x, first, good).items():
        part = model.parts[name]
        for at in draw.integers(0, part.size, 5):
            old, step = part.flat[at], 1e-5
            part.flat[at] = old + step
            up = loss()
            part.flat[at] = old - step
            down = loss()
            part.flat[at] = old
            assert abs((up - down) / (2 * step) - slope.flat[at]) < 1e-5, name


def test_passages_have_the_same_features_in_any_block_and_company(texts):
    found = Passages(pa.array(list(texts.values()), pa.string()))
    whole = found.features(0, found.first[-1])
    assert len(found.first) == len(texts) + 1
    assert all((found.features(k, k + 1) == whole[k:k + 1]).all() for k in range(len(whole)))
    for k, text in enumerate(texts.values()):
        alone = Passages(pa.array([text], pa.string()))
        assert (alone.features(0, alone.first[-1]) == whole[found.first[k]:found.first[k + 1]]).all()


def test_one_bad_passage_is_found(spark, no_docs):
    # Made-up documents: only one passage of the bad ones differs, and it lies anywhere.
    draw = random.Random(2)
    words = ["river", "stone", "green", "walk", "house", "light", "slow", "bridge"]
    rows = []
    for k in range(600):
        text = [draw.choice(words) for _ in range(400)]
        if k % 2:
            at = 50 * draw.randrange(8)
            text[at:at + 50] = [draw.choice(["$$$", "WIN!", "cash###"]) for _ in range(50)]
        rows.append((k, " ".join(text)))
    rows += [(k + 600, None) for k in range(3)] + [(603, ""), (604, "river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2 == 0) for k in range(300)] + [(600, None), (9999, True)], "doc_id long, good boolean")
    model = train(docs, labels)
    found = {r.doc_id: r.score for r in score_documents(docs, model).collect()}
    assert len(found) == 605 and all(0 <= x <= 1 for x in found.values())
    assert np.mean([(found[k] > 0.5) == (k % 2 == 0) for k in range(300, 600)]) > 0.97
    assert train(docs, labels.where("good")) is None
    assert {r.score for r in score_documents(docs, None).collect()} == {0.5}
    assert score_documents(no_docs, model).collect() == [] and train(no_docs, labels) is None


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = {r.doc_id: r.quality for r in jobs.read(spark, sf001, "labels").collect()}
    rows = [r for r in jobs.score_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    good = [r.predicted for r in rows if labels[r.doc_id] == 1]
    bad = [r.predicted for r in rows if labels[r.doc_id] == 0]
    assert len(bad) > 5
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.25
