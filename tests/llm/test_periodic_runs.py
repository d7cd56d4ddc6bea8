"""Runs against a plain search over all periods."""
import random

import numpy as np
import pytest

from enrichflow.llm.periodic_runs import collapse_runs, common_words, find_runs


def plain_runs(words, shortest=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(shortest, 2 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_search_over_all_periods(shortest):
    draw = random.Random(4)
    for k in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(1, 70))]
        if k % 3 == 0:  # repeat a part of it
            i = draw.randrange(len(words))
            words[i:i] = words[i:i + draw.randrange(1, 9)] * draw.randrange(2, 6)
        assert find_runs(np.array(words), shortest) == plain_runs(words, shortest)


def test_suffixes_are_sorted_and_share_as_many_words_as_said():
    codes = np.array([1, 0, 1, 0, 1, 1, 0])
    order, shared = common_words(codes)
    suffixes = [tuple(codes[i:]) for i in order]
    assert suffixes == sorted(suffixes)
    for k in range(1, len(codes)):
        a, b = suffixes[k - 1], suffixes[k]
        n = shared[k]
        assert a[:n] == b[:n] and (len(a) == n or len(b) == n or a[n] != b[n])


def test_a_long_run_takes_few_steps():
    assert find_runs(np.zeros(200_000, int)) == [(0, 200_000, 1)]
    assert find_runs(np.arange(100_000) % 30_000) == [(0, 100_000, 30_000)]


def test_documents_lose_their_repeats(spark, docs, texts, no_docs):
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in texts.items():
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 2000 else []
        assert found[k] == (len(words), runs, plain_collapse(words, runs))
    assert any(runs for _, runs, _ in found.values())
    assert collapse_runs(no_docs).collect() == []
