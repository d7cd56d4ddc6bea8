"""The filter audit against plain loops over all orders."""
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from enrichflow.llm import jobs
from enrichflow.llm.filter_audit import audit_filters, heavy_prefixes

RULES = {"A": jobs.is_short, "B": jobs.is_repetitive, "C": jobs.is_shouting, "D": jobs.has_symbols}


def fails(text, is_copy):
    words = text.split()
    return {letter for letter, failed in {
        "A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": is_copy}.items() if failed}


def expected(rows, labels):
    """rows: (id, source, text)"""
    first = {}
    for k, _, text in rows:
        first[text or ""] = min(k, first.get(text or "", k))
    docs = [(source or "", fails(text or "", first[text or ""] < k), labels.get(k, (False, False))) for k, source, text in rows]
    out, shapley = {}, Counter()
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                before = [d for d in own if letter in d[1] and d not in left]
                left = [d for d in left if letter not in d[1]]
                shapley[part, letter] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(before), sum(d[1] == {letter} for d in own), sum(d[2][0] for d in gone), sum(d[2][1] for d in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def found(df):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in df.collect()}


def test_audit_equals_plain_loops(spark, docs, texts):
    source = lambda k: None if k % 7 == 0 else f"s{k % 3}"
    rows = [(k, source(k), x) for k, x in texts.items()]
    marks = {k: (k % 2 == 0, k % 5 == 0) for k in texts if k % 3}
    table = docs.withColumn("source", F.when(F.col("doc_id") % 7 != 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    labels = spark.createDataFrame([(k, *v) for k, v in marks.items()], "doc_id long, good boolean, toxic boolean")
    # Ids, labels repeated: two equal labels count once.
    assert found(audit_filters(table, labels.union(labels), RULES)) == expected(rows, marks)
    # With a small limit texts are dealt by long prefixes; the result stays the same.
    assert found(audit_filters(table, labels, RULES, prefix_bytes=500)) == expected(rows, marks)


def test_no_documents_give_no_rows(spark, no_docs):
    labels = spark.createDataFrame([(1, True, None)], "doc_id long, good boolean, toxic boolean")
    assert audit_filters(no_docs.withColumn("source", F.lit("s")), labels, RULES).collect() == []


def test_prefixes_grow_only_where_several_texts_are_heavy(spark):
    texts = ["ab" + "x" * 100] * 50 + ["cdef" + str(i) * 30 for i in range(8)] + ["", "z"]
    heavy = heavy_prefixes(spark.createDataFrame([(x.encode(),) for x in texts], "text binary"), 60)
    assert heavy == {b"cd", b"cdef"}
