"""Language identification: held-out accuracy, and texts without a language."""
import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from enrichflow.llm.jobs import identify_languages
from enrichflow.llm.language import identify, pack_row, train, unpack_rows


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, tables).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_models_without_texts(docs, texts, no_docs):
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa"))
    model = train(labelled)
    found = {r.doc_id: r.lang_pred for r in identify(docs, model).collect()}
    assert found == {k: "aa" if any(c.isalpha() for c in x or "") else "und" for k, x in texts.items()}
    assert train(no_docs.withColumn("lang", F.lit("aa"))) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    assert identify(no_docs, model).collect() == []


def test_a_text_with_many_copies_leaves_the_others_in_the_sample(spark):
    # Made-up texts in two made-up languages.
    texts = [(f"{a} {b} {a}{b} {a}", lang) for lang, parts in (("aa", "abcdef"), ("zz", "uvwxyz")) for a in parts for b in parts]
    copies = spark.range(20_000).select(F.lit("fed fed cab").alias("text"), F.lit("aa").alias("lang"))
    docs = spark.createDataFrame(texts, "text string, lang string")
    model = train(docs.union(copies), sample=30)
    found = identify(docs.withColumn("doc_id", F.concat("lang", F.lit(" "), "text")), model).collect()
    assert len(found) == 72 and all(r.doc_id.startswith(r.lang_pred) for r in found)


def test_training_keeps_whole_rows_of_features_out_of_the_calling_process(spark):
    # Made-up texts in two made-up languages.
    docs = spark.range(1600).selectExpr("concat(if(id % 2 = 0, 'bada ', 'zuxu '), md5(string(id))) AS text", "if(id % 2 = 0, 'aa', 'zz') AS lang")
    tracemalloc.start()
    try:
        model = train(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.families == ["aa", "zz"]
    assert peak < 1600 * 4096 * 2  # one whole row for each text, in half precision


def test_packed_rows_keep_values_and_order():
    rows = np.zeros((5, 4096), np.float32)
    rows[1, 4095], rows[2, 7], rows[3, 7], rows[4, [7, 9]] = 1, 0.25, 0.5, 0.5
    packed = [pack_row(x) for x in rows]
    assert (unpack_rows(packed) == np.hstack([rows, np.ones((5, 1))])).all()
    whole = [x.astype(np.float16).tobytes() for x in rows]
    assert sorted(range(5), key=packed.__getitem__) == sorted(range(5), key=whole.__getitem__)
