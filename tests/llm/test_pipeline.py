"""The corpus pipeline: every stage's decisions take effect on the next one's input."""
import os
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from enrichflow.llm import jobs
from enrichflow.sources.sinks import materialize


def test_stages_keep_columns_and_only_take_away(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = jobs.read(spark, tables, "documents")
    columns, before = docs.dtypes, {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(spark, stage(spark, docs, tables), name)
        if name == "packing":
            assert {r.doc_id for r in docs.collect()} == set(before)
            break
        assert docs.dtypes == columns
        now = {r.doc_id: r for r in docs.collect()}
        assert now.keys() <= before.keys() and len(now) > 0.5 * len(before)
        before = now


def test_wrong_languages_are_put_right(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = jobs.read(spark, tables, "documents")
    wrong = [r.doc_id for r in docs.where("lang = 'en' and n_chars > 1000").orderBy("doc_id").limit(5).collect()]
    mislabelled = docs.withColumn("lang", F.when(F.col("doc_id").isin(wrong), "de").otherwise(F.col("lang")))
    found = corpus_pipeline.keep_written_languages(spark, mislabelled, tables).where(F.col("doc_id").isin(wrong))
    assert [r.lang for r in found.collect()] == ["en"] * 5


def test_without_known_languages_texts_stay(spark, docs, texts):
    written = {k for k, x in texts.items() if any(c.isalpha() for c in x or "")}
    for lang in (F.lit(None).cast("string"), F.when(jobs.held_out(), "aa")):
        given = docs.withColumn("lang", lang)
        kept = corpus_pipeline.keep_written_languages(spark, given, "")
        assert kept.columns == given.columns
        assert {r.doc_id: r.lang for r in kept.collect()} == {r.doc_id: r.lang for r in given.collect() if r.doc_id in written}


def test_other_columns_and_empty_tables_pass(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    jobs.read(spark, source, "labels").write.parquet(str(tmp_path / "labels.parquet"))
    docs = jobs.read(spark, source, "documents")
    clashing = docs.withColumns({c: F.lit("other") for c in ("score", "left_text", "kept", "component_id", "lang_pred")})
    clashing.write.parquet(str(tmp_path / "documents.parquet"))
    before = {p.name for p in Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).iterdir()}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.select("doc_id").distinct().count() > 0.5 * docs.count()
    # Only the result stays.
    after = {p.name for p in Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")).iterdir()}
    assert [name.split("-")[0] for name in after - before] == ["packing"]
    none = str(tmp_path / "none")
    jobs.read(spark, source, "labels").write.parquet(f"{none}/labels.parquet")
    clashing.limit(0).write.parquet(f"{none}/documents.parquet")
    assert corpus_pipeline.run(spark, none).collect() == []
