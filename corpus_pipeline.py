"""Clean a corpus and pack it: language, quality, near copies, repeated passages, sequences.

Each stage takes (spark, docs, tables_folder) and works on all that the one before it kept.
All but the last return the columns of the documents table, whatever others it has. Each doc_id must
occur once. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm import jaccard_join, jobs, language, quality, substring_dedup
from enrichflow.sources.sinks import materialize, scratch


#: Predictions below this score leave a given language as it is; they are mostly of a few letters.
SURE = 0.5


def keep_written_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write to each document the language its text is in; those in which none can be recognised go.

    Given languages are only learned from, since some are wrong; one stays where the prediction is
    unsure. If there are none to learn from, texts with a letter stay, and ``lang`` as it is.
    """
    model = jobs.train_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    sure = (F.col("found.score") >= SURE) | F.col("given.lang").isNull()
    lang = F.when(sure, F.col("found.lang_pred")).otherwise(F.col("given.lang")).alias("lang")
    return (docs.alias("given").join(found.alias("found"), "doc_id")
            .select([lang if c == "lang" else F.col("doc_id") if c == "doc_id" else F.col(f"given.{c}") for c in docs.columns]))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that fail the base rules, or are unlike the trusted ones, go."""
    judged = quality.judge(docs, jobs.trusted_documents(spark, tables))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest id stays."""
    linked = jaccard_join.link_similar(docs)
    return docs.join(linked.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Passages that an earlier document holds go; so do documents of which nothing is left."""
    cut = substring_dedup.remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0").select("doc_id", "text")
    out = docs.drop("text").join(cut, "doc_id")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """What is left fills training sequences."""
    return jobs.pack_text(docs)


STAGES = [
    ("language", keep_written_languages),
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again.

    What the stages write on their way is removed as soon as the next result is there.
    """
    docs = jobs.read(spark, tables, "documents")
    with scratch(spark) as before:
        for name, stage in STAGES[:-1]:
            with scratch(spark):
                docs = materialize(spark, stage(spark, docs, tables), name, before)
        with scratch(spark):
            name, stage = STAGES[-1]
            return materialize(spark, stage(spark, docs, tables), name, None)
