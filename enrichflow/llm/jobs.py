"""The corpus operators applied to a folder of tables, each to its whole table.

Every function takes (spark, tables_folder) and returns a DataFrame. ``documents`` has doc_id,
text, lang and source; ``labels`` marks some documents as good or toxic; ``pages`` has page_id,
url and html; ``embeddings`` has vec_id and embedding. Tokenizer files are read from the folder
that the environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm import (
    byte_bpe, cover_tree, filter_audit, jaccard_join, language, packing, passage_quality, periodic_runs,
    piece_counts, quality, slots, substring_dedup, warc,
)
from enrichflow.session import new_work_dir

SHARDS = 16
TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: Score from which a document counts as good.
GOOD_SCORE = 0.3
#: Contractions, words, numbers and other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file; its fixed content is sent to the executors, which need no such folder."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Put documents into 16 shards of near equal bytes, by a stored map of virtual slots."""
    found = slots.shard_by_slots(read(spark, tables, "documents"), SHARDS, new_work_dir(spark, "slot-map"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def train_languages(docs: DataFrame) -> language.LanguageModel | None:
    """Learn from two thirds of the documents; the others are held out to measure accuracy."""
    return language.train(docs.where(~held_out()))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read(spark, tables, "documents")
    found = language.identify(docs, train_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def join_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents that share four fifths of their five-word shingles."""
    return jaccard_join.link_similar(read(spark, tables, "documents"))


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document under a vocabulary of 32,000 pieces, to find those over the limit."""
    found = piece_counts.count_tokens(read(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return cover_tree.top_inner_products(read(spark, tables, "embeddings"), "vec_id % 50 = 0")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document into byte-level tokens and decode them, as digests of both."""
    found = byte_bpe.encode_and_decode(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), SPLIT_PATTERN)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read(spark, tables, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the quality rules to each document, with documents labelled good as the trusted ones."""
    return quality.judge(read(spark, tables, "documents"), trusted_documents(spark, tables))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write pages to WARC archives, normalise those, and read every record back."""
    found = warc.archive_pages(read(spark, tables, "pages"), new_work_dir(spark, "warc"))
    return found.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def pack_text(docs: DataFrame) -> DataFrame:
    packed = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), SPLIT_PATTERN, END_OF_TEXT,
                          packing.Limits(SEQUENCE_TOKENS, loss_tokens=SEQUENCE_TOKENS))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack_text(read(spark, tables, "documents"))


def remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document holds, as counts and a digest."""
    found = substring_dedup.remove_repeated_passages(read(spark, tables, "documents"))
    words = F.trim(F.regexp_replace("text", quality.SPACES, " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


_CONTINUED = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def is_short(text: bytes) -> bool:
    return len(text.split()) < 200


def is_repetitive(text: bytes) -> bool:
    words = text.split()
    return 100 * len(set(words)) < 50 * len(words)


def is_shouting(text: bytes) -> bool:
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return 100 * capitals > 2 * len(text.translate(None, _CONTINUED))


def has_symbols(text: bytes) -> bool:
    return len(text.translate(None, b"#$%&*|")) < len(text)


#: The text filters under audit: fewer than 200 words, over half of the words repeated, over 2 % capitals, symbols.
AUDITED_RULES = {"A": is_short, "B": is_repetitive, "C": is_shouting, "D": has_symbols}


def audit_text_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from each source, in every order; the fifth (E) drops copies."""
    labels = read(spark, tables, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(read(spark, tables, "documents"), labels, AUDITED_RULES)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all runs and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("quick"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_top.back")).alias("start"),
        F.col("_top.length").alias("length"), (-F.col("_top.quick")).alias("period"),
        F.expr("1000 * _top.length div -_top.quick").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document as the labels mark quality, learned from four fifths of the documents."""
    docs = read(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, tables, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    found = passage_quality.score_documents(docs, passage_quality.train(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
