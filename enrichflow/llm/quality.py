"""Quality rules: fixed checks, then a likelihood ratio between trusted texts and the corpus.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Two multinomial
models over the buckets, one of trusted documents and one of the whole corpus, give each bucket a
log-ratio; a document's score is the mean over its n-grams, so length has no influence, and one
threshold decides on every document. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.sources.sinks import materialize

SPACES = r"[\x20\x09-\x0D]+"
#: Buckets for hashed n-grams; their weights are the only thing that returns to the driver.
BUCKETS = 10_000
#: Added to observed and expected counts: buckets with little evidence weigh next to nothing.
PSEUDO_COUNT = 20.0
#: Smallest hashes of a text's word windows by which its near copies are found.
_SIGNS = 4
#: Mean log-ratio below which a document is unlike the trusted ones.
THRESHOLD = -0.08


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once; inside lambdas a plain column would be computed per element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _from(items: Column, start: int) -> Column:
    return F.slice(items, F.lit(start), F.greatest(F.size(items) - (start - 1), F.lit(0)))


def hashed_words(docs: DataFrame) -> DataFrame:
    """Add ``hashes``, one per word of ``text`` (null: none)."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACES), "")
    return docs.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))


def _ngrams(hashes: Column) -> Column:
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    return _let(hashes, lambda h: F.concat(
        F.transform(h, bucket), F.transform(_from(h, 2), lambda x, i: bucket(F.xxhash64(F.get(h, i), x)))))


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of five words which the text holds twice or more."""
    windows = _windows(hashes)

    def covered(w: Column) -> Column:
        order = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        same = lambda t, x, k: F.coalesce(F.get(t, k)["h"] == x["h"], F.lit(False))
        starts = _let(order, lambda t: F.sort_array(F.transform(
            F.filter(t, lambda x, i: same(t, x, i - 1) | same(t, x, i + 1)), lambda x: x["i"])))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(s, i + 1) - x, F.lit(5)))),
            F.lit(0), lambda total, x: total + x))

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _windows(hashes: Column) -> Column:
    """A hash of each five words in a row."""
    return _let(hashes, lambda h: F.transform(_from(h, 5), lambda x, i: F.xxhash64(
        F.get(h, i), F.get(h, i + 1), F.get(h, i + 2), F.get(h, i + 3), x)))


def _shares(texts: DataFrame) -> DataFrame:
    """(id, trusted, share): how much each text counts, in millionths, so that near copies count about once together.

    texts has id, trusted and ``signs``, the smallest hashes of the text's word windows. The most
    texts that have one of its signs in common are taken for its near copies.
    """
    signs = texts.select("id", F.explode(F.array_distinct("signs")).alias("sign"))
    common = materialize(texts.sparkSession, signs.groupBy("sign").agg(F.count("*").alias("alike")).where("alike > 1"), "common-signs")
    alike = signs.join(common, "sign").groupBy("id").agg(F.max("alike").alias("alike"))
    return texts.join(alike, "id", "left").select("id", "trusted", F.expr("1000000 div coalesce(alike, 1)").alias("share"))


def ngram_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Each bucket's log-ratio of trusted to all texts, counted over all of both.

    docs has id and text, trusted has the ids of trusted documents. Without any, all weigh 0.
    Copies of a text count once, and as trusted if any of them is; near copies count about once
    together. Else a text with many copies would make its own n-grams look untypical of trusted
    documents.
    """
    marks = trusted.select("id", F.lit(1).alias("trusted")).distinct()
    # Only ids and digests are grouped; the texts themselves are shuffled once, for the second join.
    signs = F.slice(F.sort_array(_windows(F.col("hashes"))), 1, _SIGNS)
    digests = hashed_words(docs).select("id", F.md5("text").alias("digest"), signs.alias("signs"))
    texts = materialize(docs.sparkSession, digests.join(marks, "id", "left").groupBy("digest").agg(
        F.min(F.struct("id", "signs")).alias("first"), F.max("trusted").alias("trusted")).select("first.*", "trusted"), "texts")
    marked = docs.join(_shares(texts).hint("shuffle_hash"), "id")
    counts = (hashed_words(marked).select("trusted", "share", F.explode(_ngrams(F.col("hashes"))).alias("bucket"))
              .groupBy("bucket").agg((F.sum("share") / 1_000_000).alias("n"), (F.sum(F.col("share") * F.col("trusted")) / 1_000_000).alias("t"))
              .na.fill(0.0).collect())
    every, target = sum(r.n for r in counts), sum(r.t for r in counts)
    weights = [0.0] * BUCKETS
    if target:
        from math import log
        for r in counts:
            weights[r.bucket] = log((r.t + PSEUDO_COUNT) / (r.n * target / every + PSEUDO_COUNT))
    return weights


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: id, counts, base_failed, score and kept.

    n_words, word_chars (code points in words), n_symbols (any of ``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (see above) are over the whole text;
    null texts have none. Documents of fewer than 10 words, or with over a fifth of their words in
    repeated windows, fail the base rules. The others are kept if their score reaches the threshold.
    ``trusted`` holds ids under the same column name. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weights = ngram_weights(docs, trusted.select(F.col(id_col).alias("id")))
    # One literal string keeps the plan small; Spark folds it into an array once.
    weight = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    grams = _let(_ngrams(F.col("hashes")), lambda g: F.aggregate(
        g, F.lit(0.0), lambda total, x: total + F.get(weight, x)) / F.greatest(F.size(g), F.lit(1)))
    counted = hashed_words(docs).select(
        "id", F.size("hashes").cast("long").alias("n_words"), without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        (F.length(text) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"), grams.alias("score"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).withColumnRenamed("id", id_col))
