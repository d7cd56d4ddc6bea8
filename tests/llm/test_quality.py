"""Quality rules against plain loops; the verdict by texts that differ plainly."""
import re

from pyspark.sql import functions as F

from enrichflow.llm.quality import judge

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    w = WORDS.findall(text or "")
    windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
    often = {x for x in windows if windows.count(x) > 1} if len(w) < 5000 else set()
    covered = {k + j for k, x in enumerate(windows) if x in often for j in range(5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_counts_equal_plain_loops(docs, texts, no_docs):
    rows = judge(docs, docs.select("doc_id").limit(0)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert found == {k: counts(x) for k, x in texts.items()}
    assert all(r.kept != r.base_failed for r in rows)  # nothing is trusted, so the ratio has no say
    assert judge(no_docs, no_docs).collect() == []


def test_texts_unlike_the_trusted_ones_go(spark):
    good = "the cat number {0} sat on the mat and then the dog number {0} ran over the hill to the house"
    junk = "$$$ buy{0} ### now{0} $$$ win{0} ### free{0} $$$ cash{0} ### big{0} $$$ fast{0} ### best{0}"
    rows = [(i, (good if i % 4 else junk).format(i)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = judge(docs, docs.where((F.col("doc_id") % 4 > 0) & (F.col("doc_id") < 400)).select("doc_id"))
    assert all(r.kept == bool(r.doc_id % 4) for r in found.collect())


def test_copies_of_a_text_change_no_score(spark, docs):
    docs, trusted = docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0").select("doc_id")
    text = "on the first clear day of spring all of us walked along the old river road to see the boats come home"

    def scores(copies, *more_trusted):
        ids = spark.createDataFrame([(i,) for i in more_trusted], "doc_id long")
        added = spark.range(10_000, 10_000 + copies).select("id", F.lit(text))
        return {r.doc_id: (r.score, r.kept) for r in judge(docs.union(added), trusted.union(ids)).collect()}

    one, many = scores(1), scores(3000)
    assert one[10_000][1] and set(many.values()) == set(one.values())
    assert all(many[k] == x for k, x in one.items())
    # A text is trusted if any of its copies is.
    one_trusted, many_trusted = scores(1, 10_000), scores(3000, 11_234)
    assert one_trusted[10_000] > one[10_000]
    assert all(many_trusted[k] == x for k, x in one_trusted.items())


def test_the_plan_has_no_python(docs):
    plan = judge(docs, docs.select("doc_id"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_near_copies_of_a_clean_text_change_little(spark, docs):
    docs, trusted = docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0").select("doc_id")
    text = "on the first clear day of spring all of us walked along the old river road to see the boats come home"

    def scores(copies):
        edited = F.concat(F.lit(text + " "), F.col("id").cast("string"))
        added = spark.range(10_000, 10_000 + copies).select("id", edited)
        return [r for r in judge(docs.union(added), trusted).where("doc_id >= 10000").collect()]

    (alone,), many = scores(1), scores(5000)
    assert alone.kept and len(many) == 5000 and all(r.kept for r in many)
    assert all(abs(r.score - alone.score) < 0.05 for r in many)
