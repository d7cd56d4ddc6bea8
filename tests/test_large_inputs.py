"""What large inputs need: columns move once, batches are sized by bytes, and keys are hashed cheaply."""
import pytest
from pyspark.sql import functions as F

from enrichflow.operators import log_append
from enrichflow.operators import service as svc
from enrichflow.plans import enrich_job

ENVELOPE = "key string, value string, partition int, offset long, timestamp timestamp"


def test_each_part_of_a_key_is_hashed_once(spark):
    expression = str(spark.range(1).select(log_append.key_hash(F.col("id").cast("string")))._jdf.queryExecution().analyzed())
    # One for whole words and one for the rest.
    assert expression.split(" AS ")[0].count("conv(") == 2


@pytest.fixture()
def tables(spark, workdir):
    """Made-up visits in six small files, the last one a copy of the first, with a service that knows a.example only."""
    visit = lambda i: (f"k{i}", f'{{"ACTIVITYID":"v{i}","DOMAIN":"{"ab"[i % 2]}.example","DATE":"2026-03-04T09:30:0{i}Z"}}', 0, i, None)
    for i in (0, 1, 2, 3, 4, 0):
        rows = spark.createDataFrame([visit(i)], ENVELOPE).withColumn("timestamp", F.lit("2026-03-04T10:00:00Z").cast("timestamp"))
        rows.coalesce(1).write.mode("append").parquet(f"{workdir}/activity_log.parquet")
    spark.createDataFrame([], ENVELOPE).write.parquet(f"{workdir}/verdict_log.parquet")
    (spark.createDataFrame([("a.example", 200, "no", None), ("b.example", 500, "busy", None)], "domain string, status int, body string, error string")
     .write.parquet(f"{workdir}/lookup_replies.parquet"))
    spark.createDataFrame([(1, "%DOMAIN%")], "template_id long, body string").write.parquet(f"{workdir}/request_templates.parquet")
    return workdir


def run(spark, tables, out, options=enrich_job.EnrichOptions()):
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    return enrich_job.run_batch(spark, read("activity_log"), f"{tables}/verdict_log.parquet", svc.ReplyTableService(read("lookup_replies")),
                                read("request_templates"), out, 0, options)


def flags(spark, paths):
    return sorted((r.offset, r.route, r.suspect, r.lookup_complete) for r in spark.read.parquet(paths["records"]).collect())


def test_routes_are_decided_without_the_whole_records(spark, tables, workdir):
    paths = run(spark, tables, f"{workdir}/out")
    deciding = spark.read.parquet(f"{workdir}/out/_distinct/batch=0")
    assert deciding.count() == 5 and not {"message", "key", "activity_id", "value"} & set(deciding.columns)
    assert {(r.offset, r.key) for r in spark.read.parquet(paths["records"]).collect()} == {(i, f"v{i}") for i in range(5)}


def test_a_batch_of_nothing_new_gives_no_records(spark, tables, workdir):
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    paths = enrich_job.run_batch(spark, read("activity_log").limit(0), f"{tables}/verdict_log.parquet", svc.ReplyTableService(read("lookup_replies")),
                                 read("request_templates"), f"{workdir}/out", 0)
    assert spark.read.parquet(paths["counts"]).first().input == 0


def test_whole_records_are_written_densely(spark, tables, workdir):
    paths = run(spark, tables, f"{workdir}/out")
    for name in ("stage", "records"):
        files = spark.read.parquet(paths[name]).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_copies_give_one_incomplete_record_each(spark, tables, workdir):
    paths = run(spark, tables, f"{workdir}/out", enrich_job.EnrichOptions(on_miss="placeholder"))
    assert spark.read.parquet(paths["stage"]).count() == 6  # the copy is dropped later, among few columns
    assert flags(spark, paths) == [(i, "enriched", False, False) for i in range(5)]


def test_copies_give_one_resolved_record_each(spark, tables, workdir):
    paths = run(spark, tables, f"{workdir}/out")
    assert spark.read.parquet(paths["stage"]).count() == 6
    assert flags(spark, paths) == [(i, "enriched", True, True) for i in range(5)]


def test_copies_give_one_retry_each(spark, tables, workdir):
    paths = run(spark, tables, f"{workdir}/out", enrich_job.EnrichOptions(http_errors="retry"))
    assert spark.read.parquet(paths["stage"]).count() == 6
    assert flags(spark, paths) == [(i, "retry", None, None) if i % 2 else (i, "enriched", True, True) for i in range(5)]


def test_only_possible_dead_letters_keep_their_key(spark, tables, workdir):
    blank = [("k9", '{"ACTIVITYID":"v9","DOMAIN":" ","DATE":"2026-03-04T09:30:09Z"}', 0, 9, None)]  # made up, like the visits
    spark.createDataFrame(blank, ENVELOPE).write.mode("append").parquet(f"{tables}/activity_log.parquet")
    paths = run(spark, tables, f"{workdir}/out")
    assert {r.key for r in spark.read.parquet(paths["stage"]).collect()} == {None, "k9"}
    assert {r.offset: r.key for r in spark.read.parquet(paths["records"]).collect()} == {9: "k9"} | {i: f"v{i}" for i in range(5)}


def test_only_undated_records_carry_a_running_maximum(spark, tables, workdir):
    undated = [("k5", '{"ACTIVITYID":"v5","DOMAIN":"a.example"}', 0, 5, None)]  # made up, like the visits
    spark.createDataFrame(undated, ENVELOPE).write.mode("append").parquet(f"{tables}/activity_log.parquet")
    paths = run(spark, tables, f"{workdir}/out")
    carried = {r.offset for r in spark.read.parquet(f"{workdir}/out/_distinct/batch=0").where("_run_max is not null").collect()}
    times = {r.offset: r.event_time for r in spark.read.parquet(paths["records"]).collect()}
    assert carried == {5} and times[5] == times[4]


def test_repeating_columns_are_written_densely(spark, tables, workdir):
    run(spark, tables, f"{workdir}/out")
    files = spark.read.parquet(f"{workdir}/out/_distinct/batch=0").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
