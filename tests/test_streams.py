"""Streams over a topic whose files hold offsets in any order."""
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from enrichflow.operators import service as svc
from enrichflow.operators import lookup
from enrichflow.plans import enrich_job
from enrichflow.sources.topics import read_table


@pytest.fixture(scope="module")
def tables(small):
    return small


@pytest.fixture(scope="module")
def topic(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("topic") / "activity_log.parquet")
    log = read_table(spark, tables, "activity_log")
    log.repartition(3, F.xxhash64("offset", "partition")).write.parquet(path)
    return path


def keys(rows):
    return Counter((r.partition, r.offset) for r in rows)


def test_the_newest_verdict_wins_over_earlier_write_backs(spark, workdir):
    envelope = "key string, value string, partition int, offset long, timestamp timestamp"
    verdict = '{{"domain":"{}","suspect":{}}}'
    log = f"{workdir}/log"
    spark.createDataFrame([("old.example", verdict.format("old.example", "false"), 0, 5, None)], envelope).write.parquet(log)
    service = svc.ReplyTableService(spark.createDataFrame(
        [(d, 200, "{}", None) for d in ("a.example", "b.example", "c.example")], "domain string, status int, body string, error string"))
    templates = spark.createDataFrame([(1, "%DOMAIN%")], "template_id long, body string")
    visit = lambda at: spark.createDataFrame(
        [(None, f'{{"ACTIVITYID":"{d}","DOMAIN":"{d}","DATE":"2026-03-04T09:30:15Z"}}', 0, at + i, None)
         for i, d in enumerate(("a.example", "b.example", "c.example"))], envelope)
    enrich_job.run_batch(spark, visit(0), log, service, templates, workdir, 0)
    spark.createDataFrame([("a.example", verdict.format("a.example", "true"), 1, 0, None), ("b.example", None, 0, 6, None)],
                          envelope).write.mode("append").parquet(log)
    paths = enrich_job.run_batch(spark, visit(10), log, service, templates, workdir, 1)
    found = {r.domain: (r.suspect, r.hit) for r in spark.read.parquet(paths["records"]).collect()}
    # Staff flagged a, the entry of b was deleted and is looked up again, c still comes from the cache.
    assert found == {"a.example": (True, True), "b.example": (False, False), "c.example": (False, True)}


def test_requests_need_their_template_and_any_number_can_be_rendered(spark):
    domains = spark.createDataFrame([("a.example",), ('q".example',)], "domain string")
    many = spark.range(1500).select(F.col("id").alias("template_id"), F.lit('{"d":"%DOMAIN%"}').alias("body"))
    rows = svc.render_requests(domains, many).collect()
    assert len(rows) == 3000 and {r.request for r in rows} == {'{"d":"a.example"}', '{"d":"q\\".example"}'}
    with pytest.raises(ValueError, match="template 9999"):
        svc.with_request(domains, many, 9999)


def test_rerunning_a_day_replaces_that_day_only(spark, workdir):
    at = lambda day, s: (0, day, datetime(2026, 3, day, 12), "a.example", s, True)
    schema = "partition int, offset long, event_time timestamp, domain string, suspect boolean, lookup_complete boolean"
    lookup.write_by_day(spark.createDataFrame([at(1, False), at(2, False), at(3, False)], schema), workdir)
    lookup.write_by_day(spark.createDataFrame([at(1, True), at(2, True)], schema), workdir, ["2026-03-02"])
    assert sorted((r.offset, r.suspect) for r in spark.read.parquet(workdir).collect()) == [(1, False), (2, True), (3, False)]
