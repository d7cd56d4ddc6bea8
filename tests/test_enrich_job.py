"""The enrichment job: laws between its outputs, written batches, reruns and streams."""
import os
import time

from pyspark.sql import functions as F

from enrichflow.operators import service as svc
from enrichflow.plans import catalog, enrich_job
from enrichflow.sources import sinks
from enrichflow.sources.topics import read_table, read_topic


def test_route_laws(spark, odd):
    routed = catalog.enrich_activities(spark, odd)
    counts = catalog.route_counts(spark, odd).first()
    distinct = catalog.activity_envelope(spark, odd).select("partition", "offset").distinct()
    assert routed.count() == distinct.count() == counts.input
    assert counts.input == counts.quarantine + counts.dlq + counts.enriched + counts.retry
    lookups = catalog.resolve_missing_domains(spark, odd)
    assert counts.calls == lookups.count() <= counts.cache_misses
    assert lookups.agg(F.sum("misses")).first()[0] == counts.cache_misses
    ko = lookups.where("outcome = 'KO'").agg(F.sum("misses")).first()[0] or 0
    assert ko == counts.retry
    daily = catalog.route_counts_daily(spark, odd).agg(F.sum("records"), F.sum("retry")).first()
    assert tuple(daily) == (counts.input, counts.retry)


def test_placeholder_differs_only_in_flags(spark, odd):
    a = catalog.enrich_activities(spark, odd).alias("a")
    b = catalog.enrich_activities_placeholder(spark, odd).alias("b")
    j = a.join(b, ["partition", "offset"])
    same = ["route", "out_key", "activity_id", "domain"]
    assert j.where(" OR ".join(f"NOT (a.{c} <=> b.{c})" for c in same)).count() == 0
    missed = j.where("b.route = 'enriched' AND NOT b.lookup_complete")
    assert missed.where("b.suspect").count() == 0
    assert missed.count() > 0


def test_retry_errors_mode(spark, sf001):
    a = catalog.enrich_activities(spark, sf001).groupBy("route").count().collect()
    b = catalog.enrich_activities_retry_errors(spark, sf001).groupBy("route").count().collect()
    assert dict(map(tuple, b))["retry"] >= dict(map(tuple, a))["retry"]


def test_run_batch_writes_outputs_and_reruns_identically(spark, sf001, workdir):
    service = catalog.reply_service(spark, sf001)
    templates = read_table(spark, sf001, "request_templates")
    env = read_topic(spark, os.path.join(sf001, "activity_log.parquet"))
    log = os.path.join(sf001, "verdict_log.parquet")
    paths = enrich_job.run_batch(spark, env, log, service, templates, workdir, 0)
    first = spark.read.parquet(paths["records"]).collect()
    expected = {(r.partition, r.offset): r.route for r in catalog.enrich_activities(spark, sf001)
                .collect()}
    assert {(r.partition, r.offset): r.route for r in first} == expected
    wb = spark.read.parquet(paths["verdict_writeback"])
    assert wb.count() == catalog.resolve_missing_domains(spark, sf001).where(
        "outcome = 'OK'").count()
    # Rerunning the same batch replaces its output.
    enrich_job.run_batch(spark, env, log, service, templates, workdir, 0)
    assert spark.read.parquet(paths["records"]).count() == len(first)
    # A later batch sees the write-backs: the same activities now all hit or retry.
    paths1 = enrich_job.run_batch(spark, env, log, service, templates, workdir, 1)
    c1 = spark.read.parquet(paths1["counts"]).first()
    lookups1 = spark.read.parquet(paths1["lookups"])
    assert lookups1.where("outcome = 'OK'").count() == 0
    assert c1.cache_misses == c1.retry


def test_http_service_with_injected_transport(spark):
    # A made-up transport: no network, one reply per domain, one domain raises.
    def transport(url, body, timeout):
        if "bad" in body:
            raise OSError("connection refused")
        return (200, "{}\n") if "clean" in body else (503, "busy")
    domains = spark.createDataFrame([("clean.example", '{"h":"clean.example"}'),
                                     ("busy.example", '{"h":"busy.example"}'),
                                     ("bad.example", '{"h":"bad.example"}')],
                                    "domain string, request string")
    service = svc.HttpService("http://service.invalid/lookup", parallelism=2, transport=transport)
    got = {r.domain: (r.outcome, r.suspect) for r in
           svc.resolve_and_classify(domains, service).collect()}
    assert got == {"clean.example": ("OK", False), "busy.example": ("OK", True),
                   "bad.example": ("KO", None)}


def test_http_calls_are_repeated_within_the_rate(spark, workdir):
    # A made-up transport that notes each call in a file and fails every domain's first one.
    def transport(url, body, timeout):
        path = os.path.join(workdir, body)
        first = not os.path.exists(path)
        with open(path, "a") as calls:
            calls.write(f"{time.time()}\n")
        if first:
            raise OSError("connection reset")
        return 200, "{}"
    domains = spark.createDataFrame([(f"d{k}", f"d{k}") for k in range(10)], "domain string, request string")
    service = svc.HttpService("http://service.invalid/lookup", parallelism=1, max_rate=20, transport=transport)
    found = sinks.materialize(spark, service.resolve(domains), "replies").collect()
    assert sorted((r.domain, r.status, r.raised) for r in found) == [(f"d{k}", 200, False) for k in range(10)]
    calls = [[float(t) for t in open(os.path.join(workdir, f"d{k}"))] for k in range(10)]
    assert all(len(c) == 2 for c in calls)
    times = sorted(t for c in calls for t in c)
    assert times[-1] - times[0] >= 0.9 * 19 / 20
