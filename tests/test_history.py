"""The replayed job, against a plain loop over all records and verdicts in time order."""
from datetime import datetime

import pytest

from enrichflow.operators import service as svc
from enrichflow.plans import catalog, history

TTL, SWEEP = 3_600_000, 1_800_000


def _ms(time):
    return round(time.timestamp() * 1000)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_history_matches_loop(spark, request, folder):
    tables = request.getfixturevalue(folder)
    records = catalog.records(spark, tables, "timestamp", "domain")
    replies = {r.domain: r for r in svc.resolve_and_classify(
        records.select("domain").where("domain is not null").distinct(), catalog.reply_service(spark, tables)).collect()}
    events = [(_ms(v.record_time), 0, v.partition, v.offset, v)
              for v in catalog.decode_verdict(spark, tables).where("kind <> 'corrupt'").collect()]
    events += [(_ms(r.timestamp), 1, r.partition, r.offset, r) for r in records.collect()]
    cache, expected = {}, {}
    for now, is_record, partition, offset, row in sorted(events, key=lambda e: e[:4]):
        until = -(-(now + TTL) // SWEEP) * SWEEP
        if not is_record:
            cache[row.key] = (until, bool(row.suspect)) if row.kind == "verdict" else (0, None)
            continue
        entry = cache.get(row.domain, (0, None))
        if row.reason is not None:
            result = ("quarantine", None, None)
        elif not any(c > " " for c in row.domain or ""):
            result = ("dlq", None, None)
        elif now < entry[0]:
            result = ("enriched", "cache", entry[1])
        elif replies[row.domain].outcome == "OK":
            cache[row.domain] = (until, replies[row.domain].suspect)
            result = ("enriched", "service", replies[row.domain].suspect)
        else:
            result = ("retry", None, None)
        expected[partition, offset] = (row.domain, *result)
    found = catalog.enrich_history(spark, tables).collect()
    assert len(found) == len(expected)
    assert {(r.partition, r.offset): (r.domain, r.route, r.source, r.suspect) for r in found} == expected
    assert {("enriched", "cache"), ("enriched", "service")} <= {(r.route, r.source) for r in found}


def test_the_last_record_of_an_instant_counts(spark):
    at = lambda minute: datetime(2026, 3, 4, 9, minute)
    verdicts = [("a", 0, 1, True), ("a", 0, 2, False), ("b", 0, 3, True), ("b", 0, 4, None)]
    decoded = spark.createDataFrame(
        [(k, "delete" if s is None else "verdict", s, at(m), 0, o) for k, m, o, s in verdicts],
        "key string, kind string, suspect boolean, record_time timestamp, partition int, offset long")
    records = spark.createDataFrame([(0, k, at(m), d, None) for k, (d, m) in enumerate([("a", 0), ("a", 5), ("b", 5), ("c", 5)])],
                                    "partition int, offset long, timestamp timestamp, domain string, reason string")
    service = svc.ReplyTableService(spark.createDataFrame(
        [("b", 200, "{}", None), ("c", None, None, None)], "domain string, status int, body string, error string"))
    found = sorted((r.offset, r.route, r.source, r.suspect) for r in history.replay_history(records, decoded, service).collect())
    assert found == [(0, "enriched", "cache", False), (1, "enriched", "cache", False), (2, "enriched", "service", False), (3, "retry", None, None)]


def test_a_reply_without_status_is_a_failed_call(spark, odd):
    replies = {r.domain: r for r in catalog.reply_service(spark, odd).replies.collect()}
    found = catalog.resolve_external(spark, odd).collect()
    assert len({r.domain for r in found}) == len(found) > 0
    for r in found:
        reply = replies.get(r.domain)
        failed = reply is None or reply.error is not None or reply.status is None
        assert (r.raised, r.status, r.body) == (failed, None if failed else reply.status, None if failed else reply.body)
