"""Incidents, cache snapshots and times-to-live, checked against plain loops over the same rows."""
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from enrichflow.plans import catalog, history, ttl_tradeoff

SWEEP = 1_800_000


def _ms(time):
    return round(time.timestamp() * 1000)


@pytest.fixture(params=["odd", "sf001"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_incidents_match_loop(spark, tables):
    people = {(r.partition, r.offset): r for r in catalog.decode_activity(spark, tables).collect()}
    visits = defaultdict(list)
    for r in catalog.enrich_asof(spark, tables).collect():
        if people[r.partition, r.offset].user_id is not None:
            visits[people[r.partition, r.offset].user_id].append(r)
    expected = []
    for user, rows in visits.items():
        before, last, known, incident = None, None, {}, None
        for r in sorted(rows, key=lambda r: (r.event_time, r.partition, r.offset)):
            person = people[r.partition, r.offset].asDict()
            known |= {c: person[c] for c in ("cn", "email", "room_number") if person[c] is not None}
            if r.suspect:
                if last is None or r.event_time - last > timedelta(minutes=30):
                    incident = {"user_id": user, "started_at": r.event_time, "activities": 0, "domains": set(), "came_from": before}
                    expected.append(incident)
                last = r.event_time
                incident["activities"] += 1
                incident["domains"].add(r.domain)
                incident |= {"ended_at": last, "cn": None, "email": None, "room_number": None} | known
            before = r.domain
    found = {(r.user_id, r.started_at): r.asDict() for r in catalog.suspect_incidents(spark, tables).collect()}
    assert len(found) == len(expected) > 0
    for incident in expected:
        incident["domains"] = len(incident["domains"])
        assert found[incident["user_id"], incident["started_at"]] == incident


def test_ttl_tradeoff_matches_loop(spark, tables):
    periods = defaultdict(list)
    for p in catalog.verdict_periods(spark, tables).collect():
        periods[p.key].append(p)
    arrivals = {(r.partition, r.offset): r.timestamp for r in catalog.activity_envelope(spark, tables).collect()}
    rows = []
    for r in catalog.filter_valid_domain(spark, tables).collect():
        at = arrivals[r.partition, r.offset]
        rows += [(_ms(at), r.partition, r.offset, r.domain, p.suspect) for p in periods[r.domain]
                 if p.valid_from <= at and (p.valid_to is None or at < p.valid_to)]
    expected = set()
    for ttl in ttl_tradeoff.DEFAULT_TTLS_MS:
        cache, seconds, outdated, missed = {}, Counter(), 0, 0
        for now, _, _, domain, answer in sorted(rows):
            until, entry = cache.get(domain, (0, None))
            if now >= until:
                cache[domain] = (-(-(now + ttl) // SWEEP) * SWEEP, answer)
                seconds[now // 1000] += 1
            elif entry != answer:
                outdated, missed = outdated + 1, missed + answer
        expected.add((ttl, len(rows), sum(seconds.values()), outdated, missed, max(seconds.values(), default=0)))
    found = [tuple(r) for r in catalog.cache_ttl_tradeoff(spark, tables).collect()]
    assert len(found) == 5 and set(found) == expected


def test_no_visits_give_a_row_per_ttl(spark):
    visits = spark.createDataFrame([], "domain string, partition int, offset long, timestamp timestamp")
    periods = spark.createDataFrame([], "key string, valid_from timestamp, valid_to timestamp, suspect boolean")
    found = ttl_tradeoff.cache_ttl_tradeoff(visits, periods, (1000, 2000)).collect()
    assert sorted(map(tuple, found)) == [(1000, 0, 0, 0, 0, 0), (2000, 0, 0, 0, 0, 0)]


def test_snapshots_match_loop(spark, tables):
    verdicts = catalog.decode_verdict(spark, tables).where("kind <> 'corrupt'").collect()
    arrivals = {(r.partition, r.offset): r.timestamp for r in catalog.activity_envelope(spark, tables).collect()}
    # Lookups as the replay made them, which has a test of its own.
    events = [(v.record_time, 0, v.partition, v.offset, v.key, v.suspect if v.kind == "verdict" else None) for v in verdicts]
    events += [(arrivals[r.partition, r.offset], 1, r.partition, r.offset, r.domain, r.suspect)
               for r in catalog.enrich_history(spark, tables).where("source = 'service'").collect()]
    events.sort(key=lambda e: e[:4])
    cache, at, expected = {}, 0, set()
    for day in range(28):
        night = datetime(2026, 3, 2) + timedelta(days=day)
        while at < len(events) and events[at][0] < night:
            time, asked, _, _, domain, suspect = events[at]
            cache[domain] = (suspect, "service" if asked else "log", time)
            at += 1
        for domain, (suspect, source, time) in cache.items():
            until = -(-(_ms(time.replace(tzinfo=timezone.utc)) + 3_600_000) // SWEEP) * SWEEP
            if suspect is not None and until > _ms(night.replace(tzinfo=timezone.utc)):
                expected.add((night, domain, suspect, source, time, datetime.fromtimestamp(until / 1000, timezone.utc).replace(tzinfo=None)))
    found = [tuple(r) for r in catalog.nightly_cache_snapshots(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_a_replay_goes_on_from_a_written_snapshot(spark, sf001, workdir):
    records, verdicts = catalog.records(spark, sf001, "timestamp", "domain"), catalog.decoded_verdicts(spark, sf001)
    service, path = catalog.reply_service(spark, sf001), workdir + "/snapshots"
    history.write_snapshots(history.cache_snapshots(records, verdicts, service, "2026-03-10", "2026-03-12"), path, "2026-03-10", "2026-03-12")
    before = spark.read.parquet(path).groupBy("night").count().collect()
    # A rerun of one night, here with nothing but the log, replaces that night only.
    history.write_snapshots(history.cache_snapshots(records.limit(0), verdicts, service, "2026-03-12", "2026-03-12"), path, "2026-03-12", "2026-03-12")
    after = dict(map(tuple, spark.read.parquet(path).groupBy("night").count().collect()))
    assert len(before) == 3 and [str(n) for n, count in before if after.get(n) != count] == ["2026-03-12"]

    start = history.read_snapshot(spark, path, "2026-03-11")
    later = history.replay_history(records.where("timestamp >= '2026-03-11'"), verdicts.where("record_time >= '2026-03-11'"), service, start=start)
    whole = history.replay_history(records, verdicts, service).join(
        records.where("timestamp >= '2026-03-11'").select("partition", "offset"), ["partition", "offset"], "left_semi")
    found = {tuple(r) for r in later.collect()}
    assert start.where(F.col("source") == "service").count() and found == {tuple(r) for r in whole.collect()}
