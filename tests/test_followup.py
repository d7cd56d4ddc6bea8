"""Follow-up reports and log maintenance, checked against plain loops over the same rows."""
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from enrichflow.operators import log_append
from enrichflow.operators import verdicts as vds
from enrichflow.plans import catalog


@pytest.fixture(params=["odd", "sf001"])
def tables(request):
    return request.getfixturevalue(request.param)


def _verdicts(spark, tables):
    rows = defaultdict(list)
    for v in catalog.decode_verdict(spark, tables).where("kind <> 'corrupt'").collect():
        rows[v.key].append(v)
    return {k: sorted(v, key=lambda v: (v.record_time, v.offset)) for k, v in rows.items()}


def test_verdict_periods_match_loop(spark, tables):
    expected = set()
    for key, rows in _verdicts(spark, tables).items():
        last = {v.record_time: (v.suspect if v.kind == "verdict" else None) for v in rows}
        since, now = None, None
        for time, state in [*last.items(), (None, "end")]:
            if state == now:
                continue
            if now is not None:
                expected.add((key, since, time, now))
            since, now = time, state
    got = [tuple(r) for r in catalog.verdict_periods(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_late_suspects_match_loop(spark, tables):
    verdicts = _verdicts(spark, tables)
    live = {r.key for r in catalog.latest_verdicts(spark, tables).where("suspect").collect()}
    people = {(r.partition, r.offset): (r.activity_id, r.user_id) for r in catalog.decode_activity(spark, tables).collect()}
    expected = set()
    for r in catalog.enrich_asof(spark, tables).where("not suspect").collect():
        later = [v.record_time for v in verdicts.get(r.domain, []) if v.suspect and v.record_time > r.event_time]
        if later:
            expected.add((r.partition, r.offset, *people[r.partition, r.offset], r.domain, r.event_time,
                          r.lookup_complete, min(later), r.domain in live))
    got = [tuple(r) for r in catalog.late_suspect_activities(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_host_spellings_match_loop(spark, tables):
    around = "".join(map(chr, range(33))) + " "
    used = Counter(r.domain for r in catalog.filter_valid_domain(spark, tables).collect())
    live = {r.key: r.suspect for r in catalog.latest_verdicts(spark, tables).collect()}
    hosts = defaultdict(set)
    for spelling in {*used, *live}:
        hosts[spelling.strip(around).removesuffix(".").lower()].add(spelling)
    expected = set()
    for host, names in hosts.items():
        if len(names) > 1:
            states = Counter(live.get(n) for n in names)
            passed = sum(used[n] for n in names if not live.get(n)) if states[True] else 0
            expected.add((host, len(names), states[True], states[False], states[None], sum(used[n] for n in names), passed))
    got = [tuple(r) for r in catalog.host_spellings(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_recheck_asks_visited_expired_keys_once(spark, tables):
    old = {r.key: r.suspect for r in catalog.latest_verdicts(spark, tables).collect()}
    live = {r.key for r in catalog.expire_verdicts(spark, tables).collect()}
    visited = {r.domain for r in catalog.filter_valid_domain(spark, tables).collect()}
    replies = {r.domain: r for r in catalog.classify_response(spark, tables).collect()}
    got = catalog.recheck_expired_verdicts(spark, tables).collect()
    assert Counter(r.key for r in got) == Counter((set(old) - live) & visited)
    for r in got:
        reply = replies.get(r.key)
        answer = reply.suspect if reply and reply.outcome == "OK" else None
        assert (r.old_suspect, r.suspect) == (old[r.key], answer)
        assert r.outcome == ("KO" if answer is None else "OK")
        assert r.flipped == (answer is not None and answer != old[r.key])
        assert r.stamp == (None if answer is None else "2026-03-29T00:00:00.000Z")


def _murmur2(data: bytes) -> int:
    factor, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    for at in range(0, len(data) - len(data) % 4, 4):
        k = int.from_bytes(data[at:at + 4], "little") * factor & mask
        h = h * factor & mask ^ (k ^ k >> 24) * factor & mask
    if len(data) % 4:
        h = (h ^ int.from_bytes(data[-(len(data) % 4):], "little")) * factor & mask
    h = (h ^ h >> 13) * factor & mask
    return (h ^ h >> 15) & 0x7FFFFFFF


def test_key_hash(spark):
    keys = ["foobar", "", "a", "ab", "abc", "abcd", "bücher.example", "\u0000x", "host" * 50]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", log_append.key_hash(F.col("k"))).collect()
    assert dict(map(tuple, got)) == {k: _murmur2(k.encode()) for k in keys}
    assert dict(map(tuple, got))["foobar"] == 1357151166


def test_writebacks_continue_their_partitions(spark, tables):
    log = catalog.verdict_envelope(spark, tables).collect()
    ends, home = {}, {}
    for r in sorted(log, key=lambda r: (r.offset, r.partition)):
        ends[r.partition], home[r.key] = r.offset, r.partition
    numbers = sorted(ends)
    wanted = {r.domain: (r.suspect, r.stamp) for r in
              catalog.resolve_missing_domains(spark, tables).where("outcome = 'OK'").collect()}
    got = catalog.writeback_partitions(spark, tables).collect()
    assert {r.key: (r.suspect, r.stamp) for r in got} == wanted and len(got) == len(wanted)
    offsets = defaultdict(list)
    for r in got:
        assert r.partition == home.get(r.key, numbers[_murmur2(r.key.encode()) % len(numbers)])
        offsets[r.partition].append(r.offset)
    for partition, found in offsets.items():
        assert sorted(found) == list(range(ends[partition] + 1, ends[partition] + 1 + len(found)))


def test_periods_of_equal_and_deleted_verdicts(spark):
    # Made-up records: clean twice, overridden at one instant, deleted, clean again.
    rows = [(1, "verdict", False), (2, "verdict", False), (3, "verdict", False), (3, "verdict", True),
            (5, "delete", None), (7, "verdict", True), (8, "corrupt", None)]
    log = spark.createDataFrame([("a.example", i, t, k, s) for i, (t, k, s) in enumerate(rows)],
                                "key string, offset long, t long, kind string, suspect boolean")
    got = vds.verdict_periods(log.withColumn("record_time", F.timestamp_seconds("t")))
    spans = got.select(F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "suspect").collect()
    assert sorted(map(tuple, spans)) == [(1, 3, False), (3, 5, True), (7, None, True)]
