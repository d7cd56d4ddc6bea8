"""The distributed replays checked against plain sequential loops over the same rows."""
import datetime
from collections import defaultdict

from pyspark.sql import functions as F

from enrichflow.operators import activities as acts
from enrichflow.operators import cache_replay
from enrichflow.operators import service as svc
from enrichflow.plans import catalog

P = 1_800_000
TTL = 3_600_000


def _ms(ts):
    return None if ts is None else int(ts.timestamp() * 1000)


def test_partition_time_matches_loop(spark, odd):
    stamped = catalog.event_time(spark, odd).collect()
    by_part = defaultdict(list)
    for r in stamped:
        by_part[r.partition].append(r)
    expected = {}
    for part, rows in by_part.items():
        best = None
        for r in sorted(rows, key=lambda r: r.offset):
            if r.date_state == "valid":
                expected[(part, r.offset)] = _ms(r.event_time)
                best = r.event_time if best is None else max(best, r.event_time)
            elif r.date_state == "missing":
                expected[(part, r.offset)] = _ms(best)
            else:
                expected[(part, r.offset)] = None
    # A tiny block size makes every partition span many blocks.
    for block in (7, 97, acts.DEFAULT_OFFSET_BLOCK):
        env = catalog.activity_envelope(spark, odd)
        got = acts.activity_records(env, block_size=block).where(~F.col("corrupt")).collect()
        assert {(r.partition, r.offset): _ms(r.event_time) for r in got} == expected
        assert all(r.has_time == (r.event_time is not None) for r in got)


def test_read_through_cache_matches_loop(spark, sf001):
    got = catalog.read_through_cache(spark, sf001).collect()
    outcomes = {r.domain: (r.outcome, r.suspect) for r in
                svc.resolve_and_classify(
                    spark.createDataFrame([(d,) for d in {g.domain for g in got}], "domain string"),
                    catalog.reply_service(spark, sf001)).collect()}
    by_domain = defaultdict(list)
    for r in got:
        by_domain[r.domain].append(r)
    for domain, rows in by_domain.items():
        outcome, suspect = outcomes[domain]
        expires = None
        for r in sorted(rows, key=lambda r: (r.event_time, r.partition, r.offset)):
            t = _ms(r.event_time)
            hit = expires is not None and t < expires
            if not hit and outcome == "OK":
                expires = -(-(t + TTL) // P) * P
            assert r.hit == hit, (domain, r)
            assert r.outcome == (None if hit else outcome)
            assert r.suspect == (suspect if outcome == "OK" else None)


def test_cache_replay_boundaries(spark):
    # Made-up rows: one domain, the reply is OK and clean.
    base = 1_700_000_000_000 // P * P  # a sweep time
    times = [base + 5, base + 10, base + 2 * P - 1, base + 3 * P, base + 3 * P + 1, base + 7 * P]
    rows = spark.createDataFrame(
        [("a.example", 0, i, t) for i, t in enumerate(times)],
        "domain string, partition int, offset long, ms long"
    ).withColumn("event_time", F.timestamp_millis("ms"))
    outcomes = spark.createDataFrame([("a.example", "OK", False)],
                                     "domain string, outcome string, suspect boolean")
    out, state = cache_replay.replay_cache(rows, outcomes, "event_time")
    hits = [r.hit for r in out.orderBy("offset").collect()]
    # First miss at base+5 expires at base+3P (first sweep at or after t+ttl).
    assert hits == [False, True, True, False, True, False]
    # The last miss at base+7P: t + ttl is exactly the sweep base+9P.
    assert state.collect()[0].expires_at_ms == base + 9 * P


def test_asof_matches_loop(spark, sf001):
    got = catalog.enrich_asof(spark, sf001).collect()
    verdicts = catalog.decode_verdict(spark, sf001).where("kind <> 'corrupt'").collect()
    by_key = defaultdict(list)
    for v in verdicts:
        by_key[v.key].append(v)
    for r in got:
        cands = [v for v in by_key.get(r.domain, []) if v.record_time <= r.event_time]
        best = max(cands, key=lambda v: (v.record_time, v.offset)) if cands else None
        if best is None or best.kind != "verdict":
            assert (r.lookup_complete, r.suspect) == (False, False), r
        else:
            assert (r.lookup_complete, r.suspect) == (True, best.suspect), r


def test_eviction_series_matches_simulation(spark, sf001):
    got = catalog.eviction_series(spark, sf001).orderBy("sweep_at").collect()
    recs = sorted(catalog.decode_verdict(spark, sf001).where("kind <> 'corrupt'").collect(),
                  key=lambda v: (v.record_time, v.partition, v.offset))
    until = _ms(datetime.datetime(2026, 3, 29, tzinfo=datetime.timezone.utc))
    lo = min(_ms(v.record_time) for v in recs)
    sweeps = list(range((lo // P + 1) * P, until + 1, P))
    entries, i, expected = {}, 0, []
    for s in sweeps:
        while i < len(recs) and _ms(recs[i].record_time) < s:
            v = recs[i]
            if v.kind == "verdict":
                entries[v.key] = _ms(v.record_time)
            else:
                entries.pop(v.key, None)
            i += 1
        gone = [k for k, r in entries.items() if s - r >= TTL]
        for k in gone:
            del entries[k]
        expected.append((s, len(gone), len(entries)))
    assert [(_ms(r.sweep_at), r.evicted, r.live) for r in got] == expected
