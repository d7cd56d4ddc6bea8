"""Routing outputs and reports, each checked against a plain loop over the rows that it sums up."""
import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from enrichflow.plans import catalog


def _place(row):
    return row.partition, row.offset


@pytest.fixture(scope="module")
def base(spark, odd):
    envelope = catalog.activity_envelope(spark, odd).collect()
    decoded = {_place(r): r for r in catalog.decode_activity(spark, odd).where("not corrupt").collect()}
    usable = {p: r for p, r in decoded.items() if any(c > " " for c in r.domain or "")}
    return SimpleNamespace(
        envelope=envelope, raw={_place(r): r for r in envelope}, decoded=decoded, usable=usable,
        visits=Counter(r.domain for r in usable.values()),
        asof=catalog.enrich_asof(spark, odd).collect(),
        times={_place(r): r for r in catalog.event_time(spark, odd).collect()},
        live={r.key: r for r in catalog.latest_verdicts(spark, odd).collect()},
        replies={r.domain: r for r in catalog.classify_response(spark, odd).collect()})


def _rows(found):
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) > 0
    return set(rows)


def test_blank_domains(spark, odd, base):
    blank = {(*p, r.key, r.activity_id, r.domain) for p, r in base.decoded.items() if p not in base.usable}
    assert _rows(catalog.filter_blank_domain(spark, odd)) == blank


def test_hits_and_misses(spark, odd, base):
    expected = {(*p, r.domain, r.domain in base.live) for p, r in base.usable.items()}
    assert _rows(catalog.split_hit_miss(spark, odd)) == expected
    assert {hit for *_, hit in expected} == {True, False}


def test_undated_records_take_the_time_of_their_partition(spark, odd, base):
    newest, expected = {}, set()
    for (partition, offset), r in sorted(base.times.items()):
        time = r.event_time
        if r.date_state == "missing":
            time = newest.get(partition)
        elif r.date_state == "valid":
            newest[partition] = max(time, newest.get(partition, time))
        expected.add((partition, offset, r.date_state, time, time is not None))
    assert _rows(catalog.event_time_fallback(spark, odd)) == expected


def test_reasons_for_quarantine(spark, odd, base):
    times = {_place(r): r for r in catalog.event_time_fallback(spark, odd).collect()}
    records, partitions = Counter(), defaultdict(set)
    for place, raw in base.raw.items():
        if place not in base.decoded:
            reason = "no_value" if raw.value is None or raw.value.strip() in ("", "null") else "bad_json"
        elif times[place].date_state == "invalid":
            reason = "bad_date"
        elif not times[place].has_time:
            reason = "no_time"
        else:
            continue
        records[reason] += 1
        partitions[reason].add(place[0])
    assert _rows(catalog.quarantine_reasons(spark, odd)) == {(r, n, len(partitions[r])) for r, n in records.items()}


def test_repeated_deliveries(spark, odd, base):
    records, offsets, resent, seen = Counter(r.partition for r in base.envelope), Counter(), Counter(), set()
    for place in sorted(base.raw):
        offsets[place[0]] += 1
        sent = base.decoded[place].activity_id if place in base.decoded else None
        if sent is not None:
            resent[place[0]] += (place[0], sent) in seen
            seen.add((place[0], sent))
    assert _rows(catalog.redelivery_counts(spark, odd)) == {(p, n, offsets[p], n - offsets[p], resent[p]) for p, n in records.items()}


def test_reports_on_suspect_visits(spark, odd, base):
    domains, users, days = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in base.asof:
        user = base.decoded[_place(r)].user_id
        users[user].append(r)
        days[r.event_time.date()].append(r)
        if r.suspect:
            domains[r.domain].append((r.event_time, user))
    reach = {(d, len(v), len({u for _, u in v} - {None}), min(v, key=lambda x: x[0])[0], max(v, key=lambda x: x[0])[0]) for d, v in domains.items()}
    assert _rows(catalog.suspect_domain_reach(spark, odd)) == reach
    suspects = {u: [r for r in v if r.suspect] for u, v in users.items()}
    per_user = {(u, len(users[u]), len(s), len({r.domain for r in s}), min(r.event_time for r in s)) for u, s in suspects.items() if s}
    assert _rows(catalog.suspect_activity_per_user(spark, odd)) == per_user
    ratios = {(d, len(v), sum(r.lookup_complete for r in v), sum(r.suspect for r in v), sum(r.lookup_complete for r in v) / len(v)) for d, v in days.items()}
    assert _rows(catalog.cache_hit_ratio_daily(spark, odd)) == ratios


def test_busiest_domains(spark, odd, base):
    ranked = sorted(base.visits.items(), key=lambda x: (-x[1], x[0].encode()))[:20]
    expected = {(k, d, n, n / len(base.usable)) for k, (d, n) in enumerate(ranked, 1)}
    assert _rows(catalog.top_domains(spark, odd)) == expected


def test_domains_to_look_up_each_day(spark, odd, base):
    days = defaultdict(list)
    for place, r in base.usable.items():
        days[base.raw[place].timestamp.date()].append(r.domain)
    found = {r.day: r for r in catalog.lookup_call_estimate(spark, odd).collect()}
    assert {d: r.records for d, r in found.items()} == {d: len(v) for d, v in days.items()}
    assert all(abs(found[d].distinct_domains - len(set(v))) <= 0.05 * len(set(v)) for d, v in days.items())


def test_lateness(spark, odd, base):
    late = defaultdict(list)
    for place, r in base.times.items():
        if r.date_state == "valid":
            late[place[0]].append((base.raw[place].timestamp - r.event_time) // timedelta(milliseconds=1))
    found = {r.partition: r for r in catalog.lateness_quantiles(spark, odd).collect()}
    assert {p: (r.rows, r.max_ms) for p, r in found.items()} == {p: (len(v), max(v)) for p, v in late.items()}
    for partition, values in late.items():
        values.sort()
        for share, value in ((.5, found[partition].p50_ms), (.9, found[partition].p90_ms), (.99, found[partition].p99_ms)):
            rank, slack = -(-share * len(values) // 1), 0.01 * len(values)
            ranks = [k for k, v in enumerate(values, 1) if v == value]
            assert ranks and min(ranks) <= rank + slack and max(ranks) >= rank - slack


def test_calls_per_domain(spark, odd):
    expected = defaultdict(Counter)
    for r in catalog.read_through_cache(spark, odd).collect():
        expected[r.domain].update(rows=1, hits=r.hit, calls=not r.hit, failed=not r.hit and r.outcome == "KO")
    assert _rows(catalog.service_calls_per_domain(spark, odd)) == {(d, c["rows"], c["hits"], c["calls"], c["failed"]) for d, c in expected.items()}


def test_reply_classes(spark, odd, base):
    domains, activities = Counter(), Counter()
    for domain, visits in base.visits.items():
        reply = base.replies.get(domain)
        if reply is None or reply.outcome == "KO":
            name = "ko"
        elif not reply.suspect:
            name = "clean"
        else:
            name = "suspect_body" if 200 <= reply.status < 300 else "suspect_status"
        domains[name] += 1
        activities[name] += visits
    assert _rows(catalog.reply_outcome_counts(spark, odd)) == {(c, n, activities[c]) for c, n in domains.items()}


def _filled(template, domain):
    if isinstance(template, dict):
        return {k: _filled(v, domain) for k, v in template.items()}
    if isinstance(template, list):
        return [_filled(v, domain) for v in template]
    return template.replace("%DOMAIN%", domain) if isinstance(template, str) else template


def test_requests_parse_to_the_filled_template(spark, odd, base):
    bodies = {r.template_id: r.body for r in catalog.request_templates(spark, odd).collect()}
    found = catalog.render_request(spark, odd).collect()
    assert {(r.template_id, r.domain) for r in found} == {(t, d) for t in bodies for d in base.visits}
    assert len(found) == len(bodies) * len(base.visits)
    for r in found:
        assert r.placeholders == bodies[r.template_id].count("%DOMAIN%")
        assert json.loads(r.request) == _filled(json.loads(bodies[r.template_id]), r.domain)


def test_written_records(spark, odd, base):
    wire = {_place(r): json.loads(r.json) for r in catalog.encode_records(spark, odd).collect()}
    routed = {_place(r): r for r in catalog.enrich_activities(spark, odd).collect()}
    enriched = catalog.enriched_records(spark, odd).collect()
    assert Counter(map(_place, enriched)) == Counter(p for p, r in routed.items() if r.route == "enriched")
    for r in enriched:
        flags = routed[_place(r)]
        assert r.out_key == base.decoded[_place(r)].activity_id
        assert json.loads(r.json) == {"ACTIVITY": wire[_place(r)], "SUSPECT": flags.suspect, "lookup_complete": flags.lookup_complete}
    dead = catalog.dead_letter_records(spark, odd).collect()
    assert Counter(map(_place, dead)) == Counter(p for p, r in routed.items() if r.route == "dlq")
    assert all(r.out_key == base.raw[_place(r)].key and json.loads(r.json) == wire[_place(r)] for r in dead)

    windows = Counter(base.raw[p].timestamp.replace(second=0, microsecond=0) for p, r in routed.items() if r.route == "enriched")
    assert _rows(catalog.enriched_throughput(spark, odd)) == {(w, n, n // 60) for w, n in windows.items()}


def test_snapshots_of_the_log(spark, odd, base):
    now = datetime(2026, 3, 29)
    kept = {k: r for k, r in base.live.items() if now - r.record_time < timedelta(days=1)}
    gone = [r for k, r in base.live.items() if k not in kept]
    assert _rows(catalog.eviction_counts(spark, odd)) == {(now, len(gone), len(kept), sum(r.suspect for r in gone))}
    table = {k: (r.domain, r.suspect, r.stamp, r.record_time) for k, r in kept.items()}
    assert _rows(catalog.compact_verdict_log(spark, odd)) == {(k, *r) for k, r in table.items()}
    merged = {k: (*r, "snapshot") for k, r in table.items()}
    for r in catalog.resolve_missing_domains(spark, odd).where("outcome = 'OK'").collect():
        merged[r.domain] = (r.domain, r.suspect, r.stamp, now, "resolved")
    assert _rows(catalog.merge_verdict_writebacks(spark, odd)) == {(k, *r) for k, r in merged.items()}


def test_history_of_the_log(spark, odd):
    kept = catalog.decode_verdict(spark, odd).where(F.col("kind") != "corrupt")
    assert _rows(catalog.ingest_verdict_log(spark, odd)) == _rows(kept)
