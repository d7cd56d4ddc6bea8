"""Records set aside by the job and mended, against a plain loop over their raw JSON."""
import json

from enrichflow.plans import catalog, repair


def _filled(text):
    return isinstance(text, str) and any(c > " " for c in text)


def test_mended_records_match_loop(spark, odd):
    decoded = {(r.partition, r.offset): r for r in catalog.decode_activity(spark, odd).collect()}
    raw = {(r.partition, r.offset): r for r in catalog.activity_envelope(spark, odd).collect()}
    times = {(r.partition, r.offset): r.event_time for r in catalog.event_time_fallback(spark, odd).collect()}
    reasons = {(r.partition, r.offset): r.reason for r in catalog.records(spark, odd).collect()}
    live = {r.key: r.suspect for r in catalog.latest_verdicts(spark, odd).collect()}
    replies = {r.domain: r.suspect for r in catalog.classify_response(spark, odd).where("outcome = 'OK'").collect()}
    expected = set()
    for place, r in decoded.items():
        if reasons[place] is None and _filled(r.domain):
            continue
        reason = reasons[place] or "blank_domain"
        if r.corrupt:
            expected.add((*place, reason, None, None, "quarantine", None))
            continue
        domain = r.domain
        if not _filled(domain) and '"' in raw[place].value:
            try:
                fields = json.loads(raw[place].value, object_pairs_hook=list)
            except ValueError:  # unquoted names, which have no other spelling of DOMAIN here
                fields = []
            others = [v for k, v in fields if k.upper() == "DOMAIN" and k != "DOMAIN"]
            if len(others) == 1 and _filled(others[0]):
                domain = others[0]
        known = live if domain in live else replies
        route = "dlq" if not _filled(domain) else "enriched" if domain in known else "retry"
        expected.add((*place, reason, times[place] or raw[place].timestamp, domain, route, known[domain] if route == "enriched" else None))
    found = [tuple(r) for r in catalog.reprocess_rejected_activities(spark, odd).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert {"enriched", "dlq", "quarantine"} <= {r[5] for r in found}


def test_a_second_run_sends_nothing_again(spark, odd, workdir):
    written = spark.read.parquet(catalog._run_job(spark, odd)["records"])
    inputs = (catalog.activity_envelope(spark, odd), written, catalog.verdict_envelope(spark, odd),
              catalog.reply_service(spark, odd), catalog.request_templates(spark, odd), workdir)
    first = repair.reprocess_rejected(spark, *inputs, 0).groupBy("route").count().collect()
    second = repair.reprocess_rejected(spark, *inputs, 1).groupBy("route").count().collect()
    assert dict(map(tuple, second)) == {r: n for r, n in map(tuple, first) if r in ("dlq", "quarantine")}
    assert spark.read.parquet(f"{workdir}/records/batch=1").count() == 0


def test_fields_that_stand_in_for_the_domain(spark):
    rows = [('{"domain":" a.it"}', " a.it"), ('{"Domain":"a.it","domain":"b.it"}', None), ('{"domain":7}', None),
            ('{"domain":{"domain":"a.it"}}', None), ('{"DOMAIN":"a.it"}', None), ('{domain:"a.it"}', "a.it"), (None, None), ("{}", None)]
    found = spark.createDataFrame(rows, "value string, expected string")
    found = found.select("expected", repair.misspelt_domain(found["value"])).collect()
    assert [r[1] for r in found] == [r[0] for r in found]
