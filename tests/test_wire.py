"""Decoding and encoding edge cases on hand-written records (all made up for the test)."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrichflow.functions import wire
from enrichflow.operators import activities as acts

GOOD = {"ACTIVITYID": "act-7", "USERID": "u-31", "CN": "Rosa Quint", "ROOMNUMBER": "B12",
        "EMAIL": "rosa@office.example", "IP": "192.0.2.44", "DOMAIN": "news.example",
        "LOCATION": {"CITY": "Lund", "STATE": "Skane", "LATITUDE": 55.7, "LONGITUDE": 13.2},
        "MESSAGE": "opened the front page", "DATE": "2026-03-04T09:30:15.250900Z", "ACTION": "browse"}


def _decode(spark, values):
    rows = [(None, v, 0, i, None) for i, v in enumerate(values)]
    env = spark.createDataFrame(rows, "key string, value string, partition int, offset long, "
                                      "timestamp timestamp")
    return acts.stamp_event_time(acts.decode_activities(env)).orderBy("offset").collect()


def test_good_record_and_upper_case_encoding(spark):
    (r,) = _decode(spark, [json.dumps(GOOD)])
    assert not r.corrupt and r.activity_id == "act-7" and r.latitude == 55.7
    assert r.has_location and r.city == "Lund"
    assert r.event_time is not None and int(r.event_time.timestamp() * 1000) == 1772616615250
    env = spark.createDataFrame([(json.dumps(GOOD),)], "value string")
    enc = wire.decode_activity(env).select(wire.encode_activity().alias("j")).first().j
    assert '"ACTIVITYID"' in enc and json.loads(enc)["LOCATION"]["LONGITUDE"] == 13.2


@pytest.mark.parametrize("value", [
    None, "", "null", " null ", '{"ACTIVITYID":"x"', "[1,2]", '"text"',
    '{"CN":{"a":1}}', '{"CN":[1]}', '{"LOCATION":"here"}', '{"LOCATION":{"LATITUDE":"north"}}',
    '{"ACTIVITYID":"x"} junk', '{"ACTIVITYID":"x"}{"ACTIVITYID":"y"}', '{"ACTIVITYID":"x"},{"ACTIVITYID":"y"}',
    '{"LOCATION":{"LATITUDE":"1.5d"}}', '{"LOCATION":{"LATITUDE":"NaN"}}', '{"LOCATION":{"LATITUDE":true}}', '{"LOCATION":{"CITY":{"x":1}}}',
])
def test_corrupt_values(spark, value):
    (r,) = _decode(spark, [value])
    assert r.corrupt
    assert r.activity_id is None and r.domain is None and r.has_location is None


def test_lenient_forms(spark):
    rows = _decode(spark, [
        '{ACTIVITYID:"u1",DOMAIN:"a.it"}',                     # unquoted names
        '{"ACTIVITYID":"n","LOCATION":{"LATITUDE":"1.5"}}',    # numeric text
        '{"ACTIVITYID":"e","LOCATION":{}}',                    # empty location
        '{"ACTIVITYID":"d","domain":"a.it","CN":"{curly}"}',   # lower-case name; text with {
        '{"ACTIVITYID":"s","DOMAIN":" A.it ","EMAIL":"X@Y "}',  # text kept exactly
    ])
    u, n, e, d, s = rows
    assert not u.corrupt and u.activity_id == "u1" and u.domain == "a.it"
    assert not n.corrupt and n.latitude == 1.5 and n.longitude == 0.0
    assert e.has_location and e.latitude == 0.0 and e.city is None
    assert not d.corrupt and d.domain is None and d.cn == "{curly}"
    assert s.domain == " A.it " and s.email == "X@Y "


@pytest.mark.parametrize("date,state,ms", [
    ("2026-03-04T09:30:15.123456789Z", "valid", 1772616615123),
    ("2026-03-04T09:30:15Z\n", "invalid", None),
    ("2026-03-01T10:00:00+02:00", "valid", 1772352000000),
    ("2026-03-01t10:00:00z", "valid", 1772359200000),
    ("2026-03-01T10:00:00", "invalid", None),
    ("2026-03-01 10:00:00Z", "invalid", None),
    ("2026-03-01", "invalid", None),
    ("2026-02-30T10:00:00Z", "invalid", None),
    ("yesterday", "invalid", None),
    (None, "missing", None),
])
def test_event_time(spark, date, state, ms):
    rec = dict(GOOD, DATE=date) if date is not None else {k: v for k, v in GOOD.items()
                                                          if k != "DATE"}
    (r,) = _decode(spark, [json.dumps(rec)])
    assert r.date_state == state
    got = None if r.event_time is None else int(r.event_time.timestamp() * 1000)
    assert got == ms


def test_partition_time_late_row_and_gap(spark):
    # Times 10, 5, missing in one partition: the third row gets 10.
    def rec(date):
        d = dict(GOOD)
        if date is None:
            d.pop("DATE")
        else:
            d["DATE"] = date
        return json.dumps(d)
    rows = [(None, rec("2026-03-01T10:00:00Z"), 0, 0, None),
            (None, rec("2026-03-01T05:00:00Z"), 0, 1, None),
            (None, rec(None), 0, 2, None),
            (None, rec(None), 1, 0, None)]
    env = spark.createDataFrame(rows, "key string, value string, partition int, offset long, "
                                      "timestamp timestamp")
    got = {(r.partition, r.offset): r for r in acts.activity_records(env, block_size=2).collect()}
    assert got[(0, 2)].event_time.hour == 10 and got[(0, 2)].has_time
    assert got[(0, 1)].event_time.hour == 5
    assert got[(1, 0)].event_time is None and got[(1, 0)].reason == "no_time"


def test_verdict_decode(spark):
    vals = ['{"domain":"a","suspect":true,"timestamp":"t"}', '{"domain":"a","suspect":"TRUE"}',
            '{"domain":"a"}', None, "", "null", '{"domain":"a"', '{"domain":{"x":1}}',
            '{"domain":"a","suspect":1}']
    env = spark.createDataFrame([("k", v, 0, i, None) for i, v in enumerate(vals)],
                                "key string, value string, partition int, offset long, "
                                "timestamp timestamp")
    got = wire.decode_verdict(env).orderBy("offset").collect()
    assert [r.kind for r in got] == ["verdict", "verdict", "verdict", "delete", "delete",
                                     "delete", "corrupt", "corrupt", "corrupt"]
    assert [r.suspect for r in got[:3]] == [True, True, False]
    assert got[0].stamp == "t" and got[2].stamp is None


def test_enriched_round_trip_and_completion_flag(spark):
    env = spark.createDataFrame([(json.dumps(GOOD),)], "value string")
    dec = wire.decode_activity(env)
    for suspect, complete in [(False, False), (False, True), (True, True)]:
        enc = dec.select(wire.encode_enriched(F.lit(suspect), F.lit(complete)).alias("value"))
        back = wire.decode_enriched(enc).first()
        assert (back.suspect, back.lookup_complete) == (suspect, complete)
        assert back.activity_id == "act-7" and back.latitude == 55.7


def test_encode_decode_round_trip_on_table(spark, odd):
    from enrichflow.plans import catalog
    encoded = catalog.encode_records(spark, odd)
    again = wire.decode_activity(encoded.withColumnRenamed("json", "value"))
    cols = ["activity_id", "user_id", "cn", "room_number", "email", "ip", "domain",
            "has_location", "city", "state", "latitude", "longitude", "message", "date",
            "action"]
    left = catalog.decode_activity(spark, odd).where("not corrupt").select("partition", "offset", *cols)
    right = again.select("partition", "offset", *cols)
    assert Counter(left.collect()) == Counter(right.collect())


def test_unknown_fields_with_lenient_and_repeated_names(spark):
    from enrichflow.plans import reports
    # Made-up records: a repeated exact name, unquoted names, a lower-case wire name.
    df = spark.createDataFrame([('{"ACTIVITYID":"a","X":1,"X":2}',), ('{ACTIVITYID:"b",Y:1}',),
                                ('{"ACTIVITYID":"c","domain":"a.it"}',), ('{"oops"',)],
                               "value string")
    got = dict(map(tuple, reports.unknown_field_counts(wire.decode_activity(df)).collect()))
    assert got == {"X": 1, "Y": 1, "domain": 1}


@pytest.mark.parametrize("value", ['{"domain":5}', '{"domain":true}', '{"timestamp":5}', '{"domain":"a"} junk', '{"domain":"a"}{}'])
def test_verdicts_of_the_wrong_kind_are_corrupt(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    assert wire.decode_verdict(df).first().kind == "corrupt"


@pytest.mark.parametrize("value", [
    '{"ACTIVITYID":"a"},"y":{}', "{'ACTIVITYID':'x'}", '{"ACTIVITYID":"a"}]} x', '{"ACTIVITYID":"a"}, {}', '{"ACTIVITYID":"a"},',
    '[{"ACTIVITYID":"a"}]', ' , {"ACTIVITYID":"a"}', '{"ACTIVITYID":"a"}}'])
def test_anything_but_one_whole_object_is_corrupt(spark, value):
    df = spark.createDataFrame([(value,), (value.replace("ACTIVITYID", "domain"),)], "value string")
    assert wire.decode_activity(df).first().corrupt
    assert {r.kind for r in wire.decode_verdict(df).collect()} == {"corrupt"}


@pytest.mark.parametrize("value,text", [
    ('{"ROOMNUMBER":1.50}', "1.50"), ('{"X":[{"a":1}] ,"ROOMNUMBER" : -1E5 , "LOCATION":{"LATITUDE":2.50}}', "-1E5"),
    ('{"ROOMNUMBER":"1.50","MESSAGE":"\\"ROOMNUMBER\\":7.10,"}', "1.50"), ('{"ROOMNUMBER":00.5}', None), ('{"ROOMNUMBER":12}', "12"),
    (' {ROOMNUMBER:"} ]"}\n', "} ]")])
def test_text_fields_keep_their_characters(spark, value, text):
    row = wire.decode_activity(spark.createDataFrame([(value,)], "value string")).first()
    assert row.room_number == text and row.corrupt == (text is None)
    assert row.message in (None, '"ROOMNUMBER":7.10,')
