"""Record shapes: the topic envelope, the wire JSON of each record type, and the
typed column layout the operators produce."""

from __future__ import annotations

from pyspark.sql import types as T

# One record of a topic, as Kafka delivers it or as it is kept in Parquet files.
ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Activity wire names (case-sensitive) and the typed column each decodes to, in wire
# order. LOCATION is an object and decodes to has_location, city, state, latitude,
# longitude.
ACTIVITY_TEXT_FIELDS = [
    ("ACTIVITYID", "activity_id"),
    ("USERID", "user_id"),
    ("CN", "cn"),
    ("ROOMNUMBER", "room_number"),
    ("EMAIL", "email"),
    ("IP", "ip"),
    ("DOMAIN", "domain"),
]
ACTIVITY_TAIL_FIELDS = [
    ("MESSAGE", "message"),
    ("DATE", "date"),
    ("ACTION", "action"),
]
LOCATION_TEXT_FIELDS = [("CITY", "city"), ("STATE", "state")]
LOCATION_NUMBER_FIELDS = [("LATITUDE", "latitude"), ("LONGITUDE", "longitude")]

ACTIVITY_WIRE_NAMES = ([w for w, _ in ACTIVITY_TEXT_FIELDS] + ["LOCATION"]
                       + [w for w, _ in ACTIVITY_TAIL_FIELDS])

# Typed activity columns, in output order.
ACTIVITY_COLUMNS = [
    "activity_id", "user_id", "cn", "room_number", "email", "ip", "domain",
    "has_location", "city", "state", "latitude", "longitude",
    "message", "date", "action",
]

# Verdict wire object: {"domain": string, "suspect": boolean, "timestamp": ISO text}.
VERDICT_COLUMNS = ["key", "domain", "suspect", "stamp", "record_time", "partition", "offset"]

# Reply of the reputation service for one domain.
REPLY = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Routes every activity record ends in.
ROUTE_QUARANTINE = "quarantine"
ROUTE_DLQ = "dlq"
ROUTE_ENRICHED = "enriched"
ROUTE_RETRY = "retry"
ROUTES = [ROUTE_QUARANTINE, ROUTE_DLQ, ROUTE_ENRICHED, ROUTE_RETRY]

# Quarantine reasons for activity records, in the order they are tested.
REASON_NO_VALUE = "no_value"
REASON_BAD_JSON = "bad_json"
REASON_BAD_DATE = "bad_date"
REASON_NO_TIME = "no_time"
