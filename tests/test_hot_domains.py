"""A domain with a third of all rows is split over several tasks, in every join by domain."""
import pytest
from pyspark.sql import functions as F

from enrichflow.operators import lookup
from enrichflow.operators import verdicts as vds
from enrichflow.plans import enrich_job

#: So that Spark treats the small tables of the test as it treats large ones.
AS_IF_LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}


@pytest.fixture()
def as_if_large(spark):
    before = {k: spark.conf.get(k, None) for k in AS_IF_LARGE}
    for k, v in AS_IF_LARGE.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture()
def visits(spark):
    domain = F.when(F.col("id") % 3 == 0, "hot.example").otherwise(F.concat(F.lit("d"), F.col("id") % 5000))
    return spark.range(60_000).repartition(12).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), domain.alias("domain"), F.sha2(F.col("id").cast("string"), 256).alias("activity_id"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("reason"),
        F.timestamp_seconds(F.lit(1_772_000_000) + F.col("id")).alias("event_time"))


@pytest.fixture()
def log(spark):
    keys = spark.range(2500).select(F.concat(F.lit("d"), F.col("id")).alias("key")).union(spark.createDataFrame([("hot.example",)], "key string"))
    return keys.select("key", F.lit("verdict").alias("kind"), F.col("key").alias("domain"), (F.length("key") % 2 == 1).alias("suspect"),
                       F.lit(None).cast("string").alias("stamp"), F.timestamp_seconds(F.lit(1_772_000_000)).alias("record_time"),
                       F.lit(0).alias("partition"), F.xxhash64("key").alias("offset"))


def split(df):
    assert df.count() == 60_000
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_joins_split_the_hot_domain(as_if_large, visits, log):
    live = vds.latest_verdicts(log)
    joined = lookup.enrich_left_join(visits, live)
    assert split(joined)
    assert {(r.suspect, r.lookup_complete) for r in joined.where("domain = 'hot.example'").collect()} == {(True, True)}
    assert split(lookup.enrich_asof(visits, vds.verdict_intervals(log)))
    lookups = visits.sparkSession.createDataFrame([("d2500", "OK", True), ("d2501", "KO", None)], "domain string, outcome string, suspect boolean")
    routed = enrich_job.route_records(visits, live, lookups, enrich_job.EnrichOptions())
    assert split(routed)
    assert {r.route for r in routed.where("domain = 'd2500'").collect()} == {"enriched"}
