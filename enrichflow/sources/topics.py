"""Reading topics and tables.

A topic is read with the fixed envelope schema, never inferred: from Kafka, or from a
folder of Parquet files holding the same five columns. Batch readers serve backfills;
stream readers feed Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.schemas import ENVELOPE


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A plain Parquet table (its own schema) from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic kept as Parquet files with the envelope columns, as a batch."""
    return spark.read.schema(ENVELOPE).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A topic kept as Parquet files, as a stream: each new file is new input.

    ``path`` is a folder of files or a glob; a single file is watched through its
    folder. A micro-batch takes at most so many files or, where that is given instead,
    files of about so many bytes.
    """
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)


def _kafka_envelope(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest",
               ending_offsets: str = "latest") -> DataFrame:
    """A Kafka topic as a batch, mapped to the envelope (needs the Kafka connector)."""
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("endingOffsets", ending_offsets)
           .load())
    return _kafka_envelope(raw)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream, mapped to the envelope (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _kafka_envelope(reader.load())


def distinct_records(envelope: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per (partition, offset): redelivered copies are the same record.

    Copies are whole-row equal, so keeping any one of them is exact. The aggregate
    runs map-side first, so only one copy per map task crosses the shuffle.
    ``extra_keys`` name further identity columns, such as the segment of a log made
    of several folders, each with its own offsets.
    """
    return envelope.dropDuplicates((extra_keys or []) + ["partition", "offset"])
