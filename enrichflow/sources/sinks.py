"""Writing outputs.

Every output of a batch goes to its own ``batch=<id>`` folder and is written with
overwrite, so running the same batch again replaces what it wrote and never appends.
Kafka targets are supported through Spark's Kafka sink (at-least-once).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, output: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{output}/batch={int(batch_id)}"


def write_batch(df: DataFrame, root: str, output: str, batch_id: int) -> str:
    """Write one batch of one output, replacing an earlier run of the same batch."""
    path = batch_path(root, output, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_output(spark: SparkSession, root: str, output: str,
                before_batch: int | None = None) -> DataFrame | None:
    """All batches written so far to an output (optionally only earlier batches)."""
    path = f"{root.rstrip('/')}/{output}"
    try:
        df = spark.read.parquet(path)
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before_batch is not None:
        df = df.where(F.col("batch") < F.lit(int(before_batch)))
    return df


def _folder(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop sees them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def last_version(spark: SparkSession, root: str, output: str, before_batch: int | None = None) -> DataFrame | None:
    """The newest batch of an output (optionally only earlier batches), for tables that each batch writes anew.

    Only folder names are looked at to find it, so the cost doesn't grow with the batches' content.
    """
    path, files = _folder(spark, f"{root.rstrip('/')}/{output}")
    if not files.exists(path):
        return None
    names = [entry.getPath().getName() for entry in files.listStatus(path)]
    batches = [int(name[6:]) for name in names if name.startswith("batch=")]
    batches = [b for b in batches if before_batch is None or b < before_batch]
    return spark.read.parquet(batch_path(root, output, max(batches))) if batches else None


def remove_batch(spark: SparkSession, root: str, output: str, batch_id: int) -> None:
    """Remove one batch of an output, which the caller must have written itself."""
    path, files = _folder(spark, batch_path(root, output, batch_id))
    files.delete(path, True)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``key``/``value`` string columns to a Kafka topic (at least once)."""
    (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
       .write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic)
       .save())


def kafka_publisher(bootstrap_servers: str, topics: dict[str, str]) -> Callable[[str, DataFrame], None]:
    """A function that writes the records of each output named in ``topics`` to its Kafka topic."""
    def publish(output: str, records: DataFrame) -> None:
        if output in topics:
            write_kafka(records, bootstrap_servers, topics[output])
    return publish


_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[list[str]]:
    """Folders that :func:`materialize` makes inside the block are removed at its end."""
    made: list[str] = []
    token = _scopes.set((*_scopes.get(), made))
    try:
        yield made
    finally:
        _scopes.reset(token)
        for name in made:
            path, files = _folder(spark, name)
            files.delete(path, True)


_INNERMOST: list[str] = []


def materialize(spark: SparkSession, df: DataFrame, purpose: str, scope: list[str] | None = _INNERMOST) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage: every later use reads the written columns instead of
    recomputing the plan (and survives the loss of executors that computed it).
    The folder goes with the innermost :func:`scratch` block, with that of ``scope``, or,
    without either or with None, it stays.
    """
    from enrichflow.session import new_work_dir
    path = new_work_dir(spark, purpose)
    if scope is _INNERMOST:
        scope = _scopes.get()[-1] if _scopes.get() else None
    if scope is not None:
        scope.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
