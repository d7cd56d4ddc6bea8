"""WARC archives: write, normalise to one gzip member per record, and read by offset.

Some writers compress a whole archive as a single gzip stream, which can only be read from its
start. ``normalise`` inflates such a stream once, writes every record as a gzip member of its
own, and puts an index of offsets beside the archive, so any record can be fetched alone.
Archives lie in a folder that all executors share, under any URI that pyarrow's file systems know.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.sources.sinks import materialize

INDEX = ".index"
_CHUNK = 1 << 20


def _headers(lines: list[tuple[str, object]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in lines), "", ""]).encode()


def record(key: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that names the record holding the same payload.

    Both keep the HTTP headers, so a revisit still tells the length of the full payload.
    """
    http = _headers([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))], "HTTP/1.1 200 OK")
    body = http + (payload if refers_to is None else b"")
    url = " ".join((url or "").split())
    lines = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{key}>"),
             ("WARC-Target-URI", url), ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest())]
    if refers_to is not None:
        lines += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                  ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(body))]
    return _headers(lines, "WARC/1.1") + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _paths(names: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    for batch in batches:
        yield from batch.column(names[0]).to_pylist()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (key, url, payload, refers_to) as one archive per partition; returns (path).

    Each archive is a single gzip stream. Names are new for every attempt of a task; only
    the archives of tasks that succeeded are in the result, which is itself written down.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        squeeze = zlib.compressobj(wbits=31)
        for batch in batches:
            for row in zip(*(batch.column(k) for k in ("key", "url", "payload", "refers_to")), strict=True):
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(path, compression=None)
                out.write(squeeze.compress(record(*(x.as_py() for x in row))))
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(pages.sparkSession, pages.mapInArrow(write, "path string"), "archives")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Inflate a gzip stream, of one member or many, and cut it into records with their headers."""
    inflate, held = zlib.decompressobj(wbits=31), bytearray()
    fields: dict[str, str] | None = None
    need = 0
    while data := stream.read(_CHUNK):
        while data:
            held += inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(wbits=31)
        while True:
            if fields is None:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields = _fields(bytes(held[:end]))
                need = end + 4 + int(fields["Content-Length"]) + 4
            if len(held) < need:
                break
            yield fields, bytes(held[:need])
            del held[:need]
            fields = None
    if held:
        raise ValueError("the archive ends inside a record")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (path) with one gzip member per record and an index; returns (path)."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for source in _paths(["path"], batches):
            files.create_dir(root, recursive=True)
            path, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
            with (files.open_input_stream(source, compression=None) as stream, files.open_output_stream(path, compression=None) as out,
                  files.open_output_stream(path + INDEX, compression=None) as index):
                for fields, data in records_of(stream):
                    squeeze = zlib.compressobj(wbits=31)
                    member = squeeze.compress(data) + squeeze.flush()
                    out.write(member)
                    index.write(json.dumps([fields["WARC-Record-ID"], fields["WARC-Type"], at, len(member)]).encode() + b"\n")
                    at += len(member)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return materialize(archives.sparkSession, _spread(archives).mapInArrow(rewrite, "path string"), "archives")


def _spread(archives: DataFrame) -> DataFrame:
    """One task for each archive, about; the list itself is tiny."""
    return archives.repartition(max(1, archives.count()))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record, fetched by its offset: key, record_type, refers_to, digest,
    payload_bytes (of the full payload, also for revisits) and payload (null for revisits)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for path in _paths(["path"], batches):
            with files.open_input_stream(path + INDEX, compression=None) as index:
                entries = [json.loads(line) for line in index.read().splitlines()]
            with files.open_input_file(path) as archive:
                for at in range(0, len(entries), 256):
                    rows = [_row(zlib.decompress(archive.read_at(size, offset), wbits=31)) for _, _, offset, size in entries[at:at + 256]]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("key", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return _spread(archives).mapInArrow(
        read, "key long, record_type string, refers_to long, digest string, payload_bytes long, payload binary")


def _row(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda text: int(text.rpartition(":")[2].rstrip(">"))
    return {"key": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
            "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload": None if revisit else payload}


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  smallest: int = 100) -> DataFrame:
    """Archive pages in ``folder``, normalise the archives, and return the records read back.

    Of pages with equal payloads of at least ``smallest`` bytes, that with the smallest id is a
    response and the others revisit it. Null pages are empty responses. Ids are distinct whole numbers.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_col).cast("long").alias("key"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    digests = pages.where(F.octet_length("payload") >= smallest).select("key", F.sha2("payload", 256).alias("digest"))
    first = (digests.groupBy("digest").agg(F.min("key").alias("refers_to"), F.max("key").alias("last"))
             .where("refers_to < last").drop("last"))
    # Written first: if few pages repeat, Spark sees so and leaves the pages where they are.
    revisits = materialize(spark, digests.join(first, "digest").where("key != refers_to").select("key", "refers_to"), "revisits")
    archives = write_archives(pages.join(revisits, "key", "left"), f"{folder}/received")
    return read_archives(normalise(archives, f"{folder}/archives"), folder).withColumnRenamed("key", id_col)
