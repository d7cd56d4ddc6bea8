"""WARC archives: whole-stream gzip in, single members out, all pages back."""
import glob
import gzip
import hashlib
import json

from enrichflow.llm.warc import INDEX, archive_pages
from odd_rows import with_clashes


def test_pages_come_back_whole(spark, workdir):
    page = "<html>é\r\n\r\nWARC/1.1\r\n" + "x" * 100
    html = {9: page, 2: page, 30: page, 4: None, 5: "", 6: "short", 7: "short", 8: "y" * 3_000_000, 10: "é" * 50, 11: "é" * 50}
    df = spark.createDataFrame([(k, None if k == 5 else f"http://a/{k}\n", x) for k, x in html.items()], "page_id long, url string, html string")
    rows = {r.page_id: r for r in archive_pages(with_clashes(df).repartition(3), workdir).collect()}
    refers = {9: 2, 30: 2, 11: 10}
    assert set(rows) == set(html)
    for key, text in html.items():
        data, row = (text or "").encode(), rows[key]
        assert (row.payload_bytes, row.digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", refers[key]) if key in refers else ("response", None))
        assert row.payload == (None if key in refers else data)
    seen = 0
    for index in glob.glob(f"{workdir}/archives/*{INDEX}"):
        archive = open(index.removesuffix(INDEX), "rb").read()
        for key, kind, at, size in map(json.loads, open(index)):
            member = gzip.decompress(archive[at:at + size])
            assert member.startswith(b"WARC/1.1\r\nWARC-Type: " + kind.encode()) and f"WARC-Record-ID: {key}".encode() in member
            seen += 1
    assert seen == len(html)


def test_no_pages(spark, workdir):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), workdir).collect() == []
