"""Archives: round trips, repeated payloads, filters and plain files."""

from __future__ import annotations

import gzip

import pyarrow as pa

from kstable.llm.warc import arrow_address, payload_digest, read_archive, read_records, write_pages


def test_round_trip(spark, tmp_out):
    pages = [(i, f"http://x.example/{i} é", f"<p>{'é' * (i % 7) * 5000}</p>", 1) for i in range(60)]
    pages += [(70, None, None, 1), (71, "u", "", 1), (None, "u", "<p></p>", 1), (72, "a\r\nb", "\r\n\r\nWARC/1.1\r\n", 1), (5, *pages[5][1:])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload int").repartition(3)
    write_pages(df, tmp_out)
    rows = read_records(spark, tmp_out).collect()
    assert len(rows) == len(pages)
    last = {}
    for i, _, html, _ in pages:
        if i is not None:
            last[html or ""] = max(i, last.get(html or "", i))
    texts = {i: html or "" for i, _, html, _ in pages}
    for r in rows:
        page = None if r.record_id == "urn:page:none" else int(r.record_id[9:])
        payload = texts[page].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        if page is None or last[texts[page]] == page:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{last[texts[page]]}", None)


def test_filters_reach_the_source(spark, tmp_out):
    df = spark.createDataFrame([(i, "u", "same" if i < 5 else str(i)) for i in range(20)], "page_id long, url string, html string")
    write_pages(df, tmp_out)
    revisits = read_records(spark, tmp_out, payload=False).where("record_type = 'revisit' AND payload_bytes > 2")
    assert revisits.count() == 4 and revisits.columns[-1] == "payload_digest"
    assert read_records(spark, tmp_out).where("record_id IN ('urn:page:4', 'urn:page:7') AND record_type <> 'x'").count() == 2


def test_empty_table(spark, tmp_out):
    write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_out}/none")
    assert read_records(spark, f"{tmp_out}/none").count() == 0


def test_archives_of_other_writers():
    record = lambda kind, body: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    records = [record("warcinfo", "a: b\r\n\r\n"), record("resource", "x" * 3_000_000), record("metadata", "")]
    for data in (b"".join(records), b"".join(map(gzip.compress, records))):
        rows = list(read_archive(pa.BufferReader(data), [], True))
        assert [(r[1], r[4], len(r[6])) for r in rows] == [("warcinfo", 8, 8), ("resource", 3_000_000, 3_000_000), ("metadata", 0, 0)]
        assert len(list(read_archive(pa.BufferReader(data), [("record_type", frozenset({"metadata"}))], False))) == 1


def test_addresses():
    assert arrow_address("s3a://bucket/a b") == arrow_address("S3N://bucket/a b") == "s3://bucket/a b"
    assert arrow_address("hdfs://host:8020/x") == "hdfs://host:8020/x" and arrow_address("file:/x") == "file:/x"
