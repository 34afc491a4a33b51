"""Archives: exact round trips, revisits of equal payloads, and records from elsewhere."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from keytally.llm import common, warc

SCHEMA = "page_id long, url string, html string, digest string"
PAGES = [
    (5, "http://a/1", "same", "x"),
    (3, None, "same", "x"),
    (9, "http://b/ \r\nWARC-Type: forged", "same", None),
    (1, "http://a/2", "\r\n\r\nWARC/1.1\r\n\r\n" * 400, "x"),
    (2, "http://a/3", None, "x"),
    (4, "http://b/4", "", "x"),
    (6, "http://b/5", "é梦\0" * 90_000, "x"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip(spark, tmp):
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), tmp)
    records = {int(r.record_id[8:]): r for r in warc.read_archives(spark, tmp).collect()}
    firsts = {5: 3, 9: 3, 4: 2}
    assert len(records) == len(PAGES)
    for key, _, html, _ in PAGES:
        r, html = records[key], html or ""
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), digest(html))
        assert r.record_type == ("revisit" if key in firsts else "response")
        assert r.refers_to == (f"urn:key:{firsts[key]}" if key in firsts else None)
        assert r.payload == (None if key in firsts else html.encode())
    assert records[3].uri is None and records[9].uri == "http://b/%20%0D%0AWARC-Type:%20forged"


def test_only_wanted_records(spark, tmp):
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), tmp, least=5)
    keys = lambda **asked: sorted(int(r.record_id[8:]) for r in warc.read_archives(spark, tmp, payload=False, **asked).collect())
    assert keys(only={"record_type": ["revisit"]}) == []  # equal payloads are all too short
    assert keys(starts={"uri": "http://a/"}) == [1, 2, 5]
    assert keys(starts={"uri": "http://a/"}, only={"payload_digest": [digest("same"), digest("")]}) == [2, 5]
    assert "payload" not in warc.read_archives(spark, tmp, payload=False).columns


def test_unwanted_payloads_stay_packed(tmp):
    # The second member's packed payload is broken, so unpacking it would fail.
    row = {"record_id": "urn:key:1", "uri": "http://a", "payload": os.urandom(50_000), "refers_to": None}
    good, bad = (warc._member(warc._record(row | {"uri": uri}, "2026-01-05T00:00:00Z")) for uri in ("http://a", "http://b"))
    path = os.path.join(tmp, "x.warc.gz")
    with open(path, "wb") as f:
        f.write(good + bad[:30_000] + b"\xff" * (len(bad) - 30_000) + good)
    schema = type("Schema", (), {"names": ["uri", "payload"]})
    with warc._open(path)[0].open_input_file(path) as f:
        rows = list(warc.ArchiveReader(tmp, schema, {"uri": ["http://a"]}, {}).records(f))
    assert [r["payload"] == row["payload"] for r in rows] == [True, True]


def test_archives_of_other_programs(spark, tmp):
    """Members without lengths, a record that is no HTTP message, and no list of files."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nwarc-record-id: <urn:x>\r\nContent-Length: 3\r\n\r\na=b\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 27\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nhi\r\n\r\n"
    with open(os.path.join(tmp, "x.warc.gz"), "wb") as f:
        f.write(gzip.compress(info) + gzip.compress(page))
    found = [(r.record_type, r.record_id, r.payload_bytes, bytes(r.payload)) for r in warc.read_archives(spark, tmp).collect()]
    assert found == [("warcinfo", "urn:x", 3, b"a=b"), ("response", None, 2, b"hi")]


def test_no_pages(spark, tmp):
    warc.write_archives(spark.createDataFrame([], SCHEMA), tmp)
    assert warc.read_archives(spark, tmp).count() == 0


def test_look_up_spreads_common_keys(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.when(F.col("id") % 3 == 1, "hot").otherwise(F.col("id").cast("string"))).alias("key"))
    table = spark.createDataFrame([("hot", 1000, 7), ("5", 1, 8)], "key string, copies long, value int")
    found = common.look_up(rows, table, "key", "copies")
    assert found.columns == ["id", "key", "value"]
    assert {r.id: r.value for r in found.collect()} == {i: 7 if i % 3 == 1 else 8 if i == 5 else None for i in range(3000)}
