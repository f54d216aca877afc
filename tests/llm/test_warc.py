"""The web archive against captures made for the test."""

import base64
import hashlib
import re
from pathlib import Path

import pytest

from panelspark.llm import warc


@pytest.fixture(scope="module")
def captures(spark):
    """Made-up pages: copies, empty and null payloads, a payload that looks like a record, a null address and key, a clashing column."""
    nested = "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\ny"
    rows = [(7, "u7", "same", "a"), (3, "u3", "same", "b"), (9, None, "same", None), (4, "u\r\n4", "", "a"), (5, "u5", None, "a"), (-2, "u2", nested, "a"),
            (6, "u6", "naïve 日本" * 5000, "a"), (None, "u0", "same", "a"), (None, "u1", "only here", "a")]
    return spark.createDataFrame(rows, "page_id long, url string, html string, sha256 string")


def test_records_come_back_whole(spark, captures, scratch):
    warc.write_archive(captures, f"{scratch}/a")
    got = warc.read_archive(spark, f"{scratch}/a").collect()
    pages = [r.asDict() for r in captures.collect()]
    payloads = [(p["page_id"], (p["html"] or "").encode()) for p in pages]
    assert sorted(((r["key"], bytes(r["payload"])) for r in got), key=repr) == sorted(payloads, key=repr)
    for r in got:
        payload = bytes(r["payload"])
        first = min((k for k, p in payloads if p == payload and k is not None), default=None)
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if r["key"] == first else ("revisit", first))
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == len({p for _, p in payloads})


def test_small_payloads_are_all_responses(spark, captures, scratch):
    warc.write_archive(captures, f"{scratch}/a", least_bytes=5)
    assert {r["record_type"] for r in warc.read_archive(spark, f"{scratch}/a").collect() if r["payload_bytes"] < 5} == {"response"}


def test_files_follow_the_format(spark, captures, scratch):
    warc.write_archive(captures, f"{scratch}/a")
    records = warc.read_archive(spark, f"{scratch}/a")
    warc.write_warc_files(records, f"{scratch}/files")
    found = []
    for file in Path(f"{scratch}/files").glob("part-*"):
        data = file.read_bytes()
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", header)[1])
            found.append((header + b"\r\n\r\n", rest[:size]))
            assert rest[size:size + 4] == b"\r\n\r\n"
            data = rest[size + 4:]
    want = [(r["header"].encode(), r["http_header"].encode() + (b"" if r["record_type"] == "revisit" else bytes(r["payload"]))) for r in records.collect()]
    assert sorted(found) == sorted(want)


def test_damaged_payload_is_found(spark, captures, scratch):
    warc.write_archive(captures, f"{scratch}/a")
    payloads = spark.read.parquet(f"{scratch}/a/payloads").collect()
    spark.createDataFrame([r.asDict() | {"payload": bytearray(b"changed")} for r in payloads], spark.read.parquet(f"{scratch}/a/payloads").schema).write.mode("overwrite").parquet(f"{scratch}/a/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{scratch}/a").collect()


def test_empty_table(spark, captures, scratch):
    warc.write_archive(captures.limit(0), f"{scratch}/a")
    assert warc.read_archive(spark, f"{scratch}/a").count() == 0
