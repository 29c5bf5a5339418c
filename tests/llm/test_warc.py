"""Web archives read back what was written."""

from __future__ import annotations

import io

import pytest

from tessera.llm import warc


@pytest.fixture
def archive(spark, tmp_path):
    warc.register(spark)
    long = b"<p>caf\xc3\xa9</p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(1, "http://a.example/?q=é \r\nX: y", long), (2, None, long), (3, "http://b.example", b"short"), (4, "http://b.example", b"short"), (5, "", None), (6, "u", b"z" * 3_000_000), (0, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, payload binary").repartition(3)
    folder = f"file://{tmp_path}/archive"
    warc.with_revisits(table).write.format("warc").mode("append").save(folder)
    return folder, {k: bytes(p or b"") for k, _, p in pages}


def test_round_trip(spark, archive):
    folder, payloads = archive
    rows = {int(r["record_id"].rpartition(":")[2]): r for r in spark.read.format("warc").load(folder).collect()}
    assert {k: r["refers_to"] for k, r in rows.items()} == {k: "urn:page:0" if k in (1, 2) else None for k in payloads}
    for k, row in rows.items():
        assert row["payload_length"] == len(payloads[k])
        assert row["payload"] == (None if k in (1, 2) else payloads[k])
    assert rows[1]["target_uri"] == "http://a.example/?q=%C3%A9%20%0D%0AX:%20y" and rows[2]["target_uri"] is None


def test_header_predicates_are_pushed_down(spark, archive):
    found = spark.read.format("warc").load(archive[0]).where("record_type = 'revisit' AND record_id IN ('urn:page:1', 'urn:page:3')")
    assert [r["record_id"] for r in found.collect()] == ["urn:page:1"]
    assert spark.read.format("warc").schema("record_id string, payload_length long").load(archive[0]).where("payload_length > 1000000").count() == 1


def test_rejected_payloads_are_not_decoded():
    good = warc.encode_record({"record_type": "response", "record_id": "urn:a", "payload": b"text"}, "2024-01-01T00:00:00Z")
    broken = good.replace(b"urn:a", b"urn:b").replace(b"\x1f\x8b", b"\x00\x00")
    stream = lambda: io.BytesIO(broken + good)
    assert [r["payload"] for r in warc.read_records(stream(), ["payload"], {"record_id": {"urn:a"}})] == [b"text"]
    assert [r["record_id"] for r in warc.read_records(stream(), ["record_id"], {})] == ["urn:b", "urn:a"]
    with pytest.raises(Exception):
        list(warc.read_records(stream(), ["payload"], {}))


def test_archives_are_never_overwritten(spark, archive):
    with pytest.raises(Exception, match="append"):
        spark.read.format("warc").load(archive[0]).write.format("warc").mode("overwrite").save(archive[0])
