"""Web archives (WARC 1.1) as a Spark data source, named ``warc``.

Reading plans one partition per archive file.  Each record's headers are parsed first; a
record that the pushed-down predicates on headers reject is skipped without touching its
payload, and payloads are decoded only if the schema asks for them.  Writing rolls over to
a new file every FILE_BYTES, so files stay of a size for one task.

    register(spark)
    records.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Folders may be in any store that pyarrow opens by URI.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import BinaryType, LongType, StructType

FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
#: Shorter payloads are always stored, even if an earlier record has the same.
SHORTEST_REVISITED = 100

#: Column of each header.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "X-Payload-Length",
}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_length long, payload binary"
_IN_BRACKETS = ("record_id", "refers_to")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def encode_record(row: dict, date: str) -> bytes:
    """One record; responses hold a compressed HTTP message, revisits no payload."""
    block = b""
    if row["record_type"] != "revisit":
        body = gzip.compress(row["payload"] or b"", compresslevel=1, mtime=0)
        block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: %d\r\n\r\n" % len(body) + body
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    for column, header in HEADERS.items():
        if (value := row.get(column)) is not None:
            # Characters that could end a header are percent-encoded.
            value = quote(str(value), safe="!#$%&'()*+,/:;=?@[]~-._")
            lines.append(f"{header}: <{value}>" if column in _IN_BRACKETS else f"{header}: {value}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """Headers of the next record or message, lower-cased; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    found = {"": line.decode("utf-8", "replace").strip()}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def decode_payload(block: bytes) -> bytes:
    """Body of an HTTP message, or the whole block where it is none."""
    if not block.startswith(b"HTTP/"):
        return block
    stream = io.BytesIO(block)
    encoding = (_headers(stream) or {}).get("content-encoding", "")
    body = stream.read()
    return zlib.decompress(body, wbits=47) if encoding.lower() in ("gzip", "deflate") else body


def read_records(stream: io.BufferedIOBase, columns: list[str], wanted: dict[str, set]) -> Iterator[dict]:
    """Records whose headers have wanted values; only these columns are filled."""
    while (headers := _headers(stream)) is not None:
        if not headers[""].startswith("WARC/"):
            raise ValueError(f"no WARC record starts with {headers['']!r}")
        row: dict = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
        for column in _IN_BRACKETS:
            row[column] = row[column] and row[column].strip("<>")
        row["payload_length"] = row["payload_length"] and int(row["payload_length"])
        size = int(headers["content-length"])
        if any(row[c] not in values for c, values in wanted.items()):
            stream.seek(size, io.SEEK_CUR)
            continue
        if "payload" not in columns or row["record_type"] == "revisit":
            stream.seek(size, io.SEEK_CUR)
            row["payload"] = None
        else:
            block = stream.read(size)
            if len(block) < size:
                raise ValueError("the file ends inside a record")
            row["payload"] = decode_payload(block)
        yield {c: row[c] for c in columns}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, folder: str):
        self.names, self.folder = schema.names, folder
        self.types = pa.schema([(f.name, pa.binary() if isinstance(f.dataType, BinaryType) else pa.int64() if isinstance(f.dataType, LongType) else pa.string()) for f in schema])
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                own = self.wanted.setdefault(f.attribute[0], values - {None})
                own &= values
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        store, path = _open(self.folder)
        infos = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(i.path) for i in infos if i.is_file and i.base_name.endswith((".warc", ".warc.gz")) and not i.base_name.startswith((".", "_"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        with _open(self.folder)[0].open_input_file(partition.path) as file:
            stream = io.BufferedReader(file, 1 << 20)
            rows, size = [], 0
            for row in read_records(gzip.GzipFile(fileobj=stream) if partition.path.endswith(".gz") else stream, self.names, self.wanted):
                rows.append(row)
                size += 200 + len(row.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.types)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, self.types)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write hidden files; only those of the attempts that count get their final names."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, path = _open(self.folder)
        store.create_dir(path, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, file = [], None
        try:
            for batch in iterator:
                for k in range(len(batch)):
                    if file is None:
                        names.append(f"{uuid.uuid4().hex}.warc")
                        file = store.open_output_stream(f"{path}/.{names[-1]}")
                    file.write(encode_record(batch.slice(k, 1).to_pylist()[0], date))
                    if file.tell() >= FILE_BYTES:
                        file.close()
                        file = None
        finally:
            if file is not None:
                file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, path = _open(self.folder)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{path}/.{name}", f"{path}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, path = _open(self.folder)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{path}/.{name}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode 'append'")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters pushed down to Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(pages: DataFrame) -> DataFrame:
    """Records of the format's schema for pages with ``page_id``, ``url`` and ``payload``.

    Of equal payloads of SHORTEST_REVISITED bytes or more, the one with the smallest
    ``page_id`` is stored and the others refer to it.  A null payload counts as empty.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    repeated = rows.where(F.col("size") >= SHORTEST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = F.coalesce(F.col("page_id") > F.col("first"), F.lit(False))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return rows.join(repeated, "digest", "left").select(
        name("page_id").alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisits, name("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.col("size").alias("payload_length"),
        F.when(~revisits, F.col("payload")).alias("payload"),
    )
