"""WARC archives: a Spark data source for reading, and a writer.

Reading plans one partition per group of files.  Each record's header is
parsed first; filters on record type and header columns are pushed into the
reader, and the payload of a record that fails them, or whose ``payload``
column isn't asked for, is passed over without being decoded.

Writing uses Spark's text sink with the record separator that the format
prescribes, so archives can go to any store that Spark writes to.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlog.session import ship_package

COLUMNS = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
           "date string, payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "date": "warc-date"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str, columns: str = COLUMNS) -> DataFrame:
    """The records under ``path``; ``columns`` is any subset of ``COLUMNS``.

    ``payload`` is the content without protocol headers: empty for a revisit,
    whose ``payload_bytes`` still tells the length of the full payload.
    Paths may be local or lead to any store that Arrow reads, such as HDFS or
    S3 (``s3a://`` too).  Files ending in ``.gz`` are decompressed.  A cut-off record raises an error.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality and membership tests on header columns."""
        for f in filters:
            name = ".".join(f.attribute) if isinstance(f, (EqualTo, In)) else None
            if name not in HEADERS:
                yield f
                continue
            values = set(f.value) if isinstance(f, In) else {f.value}
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(store_uri(self.path))
        found = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True))
                 if f.is_file and f.base_name[0] not in "_."]
        groups, size = [], 0
        for f in sorted(found, key=lambda f: f.path):
            if not groups or size + f.size > PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(store_uri(self.path))
        schema, rows, size = to_arrow_schema(self.schema), [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = io.BufferedReader(raw, 1 << 20)
                for row in self._records(gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream):
                    rows.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        names = set(self.schema.names)
        while (version := stream.readline()):
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {version[:40]!r}")
            head, _ = _header(stream)
            left = int(head["content-length"])
            row = {name: head.get(key) for name, key in HEADERS.items()}
            if all(row[name] in values for name, values in self.wanted.items()):
                if names & {"payload", "payload_bytes"}:
                    row["payload_bytes"] = left
                    if head.get("content-type", "").startswith("application/http"):
                        left, row["payload_bytes"] = _skip_protocol(stream, left)
                    if "payload" in names:
                        row["payload"] = stream.read(left)
                        if len(row["payload"]) < left:
                            raise ValueError(f"record {row['record_id']} is cut off")
                        left = 0
                yield {name: row[name] for name in self.schema.names}
            stream.seek(left, io.SEEK_CUR)


def store_uri(path: str) -> str:
    """``path`` with the scheme by which Arrow knows its store; Spark's names for S3 differ."""
    return re.sub("^s3[an]://", "s3://", path)


def _header(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, and the bytes read."""
    fields, size = {}, 0
    while True:
        line = stream.readline()
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()


def _skip_protocol(stream: io.BufferedIOBase, left: int) -> tuple[int, int]:
    """Pass the HTTP header of a block of ``left`` bytes; the bytes after it, and the payload's full length."""
    size = len(stream.readline())
    fields, more = _header(stream)
    left -= size + more
    return left, int(fields.get("content-length", left))


def write_warc(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
               date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0, compression: str = "gzip") -> None:
    """Write one WARC record per row of ``pages`` into the new folder ``path``.

    Among rows with equal payloads of at least ``revisit_from_bytes`` bytes,
    the one with the largest id becomes a response record; the others are
    revisit records that refer to it and hold no payload.  A null payload is
    empty.  A row without an id is written with an empty one; it refers to
    an equal payload if one has an id, and is a response otherwise.  Line
    breaks in URLs are written as spaces.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    copies = rows.where(F.col("size") >= revisit_from_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select(F.col("digest").alias("same"), "first")
    marked = rows.join(copies, (rows.digest == copies.same) & (rows.size >= revisit_from_bytes), "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    marked.select(_record(revisit, date)).write.option("lineSep", "\r\n\r\n").option("compression", compression).text(path)


def _record(revisit: Column, date: str) -> Column:
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("id"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " "), F.lit("\r\n")), F.lit("")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"), F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\n"))).otherwise(""),
        F.lit(f"WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def base32(digest: Column) -> Column:
    """Bare upper-case base32 of a SHA-1 given as 40 hex digits."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.conv(F.substring(digest, 1 + 10 * g, 10), 16, 10).cast("long") for g in range(4)]
    return F.concat(*[F.substring(F.lit(letters), (F.shiftright(g, 35 - 5 * i).bitwiseAND(31) + 1).cast("int"), F.lit(1))
                      for g in groups for i in range(8)])
