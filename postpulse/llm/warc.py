"""Read and write WARC archives of web pages.

``read_warc`` is a Spark data source. Files are planned into partitions of
similar size; conditions on the record type and other headers reach the reader,
which parses headers first and does not decompress the payload of records that
the conditions exclude.
"""

from __future__ import annotations

import base64
import struct
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from postpulse.llm.tables import map_texts, stored
from postpulse.llm.token_files import file_system
from postpulse.session import run_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are stored in full each time.
REVISIT_BYTES = 1000
PARTITION_BYTES = 128 * 2**20
HEAD_BYTES = 4096
#: Columns of the data source that come from WARC headers.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
    "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to", "content_type": "content-type",
}
SCHEMA = ", ".join(f"{column} string" for column in HEADERS) + ", payload_bytes long, payload binary"


def record(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member of its own, whose extra field tells its compressed and full length."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    content = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(5, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    extra = struct.pack("<2sHII", b"sl", 8, len(body) + 32, len(content))
    head = struct.pack("<4BI2BH", 0x1F, 0x8B, 8, 4, 0, 0, 255, len(extra)) + extra
    return head + body + struct.pack("<II", zlib.crc32(content), len(content))


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, original: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that refers to the response with the same payload."""
    headers = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = " ".join(url.split())
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": REVISIT_PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(headers, http + payload if original is None else http)


def write_pages(pages: DataFrame, folder: str) -> int:
    """Write a record for each row of page_id, url, html to gzipped archives in ``folder``; returns their number.

    Of pages with equal payloads of at least 1000 bytes, that with the largest
    page_id is stored and the others refer to it. A null html is an empty
    payload; a page without an id is always stored. A task that runs again
    replaces its own file.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"), F.unhex(F.sha1(html)).alias("digest"))
    digests = stored(pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("page_id", "digest"), "page_digests")
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
    originals = stored(originals.where("pages > 1").drop("pages"), "repeated_payloads")
    revisits = stored(digests.join(originals, "digest").where("page_id != original").distinct(), "revisits")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        name, written = f"{root}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        out = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    system.create_dir(root, recursive=True)
                    attempt = f"{root}/_{TaskContext.get().taskAttemptId()}.part"
                    out = system.open_output_stream(attempt, compression=None)
                ids = [None if pd.isna(x) else int(x) for x in (row.page_id, row.original)]
                url = row.url if isinstance(row.url, str) else None
                out.write(page_record(ids[0], url, row.payload, row.digest, ids[1], date))
                written += 1
        if out is not None:
            out.close()
            system.move(attempt, name)
        yield pd.DataFrame({"records": [written]})

    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "original")
    return map_texts(rows, write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


class Archives(InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


class WarcSource(DataSource):
    """Spark's data source ``warc``. Options: path; payload=false leaves all payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payloads: bool):
        self.folder, self.payloads = folder, payloads
        self.wanted: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep equality conditions on header columns; Spark applies the others."""
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, EqualTo | In) else None
            if column in HEADERS:
                values = condition.value if isinstance(condition, In) else [condition.value]
                self.wanted.append((column, set(values)))
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, root = file_system(self.folder)
        found = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        parts, room = [], 0
        for file in sorted((f for f in found if f.is_file and not f.base_name.startswith(("_", "."))), key=lambda f: f.path):
            if not parts or room < file.size:
                parts.append(Archives([]))
                room = PARTITION_BYTES
            parts[-1].files.append(file.path)
            room -= file.size
        return parts or [Archives([])]

    def read(self, partition: Archives) -> Iterator[tuple]:
        system, _ = file_system(self.folder)
        for path in partition.files:
            with system.open_input_file(path) as source:
                for member in _members(source):
                    row = self._row(member)
                    if row is not None:
                        yield row

    def _row(self, member: Member) -> tuple | None:
        head, _, rest = member.until(b"\r\n\r\n").partition(b"\r\n\r\n")
        headers = _headers(head)
        row = {column: headers.get(header) for column, header in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        if row["payload_digest"] and row["payload_digest"].startswith("sha1:") and len(row["payload_digest"]) == 37:
            row["payload_digest"] = base64.b32decode(row["payload_digest"][5:]).hex()
        if any(row[column] not in values for column, values in self.wanted):
            return None
        length = int(headers.get("content-length", 0))
        if (row["content_type"] or "").startswith("application/http"):
            if b"\r\n\r\n" not in rest:
                rest = member.until(b"\r\n\r\n", len(head) + 4)[len(head) + 4 :]
            http = rest.partition(b"\r\n\r\n")[0]
            length, skip = length - len(http) - 4, len(http) + 4
            size = int(_headers(http).get("content-length", length))
        else:
            size, skip = length, 0
        payload = None
        if self.payloads and row["record_type"] != "revisit":
            start = len(head) + 4 + skip
            payload = member.all()[start : start + length]
            size = len(payload)
        return (*row.values(), size, payload)


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class Member:
    """A gzip member that is decompressed only as far as it is asked for."""

    def __init__(self, source, start: int, length: int | None):
        self.source, self.position, self.left = source, start, length
        self.unpacker, self.content = zlib.decompressobj(31), b""

    def _more(self, most: int = 0) -> bool:
        """Decompress a further part; False at the member's end."""
        if self.unpacker.eof:
            return False
        data = self.unpacker.unconsumed_tail
        if not data:
            self.source.seek(self.position)
            data = self.source.read(HEAD_BYTES if most else 2**20)
            self.position += len(data)
            if not data:
                raise EOFError("a record ends before its time")
        self.content += self.unpacker.decompress(data, most)
        return True

    def until(self, mark: bytes, start: int = 0) -> bytes:
        while self.content.find(mark, start) < 0 and self._more(HEAD_BYTES):
            pass
        return self.content

    def all(self) -> bytes:
        while self._more():
            pass
        return self.content

    def end(self) -> int:
        """Where the next member starts; members without the length field are decompressed to find out."""
        if self.left is not None:
            return self.left
        while self._more():
            pass
        return self.position - len(self.unpacker.unused_data)


def _members(source) -> Iterator[Member]:
    position, size = 0, source.size()
    while position < size:
        source.seek(position)
        head = source.read(24)
        told = len(head) == 24 and head[3] & 4 and head[12:16] == b"sl\x08\0"
        member = Member(source, position, position + struct.unpack("<I", head[16:20])[0] if told else None)
        yield member
        position = member.end()


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``: header columns, payload_bytes and payload (null for revisits)."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    folder = run_folder(spark, "archives")
    write_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page = lambda column: F.expr(f"try_cast(substring_index({column}, ':', -1) AS BIGINT)")
    return read_warc(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"),
    )
