"""Web archives: written and read as WARC records, one gzip member each.

The reader goes through an archive once, from the first byte on: it inflates
piece by piece, takes as many bytes as each record's content length says, and
compares the payload with its digest. Pages whose payload of ``SHARED_FROM``
bytes or more equals another's are stored once, by the largest page id; the
others refer to it.

Null pages have an empty payload. Rows without an id are archived too and read
back without one. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

SHARED_FROM = 1000
CHUNK = 1 << 16
FILE_RECORDS = 5_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """What follows the HTTP headers of the block."""
        return self.block.partition(b"\r\n\r\n")[2]


def inflated(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Inflate gzip members one after another: (bytes, whether a member ends)."""
    member = None
    for chunk in chunks:
        while chunk:
            if member is None:
                chunk = chunk.lstrip(b"\0")  # padding between members
                if not chunk:
                    break
                member = zlib.decompressobj(31)
            data = member.decompress(chunk, CHUNK)
            chunk = member.unused_data if member.eof else member.unconsumed_tail
            yield data, member.eof
            if member.eof:
                member = None
            elif not chunk:
                while more := member.decompress(b"", CHUNK):
                    yield more, member.eof
                if member.eof:
                    chunk, member = member.unused_data, None
    if member is not None:
        raise ValueError("the archive ends within a record")


def read_records(chunks: Iterable[bytes]) -> Iterator[Record]:
    """The records of an archive, in order. Raises if one is damaged."""
    parts: list[bytes] = []
    for data, ends in inflated(chunks):
        parts.append(data)
        if not ends:
            continue
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        parts = []
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        if not version.startswith("WARC/") or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is not framed by its content length")
        record = Record(headers, rest[:size])
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != digest(record.payload):
            raise ValueError(f"record {headers.get('WARC-Record-ID')} does not match its digest")
        yield record


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def page_of(record: str) -> int | None:
    number = record.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """A page as one gzip member; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page),
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": digest(payload),
        **({"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives, several in ``folder``.

    Spark's text writer stores the members, so any file system that Spark
    reaches will do. It ends each row with a zero byte; a member smaller than
    16 MB ends with one anyway, which is left out of the row, and readers skip
    the one that follows a larger member.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= SHARED_FROM).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "original")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for page, url, payload, original in zip(*(c.to_pylist() for c in batch.columns)):
                member = page_record(page, url, payload, original, original is not None and page != original)
                members.append(member[:-1] if member[-1] == 0 else member)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    members = rows.mapInArrow(packed, "value binary").select(F.col("value").cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``. A revisit has no payload, so
    its size comes from the HTTP headers that it keeps."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = memoryview(content.as_buffer())
                rows = []
                for record in read_records(bytes(data[i : i + CHUNK]) for i in range(0, len(data), CHUNK)):
                    h = record.headers
                    length = int(record.block.partition(b"\r\n\r\n")[0].rpartition(b"Content-Length: ")[2])
                    sha1 = base64.b32decode(h["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((page_of(h["WARC-Record-ID"]), length, sha1, h["WARC-Type"], page_of(h["WARC-Refers-To"]) if "WARC-Refers-To" in h else None))
                if rows:
                    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [x.split()[0] for x in RECORD.split(", ")])

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and read the archives back."""
    folder = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder)
