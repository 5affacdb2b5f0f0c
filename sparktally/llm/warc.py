"""Web archives of Zstandard-compressed WARC records, written and read by Spark.

An archive begins with a skippable frame that holds the compression
dictionary. Then each record is a frame of its own, so that one record can be
read without the others. Between records Spark's text writer puts an empty
skippable frame, which readers pass over. The files are therefore valid
``.warc.zst`` archives on any file system that Spark can write to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.session import new_work_dir
from sparktally.sources.tables import read_table

_DICTIONARY = 0x184D2A5D
_SKIPPABLE = 0x184D2A50
#: An empty skippable frame as text: its magic number and a length of zero.
_BETWEEN = struct.pack("<II", _SKIPPABLE, 0).decode("ascii")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id long, record_type string, url string, payload_digest string, payload_bytes long, "
           "refers_to long, payload binary")


class BadArchive(ValueError):
    """An archive's frames, headers or lengths contradict each other."""


def record(record_id, url: str | None, payload: bytes, digest: bytes, refers_to, date: str) -> bytes:
    """A response record, or a revisit record where ``refers_to`` names the record with the same payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{'' if record_id is None else record_id}>"),
        ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None), ("WARC-Profile", _PROFILE if revisit else None),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise BadArchive(f"expected {first!r}, found {lines[0][:40]!r}")
    return {k.decode().lower(): v.decode() for k, _, v in (line.partition(b": ") for line in lines[1:])}


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(data: bytes) -> tuple:
    """The columns of :data:`RECORDS`; raises :class:`BadArchive` where a length or digest does not hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head, b"WARC/1.")
    size = int(warc["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise BadArchive(f"{warc.get('warc-record-id')}: content length {size} does not fit its frame")
    http_head, _, payload = rest[:size].partition(b"\r\n\r\n")
    payload_bytes, kind = int(_fields(http_head, b"HTTP/")["content-length"]), warc["warc-type"]
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != payload_bytes or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise BadArchive(f"{warc.get('warc-record-id')}: the payload does not match its length or digest")
    return (_page(warc["warc-record-id"]), kind, warc.get("warc-target-uri"), digest, payload_bytes,
            _page(warc.get("warc-refers-to")), payload if kind == "response" else None)


def frame_end(data: bytes, at: int) -> int:
    """Where the Zstandard frame that begins at ``at`` ends, by its block headers."""
    import zstandard

    head = data[at:at + 18]
    checksum = zstandard.get_frame_parameters(head).has_checksum
    at += zstandard.frame_header_size(head)
    last = False
    while not last:
        if at + 3 > len(data):
            raise BadArchive("the archive ends within a record")
        header = int.from_bytes(data[at:at + 3], "little")
        last = header & 1
        at += 3 + (1 if header >> 1 & 3 == 1 else header >> 3)
    at += 4 * checksum
    if at > len(data):
        raise BadArchive("the archive ends within a record")
    return at


def frames(data: bytes) -> Iterator[bytes]:
    """The decompressed records of an archive, one frame at a time."""
    import zstandard

    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if at + 8 > len(data):
            raise BadArchive("the archive ends within a frame header")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == _SKIPPABLE:
            if magic == _DICTIONARY and at == 0:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
            at += 8 + size
            continue
        end = frame_end(data, at)
        yield reader.decompress(data[at:end])
        at = end


def train_dictionary(pages: DataFrame, html_col: str, sample: int, size: int = 32_768) -> bytes:
    """A compression dictionary from up to ``sample`` pages; empty where they are too few to learn from."""
    import zstandard

    rows = pages.filter(F.octet_length(html_col).between(64, 100_000)).select(html_col).limit(sample).collect()
    try:
        return zstandard.train_dictionary(size, [r[0].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def first_of_equal_payloads(pages: DataFrame, id_col: str, html_col: str, least_bytes: int) -> DataFrame:
    """``id, digest, refers_to`` of every row whose payload a row with a larger id holds too."""
    keys = pages.select(F.col(id_col).alias("id"), F.coalesce(html_col, F.lit("")).alias("html"))
    keys = keys.filter(F.octet_length("html") >= least_bytes).select("id", F.unhex(F.sha1("html")).alias("digest"))
    largest = keys.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return keys.join(largest, "digest").filter("id < refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, dictionary_sample: int = 500) -> None:
    """Write every row of ``pages`` as a record to archives in the new folder ``path``.

    The payload is ``html_col`` in UTF-8, empty for null. Of rows with equal
    payloads of at least ``least_bytes`` the one with the largest id becomes
    a response record and the others revisit it. ``dictionary_sample`` bounds
    the pages from which the compression dictionary is trained.
    """
    dictionary = train_dictionary(pages, html_col, dictionary_sample)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    rows = rows.join(first_of_equal_payloads(pages, id_col, html_col, least_bytes), ["id", "digest"], "left")

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        known = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        writer = zstandard.ZstdCompressor(level=3, write_checksum=True, **known)
        if dictionary:
            yield pd.DataFrame({"frame": [struct.pack("<II", _DICTIONARY, len(dictionary)) + dictionary]})
        for b in batches:
            refers = [None if pd.isna(r) else int(r) for r in b["refers_to"]]
            ids = [None if pd.isna(i) else int(i) for i in b["id"]]
            yield pd.DataFrame({"frame": [
                writer.compress(record(i, u, h.encode(), d, r, date))
                for i, u, h, d, r in zip(ids, b["url"], b["html"], b["digest"], refers, strict=True)]})

    archived = rows.mapInPandas(compress, "frame binary")
    archived.select(F.col("frame").cast("string")).write.option("lineSep", _BETWEEN).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with the columns of :data:`RECORDS`.

    ``payload`` is null for revisit records, whose length and digest are those
    of the payload they refer to. Damaged archives raise :class:`BadArchive`.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for b in batches:
            for content in b["content"]:
                rows = []
                for data in frames(content):
                    rows.append(parse_record(data))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names, dtype="object")
                        rows = []
                yield pd.DataFrame(rows, columns=names, dtype="object")

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(parse, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back from them."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
