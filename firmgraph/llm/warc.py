"""Write pages into WARC archives and read archives back in splits.

Every record is a gzip member of its own. A reading task takes a byte range, looks for the
gzip magic and accepts a place only if a WARC header unpacks from it. It owns the records
that begin in its range and reads the last one to its end, wherever that lies.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from .common import corpus_table, stored

#: Payloads with fewer bytes are stored again rather than referred to.
REFER_FROM = 100
#: Bytes of an archive that one task reads.
SPLIT_BYTES = 32 << 20
BLOCK = 1 << 18

MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary, archive string, offset long")


def _open_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system that holds a path or URI, and the path in it."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: the whole response, or for a revisit its HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if refers_to else http + payload
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{record_id}>",
            "WARC-Date": date, "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
            "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Refers-To": refers_to and f"<urn:page:{refers_to}>",
            "WARC-Profile": refers_to and SAME_PAYLOAD, "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(content))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + content + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", level: int = 4) -> DataFrame:
    """Archive every page below ``folder`` (a URI that executors can write to): (archive, bytes, records).

    Of pages with one payload of at least ``REFER_FROM`` bytes, the smallest id is stored and the
    others refer to it. Null payloads are empty; rows without an id are stored whole. Each task
    attempt writes a file of its own, and only files of attempts that ended well are returned.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    large = rows.filter((F.length("payload") >= REFER_FROM) & F.col("id").isNotNull()).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(first, "digest").filter("id != refers_to").select("id", "digest", "refers_to").distinct()
    rows = rows.join(stored(revisits, "revisits"), ["id", "digest"], "left") \
        .select(F.col("id").cast("string").alias("id"), "url", "payload", "digest",
                F.col("refers_to").cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open_store(folder)
        store.create_dir(base, recursive=True)
        name, size, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                pack = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = pack.compress(_record(row.id or "", row.url, row.payload, row.digest, row.refers_to, date))
                member += pack.flush()
                out.write(member)
                size, records = size + len(member), records + 1
        if out:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    return stored(rows.mapInPandas(write, "archive string, bytes long, records long"), "archives")


class _Bytes:
    """An archive read block by block from any place."""

    def __init__(self, uri: str):
        store, path = _open_store(uri)
        self.file = store.open_input_file(path)

    def find_member(self, start: int, end: int) -> int | None:
        """First place in [start, end) where a gzip member with a WARC record begins."""
        held = b""
        while start < end:
            self.file.seek(start)
            held = self.file.read(BLOCK + len(MAGIC) - 1)
            at = held.find(MAGIC)
            while at >= 0 and start + at < end:
                if self._is_record(start + at):
                    return start + at
                at = held.find(MAGIC, at + 1)
            if len(held) <= BLOCK:
                return None
            start += BLOCK
        return None

    def _is_record(self, at: int) -> bool:
        self.file.seek(at)
        try:
            return zlib.decompressobj(31).decompress(self.file.read(4096), 7) == b"WARC/1."
        except zlib.error:
            return False

    def member(self, at: int) -> tuple[bytes, int]:
        """The unpacked member that begins at ``at``, and the place behind it."""
        self.file.seek(at)
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof and (block := self.file.read(BLOCK)):
            parts.append(unpack.decompress(block))
        if not unpack.eof:
            raise ValueError(f"the archive ends within the record at {at}")
        return b"".join(parts), self.file.tell() - len(unpack.unused_data)


def _parse(record: bytes) -> tuple | None:
    """The fields of RECORD_SCHEMA up to the payload; None for records that are not pages."""
    head, _, content = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    fields = {name.strip(): value.strip() for name, _, value in lines}
    kind = fields.get("WARC-Type")
    if kind not in ("response", "revisit"):
        return None
    http, _, body = content[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?im)^content-length: *(\d+)", http)
    page = lambda name: (fields.get(name) or "").removeprefix("<urn:page:").removesuffix(">") or None
    if kind == "response":
        return (page("WARC-Record-ID"), kind, fields.get("WARC-Target-URI"), None, len(body),
                hashlib.sha256(body).hexdigest(), body)
    return (page("WARC-Record-ID"), kind, fields.get("WARC-Target-URI"), page("WARC-Refers-To"),
            int(size[1]) if size else None, fields.get("WARC-Payload-Digest", "").rpartition(":")[2], None)


def read_archives(archives: DataFrame, *, payloads: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All page records of the archives (archive, bytes): see RECORD_SCHEMA.

    Digests of responses are computed from what was read. A revisit has no payload, but the size
    and digest of the one it refers to. With ``payloads`` off, that column stays null. Other
    kinds of records are skipped; an archive that ends within a record is an error.
    """
    splits = archives.select("archive", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start"))
    count = max(1, splits.count())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for split in batch.itertuples(index=False):
                source, rows, held = _Bytes(split.archive), [], 0
                end = min(split.start + split_bytes, split.bytes)
                at = source.find_member(split.start, end)
                while at is not None and at < end:
                    record, after = source.member(at)
                    if (fields := _parse(record)) is not None:
                        rows.append((*fields[:-1], fields[-1] if payloads else None, split.archive, at))
                        held += len(record) if payloads else 0
                    at = after if after >= end or source._is_record(after) else source.find_member(after, end)
                    if len(rows) >= 5000 or held > 16 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return splits.repartition(min(count, 10_000), "archive", "start").mapInPandas(read, RECORD_SCHEMA)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    archives = write_archives(corpus_table(spark, folder, "pages"), new_run_folder(spark, "warc"))
    return read_archives(archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
