"""Write pages as WARC archives, and read archives back even when damaged.

Archives are ``.warc.gz`` files with one gzip member per record. Pages whose
payload equals that of another page become short revisit records.

The reader checks every record. Where a check fails it looks for the next gzip
member or version line that starts a valid record, goes on there, and reports
the bytes between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygrid.session import store

#: Shorter payloads are always written in full.
REVISIT_BYTES = 1000
#: Bounds the size of an archive, which is read by one task.
RECORDS_PER_FILE = 2000

_PAGE = "urn:page:"
_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
_STEP = 1 << 16

RECORD = (
    "archive string, offset long, size long, gap string, record_type string, page_id long, refers_to long, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member; a revisit leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <{_PAGE}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(head).encode() + _END + block + _END, 6, mtime=0)


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write every row of ``pages`` as one record under ``path``.

    Of rows with equal payloads of at least REVISIT_BYTES bytes, those with
    the largest id are responses and the others revisit it. Null payloads are
    written as empty ones and null ids stay null.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    shared = store(
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 AND original IS NOT NULL")
        .drop("n"),
        "shared-payloads",
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.pandas_udf("binary")
    def record(ids: pd.Series, urls: pd.Series, payloads: pd.Series, originals: pd.Series) -> pd.Series:
        out = []
        for page, url, payload, original in zip(ids, urls, payloads, originals):
            page, original = (None if pd.isna(x) else int(x) for x in (page, original))
            revisit = original is not None and page != original
            out.append(build_record(page, url, bytes(payload), original, revisit, date))
        return pd.Series(out)

    # Ids go as text, since pandas would round a long next to a null.
    records = rows.join(shared, "digest", "left").select(
        record(F.col("page_id").cast("string"), "url", "payload", F.col("original").cast("string")).cast("string")
    )
    # The text writer puts its separator after each row's bytes; an empty gzip
    # member keeps the file a valid archive.
    records.write.options(
        lineSep=gzip.compress(b"", mtime=0).decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def _inflate(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The gzip member at ``at`` and its end, or None if it is damaged."""
    reader, parts, here = zlib.decompressobj(31), [], at
    try:
        while not reader.eof and here < len(data):
            parts.append(reader.decompress(data[here : here + _STEP]))
            here += _STEP
    except zlib.error:
        return None
    return (b"".join(parts), min(here, len(data)) - len(reader.unused_data)) if reader.eof else None


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at ``at``, if all checks pass."""
    version = _VERSION.match(data, at)
    end = data.find(_END, at)
    if not version or end < 0:
        return None
    headers = {}
    for line in data[version.end() : end].decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not re.fullmatch("[0-9]+", size):
        return None
    start, stop = end + 4, end + 4 + int(size)
    block = data[start:stop]
    if data[stop : stop + 4] != _END:
        return None
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and len(digest) == 45 and digest[5:].lower() != hashlib.sha1(block).hexdigest():
        return None
    return headers, block, stop + 4


def _at(data: bytes, at: int) -> tuple[list[tuple[dict[str, str], bytes]], int] | None:
    """The valid records that start at ``at``, compressed or plain, and their end."""
    if data.startswith(_GZIP, at):
        member = _inflate(data, at)
        if member is None:
            return None
        text, end = member
        records, here = [], 0
        while here < len(text):
            record = _parse(text, here)
            if record is None:
                return None
            records.append(record[:2])
            here = record[2]
        return records, end
    record = _parse(data, at)
    return record and ([record[:2]], record[2])


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(offset, size, headers, block) of each record; headers are None and the
    block is empty for a gap."""
    at, gap = 0, None
    starts = re.compile(re.escape(_GZIP) + b"|" + _VERSION.pattern)
    while at < len(data):
        found = _at(data, at)
        if found is None:
            gap = at if gap is None else gap
            following = starts.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, b""
            gap = None
        records, end = found
        for headers, block in records:
            yield at, end - at, headers, block
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, b""


def _page(value: str | None) -> int | None:
    number = re.fullmatch(rf"<{_PAGE}(-?\d+)>", value or "")
    return int(number[1]) if number else None


def _row(archive: str, offset: int, size: int, headers: dict[str, str] | None, block: bytes) -> tuple:
    if headers is None:
        return archive, offset, size, "damaged", None, None, None, None, None, None, None
    http, _, payload = block.partition(_END)
    kind = headers.get("warc-type")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    if kind == "revisit":
        digest, count, payload = headers.get("warc-payload-digest", "").removeprefix("sha1:").lower(), int(length[1]) if length else None, None
    else:
        digest, count = hashlib.sha1(payload).hexdigest(), len(payload)
    return (
        archive, offset, size, None, kind, _page(headers.get("warc-record-id")), _page(headers.get("warc-refers-to")),
        headers.get("warc-target-uri"), digest, count, payload,
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``, and the gaps between them.

    A gap's row has only archive, offset, size and gap. ``payloads=False``
    leaves the column payload null, for callers that need only its digest.
    An empty archive gives no rows.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for found in salvage(bytes(content)):
                    row = _row(archive, *found)
                    rows.append(row if payloads else (*row[:-1], None))
                    held += len(found[3]) if payloads else 0
                    if len(rows) >= 1000 or held > 1 << 25:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(read, RECORD)
