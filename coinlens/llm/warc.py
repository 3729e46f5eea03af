"""WARC archives: writing pages, and reading archives back even where they are damaged.

Each page is one record in a gzip member of its own, as crawlers write them. Of pages with
equal content of some length, one record holds the content and the others refer to it. The
reader checks lengths, checksums and digests. Where a check fails it searches for the next
gzip member or version line that begins a valid record, reports the bytes in between as a
gap, and goes on. A member may hold many records, up to the whole archive: the search then goes
on in its unpacked content. Of a damaged member, those records count that their own digest
confirms. What stands behind a break in the compressed stream can't be unpacked and is lost.

A null page is an empty one. Repeated rows are repeated records. A page without an id is
written like the others, but no record refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.staging import staged, table
from coinlens.llm.text import utf8
from coinlens.session import new_workspace

# Shorter contents are stored every time.
MIN_SHARED_BYTES = 1000
# Keeps archives to some ten MB, since a reader's task takes a whole archive.
RECORDS_PER_ARCHIVE = 5_000

_ID = "urn:page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_SHARED_ZERO = "\x00"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


def _sha1(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit without content if ``refers_to`` names a page."""
    block = _HTTP + (payload if refers_to is None else b"")
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": _sha1(payload),
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _END


def member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends with a zero byte.

    A member ends with its length, lowest byte first, so only one of 16 MB or more can end
    otherwise; an empty member after it adds the zero.
    """
    packed = zlib.compress(data, wbits=31)
    return packed if packed.endswith(b"\x00") else packed + zlib.compress(b"", wbits=31)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``path``."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = utf8("html")
    sums = staged(pages.where(F.length(payload) >= MIN_SHARED_BYTES)
                  .select("page_id", F.sha2(payload, 256).alias("sum")), "warc-sums")
    shared = sums.groupBy("sum").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("n > 1 and response is not null").drop("n")
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("sum")).join(shared, "sum", "left")
    same = F.col("page_id").eqNullSafe(F.col("response"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [member(record(*[value.as_py() for value in page], date))[:-1]
                      for page in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])

    packed = rows.select("page_id", "url", "payload", F.when(~same, F.col("response"))
                         .alias("refers_to")).mapInArrow(pack, "value binary")
    # The text writer takes any bytes and ends each row with the zero that ends each member.
    (packed.select(F.col("value").cast("string")).write.option("lineSep", _SHARED_ZERO)
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path))


def _digest(value: str) -> tuple[str, bytes]:
    """Algorithm and value of a digest, written in base 32 or 16; no value if it is neither."""
    name, _, code = value.partition(":")
    name = name.lower().replace("-", "")
    if name in _DIGESTS and len(code) == 2 * hashlib.new(name).digest_size:
        read = bytes.fromhex
    else:
        read, code = base64.b32decode, code.rstrip("=") + "=" * (-len(code.rstrip("=")) % 8)
    try:
        return name, read(code)
    except ValueError:
        return name, b""


def _unpack(data: memoryview, at: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``at``, and what is wrong with it. A member that
    breaks off ends at the break; its content is what stands before."""
    reader, parts = zlib.decompressobj(wbits=31), []
    while not reader.eof:
        if at >= len(data):
            return b"".join(parts), at, "gzip member is cut off"
        piece, before = data[at:at + 65536], reader.copy()
        try:
            parts.append(reader.decompress(piece))
        except zlib.error as error:
            # Byte by byte, all that can still be unpacked comes out.
            for i in range(len(piece)):
                try:
                    parts.append(before.decompress(piece[i:i + 1]))
                except zlib.error:
                    break
            # Only the length follows a wrong checksum.
            end = min(at + i + 5, len(data)) if "data check" in str(error) else at + i
            return b"".join(parts), end, f"gzip member is damaged ({error})"
        at += len(piece)
    return b"".join(parts), at - len(reader.unused_data), None


def _record(data: bytes, at: int, confirmed: bool = False) -> tuple[dict, int]:
    """The record at ``at`` and its end; if ``confirmed``, only one with a digest."""
    head_end = data.find(_END, at)
    if data[at:at + len(_VERSION)] != _VERSION or head_end < 0:
        raise ValueError("no record begins here")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("record has no length")
    start = head_end + len(_END)
    end = start + int(fields["content-length"])
    block = data[start:end]
    if data[end:end + len(_END)] != _END:
        raise ValueError("record does not end where it should")
    name, digest = _digest(fields.get("warc-block-digest", ""))
    known = name in _DIGESTS
    if known and digest != hashlib.new(name, block).digest():
        raise ValueError("content differs from its digest")
    if confirmed and not known:
        raise ValueError("no digest confirms the record")
    payload = block.partition(_END)[2] if "http" in fields.get("content-type", "") else block
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if revisit else payload, "payload_bytes": None if revisit else len(payload),
        "payload_digest": (_digest(fields.get("warc-payload-digest", ""))[1].hex() or None) if revisit
        else hashlib.sha1(payload).hexdigest(),
    }, end + len(_END)


def _records(content: bytes, confirmed: bool) -> Iterator[tuple[int, int, str | None, dict]]:
    """(start, end, error, record) for each record and each gap of unpacked content."""
    at, gap, error = 0, None, None
    while at < len(content):
        try:
            found, end = _record(content, at, confirmed)
        except ValueError as problem:
            if gap is None:
                gap, error = at, str(problem)
            place = content.find(_VERSION, at + 1)
            at = len(content) if place < 0 else place
            continue
        if gap is not None:
            yield gap, at, error, {}
            gap = None
        yield at, end, None, found
        at = end
    if gap is not None:
        yield gap, at, error, {}


def _member(data: memoryview, at: int) -> tuple[list[tuple[str | None, dict]], int]:
    """(error, record) for the records and gaps of the gzip member at ``at``, and its end. A
    member that breaks off ends with its last whole record."""
    content, end, damage = _unpack(data, at)
    found = list(_records(content, damage is not None))
    last = max((stop for _, stop, error, _ in found if error is None), default=0)
    if not last and (found or damage):
        raise ValueError(damage or found[0][2])
    if damage and "data check" not in damage:
        found = [part for part in found if part[1] <= last]
        reader = zlib.decompressobj(wbits=31)
        reader.decompress(data[at:end], last)
        end -= len(reader.unconsumed_tail)
    return [(error and f"{error} (bytes {start} to {stop} of the member's content)", one)
            for start, stop, error, one in found], end


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict]]:
    """(start, end, error, record) for each record and each gap of an archive, in order.

    What lies in one gzip member has the place of the member.
    """
    view, at, gap, error = memoryview(data), 0, None, None
    following: dict[bytes, int] = {}
    while at < len(data):
        try:
            if data[at:at + len(_MEMBER)] == _MEMBER:
                found, end = _member(view, at)
            else:
                one, end = _record(data, at)
                found = [(None, one)]
        except ValueError as problem:
            if gap is None:
                gap, error = at, str(problem)
            for mark in (_MEMBER, _VERSION):
                if following.get(mark, 0) <= at:
                    place = data.find(mark, at + 1)
                    following[mark] = len(data) if place < 0 else place
            at = min(following.values())
            continue
        if gap is not None:
            yield gap, at, error, {}
            gap = None
        for problem, one in found:
            yield at, end, problem, one
        at = end
    if gap is not None:
        yield gap, at, error, {}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records and gaps of the archives in ``path``, compressed or not.

    archive, start and end say where each lies. A gap has an error, and nothing else.
    """
    schema = pa.schema([
        ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("error", pa.string()),
        ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for start, end, error, found in salvage(content.as_py()):
                    rows.append({"archive": archive.as_py(), "start": start, "end": end,
                                 "error": error, **found})
                    if payloads:
                        held += found.get("payload_bytes") or 0
                    else:
                        rows[-1]["payload"] = None
                    if held > 1 << 22 or len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(
        read, "archive string, start long, end long, error string, record_id string, "
        "record_type string, url string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into archives, read them back and describe each page's record."""
    path = new_workspace(spark, "warc")
    write_archives(table(spark, data_dir, "pages"), path)
    found = staged(read_archives(spark, path, payloads=False).where("error is null"), "warc-records")
    originals = found.where("record_type = 'response'").select(
        F.col("record_id").alias("original"), F.col("payload_bytes").alias("original_bytes")).distinct()
    referred = found.join(originals, F.when(F.col("record_type") == "revisit", F.col("refers_to"))
                          == F.col("original"), "left")

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(_ID) + 1}) as long)")

    return referred.select(
        page("record_id").alias("page_id"),
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", page("refers_to").alias("refers_to"))
