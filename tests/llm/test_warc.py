import base64
import hashlib
import random
import zlib

import pytest

from coinlens.llm.warc import archived_pages, member, read_archives, record, salvage, write_archives
from tests.llm.texts import save

DATE = "2024-01-01T00:00:00Z"
SCHEMA = "page_id long, url string, html string"
BIG = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
ROWS = [(1, "http://a", "short"), (2, "http://b", "short"), (3, "http://c", BIG), (4, None, BIG),
        (9, "http://d\r\nX: y", BIG), (5, "http://e", None), (6, None, ""), (7, "u", "\x00" * 5000),
        (8, "u", "x" * 999), (10, "u", "x" * 999), (None, "u", BIG), (3, "http://c", BIG)]


def test_pages_come_back(spark, tmp_path):
    folder = save(spark.createDataFrame(ROWS, SCHEMA), tmp_path, "pages")
    found = sorted((tuple(r) for r in archived_pages(spark, folder).collect()), key=str)
    expected = []
    for page, _, html in ROWS:
        data = (html or "").encode()
        refers_to = 9 if html == BIG and page != 9 else None
        expected.append((page, len(data), hashlib.sha1(data).hexdigest(),
                         "revisit" if refers_to else "response", refers_to))
    assert found == sorted(expected, key=str)


def test_contents_come_back(spark, tmp_path):
    rows = [r for r in ROWS if r[0] in (1, 5, 7, 9)]
    write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/archives")
    found = {r["record_id"]: bytes(r["payload"]) for r in
             read_archives(spark, f"{tmp_path}/archives").collect()}
    assert found == {f"urn:page:{i}": (html or "").encode() for i, _, html in rows}


def archive(packed: bool) -> list[bytes]:
    records = [record(i, "http://a", f"page {i} ".encode() * 50, None, DATE) for i in range(5)]
    return [member(r) for r in records] if packed else records


@pytest.mark.parametrize("packed", [True, False])
@pytest.mark.parametrize("damage", ["flip", "cut", "junk", "lost start", "cut end"])
def test_records_around_damage_are_recovered(packed, damage):
    """The archives are damaged on purpose."""
    parts = archive(packed)
    middle = len(parts[2]) // 2
    lost = {2}
    if damage == "flip":
        parts[2] = parts[2][:middle] + bytes([parts[2][middle] ^ 0xFF]) + parts[2][middle + 1:]
    elif damage == "cut":
        parts[2] = parts[2][:middle]
    elif damage == "junk":
        parts[2], lost = parts[2] + b"\x1f\x8b\x08 WARC/1. junk", set()
    elif damage == "lost start":
        parts[0], lost = parts[0][5:], {0}
    else:
        parts[4], lost = parts[4][:middle], {4}
    found = list(salvage(b"".join(parts)))
    kept = {int(r["record_id"].removeprefix("urn:page:")) for _, _, error, r in found if not error}
    assert kept == set(range(5)) - lost
    assert sum(1 for _, _, error, _ in found if error) == 1
    spans = [(start, end) for start, end, _, _ in found]
    assert spans[0][0] == 0 and spans[-1][1] == len(b"".join(parts))
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("damage", ["content", "checksum", "stream", "cut"])
def test_records_of_one_member_are_recovered(damage):
    """The archives are damaged on purpose."""
    draw = random.Random(3)
    records = [record(i, "http://a", draw.randbytes(3000).hex().encode(), None, DATE) for i in range(5)]
    whole = b"".join(records)
    middle = len(records[0]) * 2 + 1000
    spoilt = whole[:middle] + bytes([whole[middle] ^ 0xFF]) + whole[middle + 1:]
    packed = member(whole)
    kept = {0, 1, 3, 4}
    if damage == "content":
        packed = member(spoilt)
    elif damage == "checksum":
        packed = member(spoilt)[:-8] + packed[-8:]
    else:
        # The stream breaks off at the header of a block.
        packer = zlib.compressobj(wbits=31)
        first = packer.compress(whole[:middle]) + packer.flush(zlib.Z_FULL_FLUSH)
        rest = packer.compress(whole[middle:]) + packer.flush()
        packed, kept = first + (b"\xff" + rest[1:] if damage == "stream" else b""), {0, 1}
    found = list(salvage(packed + member(record(5, "http://a", b"next", None, DATE))))
    read = {int(r["record_id"].removeprefix("urn:page:")) for _, _, error, r in found if not error}
    assert read == kept | {5}
    assert sum(1 for _, _, error, _ in found if error) == 1
    assert all(a[1] == b[0] or a[:2] == b[:2] for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("code", [
    hashlib.sha256(b"x").hexdigest(), base64.b32encode(hashlib.sha256(b"x").digest()).decode()])
def test_other_digests_are_read(code):
    revisit = record(1, "http://a", b"x", 2, DATE)
    sha1 = base64.b32encode(hashlib.sha1(b"x").digest())
    revisit = revisit.replace(b"Payload-Digest: sha1:" + sha1, f"Payload-Digest: sha256:{code}".encode())
    (_, _, error, found), = salvage(revisit)
    assert error is None and found["payload_digest"] == hashlib.sha256(b"x").hexdigest()


def test_damage_is_logged_with_its_archive(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(b"not an archive")
    (tmp_path / "two.warc").write_bytes(b"".join(archive(False)))
    found = read_archives(spark, str(tmp_path))
    gap, = found.where("error is not null").collect()
    assert gap["archive"].endswith("one.warc") and (gap["start"], gap["end"]) == (0, 14)
    assert found.where("error is null").count() == 5


def test_large_members_end_with_zero():
    data = bytes(1 << 24) + b"x"
    assert member(data).endswith(b"\x00")


def test_no_rows(spark, tmp_path):
    folder = save(spark.createDataFrame([], SCHEMA), tmp_path, "pages")
    assert archived_pages(spark, folder).count() == 0
