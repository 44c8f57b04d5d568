"""WARC archives: an exact round trip, and archives that break the format."""

import hashlib
import io
import struct

import pytest
import zstandard

from encore.llm import warc

LONG = "<p>é中</p>" * 200
PAGES = [(1, "http://a.org/", LONG), (2, "http://a.org/x y\r\nX: 1", LONG), (9, None, LONG), (3, "http://b.org", None), (4, "b", ""),
         (5, "c", "short"), (6, "d", "short"), (7, "e", "\r\n\r\nWARC/1.1\r\n\r\n" * 90), (8, "f", "x" * 999), (10, "g", "x" * 999),
         (11, "h", "y" * 1000), (12, "i", "y" * 1000), (12, "i", "y" * 1000), (None, "j", "y" * 1000), (None, "k", "z" * 2000),
         (None, "l", "z" * 2000), (13, "m", "long " * 500_000)]


def expected(page_id, html):
    payload = (html or "").encode()
    same = [i for i, _, h in PAGES if h == html and i is not None]
    keeper = max(same) if len(payload) >= 1000 and same else None
    revisit = keeper is not None and (page_id is None or page_id < keeper)
    return (page_id, "revisit" if revisit else "response", keeper if revisit else None, len(payload),
            hashlib.sha1(payload).hexdigest(), None if revisit else payload)


@pytest.mark.parametrize("parts", [1, 3])
def test_archives_give_back_every_page(spark, tmp_path, parts):
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id int, url string, html string, payload string")
    folder = f"file://{tmp_path}/archives"
    files = warc.write_archives(warc.find_revisits(pages).repartition(parts), folder)
    assert sum(f.n_records for f in files.collect()) == len(PAGES)
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
            None if r.payload is None else bytes(r.payload)) for r in warc.read_archives(files, folder).collect()]
    assert sorted(got, key=str) == sorted((expected(i, h) for i, _, h in PAGES), key=str)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = warc.write_archives(warc.find_revisits(pages), f"file://{tmp_path}/none")
    assert warc.read_archives(files, f"file://{tmp_path}/none").count() == 0


def archive(records, dictionary=b"", pack=lambda d: d):
    """An archive made for the test, with or without a dictionary frame."""
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    stored = pack(dictionary)
    head = warc.DICTIONARY_FRAME + struct.pack("<I", len(stored)) + stored if dictionary else b""
    return head + b"".join(map(compressor.compress, records))


RECORDS = [warc.make_record(i, f"http://a.org/{i}", b"<html>%d" % i * 300, None, "2025-01-01T00:00:00Z") for i in range(200)]


@pytest.mark.parametrize("pack", [lambda d: d, zstandard.ZstdCompressor().compress])
def test_reads_archives_with_a_plain_or_compressed_dictionary(pack):
    dictionary = warc.train_dictionary(RECORDS)
    assert dictionary
    data = archive(RECORDS, dictionary, pack)
    assert len(data) - data.index(warc.DATA_FRAME, len(pack(dictionary))) < len(archive(RECORDS)) / 2
    assert list(warc.read_records(io.BytesIO(data))) == RECORDS
    assert list(warc.read_records(io.BytesIO(archive(RECORDS)))) == RECORDS
    assert list(warc.read_records(io.BytesIO(b""))) == []


def test_refuses_broken_archives():
    data = archive(RECORDS[:3])
    with pytest.raises(warc.ArchiveError):
        list(warc.read_records(io.BytesIO(data[:-5])))
    with pytest.raises(zstandard.ZstdError):
        list(warc.read_records(io.BytesIO(data + b"not a frame")))
    good = RECORDS[5]
    assert warc.parse_record(good)[0] == 5
    for broken in (b"", good[:-1], good.replace(b"WARC/1.1", b"WORK/1.1"), good.replace(b"<html>", b"<HTML>"),
                   good.replace(b"WARC-Date: ", b"Other: "), good.replace(b"\r\nContent-Length", b"\r\nContent-Size"),
                   good.replace(b"WARC-Type: ", b"WARC-Type ")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)
