"""Write web pages as Zstandard-compressed WARC archives, and read such archives.

An archive begins with a skippable frame that holds the compression dictionary; each
record that follows is a Zstandard frame of its own, so a reader can start at any
record.  Pages whose payload stands in another record are stored as revisits of it,
without the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import saved
from encore.llm.token_files import open_folder
from encore.session import new_run_folder, read_table

REVISIT_FROM_BYTES = 1000
SLICES = 16

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
DATA_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
SAMPLED_PAGES = 200
READ_BYTES = 16 << 10

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = """page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,
            payload binary"""


class ArchiveError(ValueError):
    """An archive that breaks its format."""


def find_revisits(pages: DataFrame, from_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """``page_id``, ``url`` and ``payload`` of every page, and in ``refers_to`` the page with the same payload.

    Of the pages that share a payload of at least ``from_bytes`` bytes, that with the
    largest id keeps it; rows that repeat this id keep it too.  The others refer to
    it.  Shorter payloads and those of pages without any id are always kept.

    A payload may repeat on a large share of all pages, so its pages are dealt over
    ``SLICES`` parts, each of which gets a copy of the payload's id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                          F.sha2(payload, 256).alias("content"),
                          F.pmod(F.xxhash64("page_id", "url"), F.lit(SLICES)).cast("int").alias("slice"))
    shared = (hashed.where(F.length("payload") >= from_bytes).groupBy("content")
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1 and keeper is not null"))
    keepers = saved(shared.select("content", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")),
                    "shared-payloads")
    return hashed.join(keepers, ["content", "slice"], "left").select(
        "page_id", "url", "payload",
        F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("keeper")), F.col("keeper")).alias("refers_to"))


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page_id(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a WARC response, or as a revisit that has only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Refers-To": None if refers_to is None else _page_urn(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    split = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in split):
        raise ArchiveError("a header line without a colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in split}


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORD`` from one decoded record.  Headers, lengths and digest must agree with its content."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not found or not version.startswith("WARC/1."):
        raise ArchiveError("a record without a WARC header")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"a record without {', '.join(sorted(missing))}")
    if rest[-4:] != b"\r\n\r\n" or not fields["content-length"].isdecimal() or int(fields["content-length"]) != len(rest) - 4:
        raise ArchiveError(f"{fields['warc-record-id']} is not as long as its header says")
    http, found, payload = rest[:-4].partition(b"\r\n\r\n")
    status, http_fields = _fields(http)
    length = http_fields.get("content-length", "")
    if not found or not status.startswith("HTTP/") or not length.isdecimal():
        raise ArchiveError(f"{fields['warc-record-id']} holds no HTTP response with a length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    kind = fields["warc-type"]
    if kind == "response" and (int(length) != len(payload) or hashlib.sha1(payload).hexdigest() != digest):
        raise ArchiveError(f"{fields['warc-record-id']} does not hold the payload its header describes")
    return (_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page_id(fields.get("warc-refers-to")),
            int(length), digest, payload if kind == "response" else None)


def train_dictionary(samples: list[bytes]) -> bytes:
    """Compression dictionary for records like ``samples``; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for every row of ``find_revisits`` to archives in ``folder``, one per partition.

    ``folder`` must be on storage that all executors share.  The dictionary of an
    archive is learned from its first ``SAMPLED_PAGES`` records.  Characters that a
    header can't hold are percent-encoded in the URL.  Returns a row per archive:
    ``file`` and ``n_records``.  Files of tasks that were repeated stay unlisted.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = open_folder(folder)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (make_record(*(value.as_py() for value in row), stamp)
                   for b in batches for row in zip(*(b.column(c) for c in ("page_id", "url", "payload", "refers_to"))))
        first = list(islice(records, SAMPLED_PAGES))
        if not first:
            return
        name, n = f"pages-{uuid.uuid4().hex}.warc.zst", 0
        dictionary = train_dictionary(first)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        system, path = open_folder(folder)
        with system.open_output_stream(f"{path}/{name}") as sink:
            if dictionary:
                sink.write(DICTIONARY_FRAME + struct.pack("<I", len(dictionary)) + dictionary)
            for record in chain(first, records):
                sink.write(compressor.compress(record))
                n += 1
        yield pa.RecordBatch.from_pydict({"file": [name], "n_records": pa.array([n], pa.int64())})

    return saved(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "file string, n_records long"), "archive-list")


def read_records(source) -> Iterator[bytes]:
    """Every record of an open archive, decoded one frame at a time."""
    head, dictionary = source.read(4), None
    if head == DICTIONARY_FRAME:
        size = struct.unpack("<I", source.read(4))[0]
        stored = source.read(size)
        if len(stored) != size:
            raise ArchiveError("the dictionary is cut off")
        dictionary = zstandard.ZstdDecompressor().decompress(stored) if stored[:4] == DATA_FRAME else stored
        head = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = head
    while rest := rest or source.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ArchiveError("the last record is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives that ``files`` lists in ``file``, with the columns of ``RECORD``.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload,
    also for revisits, whose ``payload`` is null.  Without ``payloads`` it is null for all.
    An archive that breaks its format ends the job with an ``ArchiveError`` naming the file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(",")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for file in (f for b in batches for f in b.column("file").to_pylist()):
            system, path = open_folder(folder)
            with system.open_input_stream(f"{path}/{file}") as source:
                rows = (r if payloads else (*r[:-1], None) for r in map(parse_record, read_records(source)))
                try:
                    while block := list(islice(rows, 500)):
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*block), kinds)], names)
                except (ArchiveError, zstandard.ZstdError) as broken:
                    raise ArchiveError(f"{file}: {broken}") from broken

    spread = files.select("file").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(read, RECORD)


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each as read back from the archives."""
    folder = new_run_folder(spark, "page-archives")
    files = write_archives(find_revisits(read_table(spark, data_dir, "pages")), folder)
    return read_archives(files, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
