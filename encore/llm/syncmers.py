"""Document fingerprints from closed syncmers.

A 16-byte substring is a closed syncmer when the smallest of its 8-byte substrings
stands at one of its ends.  That depends on the substring alone, so two texts pick
the same anchors wherever they agree.  A fingerprint keeps the anchors with the
smallest hashes and their positions, and two fingerprints are alike as far as
their common anchors come in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.ordering import RANGE_BYTES, id_ranges
from encore.session import read_table

INNER = 8
ANCHORS = 64
BLOCK = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the syncmers of at least 16 bytes."""
    inner = _mixed(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, INNER)).view("<u8").ravel())
    least = inner
    for shift in (1, 2, 4):
        least = np.minimum(least[:-shift], least[shift:])
    first, last = inner[:-INNER], inner[INNER:]
    least = np.minimum(least[:-1], last)
    at = np.flatnonzero((first == least) | (last == least))
    return _mixed(first[at] + np.uint64(3) * last[at]) >> np.uint64(32), at


def fingerprint(text: bytes) -> list[tuple[int, int]]:
    """(hash, first position) of up to 64 anchors, by hash.  A text without a syncmer is one anchor."""
    data, best = np.frombuffer(text, np.uint8), {}
    for start in range(0, len(data) - 2 * INNER + 1, BLOCK):
        hashes, at = _anchors(data[start:start + BLOCK + 2 * INNER - 1])
        found, first = np.unique(hashes, return_index=True)
        for h, p in zip(found[:ANCHORS].tolist(), at[first[:ANCHORS]].tolist()):
            best.setdefault(h, start + p)
    return sorted(best.items())[:ANCHORS] or [(int.from_bytes(hashlib.sha256(text).digest()[:4]), 0)]


def fingerprint_text(anchors: list[tuple[int, int]]) -> str:
    return " ".join(f"{h:08x}@{p:x}" for h, p in anchors)


def likeness(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> float:
    """Share of common anchors in the same order, among the smallest anchors of both: 0 to 1."""
    places_a, places_b = dict(a), dict(b)
    smallest = sorted(places_a.keys() | places_b.keys())[:ANCHORS]
    common = sorted((places_a[h], places_b[h]) for h in smallest if h in places_a and h in places_b)
    rising: list[int] = []  # smallest last place of an ordered run of each length
    for _, place in common:
        at = bisect_left(rising, place)
        rising[at:at + 1] = [place]
    return len(rising) / max(1, len(smallest))


def with_next(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> tuple[int, DataFrame]:
    """``docs`` dealt by ranges of ``doc_id``, with the first document of the next lower range after each.

    Returns the number of ranges and the rows with ``range`` and ``guest``: true for the
    copy that ends a range so that its last document sees its successor.  The lowest
    range is followed by the highest.
    """
    n, range_no = id_ranges(docs, range_bytes)
    ranged = docs.select(range_no.alias("range"), F.lit(False).alias("guest"), "doc_id",
                         F.xxhash64("text").alias("tie"), F.coalesce("text", F.lit("")).alias("text"))
    heads = ranged.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("head")).orderBy("range").collect()
    above = heads[1:] + heads[:1]  # one small row per range, so that the texts stay in place
    guests = docs.sparkSession.createDataFrame(
        [(after.range, head["head"]["doc_id"], head["head"]["tie"]) for head, after in zip(heads, above)],
        "after int, head_id long, head_tie long")
    guests = (ranged.join(F.broadcast(guests), F.expr("doc_id <=> head_id and tie = head_tie")).dropDuplicates(["after"])
              .select(F.col("after").alias("range"), F.lit(True).alias("guest"), "doc_id", "tie", "text"))
    return n, ranged.unionByName(guests)


def compare_neighbours(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fingerprint every document, a version with its second half replaced, and compare.

    The next document is that with the next lower ``doc_id``; the lowest is followed by
    the highest.  The edited text has its last half replaced by as many first characters
    of the next one.  Null texts count as empty; rows without an id come after all others;
    rows that share an id are ordered by text.
    """
    n, rows = with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), range_bytes)
    ordered = (rows.repartitionById(n, F.col("range"))
               .sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), F.desc("tie")).select("guest", "doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for guest, doc_id, text in zip(*batch.columns):
                text = text.as_py()
                prints = fingerprint(text.encode())
                if held:
                    before_id, before, own = held
                    half = len(before) // 2
                    edited = (before[:len(before) - half] + text[:half]).encode()
                    changed = fingerprint(edited)
                    out.append((before_id, len(before), hashlib.sha256(edited).hexdigest(), fingerprint_text(own),
                                fingerprint_text(changed), likeness(own, changed), likeness(own, prints)))
                held = None if guest.as_py() else (doc_id.as_py(), text, prints)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return ordered.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                       "edited_fingerprint string, near_edited double, near_next double")


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, held against an edited version and the next document."""
    return compare_neighbours(read_table(spark, data_dir, "documents"))
