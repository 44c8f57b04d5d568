"""Remove passages of 100 bytes or more that stand earlier in the corpus.

Comparing every 100-byte window with all others would move many times the corpus.
Instead, each window is represented by the smallest hash among its 37-byte substrings.
Neighbouring windows mostly share it and form a run, so equal passages give equal runs.
Runs whose whole bytes stand earlier are settled at once.  Where runs share the smallest
hash but differ in their bytes, at the edges of passages, the same is done with shorter
runs, and what they leave open with single windows.  Prefix sums of a polynomial hash
give the hash of any substring in one step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.storage import saved
from encore.session import read_table

WINDOW = 100
# Neighbouring windows that share a substring, in the successive steps; powers of two.
SHARED = (64, 8, 1)
SEGMENT = 1 << 16
BASE = 0x5851F42D4C957F2D


def _powers(base: int) -> np.ndarray:
    factors = np.full(2 * (SEGMENT + WINDOW), base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


VALUES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)
UP, DOWN = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


class SubstringHashes:
    """64-bit hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUES[data] * DOWN[:len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice, salt: int = 0) -> np.ndarray:
        begin = UP[:len(self.sums)][start]
        x = (self.sums[stop] - self.sums[start]) * begin + np.uint64(salt)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))


def runs(texts: pa.Array, shared: int, spans: pa.Array | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first window, number of windows, shared hash, hash of all bytes, may repeat itself) of all runs.

    ``shared`` neighbouring windows have a common substring; with 1 every window is a run.
    ``spans`` are the windows in question of each text, as lists of ``start`` and ``n``.
    The texts are hashed together, about a segment at a time.  Runs never cross the
    segments of a text, so they don't depend on the texts beside it.
    """
    texts = texts.cast(pa.large_binary())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if places[0] == places[-1]:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)[:places[-1]]
    if spans is None:
        begin, end = places[:-1], np.maximum(places[:-1], places[1:] - WINDOW + 1)
    else:
        begin = places[pc.list_parent_indices(spans)] + pc.struct_field(spans.flatten(), "start").to_numpy()
        end = begin + pc.struct_field(spans.flatten(), "n").to_numpy()
    marks = np.zeros(len(data) + 1, np.int8)
    np.add.at(marks, begin, 1)
    np.add.at(marks, end, -1)
    wanted = np.cumsum(marks, dtype=np.int8).view(bool)

    edges = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(places[:-1], places[1:])])
    cuts = np.unique(np.searchsorted(edges, np.arange(edges[0], edges[-1] + 1, SEGMENT)))
    for cut, following in zip(cuts, [*cuts[1:], len(edges)]):
        offset, stop = edges[cut], edges[following] if following < len(edges) else len(data)
        part = data[offset:stop + WINDOW - 1]
        asked = wanted[offset:min(stop, offset + len(part) - WINDOW + 1)]
        if not asked.any():
            continue
        hashes = SubstringHashes(part)
        if shared == 1:
            first = last = np.flatnonzero(asked)
            found, content = hashes.of(first, first + WINDOW), hashes.of(first, first + WINDOW // 2, salt=1)
            loops = np.zeros(len(first), bool)
        else:
            length = WINDOW - shared + 1
            inner = hashes.of(slice(0, len(part) - length + 1), slice(length, len(part) + 1))
            least, shift = inner, 1
            while shift < shared:
                least, shift = np.minimum(least[:-shift], least[shift:]), 2 * shift
            least = least[:len(asked)]
            joined = np.zeros(len(asked) + 1, bool)
            joined[1:-1] = (least[1:] == least[:-1]) & asked[1:] & asked[:-1]
            inside = edges[cut:following] - offset
            joined[inside[inside < len(asked)]] = False
            first, last = np.flatnonzero(asked & ~joined[:-1]), np.flatnonzero(asked & ~joined[1:])
            found, content = least[first], hashes.of(first, last + WINDOW, salt=1)
            views = np.lib.stride_tricks.sliding_window_view(inner, shared)
            head, tail = views[first] == found[:, None], views[last] == found[:, None]
            loops = ((last - first >= shared) | (head.sum(1) != 1) | (tail.sum(1) != 1)
                     | (first + head.argmax(1) != last + tail.argmax(1)))
        text = np.searchsorted(places, first + offset, "right") - 1
        yield text, first + offset - places[text], last - first + 1, found.view(np.int64), content.view(np.int64), loops


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(key, start, stop) of byte ranges that repeat an earlier passage; they may overlap.

    ``docs`` has ``key`` (one per document), ``doc_id`` (their order) and ``text`` as bytes.
    """
    order = F.struct("doc_id", "start", "key")

    def runs_of(docs: DataFrame, shared: int) -> DataFrame:
        def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spans = batch["spans"] if "spans" in batch.schema.names else None
                for text, start, n, found, content, loops in runs(batch["text"], shared, spans):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(content), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                         pa.array(loops), batch["doc_id"].take(pa.array(text)), batch["key"].take(pa.array(text))],
                        ["shared", "content", "start", "n", "loops", "doc_id", "key"])

        return docs.mapInArrow(
            list_runs, "shared long, content long, start int, n int, loops boolean, doc_id long, key long")

    ranges = []
    open_docs = docs.select("key", "doc_id", "text")
    for shared in SHARED:
        found = runs_of(open_docs, shared)
        groups = (found.groupBy("shared").agg(F.count("*").alias("size"), F.max("loops").alias("any_loops"),
                                              (F.min("content") != F.max("content")).alias("differ"))
                  .where("size > 1 or any_loops").drop("size", "any_loops"))
        hits = saved(found.join(groups, "shared"), "repeated-runs")
        firsts = hits.groupBy("shared", "content").agg(F.min(order).alias("first"))
        hits = saved(hits.join(firsts, ["shared", "content"])
                     .select("key", "start", "n", (order > F.col("first")).alias("later"),
                             F.expr("differ or loops").alias("open")).where("later or open"), "runs")
        ranges.append(hits.where("later").select("key", "start", F.expr(f"start + n + {WINDOW - 1}").alias("stop")))
        spans = hits.where("not later").groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
        open_docs = docs.join(spans, "key").select("key", "doc_id", "text", "spans")
    return reduce(DataFrame.unionByName, ranges)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (bytes) of every document with the parts ``kept`` and the spans ``removed``.

    A byte goes if a 100-byte string that covers it also starts earlier: in a document
    with a smaller ``doc_id``, or before it in the same one.  Matches never cross
    documents, and all strings are judged on the input.  Null texts count as empty.
    Documents without an id come before all others; those that share an id are ordered
    by place, and equal rows are one document, so they do not remove each other.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").alias("id"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    ranges = repeated_ranges(keyed).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    @arrow_udf("struct<kept:binary,removed:array<struct<start:int,stop:int>>>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, ranges):
            text, spans, kept, end = text.as_py(), [], [], 0
            if found.is_valid:
                start, stop = (pc.struct_field(found.values, name).to_numpy() for name in ("start", "stop"))
                start, stop = np.sort(start), np.sort(stop)
                apart = start[1:] > stop[:-1]
                spans = [{"start": a, "stop": b} for a, b in zip(start[np.append(True, apart)].tolist(),
                                                                 stop[np.append(apart, True)].tolist())]
            for s in spans:
                kept.append(text[end:s["start"]])
                end = s["stop"]
            out.append({"kept": b"".join([*kept, text[end:]]), "removed": spans})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct(
            [("start", pa.int32()), ("stop", pa.int32())])))]))

    return (keyed.join(ranges, "key", "left").withColumn("cut", cut("text", "ranges"))
            .select(F.col("id").alias("doc_id"), "text", "cut.*"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a checksum of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", F.length("text").cast("long").alias("n_bytes"),
                      (F.length("text") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
