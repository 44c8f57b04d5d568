"""Find and remove benchmark passages in training documents.

The benchmark's texts are cut into windows of ten consecutive words.  The set of
windows is broadcast, and each document's word windows are looked up in it.  A
benchmark with more windows than one pass may hold is looked up in several.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.storage import saved
from encore.session import read_table

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 250_000

WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
FOUND = "struct<n_words:long,spans:array<struct<start:int,stop:int>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters of a UTF-8 text."""
    return (text or b"").translate(NORMAL).split()


def windows_of(words: list[bytes], size: int = WINDOW_WORDS) -> list[bytes]:
    """All windows of ``size`` words; fewer words are one window, no words are none."""
    return [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


class WindowSet:
    """Windows with the items they come from, ready for lookups in long word lists."""

    def __init__(self, windows: list[tuple[str, list[str]]]):
        self.word_ids: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        for window, items in windows:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in window.encode().split(b" ")]
            self.items[len(ids)][np.array(ids, np.int32).tobytes()] = items

    def find(self, words: list[bytes]) -> list[tuple[int, int, list[str]]]:
        """(first word, word after the last, items) of every window in ``words``."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.int32, len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        return [(start, start + size, items[key])
                for size, items in self.items.items()
                for start in np.flatnonzero(known[size:] - known[:-size] == size).tolist()
                if (key := ids[start:start + size].tobytes()) in items]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct ``window`` texts with the sorted ``items`` (ids as text) that hold them.

    Items with a null id count as one item with an empty id.
    """
    @arrow_udf("array<string>")
    def windows(texts: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in windows_of(words_of(t.as_py()))] for t in texts], pa.list_(pa.string()))

    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.explode(windows(F.col("text").cast("binary"))).alias("window"))
            .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _look_up(shared: Broadcast):
    """Function of a text and of what earlier passes found in it."""
    @arrow_udf(FOUND)
    def look_up(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for text, before in zip(texts, earlier.to_pylist()):
            words = words_of(text.as_py())
            hits = shared.value.find(words)
            spans = [(s["start"], s["stop"]) for s in before["spans"]] if before else []
            items = set(before["items"]) if before else set()
            out.append({"n_words": len(words), "items": sorted(items.union(*(i for *_, i in hits))),
                        "spans": [{"start": a, "stop": b} for a, b in merged(spans + [h[:2] for h in hits])]})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
            [("start", pa.int32()), ("stop", pa.int32())]))), ("items", pa.list_(pa.string()))]))

    return look_up


def mark_contamination(docs: DataFrame, benchmark: DataFrame, windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """``docs`` with a column ``contamination``: what each text shares with the benchmark.

    It holds the number of words ``n_words``, the ``spans`` of words inside
    benchmark windows (start, stop exclusive) and the ``items`` found, as text.
    ``docs`` needs a ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Null texts have no words.  An input column of the same name is replaced.
    """
    spark = docs.sparkSession
    windows = saved(benchmark_windows(benchmark), "benchmark-windows")
    passes = max(1, -(-windows.count() // windows_per_pass))
    nothing = F.lit(None).cast(FOUND)
    marked = docs.withColumn("contamination", nothing)
    for k in range(passes):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k)
        shared = spark.sparkContext.broadcast(WindowSet([(r.window, r["items"]) for r in part.collect()]))
        marked = marked.withColumn("contamination", _look_up(shared)(F.col("text").cast("binary"), "contamination"))
        if k < passes - 1:
            marked = saved(marked, "contamination")
    return marked


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given word spans and what stands between their words."""
    places = [m.span() for m in WORD.finditer(text)] if spans else []
    kept, end = [], 0
    for start, stop in spans:
        kept.append(text[end:places[start][0]])
        end = places[stop - 1][1]
    return b"".join(kept) + text[end:]


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages.

    ``remove="documents"`` drops every document that holds a benchmark window;
    ``remove="spans"`` keeps it and cuts the passages out of its text.  Documents
    without a match, null and empty texts among them, stay as they are.
    """
    marked = mark_contamination(docs, benchmark)
    if remove == "documents":
        return marked.where("size(contamination.spans) = 0").select(docs.columns)

    @arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if t is None else cut_words(t, [(s["start"], s["stop"]) for s in found]).decode()
                         for t, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return marked.withColumn("text", cut(F.col("text").cast("binary"), "contamination.spans")).select(docs.columns)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and from which items."""
    marked = mark_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                read_table(spark, data_dir, "benchmark"))
    found = F.col("contamination")
    hit = F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (marked.select("doc_id", found["n_words"].alias("n_words"), hit.alias("n_hit"),
                          F.size(found["items"]).cast("long").alias("n_items"),
                          F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
