"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Fingerprints that differ in at most two bits are linked.  The
search is covering locality-sensitive hashing.  Each bit position gets a
non-zero vector of three bits; for each of the seven non-zero vectors ``v``, a
mask keeps the positions whose vector has an odd product with ``v``.  The
vectors of any two positions leave some ``v`` with an even product to both,
so that mask hides both differences, and the pair meets in its table.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from encore.llm.components import connected_components
from encore.llm.storage import saved
from encore.session import read_table

BITS = 64
MAX_DISTANCE = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as an unsigned number.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle; a text without words gets 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    digests = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.fromiter(digests, "<u8", min(HASHES_AT_ONCE, n - start))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints as signed 64-bit numbers with the same bits."""
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(F.col(text).cast("binary"))


def covering_masks() -> list[int]:
    """Seven masks such that any two bit positions are both hidden by one of them."""
    vectors = [i % 7 + 1 for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 8)]


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links that join all fingerprints within two bits of each other.

    ``fingerprints`` has distinct values in ``fingerprint`` and a node number in
    ``node``.  Fingerprints that share a table's key differ only in the bits its
    mask hides.  Each of them is sent to itself and to its neighbours by one such
    bit; two fingerprints differ in at most two bits exactly when they meet at
    one of these places.  A place has at most 65 visitors, all within two bits
    of each other, so one star of links joins them, and no bucket, however
    large, is compared pair by pair.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks()]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(m).alias("key"),
                                        F.lit(~m).alias("hidden")) for i, m in enumerate(signed)]))
    entries = fingerprints.select("node", "fingerprint", keys.alias("e")).select("node", "fingerprint", "e.*")
    shared = entries.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    visitors = (entries.join(shared, ["table", "key"]).groupBy("node", "fingerprint")
                .agg(F.bit_or("hidden").alias("hidden")))
    places = F.expr("""explode(concat(array(fingerprint), transform(
        filter(sequence(0, 63), b -> getbit(hidden, b) = 1), b -> fingerprint ^ shiftleft(1L, b))))""")
    met = (visitors.select("node", places.alias("place")).groupBy("place")
           .agg(F.array_sort(F.collect_set("node")).alias("nodes")).where("size(nodes) > 1"))
    return met.select(F.col("nodes")[0].alias("a"), F.explode(F.expr("slice(nodes, 2, 64)")).alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_column``, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over links.  A null text counts as empty; all texts
    without words share fingerprint 0 and one group.  Rows without an id get the
    group of their fingerprint, or null where the whole group has no id.
    Repeated rows come back as often as they came.  Other columns are ignored.
    """
    prints = saved(docs.select(F.col(id_column).alias("node"),
                               fingerprint_column(text_column, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("node").alias("node"))
    components = connected_components(fingerprint_links(distinct))
    groups = (distinct.join(components, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select(F.col("node").alias(id_column), "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with the fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
