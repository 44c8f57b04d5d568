"""Mix sources to target weights.

The words of each source form one long stream, cut into blocks of fixed length.
The mix is a list of slots in output shards.  How many slots of a shard each
source gets is a multinomial draw from the slots it still has to fill.  A source's
slots run through its blocks in a pseudorandom order, once per epoch, and a join on
the block number finds the documents behind each slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from encore.llm.storage import saved
from encore.session import read_table

BLOCK_WORDS = 64
SLOTS_PER_SHARD = 1 << 20
MOST_REPEATS = 3
CHUNKS = 4096
SLOTS_PER_ROW = 1 << 16
WEIGHTS = (1, 2, 3)


@arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs without ASCII white space in UTF-8 texts; null has none."""
    return pa.array([len((t.as_py() or b"").split()) for t in texts], pa.int64())


def share_out(total: float, sizes: list[int], weights: list[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Targets that share ``total`` by weight, none above ``most_repeats`` times its size.

    What a full source leaves is shared again by weight among the others.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        per_weight = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else per_weight * weights[i]
        total -= sum(targets[i] for i in full)
        open_ -= full or open_
    return targets


def shuffled(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places of ``index`` in a pseudorandom order of 0 to ``n`` - 1 that ``key`` picks.

    A Feistel network orders the next power of four; places from ``n`` on are
    sent through it again until they fall below.
    """
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    place, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right, h, m, k = place[todo] >> half[todo], place[todo] & low[todo], half[todo], low[todo], key[todo]
        for turn in range(4):
            mix = (right + k.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mix >> np.uint64(32)) & m)
        place[todo] = (left << h) | right
        todo &= place >= n.astype(np.uint64)
    return place.astype(np.int64)


@arrow_udf(LongType())
def block_of_slot(slot: pa.Array, full_blocks: pa.Array, blocks: pa.Array, source_no: pa.Array) -> pa.Array:
    """Block that a source's slot takes: full blocks in shuffled order, then the shorter last one."""
    slot, full, blocks, source = (np.asarray(a.to_numpy(zero_copy_only=False), np.int64)
                                  for a in (slot, full_blocks, blocks, source_no))
    epoch, place = slot // blocks, slot % blocks
    inner = place < full
    out = full.copy()
    out[inner] = shuffled(place[inner], full[inner], source[inner] * 1000 + epoch[inner])
    return pa.array(out)


def lay_out(docs: DataFrame) -> DataFrame:
    """Every document's place in its source's stream of words.

    ``docs`` has ``source`` and ``size``.  Documents are dealt to a fixed number of
    chunks by the hash of the row; running sums over chunks, and over the documents
    of one chunk, give ``start`` without sorting a whole source in one task.
    """
    keys = [c for c in docs.columns if c != "source"]
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64(*keys), F.lit(CHUNKS)).cast("int"))
    chunks = (chunked.groupBy("source", "chunk").agg(F.sum("size").alias("words")).withColumn(
        "before", F.sum("words").over(Window.partitionBy("source").orderBy("chunk")) - F.col("words"))
        .select(F.col("source").alias("s"), F.col("chunk").alias("c"), "before"))
    inside = Window.partitionBy("source", "chunk").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return (chunked.withColumn("start", F.sum("size").over(inside) - F.col("size"))
            .join(chunks, F.expr("source <=> s and chunk = c"))
            .withColumn("start", F.col("start") + F.col("before")).drop("chunk", "s", "c", "before"))


def draw_shards(slots: list[int], slots_per_shard: int, seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source number, first slot, number of slots): multinomial draws until all slots are dealt."""
    rng, left, dealt, out, shard = np.random.default_rng(seed), np.array(slots, np.int64), np.zeros(len(slots), np.int64), [], 0
    while left.any():
        last = left.sum() <= slots_per_shard
        drawn = left if last else np.minimum(left, rng.multinomial(slots_per_shard, left / left.sum()))
        out += [(shard, i, int(dealt[i]), int(n)) for i, n in enumerate(drawn) if n]
        dealt, left, shard = dealt + drawn, left - drawn, shard + 1
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                slots_per_shard: int = SLOTS_PER_SHARD, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source gets its share of all words.

    Sources in code point order, null last, take ``weights`` in turn; together they
    share as many words as there are.  No source is taken more than three times.
    The table of sources must fit the driver, like any table of mixing weights.

    Returns two tables.  The first has a row per document: the columns of ``docs``
    but ``text``, ``size``, ``source_size``, ``target`` and ``start``, its place in its
    source.  The second is the mix: ``shard``, ``slot``, ``source_no``, ``start`` of the
    document, and its words from ``first_word`` on, ``n_words`` of them.  Each source's
    words add up to its rounded target.  Null and empty texts have no words and are
    never taken.  Equal rows are separate documents.  The same rows give the same mix.
    """
    spark = docs.sparkSession
    sized = saved(docs.withColumn("size", word_count(F.col("text").cast("binary"))).drop("text"), "document-sizes")
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sources]
    targets = share_out(float(sum(sizes)), sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    takes = [min(round(t), MOST_REPEATS * n) for t, n in zip(targets, sizes)]
    blocks = [-(-n // block_words) for n in sizes]
    slots = [t // n * b + -(-(t % n) // block_words) if n else 0 for t, n, b in zip(takes, sizes, blocks)]
    plan = spark.createDataFrame(
        [(r.source, i, sizes[i], targets[i], takes[i], blocks[i]) for i, r in enumerate(sources)],
        "s string, source_no int, source_size long, target double, take long, blocks long")
    placed = saved(lay_out(sized).join(plan, F.expr("source <=> s")).drop("s"), "document-places")

    draws = draw_shards(slots, slots_per_shard, seed)
    shards = spark.createDataFrame(draws, "shard int, source_no int, first long, n long")
    # Short runs of slots are dealt to many tasks before each slot becomes a row.
    runs = (shards.withColumn("run", F.explode(F.expr(f"sequence(first, first + n - 1, {SLOTS_PER_ROW})")))
            .repartition(min(CHUNKS, sum(n // SLOTS_PER_ROW + 1 for *_, n in draws) or 1), "source_no", "run"))
    drawn = (runs.join(F.broadcast(plan.drop("s", "target")), "source_no")
             .withColumn("slot", F.explode(F.expr(f"sequence(run, least(run + {SLOTS_PER_ROW}, first + n) - 1)")))
             .withColumn("block", block_of_slot("slot", F.expr(f"source_size div {block_words}"), "blocks", "source_no"))
             # words of this epoch that are still to be taken when the slot begins
             .withColumn("room", F.expr(f"take - (slot div blocks) * source_size - (slot % blocks) * {block_words}"))
             .select("shard", "source_no", "slot", "block", "room"))
    pieces = (placed.where("size > 0").select("source_no", "start", "size", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
        .withColumn("piece", F.greatest("start", F.col("block") * block_words)))
    stop = F.least(F.expr("start + size"), F.col("block") * block_words + F.least(F.col("room"), F.lit(block_words)))
    mix = (drawn.join(pieces.hint("merge"), ["source_no", "block"])  # both sides grow with the words
           .select("shard", "slot", "source_no", "start", (F.col("piece") - F.col("start")).alias("first_word"),
                   (stop - F.col("piece")).alias("n_words")).where("n_words > 0"))
    return placed.drop("take", "blocks"), mix


def cut_pieces(text: bytes, pieces: list[tuple[int, int]]) -> list[bytes]:
    """Texts of the given (first word, words) pieces.

    Pieces that follow on each other stay one text with its own white space.  A
    piece that does not follow starts a new line, and one that was there before
    starts a new copy of the document.
    """
    words, copies, ends = text.split(), [], []
    bounds, at = [], 0
    for word in words:
        at = text.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    for first, n in sorted(pieces):
        copy = next((i for i, end in enumerate(ends) if end <= first), len(ends))
        if copy == len(ends):
            copies.append([])
            ends.append(0)
        if copies[copy]:
            copies[copy].append(text[bounds[first - 1][1]:bounds[first][0]] if ends[copy] == first else b"\n")
        copies[copy].append(text[bounds[first][0]:bounds[first + n - 1][1]])
        ends[copy] = first + n
    return [b"".join(c) for c in copies]


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes back with the words that the mix takes from it, in up to three
    rows where words are taken repeatedly, and not at all where none are.  If there
    is a column ``n_chars``, it is counted anew.
    """
    keyed = docs.withColumn("mix_key", F.xxhash64(*[c for c, t in docs.dtypes if not t.startswith("map")]))
    placed, mix = mix_sources(keyed.select("mix_key", "source", "text"), **options)
    taken = (mix.join(placed.where("size > 0").select("source_no", "start", "mix_key"), ["source_no", "start"])
             .groupBy("mix_key", "source_no", "start")
             .agg(F.collect_list(F.struct("first_word", "n_words")).alias("pieces")).drop("source_no", "start"))

    @arrow_udf("array<string>")
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        return pa.array([[c.decode() for c in cut_pieces(t.as_py(), [(p["first_word"], p["n_words"]) for p in ps.as_py()])]
                         for t, ps in zip(texts, pieces)], pa.list_(pa.string()))

    out = (keyed.dropDuplicates(["mix_key"]).join(taken, "mix_key")
           .withColumn("text", F.explode(cut(F.col("text").cast("binary"), "pieces"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter the mix of all sources."""
    placed, mix = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    taken = mix.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"), F.lit(True).alias("full"))
    return (placed.withColumn("full", F.expr("if(size > 0, true, null)"))
            .join(taken, ["source_no", "start", "full"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
