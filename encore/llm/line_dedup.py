"""Remove lines that nearly repeat an earlier line of the corpus.

This is an exact set-similarity join over the words of lines.  Words are ordered from
rare to common.  Two lines with a Jaccard similarity of 0.8 must share a word among the
first few of each (the prefix); their lengths and the places of that word bound how many
words they can share, and only pairs that pass these tests are verified.

Rarity is counted over all texts, for buckets of words by hash.  That table has a fixed
size, so it travels with the expression that orders a line's words.
"""

from __future__ import annotations

from functools import partial, reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import storage
from encore.session import read_table

saved = partial(storage.saved, free_shuffle=True)

BUCKETS = 1 << 18
#: Candidate pairs are searched for one slice of the words after another, so that little lies on disk at once.
SLICES = 4
#: Prefix words by which a line first meets the earliest line that has them.
FIRST_WORDS = 3
# Splitting at single blanks is much faster than at a pattern, so other white space becomes a blank first.
WORDS = r"""array_remove(split(if({0} rlike '[\\x09-\\x0D]', translate({0}, '\t\n\u000B\u000C\r', '     '), {0}), ' '), '')"""
# The first words of a set, as short hashes: chance matches only add pairs to verify.
PREFIX = """transform(slice(words, 1, size(words) - int(ceil(size(words) * 4 / 5)) + 1),
    w -> cast((w & 4294967295) - 2147483648 as int))"""
# One of 128 bits for each word: two sets differ in at least as many words as their bits do.
EVEN = "aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(shiftright(w, 6) & 1 ^ 1, cast(w & 63 as int)))"
ODD = "aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(shiftright(w, 6) & 1, cast(w & 63 as int)))"


def word_ranks(texts: DataFrame) -> bytes:
    """A rank from 0 to 127 for each bucket of words, rising with its words in ``texts``."""
    counts = (texts.select(F.explode(F.expr(f"transform({WORDS.format('text')}, w -> int(xxhash64(w) & {BUCKETS - 1}))")).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n")))
    ranks = bytearray(BUCKETS)
    for bucket, n in counts.collect():
        ranks[bucket] = min(127, int(3 * log2(n)))
    return bytes(ranks)


def word_set(line: str, ranks: bytes) -> Column:
    """The distinct words of ``line``, each as a number that sorts by rank, then by hash."""
    def number(h: Column) -> Column:
        rank = F.ascii(F.substring(F.lit(ranks), h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int") + 1, 1).cast("string"))
        return F.shiftleft(rank.cast("long"), 56).bitwiseOR(h.bitwiseAND(F.lit((1 << 56) - 1)))

    return F.sort_array(F.transform(F.array_distinct(F.expr(f"transform({WORDS.format(line)}, w -> xxhash64(w))")), number))


def _entries(sets: DataFrame) -> DataFrame:
    return sets.select(F.posexplode("prefix").alias("place", "word"), "set_id", "first.doc_id", "n", "even", "odd", "prefix")


def _candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Pairs of an entry of ``later`` and an earlier one with the same word that may be similar."""
    y, x = later.alias("y"), earlier.alias("x")
    most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (y.join(x, F.col("y.word") == F.col("x.word"))
            .where(F.expr("x.set_id != y.set_id and coalesce(x.doc_id <= y.doc_id, x.doc_id is null)"
                          " and 5 * x.n >= 4 * y.n and 5 * y.n >= 4 * x.n"
                          " and 9 * (bit_count(x.even ^ y.even) + bit_count(x.odd ^ y.odd)) <= x.n + y.n")
                   & (9 * most >= 4 * (F.col("x.n") + F.col("y.n"))))
            .select(F.col("x.set_id").alias("x"), F.col("y.set_id").alias("y")).distinct())


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The sets ``y`` of ``pairs`` that come after a similar ``x``, judged by the words themselves."""
    # They are read again from the first line that has them.
    asked = saved(pairs.select(F.explode(F.array("x", "y")).alias("set_id")).distinct().join(sets, "set_id")
                  .select("set_id", "first", F.col("first.key").alias("key")), "lines-to-verify")
    words = saved(texts.join(asked, "key").withColumn("line", F.expr("split(text, '\n')[first.line_no]"))
                  .select("set_id", "first", F.expr(f"array_distinct({WORDS.format('line')})").alias("words")), "words-to-verify")
    both = (pairs.join(words.toDF("x", "x_first", "x_words"), "x").join(words.toDF("y", "y_first", "y_words"), "y"))
    shared = F.size(F.array_intersect("x_words", "y_words"))
    return (both.where((F.col("x_first") < F.col("y_first")) & (9 * shared >= 4 * (F.size("x_words") + F.size("y_words"))))
            .select(F.col("y").alias("set_id")).distinct())


def repeated_sets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``set_id`` of every word set that is similar to one with an earlier ``first`` place.

    Sets are first compared with the earliest set behind a few of their prefix words,
    those of smallest hash, which near copies mostly have in common.  That settles groups
    of near copies in one step, however large; what it leaves open is compared with all
    earlier sets.
    """
    few = (_entries(sets).where(f"array_contains(slice(sort_array(prefix), 1, {FIRST_WORDS}), word)")
           .drop("prefix").withColumn("place", F.lit(0)))
    heads = few.groupBy("word").agg(F.min(F.struct("doc_id", "set_id", "n", "place", "even", "odd")).alias("head"),
                                    F.count("*").alias("size")).where("size > 1").select("word", "head.*")
    settled = saved(_similar(saved(_candidates(few, heads), "line-pairs"), sets, texts), "settled-lines")
    left = saved(sets.join(settled, "set_id", "left_anti"), "open-lines")
    slices = [saved(_candidates(*(_entries(s).drop("prefix").where(f"pmod(word, {SLICES}) = {i}") for s in (left, sets))),
                    "line-pairs") for i in range(SLICES)]
    return settled.unionByName(_similar(saved(reduce(DataFrame.union, slices).distinct(), "line-pairs"), sets, texts))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` without repeated lines, with ``n_lines`` and ``n_removed``.

    A line goes if an earlier one, in a document with a smaller ``doc_id`` or before it in
    the same one, has a Jaccard similarity of 0.8 or more to it as a set of words.
    Lines without words stay.  Null texts stay null and have no lines.  Documents
    without an id come first; equal rows are one document and do not remove each other.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    ranks = word_ranks(docs.select("text"))
    place: Column = F.struct("doc_id", "line_no", "key")
    lines = saved(keyed.select("key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
                  .where(r"line rlike '[^\\x20\\x09-\\x0D]'").withColumn("words", word_set("line", ranks))
                  .select("key", "doc_id", "line_no", F.xxhash64("words").alias("set_id"), F.size("words").alias("n"),
                          F.expr(PREFIX).alias("prefix"), F.expr(EVEN).alias("even"), F.expr(ODD).alias("odd")), "lines")
    sets = saved(lines.groupBy("set_id").agg(F.min(place).alias("first"), *(F.first(c).alias(c) for c in (
        "n", "prefix", "even", "odd"))), "line-sets")
    gone = repeated_sets(sets, keyed.select("key", "text")).withColumn("gone", F.lit(True))
    firsts = sets.select("set_id", "first").join(gone, "set_id", "left")
    removed = saved(lines.select("key", "doc_id", "line_no", "set_id").join(firsts, "set_id")
                    .where(F.coalesce("gone", F.lit(False)) | (place > F.col("first")))
                    .groupBy("key").agg(F.collect_set("line_no").alias("removed")), "removed-lines")
    found = (keyed.join(removed, "key", "left").withColumn("lines", F.split("text", "\n"))
             .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>"))))
    kept = F.expr("transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])")
    return found.select("doc_id", F.when(F.col("text").isNotNull(), F.array_join(kept, "\n")).alias("text"),
                        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                        F.size("removed").cast("long").alias("n_removed"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
