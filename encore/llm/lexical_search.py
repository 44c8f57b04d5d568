"""Ranked search for words over an index that is stratified by document length.

A document's score adds up, over the words of the query, the word's weight times an
impact that depends only on how often the document holds the word (``tf``) and on the
document's length normaliser ``m``.  So the index groups the documents of a segment by
equal ``m``; inside such a stratum each word's documents are grouped by ``tf``, and an
impact is computed once for each of these groups.

The highest ``tf`` of each word bounds the scores of a whole stratum.  A search visits
the strata from the highest bound down and passes over those whose bound is below the
scores already found.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from encore.llm.decontamination import words_of
from encore.llm.storage import rows_per_batch, saved
from encore.session import read_table

SEGMENT_BYTES = 4 << 20
STRATA_PER_BATCH = 200
ITEMS_PER_PASS = 50_000
ITEMS_AT_ONCE = 256
SCORES_AT_ONCE = 1 << 20

STRATA = """m long, docs array<long>, terms array<binary>, groups array<int>, tf array<int>, sizes array<int>,
            postings array<int>"""


@arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    return pa.array([len(words_of(t.as_py())) for t in texts], pa.int64())


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values, kind))


def segment_strata(ids: list[int], texts: list[np.ndarray], words: list[bytes], n_docs: int, n_words: int) -> pa.RecordBatch:
    """Index of one segment: a row for each normaliser ``m`` among its documents.

    ``texts`` are the documents as places in ``words``.
    ``docs`` are the stratum's document ids and ``terms`` its words.  Word ``i`` has
    ``groups[i]`` groups of documents with equal ``tf``; ``sizes`` counts the documents
    of each group, and ``postings`` gives their places in ``docs``.
    """
    ids, lengths = np.array(ids, np.int64), np.array([len(text) for text in texts], np.int64)
    norms = {n: 25 + 75 * n * n_docs // n_words for n in set(lengths.tolist())}
    m = np.array([norms[n] for n in lengths.tolist()], np.int64)
    order = np.lexsort((ids, m))
    ids, m, texts = ids[order], m[order], [texts[i] for i in order]
    norms, first_doc, stratum = np.unique(m, return_index=True, return_inverse=True)

    owners = np.repeat(np.arange(len(texts)), lengths[order])
    # One entry per document and word, then ordered by stratum, word, tf and document.
    pairs, tf = np.unique(np.concatenate(texts) * np.int64(len(texts)) + owners, return_counts=True)
    terms, owners = pairs // len(texts), pairs % len(texts)
    by_group = np.lexsort((tf, terms, stratum[owners]))
    terms, owners, tf = terms[by_group], owners[by_group], tf[by_group]
    strata = stratum[owners]

    new_term = np.flatnonzero(np.diff(terms, prepend=-1) | np.diff(strata, prepend=-1))
    new_group = np.union1d(new_term, np.flatnonzero(np.diff(tf, prepend=-1)))
    terms_end = np.searchsorted(strata[new_term], np.arange(len(norms)), "right")
    groups_end = np.searchsorted(strata[new_group], np.arange(len(norms)), "right")
    postings_end = np.searchsorted(strata, np.arange(len(norms)), "right")
    spellings = pa.array(words, pa.binary()).take(pa.array(terms[new_term]))
    return pa.RecordBatch.from_arrays([
        pa.array(norms), _lists(ids, np.append(first_doc[1:], len(ids)), pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.concatenate(([0], terms_end)), pa.int32()), spellings),
        _lists(np.diff(np.searchsorted(new_group, new_term), append=len(new_group)), terms_end, pa.int32()),
        _lists(tf[new_group], groups_end, pa.int32()),
        _lists(np.diff(new_group, append=len(tf)), groups_end, pa.int32()),
        _lists(owners - first_doc[strata], postings_end, pa.int32()),
    ], ["m", "docs", "terms", "groups", "tf", "sizes", "postings"])


def index_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index of all documents, written once to the shared folder.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  Rows without an id and texts without words (null and empty ones too)
    are left out.  Repeated rows are documents of their own.  Each task indexes its rows
    in segments of bounded size, so no group of equal lengths or common word is gathered.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    counts = texts.select(count_words("text").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    n_docs, n_words = counts[0], counts[1]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, places, size = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("id"), batch.column("text")):
                words = words_of(text.as_py())
                if words:
                    ids.append(doc_id.as_py())
                    held.append(np.array([places.setdefault(w, len(places)) for w in words], np.int32))
                    size += len(text.as_buffer())
                if size >= SEGMENT_BYTES:
                    yield segment_strata(ids, held, list(places), n_docs, n_words)
                    ids, held, places, size = [], [], {}, 0
        if held:
            yield segment_strata(ids, held, list(places), n_docs, n_words)

    return saved(texts.mapInArrow(index, STRATA), "lexical-index")


def _flat(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray | pa.Array, np.ndarray]:
    """All values of a list column and where each row's values begin and end."""
    lists = batch.column(column)
    ends = lists.offsets.to_numpy()
    values = lists.flatten()
    return values if column == "terms" else values.to_numpy(), ends - ends[0]


def document_frequencies(index: DataFrame, terms: list[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each of ``terms``; those that none holds are absent."""
    known = pa.array(terms, pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms), np.int64)
        for batch in batches:
            found = pc.index_in(_flat(batch, "terms")[0], value_set=known)
            groups, sizes = _flat(batch, "groups")[0], _flat(batch, "sizes")[0]
            if len(sizes):
                docs = np.add.reduceat(sizes, np.cumsum(groups) - groups)
                hits = found.is_valid().to_numpy(zero_copy_only=False)
                np.add.at(held, found.drop_null().to_numpy(), docs[hits])
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array(places), "df": pa.array(held[places])})

    counted = (index.select("terms", "groups", "sizes").mapInArrow(count, "term long, df long")
               .groupBy("term").agg(F.sum("df").alias("df")))
    with rows_per_batch(index.sparkSession, STRATA_PER_BATCH):
        return {terms[r.term]: r.df for r in counted.collect()}


class Ranking:
    """The ``k`` best documents of each of some queries; equal scores rank by document id."""

    def __init__(self, queries: list[dict[bytes, int]], k: int):
        terms = sorted({t for q in queries for t in q})
        places = {t: i for i, t in enumerate(terms)}
        self.terms, self.k = pa.array(terms, pa.binary()), k
        self.weights = np.zeros((len(terms), len(queries)), np.int64)
        for i, query in enumerate(queries):
            self.weights[[places[t] for t in query], i] = list(query.values())
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.needed = np.ones(len(queries), np.int64)  # the lowest score that still enters

    def search(self, batch: pa.RecordBatch) -> None:
        """Visit the strata of ``batch`` that can hold better documents, highest bound first."""
        terms, terms_end = _flat(batch, "terms")
        found = pc.fill_null(pc.index_in(terms, value_set=self.terms), -1).to_numpy()
        groups, tf, sizes = (_flat(batch, c)[0].astype(np.int64) for c in ("groups", "tf", "sizes"))
        postings, postings_end = _flat(batch, "postings")
        docs, docs_end = _flat(batch, "docs")
        m = np.repeat(batch.column("m").to_numpy(), np.diff(_flat(batch, "tf")[1]))
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * m)
        group_end = np.cumsum(groups)
        highest = impacts[group_end - 1] if len(groups) else impacts
        sizes_end = np.concatenate(([0], np.cumsum(sizes)))

        strata = []
        for row in range(batch.num_rows):
            of_row = np.arange(terms_end[row], terms_end[row + 1])
            of_row = of_row[found[of_row] >= 0]
            if len(of_row):
                strata.append((row, of_row, highest[of_row] @ self.weights[found[of_row]]))
        for row, of_row, bounds in sorted(strata, key=lambda s: -s[2].max()):
            open_queries = np.flatnonzero(bounds >= self.needed)
            if not len(open_queries):
                continue
            n_groups = groups[of_row]
            group = np.repeat(group_end[of_row] - np.cumsum(n_groups), n_groups) + np.arange(n_groups.sum())
            n = sizes[group]
            place = np.repeat(sizes_end[group + 1] - np.cumsum(n), n) + np.arange(n.sum())
            owner = postings[place]
            order = np.argsort(owner, kind="stable")
            self._score(docs[docs_end[row]:docs_end[row + 1]], owner[order],
                        np.repeat(np.repeat(found[of_row], n_groups), n)[order], np.repeat(impacts[group], n)[order], open_queries)

    def _score(self, docs: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, queries: np.ndarray) -> None:
        weights = self.weights[:, queries]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        cuts = np.unique(np.searchsorted(first, np.arange(0, len(owner), max(1, SCORES_AT_ONCE // len(queries)))))
        for start, stop in zip(cuts, [*cuts[1:], len(first)]):
            if start == stop:
                continue
            part = slice(first[start], first[stop] if stop < len(first) else len(owner))
            scores = np.add.reduceat(weights[term[part]] * impact[part, None], first[start:stop] - first[start], axis=0)
            entering = scores >= self.needed[queries]
            for column in np.flatnonzero(entering.any(axis=0)).tolist():
                rows, query = np.flatnonzero(entering[:, column]), int(queries[column])
                found = zip((-scores[rows, column]).tolist(), docs[owner[first[start + rows]]].tolist())
                self.best[query] = sorted([*self.best[query], *found])[:self.k]
                if len(self.best[query]) == self.k:
                    self.needed[query] = -self.best[query][-1][0]


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id",
           text_column: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for every row of ``queries``.

    Returns ``id_column``, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above 0
    count, and equal scores rank by ascending ``doc_id``.  A repeated word of the query
    counts each time.  Null and empty queries, and those whose words no document holds,
    give no row.  Repeated rows of ``queries`` are answered each on its own.

    The queries are taken ``ITEMS_PER_PASS`` at a time, each pass reading the index once.
    """
    spark = index.sparkSession
    n_docs = index.agg(F.sum(F.size("docs"))).first()[0] or 0
    rows = queries.select(F.col(id_column), F.col(text_column).cast("binary")).toLocalIterator()
    results = queries.limit(0).select(id_column, F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"),
                                      F.lit(1).cast("long").alias("score"))
    while block := list(islice(rows, ITEMS_PER_PASS)):
        words = [words_of(r[1]) for r in block]
        df = document_frequencies(index, sorted({w for q in words for w in q}))
        weight = {w: int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n + 1)))) for w, n in df.items()}
        weighted = [{w: weight[w] * q.count(w) for w in set(q) if w in weight} for q in words]

        def rank(batches: Iterator[pa.RecordBatch], weighted=weighted) -> Iterator[pa.RecordBatch]:
            blocks = [Ranking(weighted[i:i + ITEMS_AT_ONCE], k) for i in range(0, len(weighted), ITEMS_AT_ONCE)]
            for batch in batches:
                for ranking in blocks:
                    ranking.search(batch)
            best = [(i * ITEMS_AT_ONCE + j, doc, -score) for i, ranking in enumerate(blocks)
                    for j, docs in enumerate(ranking.best) for score, doc in docs]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*best) if best else ([], [], []))],
                                             ["query", "doc_id", "score"])

        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = (index.mapInArrow(rank, "query long, doc_id long, score long")
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(block)],
                                      f"query long, `{id_column}` {queries.schema[id_column].dataType.simpleString()}")
        with rows_per_batch(spark, STRATA_PER_BATCH):
            found = saved(ranked.join(names, "query").select(id_column, "rank", "doc_id", "score"), "search-results")
        results = results.unionByName(found)
    return results


def search_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find where its text may have leaked from."""
    index = index_documents(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"))
