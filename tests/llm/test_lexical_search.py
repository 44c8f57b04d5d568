"""Ranked search against scoring every document in turn."""

import math
import random
import re
from collections import Counter

import pytest

from encore.llm import lexical_search
from encore.llm.lexical_search import index_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, items, k=10):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    terms = [(i, c) for i, c in terms if c]
    n_docs, n_words = len(terms), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items:
        query, scores = Counter(TERM.findall((text or "").translate(LOWER))), []
        for doc, c in terms:
            m = 25 + 75 * sum(c.values()) * n_docs // n_words
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t, times in query.items() if t in c)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment_bytes", [200, 1 << 20])
def test_ranks_as_scoring_every_document_does(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "STRATA_PER_BATCH", 3)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 50)
    rng = random.Random(4)
    words = ["the", "The", "of", "É", "é", "x1", "K", "rare", "中文", "don't", *(f"w{i}" for i in range(40))]
    texts = [rng.choice(" -\n_").join(rng.choices(words, [60 / (i + 1) for i in range(len(words))], k=rng.choice([1, 5, 9, 200])))
             for _ in range(150)]
    texts += [None, "", " .,\x00", "the", "rare " * 3000, texts[3], texts[3]]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(7, texts[1]), (None, "rare rare")]
    items = [(i, rng.choice(texts[:150])) for i in range(12)] + [(90, None), (91, ""), (92, "unheard"), (93, "rare Rare é"), (None, "of")]
    index = index_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, m int").repartition(3))
    got = search(index, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "b")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search(index_documents(docs), items).collect()] == [("q", 1, 1)]
    assert search(index_documents(docs), items.limit(0)).count() == 0
    assert search(index_documents(docs.limit(0)), items).count() == 0
