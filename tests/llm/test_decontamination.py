"""Benchmark passages against a word-by-word search."""

import random
import re

import pytest

from encore.llm.decontamination import decontaminate, mark_contamination


def plain_words(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)


def plain_hits(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        sought = plain_words(passage)
        for window in [sought[i:i + 10] for i in range(max(1, len(sought) - 9))] if sought else []:
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), hit, sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "of", "Éa", "x1", "AND", "b", "c", "d e"]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(3, 16)))) for i in range(12)]
    items += [(10, items[3][1]), (None, "rare passage"), (70, None), (71, " .,! "), (11, "Lone"), (11, "Lone")]
    texts = [None, "", "...", "lone", "LONE-lone wolf", "a Rare, passage", "the " * 3000]
    for _ in range(40):
        parts = [rng.choice([rng.choice(words), items[rng.randrange(12)][1].replace(" ", rng.choice([" ", " - ", "\n"]))])
                 for _ in range(rng.randint(1, 9))]
        texts.append(" ".join(parts))
    return items, [(i, t, "kept") for i, t in enumerate([*texts, texts[9]])]


@pytest.mark.parametrize("windows_per_pass", [250_000, 20])
def test_hits_match_a_plain_search(spark, rows, windows_per_pass):
    items, docs = rows
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = mark_contamination(spark.createDataFrame(docs, "doc_id int, text string, contamination string"),
                             benchmark, windows_per_pass).collect()
    assert len(got) == len(docs)
    for r in got:
        c = r.contamination
        hit = {w for s in c["spans"] for w in range(s["start"], s["stop"])}
        assert (c["n_words"], hit, c["items"]) == plain_hits(r.text, items)


def test_removal_of_documents_and_spans(spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "So: One, two -- three four. End"), (2, "one two three"), (3, None), (4, ""),
                                  (5, "one two three four one two three four")], "doc_id int, text string")
    assert {r.doc_id for r in decontaminate(docs, items).collect()} == {2, 3, 4}
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, remove="spans").collect()}
    assert cut == {1: "So: . End", 2: "one two three", 3: None, 4: "", 5: ""}
    assert decontaminate(docs, items.limit(0)).count() == 5
    assert decontaminate(docs.limit(0), items).count() == 0
