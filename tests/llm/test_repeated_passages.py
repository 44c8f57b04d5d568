"""Repeated passages against a dictionary of all 100-byte windows."""

import random

import pyarrow as pa

from encore.llm import repeated_passages
from encore.llm.repeated_passages import remove_repeats


def plain(rows):
    """Removed byte positions per distinct row, from the first place of every window."""
    texts = sorted({((-1 if i is None else i), (t or "").encode()) for i, t in rows})
    seen, out = {}, {}
    for doc_id, text in texts:
        gone = set()
        for p in range(len(text) - 99):
            if seen.setdefault(text[p:p + 100], (doc_id, p)) != (doc_id, p):
                gone |= set(range(p, p + 100))
        out[doc_id, text] = bytes(b for p, b in enumerate(text) if p not in gone)
    return out


def test_removed_bytes_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(8)]
    passages += ["ab" * 90, "x" * 230, "0123456789" * 13, "q" * 99]
    rows = [(i, "".join(rng.choice([word(), rng.choice(passages), rng.choice(passages)[rng.randint(0, 80):]])
                        for _ in range(rng.randint(1, 12)))) for i in range(90)]
    rows += [(200, rows[3][1]), (201, rows[3][1]), (201, rows[3][1]), (202, None), (203, ""), (None, passages[0] * 2),
             (204, "y" * 100), (205, "y" * 100), (206, "y" * 99)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([r + ("kept",) for r in rows], "doc_id int, text string, key string").repartition(3)
    got = remove_repeats(docs).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert bytes(r.kept) == want[-1 if r.doc_id is None else r.doc_id, bytes(r.text)], r.doc_id


def test_every_window_is_in_one_run():
    rng = random.Random(1)
    texts = [rng.randbytes(n) for n in (0, 99, 100, 3 * repeated_passages.SEGMENT + 5000, 0, 250, 70_000, 10)]
    windows = [(i, p) for i, text in enumerate(texts) for p in range(len(text) - 99)]
    for shared in repeated_passages.SHARED:
        found = [list(zip(*part[:3])) for part in repeated_passages.runs(pa.array(texts), shared)]
        assert [(i, p) for part in found for i, start, n in part for p in range(start, start + n)] == windows


def test_runs_do_not_depend_on_neighbouring_texts():
    rng = random.Random(2)
    texts = [rng.randbytes(n) for n in (40_000, 200_000, 500, 150_000)]
    for shared in repeated_passages.SHARED:
        together = [row[1:] for part in repeated_passages.runs(pa.array(texts), shared) for row in zip(*part)]
        alone = [row[1:] for text in texts for part in repeated_passages.runs(pa.array([text]), shared) for row in zip(*part)]
        assert together == alone


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
