"""Fingerprints: edited texts against a plain loop, and likeness of related texts."""

import hashlib
import random

from encore.llm.syncmers import compare_neighbours, fingerprint, likeness


def made_up(rng, n):
    return " ".join("".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_likeness_follows_shared_text():
    rng = random.Random(2)
    a, b = made_up(rng, 400).encode(), made_up(rng, 400).encode()
    assert likeness(fingerprint(a), fingerprint(a)) == 1
    assert likeness(fingerprint(a), fingerprint(b)) < 0.1
    assert likeness(fingerprint(a), fingerprint(b"New start. " + a)) > 0.8
    assert 0.1 < likeness(fingerprint(a), fingerprint(a[:1200] + b)) < 0.8
    assert likeness(fingerprint(b""), fingerprint(b"")) == 1 and likeness(fingerprint(b""), fingerprint(b"a")) == 0


def test_short_texts_have_an_anchor():
    rng = random.Random(4)
    texts = sorted({rng.randbytes(n) for n in range(41) for _ in range(50)})
    prints = [fingerprint(t) for t in texts]
    assert all(prints) and all(likeness(p, p) == 1 for p in prints)
    assert len({str(p) for p in prints}) == len(texts)


def test_anchors_depend_on_the_text_around_them_only():
    text = made_up(random.Random(3), 40).encode()
    alone = dict(fingerprint(text))
    assert len(alone) < 64 and alone.items() <= {h: p - 9 for h, p in fingerprint(b"x" * 9 + text)}.items()


def test_neighbours_over_many_ranges(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, rng.randint(0, 60))) for i in rng.sample(range(1000), 50)] + [(2000, None), (2001, ""), (2002, "é")]
    docs = spark.createDataFrame([r + (0,) for r in rows], "doc_id int, text string, range int").repartition(4)
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    for range_bytes in (64 << 20, 1000):
        got = {r.doc_id: r for r in compare_neighbours(docs, range_bytes).collect()}
        assert len(got) == len(rows)
        for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_single_repeated_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "no id")], "doc_id int, text string")
    assert compare_neighbours(docs).count() == 3
    assert compare_neighbours(docs.limit(1)).count() == 1
    assert compare_neighbours(docs.limit(0)).count() == 0
