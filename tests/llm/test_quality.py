"""Quality scores: held-out accuracy on made-up clean and junk texts, and odd inputs."""

import random

import numpy as np

from encore.llm.quality import fit_quality, isotonic, quality_score, statistics


def made_up(rng, good):
    words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 300))]
    return " ".join(words) + "." if good else " ".join(w.upper() + rng.choice(["!!", "$$", "%%"]) for w in words)


def test_scores_separate_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] + (9,) for r in rows], "doc_id int, text string, quality int")
    labels = spark.createDataFrame([(r[0], r[2], 0) for r in rows[:400]] + [(None, 1, 0), (1, None, 0), (9999, 0, 1)],
                                   "doc_id int, quality int, toxic int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in docs.withColumn("score", quality_score(model)).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[400:]]
    assert np.mean(right) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("\n" * 9,), ("word " * 100_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in odd.select(quality_score(model).alias("score")).collect())


def test_no_labels_and_one_class(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id int, quality int")
    score = lambda known: [round(r[0], 6) for r in docs.select(quality_score(fit_quality(docs, known))).collect()]
    assert score(labels.limit(0)) == [0.5, 0.5]
    assert score(labels) == [1, 1]


def test_isotonic_pools_falling_neighbours():
    values, shares = isotonic([0, 1, 2, 3], [0, 3, 1, 4], [4, 4, 4, 4])
    assert list(values) == [0, 0, 1, 2, 3, 3]
    assert list(shares) == [0, 0, 0.5, 0.5, 1, 1]


def test_statistics_of_odd_texts_are_finite():
    for text in (None, b"", b" ", b"\n\n", "é".encode(), b"a" * 1_000_000):
        assert np.isfinite(statistics(text)).all()
