"""The mix: targets, word by word coverage, repeats and odd rows."""

from collections import Counter

import numpy as np

from encore.llm.mixing import cut_pieces, draw_shards, mix_sources, mixed_documents, share_out, shuffled


def test_shares_respect_weights_and_limits():
    assert share_out(60, [20, 20, 20], [1, 2, 3]) == [10, 20, 30]
    assert share_out(102, [100, 1, 1], [1, 2, 3]) == [96, 3, 3]
    assert share_out(0, [0, 0], [1, 2]) == [0, 0]
    assert share_out(0, [], []) == []


def test_shuffled_is_a_permutation_for_every_size():
    for n in (1, 2, 3, 17, 64, 1000):
        index = np.arange(n)
        places = shuffled(index, np.full(n, n), np.full(n, 7))
        assert sorted(places) == list(range(n))
    assert list(places) != list(range(n))


def test_shards_deal_every_slot_once():
    draws = draw_shards([5000, 0, 300, 1], 1000, seed=1)
    for source, n in enumerate([5000, 0, 300, 1]):
        slots = [s for _, i, first, k in draws if i == source for s in range(first, first + k)]
        assert slots == list(range(n))


def test_pieces_keep_white_space_and_copies():
    text = b"a  b\nc d e f"
    assert cut_pieces(text, [(0, 2), (2, 1)]) == [b"a  b\nc"]
    assert cut_pieces(text, [(4, 2), (0, 2)]) == [b"a  b\ne f"]
    assert cut_pieces(text, [(0, 6), (0, 6), (0, 2)]) == [b"a  b", text, text]


def documents(spark):
    rows = [(i, f"s{i % 3}", " ".join(f"w{i}x{j}" for j in range(i * 7 % 90)), 0) for i in range(60)]
    rows += [(100, None, "no source  here", 1), (101, "tiny", "three\tshort words", 2), (102, "empty", None, 3),
             (102, "empty", "", 3), (5, "s2", "repeated row", 4), (5, "s2", "repeated row", 4), (None, "s2", "no id", 5)]
    return rows, spark.createDataFrame(rows, "doc_id int, source string, text string, size int")


def test_each_source_meets_its_target(spark):
    rows, docs = documents(spark)
    placed, mix = mix_sources(docs, block_words=8, slots_per_shard=50)
    places, taken = placed.collect(), Counter()
    words = Counter()
    for r in mix.collect():
        taken[r.source_no] += r.n_words
        words.update((r.source_no, r.start + w) for w in range(r.first_word, r.first_word + r.n_words))
    assert len(places) == len(rows)
    for r in places:
        assert abs(taken[r.source_no] - r.target) <= 0.5
        assert taken[r.source_no] <= 3 * r.source_size
        assert len({words[r.source_no, r.start + w] for w in range(r["size"])} | {0}) <= 4
    assert max(words.values()) <= 3
    for n in set(taken):  # no word is taken twice before all are taken once
        size = next(r.source_size for r in places if r.source_no == n)
        times = {words[n, w] for w in range(size)}
        assert max(times) - min(times) <= 1


def test_mixed_documents_hold_the_taken_words(spark):
    rows, docs = documents(spark)
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    first = sorted(map(str, mixed.collect()))
    assert first == sorted(map(str, mixed_documents(docs.repartition(5), block_words=8).collect()))
    known = {w for r in rows if r[2] for w in r[2].split()}
    assert {w for r in mixed.collect() for w in r.text.split()} <= known
    total = sum(len((r[2] or "").split()) for r in rows)
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - total) <= 3
    assert mixed_documents(docs.limit(0)).count() == 0
