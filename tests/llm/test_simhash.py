"""SimHash fingerprints and groups against plain Python."""

import random

import xxhash

from encore.llm.components import connected_components
from encore.llm.simhash import covering_masks, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_any_two_bits_are_hidden_by_one_mask():
    masks = covering_masks()
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a, 64))


def test_fingerprint_follows_the_definition():
    texts = ["", " \t\n", "One", "one two", "A b\x0bc  D e\u00a0f \u00c9t\u00e9", "x y z " * 700, None]
    assert [fingerprint(None if t is None else t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert fingerprint(b"word " * 70000) == fingerprint(b"word word word")


def test_links_reach_exactly_the_pairs_within_two_bits(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:8]:
        for _ in range(12):
            base ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))})
            prints.add(base)
    prints |= {0, 1, (1 << 64) - 1, 1 << 63, (1 << 63) + 3}
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"))
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 2 for r in links.collect())
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = groups(range(len(prints)), near)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: got.get(i, i) for i in want} == want


def test_components_of_chains_stars_and_odd_links(spark):
    links = ([(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(3, 3), (None, 7), (39, 100)]
             + [(900, 901), (901, 900), (900, 901)])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {n: 5 for n in [*range(5, 40), *range(100, 161)]} | {900: 900, 901: 900}
    assert {r.node: r.component for r in got} == {n: c for n, c in want.items() if n != c}


def test_groups_of_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame(
        [(4, text, 1), (2, text.upper(), 2), (2, text.upper(), 2), (9, None, 3), (7, "", 4), (None, text, 5),
         (None, "alone here", 6), (11, "other words stand here", 7)], "doc_id long, text string, fingerprint int")
    got = near_duplicates(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == sorted(
        [(4, 2), (2, 2), (2, 2), (9, 7), (7, 7), (None, 2), (None, None), (11, 11)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
