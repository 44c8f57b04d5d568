"""Near-repeated lines against a comparison of every pair."""

import random

from encore.llm.line_dedup import drop_repeated_lines


def plain(rows):
    lines = [((-1 if i is None else i), n, frozenset(line.encode().split()), (i, t))
             for i, t in set(rows) if t is not None for n, line in enumerate(t.split("\n"))]
    lines.sort(key=lambda x: x[:2])
    gone = {(doc, n) for k, (_, n, words, doc) in enumerate(lines) if words
            and any(5 * len(words & w) >= 4 * len(words | w) for _, _, w, _ in lines[:k])}
    return {(i, t): None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if ((i, t), n) not in gone)
            for i, t in rows}


def test_lines_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    words = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(40)]
    bases = [[rng.choice(words) for _ in range(rng.randint(1, 25))] for _ in range(25)]

    def line():
        chosen = list(rng.choice(bases))
        for _ in range(rng.randint(0, 3)):
            chosen[rng.randrange(len(chosen))] = rng.choice(words)
        rng.shuffle(chosen)
        return rng.choice([" ", "  ", "\t"]).join(chosen)

    rows = [(i, "\n".join(line() for _ in range(rng.randint(1, 7)))) for i in range(70)]
    rows += [(100, None), (101, ""), (102, "\n \n"), (103, rows[0][1]), (103, rows[0][1]), (None, rows[5][1]), (104, "x " * 20_000)]
    got = drop_repeated_lines(spark.createDataFrame([r + (1,) for r in rows], "doc_id int, text string, line_no int"))
    want = plain(rows)
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(str((i, want[i, t])) for i, t in rows)
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
