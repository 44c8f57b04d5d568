"""Personal data: fixed formats against plain patterns, and contexts learned from seeds.

All addresses and numbers here are made up for the test.
"""

import random
import re

from encore.llm.personal_data import extract, find_personal_data, passes_luhn, seeds

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return (kind == "email" or kind == "ip" and all(int(p) < 256 for p in match.split("."))
            or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
            or kind == "phone" and 8 <= len(digits) <= 15)


def test_seeds_match_the_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "@", ".", "b.c", "@d.e", "1", "23", "255", "256", ".7", "-", " ", "+4", "(0)", "4111 1111 1111 1111", "é", "%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 16)))
        want = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert seeds(text) == want, text


def test_long_texts_take_linear_time():
    for unit in ("a", "1", "1.", "@", "a@", "+1 ", "a@b."):
        extract(unit * 100_000)


def test_numbers_of_any_length_and_far_contexts():
    assert seeds("0" * 5000 + "1.1.1.1") == [("ip", 0, 5007)]
    assert seeds("1" * 5000 + ".1.1.1") == []
    far = extract("The " + "long" * 50 + " " * 90 + "a@b.c x(a@b.d) y")
    assert [f["context"] for f in far] == ["the " + "long" * 50, "x("]
    assert [f["context"] for f in extract("a@b.c,a@b.d 7 e e@f.g")] == ["", ",", "0 e"]


def test_found_strings_reveal_new_patterns(spark):
    """Local numbers are found behind a pattern of full numbers, then reveal a pattern that has no full number."""
    rows = [f"Please call me at +49 30 {5550100 + i} now." for i in range(40)]
    rows += [f"Please call me at 555-01{i} today" for i in range(10, 17)]
    rows += [f"They ring us on 555-01{i} often" for i in range(10, 17)] + ["They ring us on 555-0199 often", "It is about 555-0198 units"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[len(rows) - 2] == [("phone", 16, 24)] and found[len(rows) - 1] == []


def test_sure_contexts_reveal_other_formats(spark):
    rows = [(i, f"Please call me at +49 30 {5550100 + i} now. Room 12.") for i in range(12)]
    rows += [(50, "Please call me at 555-0199 today"), (51, "It cost about 555-0142 units"), (52, None), (53, ""),
             (54, "about +49 30 5550999"), (None, "call me at 555-0133"), (50, "Please call me at 555-0199 today")]
    docs = spark.createDataFrame([r + (1,) for r in rows], "doc_id int, text string, spans int")
    got = find_personal_data(docs).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [(s.kind, s.start, s.stop, s.seed) for s in r.spans] for r in got}
    assert found[50] == [("phone", 18, 26, False)] and found[None] == [("phone", 11, 19, False)]
    assert found[51] == found[52] == found[53] == []
    assert all(found[i] == [("phone", 18, 32, True)] for i in range(12))
    assert find_personal_data(docs.limit(0)).count() == 0
