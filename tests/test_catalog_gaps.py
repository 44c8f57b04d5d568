"""Catalog gaps and their suggestions against a comparison of every pair."""

import random
from collections import Counter

from encore.operators.similar_text import join_similar
from encore.plans.catalog import catalog_gaps, catalog_gaps_job
from encore.plans.warehouse import dim_songs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspell(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randint(0, len(letters))
        letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "B"])
    return "".join(letters)


def plain(plays, catalog):
    """Rows of the result by comparing every play with every song."""
    known, rows = {(a, t) for a, t, _ in catalog}, set()
    cleaned = Counter((a.replace('"', ""), s.replace('"', "")) for a, s in plays if a is not None and s is not None)
    for (artist, song), n in cleaned.items():
        if (artist, song) in known:
            continue
        near = []
        for a, t, song_id in catalog:
            by_artist, by_song = distance(artist.lower(), a.lower()), distance(song.lower(), t.lower())
            if song_id is not None and 5 * by_artist <= len(artist) and 5 * by_song <= len(song):
                near.append((by_artist + by_song, song_id))
        edits, song_id = min(near, default=(None, None))
        rows.add((artist, song, n, song_id, edits))
    return rows


def test_gaps_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choice("abcde ") for _ in range(rng.randint(1, 32))) for _ in range(40)] + ["", "ÉTÉ 中文 song"]
    catalog = list({(rng.choice(names[:9]), t): None for t in names * 3})
    catalog = [(a, t, None if i % 11 == 0 else f"S{i % 50:03}") for i, (a, t) in enumerate(catalog)]
    plays = [(misspell(rng, a, rng.randint(0, 3)), misspell(rng, t, rng.randint(0, 6))) for a, t, _ in catalog * 4]
    plays += [(None, "a"), ("a", None), ("", ""), ('"' + catalog[5][0], catalog[5][1]), plays[0], plays[0]]
    got = catalog_gaps(spark.createDataFrame(plays, "artist string, song string"),
                       spark.createDataFrame(catalog, "artistName string, title string, songId string")).collect()
    want = plain(plays, catalog)
    assert sum(r[3] is not None for r in want) > 50
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_similar_texts_are_all_found(spark):
    rng = random.Random(8)
    known = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 70))) for _ in range(60)]
    asked = [misspell(rng, t, rng.randint(0, len(t) // 4 + 1)) for t in known * 3]
    got = join_similar(spark.createDataFrame([(t,) for t in asked + [None]], "a string"),
                       spark.createDataFrame([(t,) for t in known + [None]], "b string"), "a", "b", "edits").collect()
    want = {(a, b, distance(a.lower(), b.lower())) for a in asked for b in known if 5 * distance(a.lower(), b.lower()) <= len(a)}
    assert len(got) == len(want) and {(r.a, r.b, r.edits) for r in got} == want


def test_gaps_of_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        listens, songs = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("listen_events", "songs"))
        catalog = [(r.artistName, r.title) for r in dim_songs(songs).collect()]
        got = catalog_gaps_job(spark, folder).collect()
        assert not {(r.artist, r.song) for r in got} & set(catalog)
        assert sum(r.plays for r in got) <= listens.count()
