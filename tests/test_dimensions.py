"""Catalog and location dimensions against plain loops over the rows."""

import hashlib
import os
from collections import defaultdict

import pytest

from encore.plans import warehouse
from encore.plans.warehouse import read_model_inputs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(spark, request):
    return read_model_inputs(spark, os.path.join(data_root(), request.param))


def cleaned(text):
    return (text or "").replace('"', "").replace("\\", "")


def highest(values):
    return max((v for v in values if v is not None), default=None)


def test_songs_and_artists(inputs):
    songs, artists = defaultdict(list), defaultdict(list)
    for r in inputs[1].collect():
        songs[cleaned(r.artist_name), cleaned(r.title)].append(r)
        artists[cleaned(r.artist_name)].append(r)
    attributes = ["duration", "key", "key_confidence", "loudness", "song_hotttnesss", "tempo", "year"]
    want = {(min((r.song_id for r in rows if r.song_id is not None), default=None), *name,
             *(highest(r[a] for r in rows) for a in attributes)) for name, rows in songs.items()}
    got = [tuple(r) for r in warehouse.dim_songs(inputs[1]).collect()]
    assert len(got) == len(songs) and set(got) == want
    want = {(hashlib.md5(name.encode()).hexdigest(), highest(r.artist_latitude for r in rows), highest(r.artist_longitude for r in rows),
             highest(r.artist_location for r in rows), name) for name, rows in artists.items()}
    got = [tuple(r) for r in warehouse.dim_artists(inputs[1]).collect()]
    assert len(got) == len(artists) and set(got) == want


def test_locations(inputs):
    listens, _, states = inputs
    named, places = {r.stateCode: r.stateName for r in states.collect()}, defaultdict(list)
    for r in listens.select("city", "state", "lat", "lon", "processed_time").collect():
        places[r.city, r.state if r.state in named else "NA", named.get(r.state, "NA"), r.lat, r.lon].append(r.processed_time)
    got = {tuple(r)[1:6]: r for r in warehouse.dim_locations(listens, states).collect()}
    assert {place: r.processed_time for place, r in got.items()} == {place: max(times) for place, times in places.items()}
    key_parts = defaultdict(set)
    for r in got.values():
        key_parts[r.locationKey].add((r.city, r.stateName, r.latitude, r.longitude))
    assert all(len(parts) == 1 for parts in key_parts.values())
