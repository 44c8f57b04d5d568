"""Replacing the song catalog of a standing warehouse."""

import pytest

from encore.plans.incremental import incremental_refresh, replace_song_catalog
from encore.plans.store import WarehouseStore
from encore.plans.warehouse import read_model_inputs, wide_from_dir

TABLES = [("dim", "dim_users"), ("dim", "dim_locations"), ("dim", "dim_datetime"), ("dim", "dim_songs"),
          ("dim", "dim_artists"), ("analytics", "fact_streams"), ("analytics", "wide_streams")]


@pytest.mark.parametrize("earlier", ["year is null or year < 2015", "false"])
def test_new_catalog_equals_a_full_build(spark, tmp_path, sf0001, earlier):
    listens, songs, states = read_model_inputs(spark, sf0001)
    store = WarehouseStore(spark, str(tmp_path), register=False)
    incremental_refresh(spark, store, listens, songs.where(earlier), states)
    before = [store.location(*table) for table in TABLES]
    got, want = replace_song_catalog(store, listens, songs), wide_from_dir(spark, sf0001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    after = [store.location(*table) for table in TABLES]
    assert after[:3] == before[:3] and not set(after[3:]) & set(before[3:])
    replace_song_catalog(store, listens, songs.orderBy("title"))
    assert [store.location(*table) for table in TABLES] == after
