"""Song recommendations and key checks on tables made up for the tests and on the data folders."""

from __future__ import annotations

import os

import pytest
from encore.plans import key_checks
from encore.plans.warehouse import dim_songs, read_model_inputs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_key_checks_match_counts(spark, sf001, name):
    folder = os.path.join(os.path.dirname(sf001), name)
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in key_checks.check_keys_job(spark, folder).collect()}
    assert len(got) == 15 and all(got[k] == 0 for k in got if k[2] == "relationship")
    _, songs, _ = read_model_inputs(spark, folder)
    ids = [r.songId for r in dim_songs(songs).collect()]
    assert got["dim_songs", "songId", "not_null"] == ids.count(None)
    assert got["dim_songs", "songId", "unique"] == len({i for i in ids if i is not None and ids.count(i) > 1})
