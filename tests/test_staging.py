"""Staging tables read by name, and merges of their files.  All messages are made up for the test."""

import datetime as dt

import pytest

from encore import schemas
from encore.sources import staging
from encore.sources.staging import create_staging_tables, day_sizes, filled_columns, merge_days, read_landed
from encore.streaming.ingest import start_ingest

DAY = 86_400_000


def land(spark, folder, texts, **options):
    """Land each list of messages as a batch of its own, with one landing query that goes on where it stopped."""
    for batch in texts:
        rows = [("listen_events", 0, i, dt.datetime(2025, 3, 1), bytearray(t.encode())) for i, t in enumerate(batch)]
        spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        start_ingest(spark, {"path": f"{folder}/in"}, f"{folder}/staging", f"{folder}/ck", trigger={"availableNow": True},
                     **options).awaitTermination()


def play(day, song):
    return f'{{"ts":{1_741_000_000_000 + day * DAY},"song":"{song}"}}'


def rows(df):
    return sorted(map(str, df.collect()))


def sizes(spark, root):
    return {r.day and r.day.day: (r.rows, r.files) for r in day_sizes(spark, root, ["listen_events"]).collect()}


def test_tables_by_name_show_every_landed_row(spark, tmp_path):
    root = f"{tmp_path}/staging"
    names = create_staging_tables(spark, root, database="staging_names_test")
    assert names == [f"staging_names_test.{t}" for t in schemas.TOPICS]
    for topic, name in zip(schemas.TOPICS, names):
        assert spark.table(name).count() == 0
        assert ([(f.name, f.dataType) for f in spark.table(name).schema]
                == [(f.name, f.dataType) for f in schemas.staging_schema(topic)])
    land(spark, tmp_path, [[play(0, "a"), play(1, "b"), "{}"], [play(0, "a")]])
    assert spark.table(names[0]).count() == 4
    assert rows(spark.table(names[0])) == rows(read_landed(spark, root, "listen_events"))
    assert create_staging_tables(spark, root, database="staging_names_test") == names
    assert spark.table(names[0]).where("year = 2025 and day = 3").count() == 2


def test_merging_keeps_rows_and_lets_later_batches_land(spark, tmp_path):
    root = f"{tmp_path}/staging"
    land(spark, tmp_path, [[play(0, f"s{i}"), play(0, f"s{i}"), play(i % 2, "x"), "{}"] for i in range(4)])
    before = rows(read_landed(spark, root, "listen_events"))
    scattered = sizes(spark, root)[3]
    assert scattered[0] == 10 and scattered[1] >= 4
    assert merge_days(spark, root, "listen_events")
    assert rows(read_landed(spark, root, "listen_events")) == before
    assert sizes(spark, root)[3][0] == 10 and 1 < sizes(spark, root)[3][1] < scattered[1]  # the newest batch waits
    assert merge_days(spark, root, "listen_events", finished=True)
    assert sizes(spark, root) == {3: (10, 1), 4: (2, 1), None: (4, 1)}
    assert not merge_days(spark, root, "listen_events", finished=True)

    land(spark, tmp_path, [[play(1, "late")]])
    assert sizes(spark, root) == {3: (10, 1), 4: (3, 2), None: (4, 1)}
    untouched = {r.f for r in read_landed(spark, root, "listen_events").where("day = 3").selectExpr("input_file_name() f").collect()}
    after = rows(read_landed(spark, root, "listen_events"))
    assert merge_days(spark, root, "listen_events", finished=True)
    assert rows(read_landed(spark, root, "listen_events")) == after
    assert sizes(spark, root) == {3: (10, 1), 4: (3, 1), None: (4, 1)}
    assert untouched == {r.f for r in read_landed(spark, root, "listen_events").where("day = 3").selectExpr("input_file_name() f").collect()}
    create_staging_tables(spark, root, database="staging_merge_test")
    assert rows(spark.table("staging_merge_test.listen_events")) == after


def test_a_merge_that_stops_before_its_end_changes_nothing(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/staging"
    land(spark, tmp_path, [[play(0, "a")], [play(0, "b"), play(2, "c")]])
    before = rows(read_landed(spark, root, "listen_events"))
    with monkeypatch.context() as stopped:
        stopped.setattr(staging, "LOG", "not a schema")
        stopped.setattr(staging, "merges", lambda *a: staging.Merges())
        with pytest.raises(Exception, match="(?i)parse|syntax"):
            merge_days(spark, root, "listen_events", finished=True)
    assert rows(read_landed(spark, root, "listen_events")) == before
    assert merge_days(spark, root, "listen_events", finished=True)
    assert rows(read_landed(spark, root, "listen_events")) == before
    assert sizes(spark, root) == {3: (2, 1), 5: (1, 1)}


def test_unknown_fields_become_columns(spark, tmp_path):
    """Columns come with later batches, survive a merge, and earlier files stay as they are."""
    root, database = f"{tmp_path}/staging", "staging_columns_test"

    def land_all(batch):
        land(spark, tmp_path, [batch], new_columns=True)
        create_staging_tables(spark, root, database=database)

    land(spark, tmp_path, [[play(0, "a")]])
    files = set(tmp_path.glob("staging/listen_events/**/*.parquet"))
    land_all(['{"song":"b","Mood":"","SESSIONID":"7","bad key":1,"gone":null,"ingest_batch":"x"}', "[1]",
              '{"song":"c","mood":null,"MOOD":1.5,"hour":9}', '{"song":"d","deep":{"a": [1]}}'])
    land_all(['{"song":"e","mood":"calm","extra_1":true}'])
    assert files <= set(tmp_path.glob("staging/listen_events/**/*.parquet"))

    brought = ["deep", "extra_1", "gone", "ingest_batch", "mood"]
    want = {"a": (None,) * 5, "b": (None, None, None, "x", ""), "c": (None, None, None, None, "1.5"),
            "d": ('{"a":[1]}', None, None, None, None), "e": (None, "true", None, None, "calm")}

    def check():
        for table in (spark.table(f"{database}.listen_events"), read_landed(spark, root, "listen_events")):
            assert table.columns == schemas.LISTEN_EVENTS.fieldNames() + brought
            got = {r.song: tuple(r[c] and r[c].replace(" ", "") for c in brought) for r in table.collect()}
            assert got == want

    check()
    assert merge_days(spark, root, "listen_events", finished=True)
    create_staging_tables(spark, root, database=database)
    check()
    counts = {r.column_name: (r.added, r.filled) for r in filled_columns(
        spark, root, {"listen_events": f"{database}.listen_events"}).collect()}
    assert counts["mood"] == (True, 3) and counts["gone"] == (True, 0) and counts["song"] == (False, 5)
    assert spark.table(f"{database}.auth_events").columns == schemas.AUTH_EVENTS.fieldNames()
