"""Events written as JSON lines read back with the fixed schema and with an
inferred one give the original rows."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.plans import activity
from eventlens.sources.events import conform_events, read_events, rename_public
from eventlens.sources.tables import read_repo_events

from compare import multiset


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("infer", [False, True])
def test_json_round_trip(spark, data_root, scratch_dir, scale, infer):
    events = read_repo_events(spark, os.path.join(data_root, scale))
    path = os.path.join(scratch_dir, "json")
    events.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = read_events(spark, path, infer=infer)
    assert back.schema == schemas.EVENT
    assert multiset(back.collect()) == multiset(events.collect())


def test_conform_fills_missing_and_drops_unknown(spark):
    df = spark.createDataFrame(
        [("1", {"id": "12", "login": "a"}, "x")], "id string, actor struct<id: string, login: string>, extra string"
    )
    row = conform_events(df).first()
    assert row.id == "1" and row.actor.id == 12 and row.actor.login == "a" and row.actor.url is None
    assert row.payload is None and "extra" not in conform_events(df).columns


def test_rename_and_preview(spark, data_root):
    events = read_repo_events(spark, os.path.join(data_root, "sf0.01"))
    assert "publicField" in rename_public(events).columns
    first = activity.preview(events, 5, ["created_at", "id"]).collect()
    assert len(first) == 5
    expected = events.orderBy("created_at", "id").limit(5).select("id").collect()
    assert [r.id for r in first] == [r.id for r in expected]
    assert activity.flatten_payload(events).columns == [f.name for f in schemas.PAYLOAD.fields]
    assert activity.with_second(events).filter(~F.col("second").between(0, 59)).count() == 0
