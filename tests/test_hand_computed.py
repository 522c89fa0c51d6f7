"""Analyses over a handful of rows with results worked out by hand."""

import datetime as dt

import pytest

from eventlens import schemas
from eventlens.plans import activity, catalog, logs

ANN, BOB = {"id": 1, "login": "ann"}, {"id": 2, "login": "bob"}
NINE = dt.datetime(2026, 5, 4, 9, 0, 5, tzinfo=dt.timezone.utc)
TEN = NINE + dt.timedelta(hours=1)
ROWS = [
    ("1", "PushEvent", ANN, "a/x", NINE, 2),
    ("1", "PushEvent", ANN, "a/x", NINE, 2),
    ("2", "PushEvent", ANN, "A/x", TEN, 0),
    ("3", "PushEvent", BOB, "a/x", NINE, None),
    ("4", None, None, "b/y", None, None),
]


@pytest.fixture(scope="module")
def events(spark):
    commits = lambda n: None if n is None else [{"sha": str(i)} for i in range(n)]
    rows = [{"id": i, "type": t, "actor": a, "repo": r, "created_at": at, "payload": {"commits": commits(n)}} for i, t, a, r, at, n in ROWS]
    return spark.createDataFrame(rows, schemas.EVENT)


def _found(df):
    login = lambda v: v.login if hasattr(v, "login") else v
    return sorted(([login(v) for v in row] for row in df.collect()), key=str)


def _rows(*rows):
    return sorted(map(list, rows), key=str)


def test_distinct_values(events):
    assert _found(activity.distinct_actors(events)) == _rows(["ann"], ["bob"], [None])
    assert _found(activity.distinct_repos(events)) == _rows(["a/x"], ["A/x"], ["b/y"])


def test_groups(events):
    found = activity.events_per_type_second_actor(events).select("type", "second", "actor", "events")
    assert _found(found) == _rows(["PushEvent", 5, "ann", 3], ["PushEvent", 5, "bob", 1], [None, None, None, 1])
    found = activity.commits_per_type_actor_event(events).select("type", "actor", "event_id", "commits")
    assert _found(found) == _rows(["PushEvent", "ann", "1", 4], ["PushEvent", "ann", "2", 0], ["PushEvent", "bob", "3", 0], [None, None, "4", 0])
    found = activity.actors_per_repo_type_second(events).select("repo", "type", "second", "actors")
    assert _found(found) == _rows(["a/x", "PushEvent", 5, 2], ["A/x", "PushEvent", 5, 1], ["b/y", None, None, 0])


def test_hours_and_spellings(events):
    found = [(r.hour and r.hour.minute, r.type, r.events) for r in activity.hourly_event_counts(events).collect()]
    assert sorted(found, key=str) == sorted([(0, "PushEvent", 3), (0, "PushEvent", 1), (None, None, 1)], key=str)
    (row,) = activity.repo_case_collisions(events).collect()
    assert tuple(row) == ("a/x", ["A/x", "a/x"], 4)


def test_publishers_and_tags(spark):
    publishers = spark.createDataFrame([(1, "P", "Rome"), (2, "P", None)], schemas.CATALOG["publishers"])
    assert _found(catalog.publisher_locations(publishers)) == _rows([1, "Rome"], [2, None])
    line = lambda file, no, tag: (file, NINE, no, f"2026-05-04T09:00:00,made up,{tag}")
    lines = spark.createDataFrame([line("f", 1, 7), line("f", 2, 7), line("f", 3, "x"), line("g", 1, 7), line("g", 2, -1)], schemas.LOG_LINES)
    assert _found(logs.batch_tag_counts(lines)) == _rows(["f", 7, 2], ["g", 7, 1], ["g", -1, 1])
