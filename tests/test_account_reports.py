"""Estimates and near matches, against exact counts in plain Python."""

import datetime as dt
import os
from collections import Counter
from unicodedata import normalize

import pytest
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.functions.names import WHITE_SPACE
from eventlens.jobs import activity as jobs
from eventlens.jobs import catalog as catalog_jobs
from eventlens.plans import accounts, activity, catalog

UTC = dt.timezone.utc


def _events(spark, rows):
    """(id, account, repo, time) rows."""
    return spark.createDataFrame([{"id": i, "actor": {"id": a}, "repo": r, "created_at": t, "payload": {}} for i, a, r, t in rows], schemas.EVENT)


def test_accounts_that_act_close_in_time(spark):
    at = lambda h, m, s=0: dt.datetime(2026, 5, 4, h, m, s, tzinfo=UTC)
    rows = [
        ("1", 1, "midnight", dt.datetime(2026, 5, 3, 23, 59, tzinfo=UTC)), ("2", 2, "midnight", at(0, 1)),
        ("3", 1, "edge", at(8, 0)), ("4", 2, "edge", at(8, 5)), ("5", 3, "edge", at(8, 10, 1)),
        ("6", 1, "same", at(9, 0)), ("7", 2, "same", at(9, 0)), ("8", 3, "same", at(9, 0)), ("8", 3, "same", at(9, 0)), ("9", 3, "same", at(9, 1)),
        ("10", 1, "alone", at(9, 0)), ("11", 1, "alone", at(9, 1)), ("12", None, "alone", at(9, 1)),
    ]
    got = {tuple(r) for r in accounts.close_activity(_events(spark, rows)).collect()}
    assert got == {("midnight", 1, 2), ("edge", 1, 2), ("same", 5, 3)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_accounts_are_close_to_exact_counts(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(tables, "repo_events.parquet")).selectExpr("actor.id account", "floor(unix_seconds(created_at) / 3600) hour").dropna().distinct().collect()
    active = {}
    for r in rows:
        active.setdefault(r.hour, set()).add(r.account)
    got = {int(r.hour.replace(tzinfo=UTC).timestamp()) // 3600 if r.hour.tzinfo is None else int(r.hour.timestamp()) // 3600: tuple(r)[1:] for r in jobs.rolling_active_accounts(spark, tables).collect()}
    assert set(got) == set(active)
    for hour, found in got.items():
        for length, estimate in zip((1, 24, 168), found):
            exact = len(set().union(*(active.get(h, ()) for h in range(hour - length + 1, hour + 1))))
            assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_late_events_are_added_to_the_summaries(spark):
    at = lambda h: dt.datetime(2026, 5, 4, h, tzinfo=UTC)
    early, late = ([(str(i), i, "r", at(h)) for i in some] for some, h in ((range(50), 3), (range(40, 60), 3)))
    summaries = accounts.hourly_accounts(_events(spark, early)).union(accounts.hourly_accounts(_events(spark, late)))
    assert [r.active_hour for r in accounts.rolling_active_accounts(summaries).collect()] == [60]
    hour = int(at(3).timestamp()) // 3600
    assert accounts.accounts_between(summaries, hour - 5, hour).first()[0] == 60 and accounts.accounts_between(summaries, 0, 5).first()[0] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hot_keys_are_found(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {name: Counter() for name in ("actor_id", "repo", "org", "commit_author")}
    for r in spark.read.parquet(os.path.join(tables, "repo_events.parquet")).selectExpr("actor.id", "repo", "org", "payload.commits.author").collect():
        for name, values in zip(exact, ([r.id], [r.repo], [r.org], r.author or [])):
            exact[name].update(str(v) for v in values if v is not None)
    got = {(r.column_name, r.value): (r.occurrences, r.total) for r in jobs.hot_keys(spark, tables).collect()}
    for name, counts in exact.items():
        total = sum(counts.values())
        assert {v for v, n in counts.items() if n >= total / 100} <= {v for k, v in got if k == name}
        for (k, value), (n, found_total) in got.items():
            if k == name:
                assert found_total == total and abs(n - counts[value]) <= total / 1000 and counts[value] >= 0.009 * total


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _duplicates(rows):
    import re

    people = []
    for i, first, last, born in rows:
        if last is not None:
            year = re.search("[0-9]{4}", born or "")
            people.append((i, normalize("NFC", normalize("NFD", f"{first} {last}").casefold()).strip(WHITE_SPACE), year and year.group()))
    found = {}
    for i, name, year in people:
        alike = [(j, other) for j, n, other in people if j != i and _near(name, n)]
        if alike:
            found[i] = len(alike), min(j for j, _ in alike), sum(y is not None and y == year for _, y in alike)
    return found


def test_duplicate_authors(spark, data_root):
    made = [
        (1, "Ann", "Lee", "1970"), (2, "ANN", "lee ", "c. 1970"), (3, "Ann", "Leé", None), (4, "Ann", "Le", "1971"), (5, "An", "Leee", "1970"),
        (6, "Bo", "Straße", "1980"), (7, "bo", "STRASSE", "unknown"), (8, "Bo", None, "1980"), (9, "Zed", "Other", "1980"), (10, "Ann", "Lee", "1970"),
    ]
    table = spark.createDataFrame([(*r, None) for r in made], schemas.CATALOG["authors"])
    assert {r.id: tuple(r)[1:] for r in catalog.duplicate_authors(table).collect()} == _duplicates(made)
    tables = os.path.join(data_root, "sf0.001")
    stored = spark.read.parquet(os.path.join(tables, "authors.parquet")).select("id", "first_name", "last_name", "birth_year").collect()
    assert {r.id: tuple(r)[1:] for r in catalog_jobs.duplicate_authors(spark, tables).collect()} == _duplicates(map(tuple, stored))


def test_cube_levels(spark):
    at = dt.datetime(2026, 5, 4, 9, tzinfo=UTC)
    cube = activity.activity_cube(_events(spark, [("1", 1, "a", at), ("2", 1, "b", at), ("3", 2, "b", None)]))
    levels = {tuple(r)[:4]: tuple(r)[4:] for r in activity.cube_levels(cube).collect()}
    assert len(levels) == 16 and levels[(False,) * 4] == (1, 3, 3) and levels[False, False, True, False] == (2, 2, 1) and levels[(True,) * 4] == (3, 1, 1)


def test_cube_adds_up_one_level_at_a_time(spark):
    at = dt.datetime(2026, 5, 4, 9, tzinfo=UTC)
    events = _events(spark, [("1", 1, "a", at), ("2", 1, None, at), ("3", 2, "b", None), ("3", 2, "b", None)])
    cube = activity.activity_cube(events)
    plain = activity.with_second(events).cube(*activity.CUBE_KEYS)
    plain = plain.agg(F.count("*").alias("events"), *((F.grouping(k) == 0).alias(f"by_{k}") for k in activity.CUBE_KEYS)).select(cube.columns)
    assert sorted(map(repr, cube.collect())) == sorted(map(repr, plain.collect()))
    assert activity.activity_cube(events.limit(0)).count() == 0
    # no task holds the groups of all levels at once
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
