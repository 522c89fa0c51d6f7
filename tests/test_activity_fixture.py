"""Activity analyses on six hand-built events covering renamed and null
actors, null and empty commit lists, repeated commits and shared seconds.

All rows are made up for the test."""

import datetime as dt

import pytest

from eventlens import schemas
from eventlens.plans import activity

UTC = dt.timezone.utc


def _actor(i, login):
    return (None, login, None, i, login, None)


# commit records as (author, distinct, message, sha, url)
A = ("kim", True, None, "s1", None)
B = ("lee", True, None, "s2", None)
C = ("kim", False, None, "s1", None)


def _event(eid, typ, actor, repo, hhmmss, commits):
    h, m, s = hhmmss
    payload = (None,) * 3 + (commits,) + (None,) * 15
    return (eid, None, actor, True, typ, repo, payload, dt.datetime(2024, 3, 1, h, m, s, tzinfo=UTC))


@pytest.fixture(scope="module")
def ev(spark):
    rows = [
        _event("e1", "push", _actor(1, "ada"), "r1", (10, 0, 5), [A, B]),
        _event("e2", "push", _actor(1, "ada"), "r1", (10, 1, 5), [A]),
        _event("e3", "push", _actor(2, "bo"), "r2", (10, 0, 5), [C]),
        _event("e4", "watch", _actor(1, "ada2"), "r1", (10, 0, 7), None),
        _event("e5", "push", _actor(2, "bo"), "r1", (10, 0, 7), []),
        _event("e6", "fork", None, "r2", (10, 0, 59), None),
    ]
    return spark.createDataFrame(rows, schemas.EVENT)


def _one(df):
    (row,) = df.collect()
    return tuple(row)


def test_commit_rows_and_distinct_commits(ev):
    rows = activity.commit_rows(ev).collect()
    assert len(rows) == 4
    assert sorted((r.event_id, r.position) for r in rows) == [("e1", 1), ("e1", 2), ("e2", 1), ("e3", 1)]
    assert sorted(r.author for r in activity.distinct_commit_authors(ev).collect()) == ["kim", "lee"]
    # three distinct records although only two shas
    assert _one(activity.count_commits(ev)) == (3,)


def test_distinct_counts(ev):
    assert activity.distinct_event_types(ev).count() == 3
    assert _one(activity.count_actors(ev)) == (4,)  # the null actor counts once
    assert _one(activity.count_repos(ev)) == (2,)
    assert activity.events_per_actor_id(ev).count() == 3  # ids 1, 2 and null


def test_window_counts_keep_every_row(ev):
    got = {r.event_id: r.n_events for r in activity.window_count_type_actor(ev).collect()}
    assert got == {"e1": 2, "e2": 2, "e3": 2, "e5": 2, "e4": 1, "e6": 1}


def test_event_extremes(ev):
    assert _one(activity.event_extremes_second(ev)) == (3, 1)
    assert _one(activity.event_extremes_actor(ev)) == (2, 1)
    assert _one(activity.event_extremes_repo(ev)) == (4, 2)


def test_commit_sums_count_null_and_empty_as_zero(ev):
    got = {
        (r.type, r.actor.login if r.actor else None): r.commits
        for r in activity.commits_per_type_actor(ev).collect()
    }
    assert got == {("push", "ada"): 3, ("push", "bo"): 1, ("watch", "ada2"): 0, ("fork", None): 0}


def test_commit_event_pairs_without_building_them(ev):
    got = {r.actor.login if r.actor else None: (r.events, r.pairs) for r in activity.commit_event_pairs(ev).collect()}
    # four commit entries in the table times each actor's events
    assert got == {"ada": (2, 8), "bo": (2, 8), "ada2": (1, 4), None: (1, 4)}


def test_commit_extremes_and_active_actors(ev):
    assert _one(activity.commit_extremes_second(ev)) == (4, 0)
    got = {r.second: r.actors for r in activity.actors_per_second(ev).collect()}
    assert got == {5: 2, 7: 2, 59: 0}


@pytest.mark.parametrize(
    "analysis, most_and_fewest",
    [
        (activity.event_extremes_second_actor, (2, 1)),  # ada twice at :05
        (activity.event_extremes_second_repo, (2, 1)),
        (activity.event_extremes_second_repo_actor, (2, 1)),
        (activity.commit_extremes_actor, (3, 0)),  # ada; ada2 has none
        (activity.commit_extremes_repo, (3, 1)),
        (activity.commit_extremes_second_actor, (3, 0)),
        (activity.commit_extremes_second_repo, (3, 0)),
        (activity.commit_extremes_second_repo_actor, (3, 0)),
        (activity.actor_extremes_second, (2, 0)),  # only the null actor at :59
        (activity.actor_extremes_second_type, (2, 0)),
        (activity.actor_extremes_second_type_repo, (1, 0)),
    ],
)
def test_extremes_of_finer_groups(ev, analysis, most_and_fewest):
    assert _one(analysis(ev)) == most_and_fewest


def test_headline_counts(ev):
    row = activity.activity_headline_counts(ev).collect()[0].asDict()
    assert row == {"events": 6, "actors": 4, "repos": 2, "types": 3, "commit_entries": 4, "commits": 3}


def test_top_actors_keep_ties_and_drop_null(ev):
    got = {r.actor.login: r.events for r in activity.top_actors_by_events(ev).collect()}
    assert got == {"ada": 2, "bo": 2, "ada2": 1}


def test_renames(ev):
    got = [(r.actor_id, r.logins) for r in activity.actor_renames(ev).collect()]
    assert got == [(1, ["ada", "ada2"])]


def test_empty_table_gives_one_row_of_nulls(spark):
    empty = spark.createDataFrame([], schemas.EVENT)
    assert _one(activity.event_extremes_actor(empty)) == (None, None)
    assert _one(activity.commit_extremes_second_repo_actor(empty)) == (None, None)
    assert _one(activity.actor_extremes_second(empty)) == (None, None)
    assert _one(activity.count_actors(empty)) == (0,)


def test_actor_id_keying_merges_renames(ev):
    got = {r.actor: r.events for r in activity.events_per_actor(activity.by_actor_id(ev)).collect()}
    assert got == {1: 3, 2: 2, None: 1}
    assert _one(activity.event_extremes_actor(activity.by_actor_id(ev))) == (3, 1)
