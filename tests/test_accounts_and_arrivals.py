"""Account-level figures, author names, late arrivals and nested catalog
documents on hand-built rows. All rows are made up for the test."""

import datetime as dt

import pytest

from eventlens import schemas
from eventlens.plans import activity, arrivals, catalog

UTC = dt.timezone.utc


def _event(eid, actor, repo, time, authors=()):
    commits = [(a, True, None, "s", None) for a in authors]
    payload = (None,) * 3 + (commits,) + (None,) * 15
    record = actor and (None, actor[1], None, actor[0], actor[1], None)
    return (eid, None, record, True, "push", repo, payload, time)


def _at(*hms):
    return dt.datetime(2024, 3, 1, *hms, tzinfo=UTC)


@pytest.fixture(scope="module")
def ev(spark):
    rows = [
        _event("e1", (1, "ada"), "r1", _at(10, 0, 5), ["José Bel", "JOSÉ BEL "]),
        _event("e2", (1, "ada2"), "r1", _at(10, 30, 5), ["José Bel", "Jose Bel"]),
        _event("e2", (1, "ada2"), "r1", _at(10, 30, 5), [" ", None, " "]),
        _event("e3", (1, "ada"), "r2", _at(11, 0, 6)),
        _event("e4", (2, "bo"), "r2", _at(23, 59, 59)),
        _event("e5", None, "r2", _at(10, 0, 5)),
        _event("e6", (2, "bo"), "r1", None),
    ]
    return spark.createDataFrame(rows, schemas.EVENT)


def test_extremes_count_renamed_logins_as_one(ev, spark):
    got = {r.grouped_by: (r.max_events, r.min_events) for r in activity.event_extremes_actor_id(ev).collect()}
    assert got == {"actor_id": (4, 1), "second_actor_id": (3, 1), "second_repo_actor_id": (3, 1)}
    none = activity.event_extremes_actor_id(spark.createDataFrame([], schemas.EVENT)).collect()
    assert [(r.max_events, r.min_events) for r in none] == [(None, None)] * 3


def test_authors_merge_case_blanks_and_accent_forms(ev):
    got = {r.author: r.spellings for r in activity.commit_authors_normalized(ev).collect()}
    assert got == {"jos\u00e9 bel": 3, "jose bel": 1, "": 2}


def test_sessions_end_after_more_than_half_an_hour(ev):
    got = {(r.actor_id, r.events, r.repos) for r in activity.actor_sessions(ev).collect()}
    assert got == {(1, 2, 1), (1, 1, 1), (2, 1, 1)}


def test_deduplicated_events_count_copies(ev):
    got = {r.id: r.copies for r in activity.deduplicated_events(ev).collect()}
    assert got == {"e1": 1, "e2": 2, "e3": 1, "e4": 1, "e5": 1, "e6": 1}


def test_late_events_are_compared_with_all_earlier_hours(spark):
    lines = [
        ("2024-03-01-10.json", '{"created_at":"2024-03-01T10:30:00Z"}'),
        ("2024-03-01-11.json", '{"created_at":"2024-03-01T10:10:00Z"}'),
        ("2024-03-01-12-b.json", '{"created_at":"2024-03-01 10:29:59.5"}'),
        ("2024-03-01-12.json", '{"created_at":"2024-03-01T10:30:00Z"}'),
        ("2024-03-01-12.json", '{"created_at":"soon"}'),
        ("2024-03-01-12.json", "[]"),
    ]
    df = spark.createDataFrame([(f, i, t) for i, (f, t) in enumerate(lines)], schemas.EVENT_LINES)
    got = [tuple(r)[1:] for r in arrivals.late_event_share(df).orderBy("hour").collect()]
    assert got == [(1, 0, 0.0, 0.0), (1, 1, 1.0, 1200.0), (2, 1, 0.5, 0.5)]


def test_book_documents_nest_what_exists(spark):
    authors = spark.createDataFrame([(1, "A", None, "1970", None)], "id bigint, first_name string, last_name string, birth_year string, birthplace string")
    publishers = spark.createDataFrame([(5, "P", None)], "id bigint, name string, city string")
    books = spark.createDataFrame(
        [(10, "x", 1, 5, 100, "1980"), (11, "y", 9, None, None, None)],
        "id bigint, title string, author_id bigint, publisher_id bigint, pages int, publication_year string",
    )
    films = spark.createDataFrame(
        [(3, "f3", 10), (2, "f2", 10), (4, "f4", None)], "id bigint, title string, book_id bigint"
    ).selectExpr("*", "'d' director", "90 minutes", "'1999' release_year")
    got = {r.id: r for r in catalog.book_documents(authors, publishers, books, films).collect()}
    assert (got[10].author.first_name, got[10].publisher.name, [f.id for f in got[10].films]) == ("A", "P", [2, 3])
    assert (got[11].author, got[11].publisher, got[11].films) == (None, None, [])
