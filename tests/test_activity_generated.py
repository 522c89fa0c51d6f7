"""Activity analyses on generated events checked against plain Python.

Events are made up for the test from small pools so that groups collide:
null actors next to actors whose fields are all null, renamed logins, null
types and times, repeated rows, and null, empty and repeated commit lists.
"""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens import schemas
from eventlens.plans import activity

ACTORS = [None, (None,) * 6, (None, "a", None, 1, "a", None), (None, "A", None, 1, "A", None),
          (None, "b", None, 2, "b", None), (None, "c", None, None, "c", None)]
COMMITS = [None, [], [("k", True, None, "s1", None)], [("k", True, None, "s1", None), ("l", None, "m", "s2", None)]]
TIMES = [None, dt.datetime(2024, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 0, 1, 5, tzinfo=dt.timezone.utc),
         dt.datetime(2024, 1, 1, 0, 0, 59, tzinfo=dt.timezone.utc)]

event = st.tuples(
    st.sampled_from(["e1", "e2", "e3"]),
    st.sampled_from(ACTORS),
    st.sampled_from([None, "Push", "Watch"]),
    st.sampled_from(["r/x", "r/X", "r/y"]),
    st.sampled_from(range(len(COMMITS))),
    st.sampled_from(TIMES),
)


def _row(e):
    eid, actor, typ, repo, c, ts = e
    payload = (None,) * 3 + (COMMITS[c],) + (None,) * 15
    return (eid, None, actor, True, typ, repo, payload, ts)


def _second(ts):
    return None if ts is None else ts.second


def _n(c):
    return len(COMMITS[c] or [])


def _key(actor):
    return None if actor is None else tuple(actor)


@settings(max_examples=15, deadline=None)
@given(st.lists(event, min_size=0, max_size=25))
def test_against_plain_python(spark, events):
    ev = spark.createDataFrame([_row(e) for e in events], schemas.EVENT)

    def rows(df, *cols):
        return Counter(tuple(_key(r[c]) if c == "actor" else r[c] for c in cols) for r in df.collect())

    per_type_actor = Counter((t, _key(a)) for _, a, t, _, _, _ in events)
    assert rows(activity.events_per_type_actor(ev), "type", "actor", "events") == Counter(
        (t, a, n) for (t, a), n in per_type_actor.items()
    )

    active = defaultdict(set)
    for _, a, _, _, _, ts in events:
        active[_second(ts)]
        if a is not None:
            active[_second(ts)].add(_key(a))
    assert rows(activity.actors_per_second(ev), "second", "actors") == Counter(
        (s, len(v)) for s, v in active.items()
    )

    sums = Counter()
    for _, a, t, _, c, _ in events:
        sums[(t, _key(a))] += _n(c)
    assert rows(activity.commits_per_type_actor(ev), "type", "actor", "commits") == Counter(
        (t, a, n) for (t, a), n in sums.items()
    )

    repo_counts = Counter(r for _, _, _, r, _, _ in events)
    ext = activity.event_extremes_repo(ev).first()
    assert (ext.max_events, ext.min_events) == (
        (max(repo_counts.values()), min(repo_counts.values())) if events else (None, None)
    )

    tagged = rows(activity.window_count_type_actor(ev), "event_id", "type", "actor", "n_events")
    assert tagged == Counter((i, t, _key(a), per_type_actor[(t, _key(a))]) for i, a, t, _, _, _ in events)

    head = activity.activity_headline_counts(ev).first()
    entries = [x for _, _, _, _, c, _ in events for x in (COMMITS[c] or [])]
    assert tuple(head) == (
        len(events),
        len({_key(a) for _, a, _, _, _, _ in events}),
        len({r for _, _, _, r, _, _ in events}),
        len({t for _, _, t, _, _, _ in events}),
        len(entries),
        len(set(entries)),
    )

    logins = defaultdict(set)
    for _, a, _, _, _, _ in events:
        if a is not None and a[3] is not None and a[4] is not None:
            logins[a[3]].add(a[4])
    got = {(r.actor_id, tuple(r.logins)) for r in activity.actor_renames(ev).collect()}
    assert got == {(i, tuple(sorted(v))) for i, v in logins.items() if len(v) > 1}
