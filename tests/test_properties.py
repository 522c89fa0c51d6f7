"""Properties that hold on any input: counts add up, per-row group tags
agree with grouped counts, and partitioning does not change results."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import activity, logs
from eventlens.sources.tables import read_log_lines, read_repo_events

from compare import multiset

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def ev(request, spark, data_root):
    return read_repo_events(spark, os.path.join(data_root, request.param))


def _rows(df):
    return multiset(df.collect())


def test_group_counts_sum_to_rows(ev):
    n = ev.count()
    for fn in (activity.events_per_actor, activity.events_per_type_actor_repo_second, activity.events_per_second):
        assert fn(ev).agg(F.sum("events")).first()[0] == n


def test_window_tags_deduplicated_equal_grouped_counts(ev):
    pairs = [
        (activity.window_count_type_actor, activity.events_per_type_actor, ["type", "actor"]),
        (activity.window_count_type_actor_repo, activity.events_per_type_actor_repo, ["type", "actor", "repo"]),
        (
            activity.window_count_type_actor_repo_second,
            activity.events_per_type_actor_repo_second,
            ["type", "actor", "repo", "second"],
        ),
    ]
    for tagged, grouped, keys in pairs:
        left = tagged(ev).select(*keys, F.col("n_events").alias("events")).distinct()
        assert _rows(left) == _rows(grouped(ev).select(*keys, "events"))


def test_commit_sums_equal_commit_rows(ev):
    entries = activity.commit_rows(ev).count()
    assert activity.commits_per_actor(ev).agg(F.sum("commits")).first()[0] == entries
    assert activity.activity_headline_counts(ev).first().commit_entries == entries


def test_extremes_bound_every_group(ev):
    counts = activity.events_per_type_actor(ev)
    lo, hi = counts.agg(F.min("events"), F.max("events")).first()
    ext = activity._event_extremes(ev, ["type", "actor"]).first()
    assert (ext.max_events, ext.min_events) == (hi, lo)


def test_repartitioning_changes_nothing(ev):
    shuffled = ev.repartition(7, "id")
    for fn in (activity.actors_per_type_second, activity.commits_per_type_actor_second, activity.actor_renames):
        assert _rows(fn(shuffled)) == _rows(fn(ev))


def test_running_totals_are_running_sums(spark, data_root):
    lines = read_log_lines(spark, os.path.join(data_root, "sf0.01"))
    rows = logs.tag_counts_with_totals(lines).collect()
    order = {
        r.file: (r.arrived_at, r.file)
        for r in lines.groupBy("file").agg(F.min("arrived_at").alias("arrived_at")).collect()
    }
    by_tag = {}
    for r in sorted(rows, key=lambda r: order[r.file]):
        running = by_tag.get(r.tag, 0) + r.batch_count
        assert r.total_count == running
        by_tag[r.tag] = running
    totals = {r.tag: r.total_count for r in logs.running_tag_counts(lines).collect()}
    assert totals == by_tag
