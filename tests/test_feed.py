"""Loading an event feed: each event once, however the lines are split into
batches. Feed lines are made up for the tests, some of them broken on purpose."""

import json
import os

import pytest

from eventlens import schemas
from eventlens.sources.tables import stream_table
from eventlens.streaming import feed

DRAIN = {"availableNow": True}


def _strict(text):
    def refuse(value):
        raise ValueError(value)

    try:
        found = json.loads(text, parse_constant=refuse)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def _tally(lines):
    """The rule in plain Python, over (file, line_no, text)."""
    seen, tally = set(), {}
    for file, _, text in sorted(lines, key=lambda x: (x[0].encode(), x[1])):
        counts = tally.setdefault(file, [0, 0, 0, 0])
        counts[0] += 1
        event = _strict(text)
        own = event.get("id") if event is not None else None
        if event is None:
            counts[1] += 1
        elif isinstance(own, str) and own in seen:
            counts[2] += 1
        else:
            counts[3] += 1
            if isinstance(own, str):
                seen.add(own)
    return {file: tuple(counts) for file, counts in tally.items()}


LINES = [
    ("h1", 1, '{"id": "7", "type": "first"}'),
    ("h1", 2, '{"id": "7", "type": "again"}'),
    ("h1", 3, '{"id": 7, "type": "number"}'),
    ("h1", 4, '{"id": "8", "id": "9", "type": "last key"}'),
    ("h1", 5, "<html>"),
    ("h2", 1, '{"id": "7", "type": "later"}'),
    ("h2", 2, '{"id": "9", "type": "later"}'),
    ("h2", 3, '{"type": "no id"}'),
    ("h2", 4, '{"type": "no id"}'),
    ("h3", 1, '{"id": "8", "type": "fresh"}'),
    ("h3", 2, ""),
]


@pytest.mark.parametrize("cuts", [[11], [1, 11], [5, 6, 9, 11]])
def test_batches_and_restarts_do_not_matter(spark, scratch_dir, cuts):
    out, table = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "event_lines.parquet")
    done = 0
    for cut in cuts:  # each delivery is a run of its own, resumed from the checkpoint
        spark.createDataFrame(LINES[done:cut], schemas.EVENT_LINES).write.mode("append").parquet(table)
        stream = stream_table(spark, scratch_dir, "event_lines", schemas.EVENT_LINES)
        feed.start_event_feed(spark, stream, out, os.path.join(scratch_dir, "ck"), DRAIN, partitions=2).awaitTermination()
        done = cut
    events = spark.read.parquet(os.path.join(out, "events"))
    assert sorted(r.type for r in events.collect()) == ["first", "fresh", "last key", "no id", "no id", "number"]
    assert {(r.file, r.line_no) for r in spark.read.parquet(os.path.join(out, "bad_lines")).collect()} == {("h1", 5), ("h3", 2)}
    assert {tuple(r) for r in feed.read_feed_tally(spark, out).collect()} == {("h1", 5, 1, 1, 3), ("h2", 4, 0, 2, 2), ("h3", 2, 1, 0, 1)}


def test_a_repeated_batch_replaces_what_it_wrote(spark, scratch_dir):
    batch = spark.createDataFrame([(*LINES[0], "new"), (*LINES[4], "bad")], f"{feed.LINE}, status STRING")
    write = feed.feed_writer(scratch_dir)
    write(batch, 0)
    write(batch, 0)
    assert [tuple(r) for r in feed.read_feed_tally(spark, scratch_dir).collect()] == [("h1", 2, 1, 0, 1)]
    assert spark.read.parquet(os.path.join(scratch_dir, "events")).count() == 1
