"""Figures per repository: daily summaries of arriving events, and how many
authors stand behind half of the commits. Events are made up for the tests."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from unicodedata import normalize

import pytest

from eventlens import schemas
from eventlens.functions.names import WHITE_SPACE
from eventlens.jobs import activity as jobs
from eventlens.plans import activity
from eventlens.sources.tables import stream_table
from eventlens.streaming import summaries

ISO = re.compile(r"(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d)?", re.ASCII)


def _day(text):
    parts = ISO.fullmatch(text) if isinstance(text, str) else None
    if not parts:
        return None
    try:
        at = dt.datetime.fromisoformat(f"{parts[1]}T{parts[2]}{(parts[3] or 'Z').replace('Z', '+00:00')}")
    except ValueError:
        return None
    return at.astimezone(dt.timezone.utc).date()


def _summary(lines):
    """The rule in plain Python, over (file, line_no, text)."""

    def refuse(value):
        raise ValueError(value)

    seen, found = set(), defaultdict(lambda: [0, set(), 0])
    for _, _, text in sorted(lines, key=lambda x: (x[0].encode(), x[1])):
        try:
            event = json.loads(text, parse_constant=refuse)
        except ValueError:
            continue
        if not isinstance(event, dict):
            continue
        if isinstance(event.get("id"), str):
            if event["id"] in seen:
                continue
            seen.add(event["id"])
        inside = lambda key, name: event[key].get(name) if isinstance(event.get(key), dict) else None
        repo = event.get("repo") if isinstance(event.get("repo"), str) else inside("repo", "name")
        day = _day(event.get("created_at"))
        if not isinstance(repo, str) or day is None:
            continue
        row = found[repo, day]
        row[0] += 1
        if type(inside("actor", "id")) is int:
            row[1].add(inside("actor", "id"))
        row[2] += len(inside("payload", "commits")) if isinstance(inside("payload", "commits"), list) else 0
    return {(*key, events, len(accounts), commits) for key, (events, accounts, commits) in found.items()}


TEXTS = [
    '{"id": "1", "repo": "a/b", "created_at": "2026-05-04T23:59:59Z", "actor": {"id": 5}, "payload": {"commits": [{"sha": "x"}, null, 3]}}',
    '{"id": "1", "repo": "a/b", "created_at": "2026-05-04T23:59:59Z", "actor": {"id": 6}}',
    '{"id": 1, "repo": {"name": "a/b"}, "created_at": "2026-05-05 01:00:00.5+02:00", "actor": {"id": "5"}}',
    '{"repo": {"name": "x", "name": "a/b"}, "created_at": "2026-05-04T10:00:00", "actor": {"id": 98765432109876543210}, "payload": {"commits": {}}}',
    '{"repo": "{\\"name\\": \\"text\\"}", "created_at": "2026-05-04T10:00:00", "actor": {"id": 5.5}, "payload": []}',
    '{"id": "2", "repo": {"name": 7}, "created_at": "2026-05-04T10:00:00"}',
    '{"id": "2", "repo": "a/b", "created_at": "2026-05-04T10:00:00"}',
    '{"id": "3", "repo": "a/b", "created_at": "yesterday"}',
    '{"id": "4", "repo": "x", "repo": "A/b", "created_at": "2026-05-05T10:00:00Z", "actor": {"id": 1, "id": 5}}',
    '{"id": "5", "repo": "a/b", "created_at": "2026-05-04T00:00:00Z", "actor": {"id": 5}}',
    '{"id": "6", "repo": "", "created_at": "2026-05-04T00:00:00Z", "actor": null}',
    "[]",
    '{"id": "7", "repo": "a/b", "created_at": "2026-05-04T00:00:00Z", "actor": {"id": 8}, "payload": {"commits": [[], "x"]}}',
]
LINES = [(f"h{n // 3}", n, text) for n, text in enumerate(TEXTS)]


@pytest.mark.parametrize("cuts", [[13], [2, 6, 9, 13]])
def test_late_events_and_restarts(spark, scratch_dir, cuts):
    out = os.path.join(scratch_dir, "out")
    for start, end in zip([0, *cuts], cuts):
        spark.createDataFrame(LINES[start:end], schemas.EVENT_LINES).write.mode("append").parquet(os.path.join(scratch_dir, "event_lines.parquet"))
        stream = stream_table(spark, scratch_dir, "event_lines", schemas.EVENT_LINES)
        summaries.start_repo_days(spark, stream, out, os.path.join(scratch_dir, "ck"), {"availableNow": True}, partitions=2).awaitTermination()
        assert {tuple(r) for r in summaries.read_repo_days(spark, out).collect()} == _summary(LINES[:end])


def _bus_factors(entries):
    """The rule in plain Python, over (repo, author, sha)."""
    commits = defaultdict(set)
    for repo, author, sha in entries:
        if author is not None and sha is not None:
            commits[repo].add((normalize("NFC", normalize("NFD", author).casefold()).strip(WHITE_SPACE), sha))
    found = set()
    for repo, own in commits.items():
        each = sorted(Counter(author for author, _ in own).values(), reverse=True)
        factor = next(n for n in range(1, len(each) + 1) if 2 * sum(each[:n]) >= len(own))
        found.add((repo, len(own), len(each), factor))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bus_factors_of_stored_events(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    rows = spark.read.parquet(os.path.join(tables, "repo_events.parquet")).selectExpr("repo", "explode(payload.commits) c").selectExpr("repo", "c.author", "c.sha")
    assert {tuple(r) for r in jobs.repo_bus_factor(spark, tables).collect()} == _bus_factors(map(tuple, rows.collect()))


def test_bus_factor_by_hand(spark):
    made = {
        "half": "aab" + "c",  # one author has exactly half
        "even": "abcde",  # three of five
        "one": "a",
        "steps": "aaa" + "bb" + "cc" + "dd" + "ef",  # 11 commits: 3 + 2 + 2 reach half
    }
    events = [{"repo": repo, "payload": {"commits": [{"author": a, "sha": str(n)} for n, a in enumerate(authors)]}} for repo, authors in made.items()]
    events += events[:1]  # delivered again
    events.append({"repo": "same", "payload": {"commits": [{"author": a, "sha": "1"} for a in ("Zo\u00eb", " ZOE\u0308", "zo\u00eb\u00a0", None)]}})
    events.append({"repo": "none", "payload": {"commits": [{"author": "a"}, None]}})
    got = {tuple(r) for r in activity.repo_bus_factor(spark.createDataFrame(events, schemas.EVENT)).collect()}
    assert got == {("half", 4, 3, 1), ("even", 5, 5, 3), ("one", 1, 1, 1), ("steps", 11, 6, 3), ("same", 1, 1, 1)}
