"""JSON event ingest checked against a plain-Python reading of the same rules
over whole tables, plus hand-made lines (made up for the test)."""

import datetime as dt
import json
import os
import re

import pytest

from eventlens import schemas
from eventlens.sources import event_json
from eventlens.sources.tables import read_event_lines

ISO = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def _object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _time(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    s = v.replace(" ", "T").replace("Z", "+00:00")
    frac = re.search(r"\.([0-9]+)", s)
    if frac and len(frac.group(1)) > 6:
        s = s.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _expected_fixed(o):
    actor = o.get("actor") if isinstance(o.get("actor"), dict) else None
    payload = o.get("payload") if isinstance(o.get("payload"), dict) else None
    commits = payload.get("commits") if payload else None
    return {
        "id": o.get("id") if isinstance(o.get("id"), str) else None,
        "type": o.get("type") if isinstance(o.get("type"), str) else None,
        "actor_id": actor.get("id") if actor and _is_int(actor.get("id")) else None,
        "actor_login": actor.get("login") if actor and isinstance(actor.get("login"), str) else None,
        "public_field": o.get("public") if isinstance(o.get("public"), bool) else None,
        "created_at": _time(o.get("created_at")),
        "commit_count": len(commits) if isinstance(commits, list) else None,
    }


def _expected_inferred(o):
    e = _expected_fixed(o)
    actor = o.get("actor") if isinstance(o.get("actor"), dict) else None
    if actor and isinstance(actor.get("id"), str) and re.fullmatch(r"-?[0-9]+", actor["id"].strip()):
        e["actor_id"] = int(actor["id"])
    if isinstance(o.get("public"), str) and o["public"].strip().lower() in ("true", "false"):
        e["public_field"] = o["public"].strip().lower() == "true"
    return e


def _opaque_ok(line, obj, key, got, exact):
    v = obj.get(key)
    if isinstance(v, str):
        return got == v
    if isinstance(v, dict):
        if got is None or json.loads(got) != v:
            return False
        return (got in line) if exact else True
    return got is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("inferred", [False, True])
def test_ingest_matches_plain_python(spark, data_root, scale, inferred):
    lines = read_event_lines(spark, os.path.join(data_root, scale))
    raw = {(r.file, r.line_no): r.text for r in lines.collect()}
    conform = event_json.conform_inferred if inferred else event_json.conform_fixed
    got = {(r.file, r.line_no): r for r in event_json.summary(conform(lines)).collect()}
    bad = {(r.file, r.line_no) for r in event_json.quarantine(lines).collect()}
    expect_good = {k for k, t in raw.items() if _object(t) is not None}
    assert set(got) == expect_good
    assert bad == set(raw) - expect_good
    rule = _expected_inferred if inferred else _expected_fixed
    for key in expect_good:
        obj = _object(raw[key])
        row = got[key].asDict()
        want = rule(obj)
        assert {k: row[k] for k in want} == want, (key, raw[key][:200])
        for opaque in ("repo", "org"):
            assert _opaque_ok(raw[key], obj, opaque, row[opaque], exact=not inferred), (key, opaque, row[opaque])


def test_hand_made_lines(spark):
    texts = [
        '{"id": "1", "repo": {"id": 5, "name": "o/r"}, "org": "acme", "public": "true", '
        '"actor": {"id": "77", "login": "x"}, "created_at": "2026-05-04 10:00:00", "payload": {"commits": []}}',
        '{"id": "2", "repo": "o/s", "created_at": "2026-05-04T10:00:00+02:00", "extra": 1}',
        '["not", "an", "object"]',
        '{"id": "3", "repo": "o/t"',
        "",
        '{"id": 4, "created_at": "yesterday", "payload": {"commits": "x"}}',
    ]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], schemas.EVENT_LINES)
    fixed = {r.line_no: r for r in event_json.summary(event_json.conform_fixed(lines)).collect()}
    inferred = {r.line_no: r for r in event_json.summary(event_json.conform_inferred(lines)).collect()}
    assert sorted(fixed) == [1, 2, 6]
    assert fixed[1].repo == '{"id": 5, "name": "o/r"}'
    assert fixed[1].actor_id is None and inferred[1].actor_id == 77
    assert fixed[1].public_field is None and inferred[1].public_field is True
    assert fixed[1].commit_count == 0 and fixed[6].commit_count is None
    assert fixed[1].created_at == dt.datetime(2026, 5, 4, 10, 0)
    assert fixed[2].created_at == dt.datetime(2026, 5, 4, 8, 0)
    assert fixed[6].created_at is None and fixed[6].id is None
    assert inferred[6].id == "4"
    assert json.loads(inferred[1].repo) == {"id": 5, "name": "o/r"}
    assert sorted(r.line_no for r in event_json.quarantine(lines).collect()) == [3, 4, 5]


def test_write_ingest_covers_every_line(spark, data_root, scratch_dir):
    lines = read_event_lines(spark, os.path.join(data_root, "sf0.01"))
    where = event_json.write_ingest(lines, scratch_dir)
    events = spark.read.parquet(where["events"])
    assert events.columns == event_json.CONFORMED_COLUMNS
    assert events.schema["actor"].dataType == schemas.ACTOR
    total = events.count() + spark.read.parquet(where["quarantine"]).count()
    assert total == lines.count()


def test_discovered_schema_names_the_event_fields(spark, data_root):
    lines = read_event_lines(spark, os.path.join(data_root, "sf0.01"))
    found = event_json.discover_event_schema(lines)
    assert found.startswith("OBJECT<")
    for field in ("actor", "created_at", "id", "payload", "repo", "type"):
        assert f"{field}:" in found


def test_schema_report_names_dropped_and_missing_fields(spark):
    texts = ['{"id": "1", "schema_rev": 2, "actor": {"id": 1}}', '{"id": "2", "type": "X"}', "junk"]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], schemas.EVENT_LINES)
    row = event_json.schema_report(lines).first()
    assert row.unknown_keys == ["schema_rev"]
    assert sorted(row.missing_fields) == ["created_at", "org", "payload", "public", "repo"]
    assert "schema_rev" in row.discovered


def test_write_ingest_keeps_existing_tables_unless_told(spark, data_root, scratch_dir):
    lines = read_event_lines(spark, os.path.join(data_root, "sf0.001"))
    event_json.write_ingest(lines, scratch_dir)
    with pytest.raises(Exception):
        event_json.write_ingest(lines, scratch_dir)
    where = event_json.write_ingest(lines, scratch_dir, mode="overwrite")
    assert spark.read.parquet(where["events"]).count() == event_json.good_lines(lines).count()
