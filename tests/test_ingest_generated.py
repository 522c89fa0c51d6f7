"""The fixed-schema JSON reader on generated lines in which every field of
interest takes every JSON kind, checked against the plain-Python reading of
the rules. The lines are made up for the test.

The self-described reader converts other kinds where the fixed one gives
null, so for it only fields that already have the fixed kind are compared.
"""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens import schemas
from eventlens.sources import event_json

from test_ingest import _expected_fixed, _object, _opaque_ok

MISSING = object()
STRINGS = ["a", "é x", "", "123", "true", '{"x": 1}']
NUMBERS = [0, 7, -3, 1.5, 12345678901234]
OBJECTS = [{"id": 5, "name": "o/r"}, {}, {"a": [1, {"b": None}]}]
ANY = STRINGS + NUMBERS + [True, False, None, [], [1, "x"]] + OBJECTS + [MISSING]
TIMES = ["2026-05-04T10:00:00Z", "2026-05-04 10:00:00", "2026-05-04T10:00:00.123+02:00", "2026-02-30T10:00:00",
         "yesterday", 5, None, MISSING]
ACTORS = [{"id": 3, "login": "a"}, {"id": "3", "login": 4}, {"id": 1.5, "login": None}, {"id": True}, {}, "x",
          [1], None, MISSING]
PAYLOADS = [{"commits": [{"sha": "s", "distinct": True}]}, {"commits": []}, {"commits": None},
            {"commits": "x"}, {"commits": {}}, {}, None, MISSING]
SEPARATORS = [(", ", ": "), (",", ":"), (" , ", " :  ")]

field = st.sampled_from
line = st.tuples(
    field(ANY), field(ANY), field(ANY), field(ANY), field(ANY), field(TIMES), field(ACTORS), field(PAYLOADS),
    field(SEPARATORS), st.randoms(use_true_random=False),
)


def _text(values):
    ident, typ, repo, org, public, created, actor, payload, seps, rnd = values
    obj = {"id": ident, "type": typ, "repo": repo, "org": org, "public": public,
           "created_at": created, "actor": actor, "payload": payload}
    items = [(k, v) for k, v in obj.items() if v is not MISSING]
    rnd.shuffle(items)
    return json.dumps(dict(items), separators=seps)


@settings(max_examples=12, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_fixed_reader_on_every_kind(spark, values):
    texts = [_text(v) for v in values]
    lines = spark.createDataFrame([("g", i + 1, t) for i, t in enumerate(texts)], schemas.EVENT_LINES)
    fixed = {r.line_no: r.asDict() for r in event_json.summary(event_json.conform_fixed(lines)).collect()}
    inferred = {r.line_no: r.asDict() for r in event_json.summary(event_json.conform_inferred(lines)).collect()}
    assert sorted(fixed) == sorted(inferred) == list(range(1, len(texts) + 1))
    for i, text in enumerate(texts, start=1):
        obj = _object(text)
        want = _expected_fixed(obj)
        assert {k: fixed[i][k] for k in want} == want, text
        for key in ("repo", "org"):
            assert _opaque_ok(text, obj, key, fixed[i][key], exact=True), (text, key, fixed[i][key])
        for k, v in want.items():
            if v is not None:
                assert inferred[i][k] == v, (text, k)
