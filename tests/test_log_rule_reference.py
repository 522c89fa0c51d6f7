"""The log-line rule checked against a plain-Python reading of it, over
whole tables and over generated lines."""

import datetime as dt
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens import schemas
from eventlens.plans import logs
from eventlens.sources.tables import read_log_lines

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
PREFIX = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}")


def parse(line):
    """(time, message, tag) for a good line, None for a bad one."""
    if line is None:
        return None
    fields = line.split(",")
    if len(fields) < 3:
        return None
    prefix = fields[0][:19]
    if not PREFIX.fullmatch(prefix):
        return None
    try:
        time = dt.datetime.strptime(prefix, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if not re.fullmatch(r"-?[0-9]+", fields[2]):
        return None
    tag = int(fields[2])
    if not INT_MIN <= tag <= INT_MAX:
        return None
    return time, fields[1], tag


def _check(spark, lines_df):
    rows = {(r.file, r.line_no): r.line for r in lines_df.collect()}
    good = {(r.file, r.line_no): (r.time, r.message, r.tag) for r in logs.parse_log_lines(lines_df).collect()}
    bad = {(r.file, r.line_no) for r in logs.log_bad_lines(lines_df).collect()}
    for key, line in rows.items():
        expected = parse(line)
        if expected is None:
            assert key in bad and key not in good, repr(line)
        else:
            assert good.get(key) == expected, repr(line)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, scale):
    _check(spark, read_log_lines(spark, os.path.join(data_root, scale)))


# Lines built from pieces that sit near the rule's edges: made up for the test.
piece = st.sampled_from(
    ["2024-03-01T12:30:00", "2024-02-29T23:59:59", "2023-02-29T00:00:00", "2024-03-01 12:30:00",
     "2024-13-01T00:00:00", "2024-03-01T24:00:00", "2024-03-01T12:30:60", "2024-03-01T12:30:00Z",
     "2024-03-01T12:30:00.5", "", "x", "7", "-7", "007", " 7", "7 ", "2147483647", "2147483648",
     "-2147483648", "-2147483649", "1.5", "msg", "a b", "é", "\t"]
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(piece, min_size=0, max_size=5), min_size=1, max_size=30))
def test_generated_lines(spark, parts):
    texts = [",".join(p) for p in parts]
    df = spark.createDataFrame(
        [("g", dt.datetime(2024, 3, 1), i + 1, t) for i, t in enumerate(texts)], schemas.LOG_LINES
    )
    _check(spark, df)
