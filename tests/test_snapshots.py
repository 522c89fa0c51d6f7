"""Snapshots of what an updating stream has written."""

import os
import re

from eventlens.streaming import logs as streams


def _write(spark, out, batch, rows):
    streams.write_updates(out)(spark.createDataFrame(rows, "tag INT, total_count BIGINT"), batch)


def _totals(spark, out):
    return {r.tag: r.total_count for r in streams.read_running_tag_counts(spark, out).collect()}


def test_reading_costs_a_snapshot_and_later_batches(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    for batch in range(12):
        _write(spark, out, batch, [(1, batch + 1), (10 + batch, 1)])
    expected = {1: 12} | {10 + b: 1 for b in range(12)}
    take = lambda: streams.take_snapshot(spark, out, ["tag"], ["total_count"])
    assert _totals(spark, out) == expected and take() == 10 and take() == 10 and _totals(spark, out) == expected
    plan = streams.latest_per_key(spark, out, ["tag"], ["total_count"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*batch#\d+ as bigint\) > 10|PartitionFilters: \[.*batch#\d+L? > 10", plan)
    _write(spark, out, 3, [(1, 999), (77, 1)])  # no longer read
    _write(spark, out, 12, [(1, 13), (None, 4)])
    assert _totals(spark, out) == expected | {1: 13, None: 4}
    assert take() == 11 and _totals(spark, out) == expected | {1: 13, None: 4}


def test_an_unfinished_snapshot_is_ignored_and_written_anew(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    for batch in range(3):
        _write(spark, out, batch, [(1, batch + 1)])
    # as if stopped before the snapshot was listed as finished
    spark.createDataFrame([(1, 99, 5)], "tag INT, total_count BIGINT, batch BIGINT").write.parquet(f"{out}-snapshots/upto-1")
    assert _totals(spark, out) == {1: 3}
    assert streams.take_snapshot(spark, out, ["tag"], ["total_count"]) == 1 and _totals(spark, out) == {1: 3}
