"""The command line lists the analyses and runs one to a Parquet folder."""

import os

from eventlens.__main__ import available, main


def test_lists_every_analysis(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("events_per_type_actor", "films_with_books", "parse_log_lines", "ingest_event_json"):
        assert name in out
    assert len(available()) >= 70


def test_runs_to_parquet(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "result")
    assert main(["run", "count_repos", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["repos"]


def test_stream_once(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "a.txt"), "w") as fh:
        # made-up log lines
        fh.write("2024-03-01T10:00:00,m,4\n2024-03-01T10:00:01,m,4\n")
    out = os.path.join(scratch_dir, "out")
    ck = os.path.join(scratch_dir, "ck")
    assert main(["stream", "running-tag-counts", inbox, out, ck, "--once"]) == 0
    from eventlens.streaming.logs import read_running_tag_counts

    assert [tuple(r) for r in read_running_tag_counts(spark, out).collect()] == [(4, 2)]
