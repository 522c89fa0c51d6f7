"""Edge cases of reading JSON event lines. The lines are made up."""

from eventlens.operators.aggregates import approx_distinct
from eventlens.sources import event_json
from eventlens.streaming.logs import latest_per_key, read_tag_counts

BAD = [
    "{'id': '1'}",
    '{"id":"1"} {"id":"2"}',
    '{"id":"1"}}',
    '{"id":"1"} x }',
    '{"id":"a\tb"}',
    '{"id":"1"},{"id":"2"}',
    "[1]",
    "",
    " ",
    '{"id":',
    "null",
    '{"id":NaN}',
]
GOOD = ['{"id":"1"}', ' {"id":"1"} ', "{}", '{"id":"1","id":"2"}', '{"a":{"b":1,"b":2}}']


def _lines(spark, texts):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, text string")


def test_a_good_line_is_exactly_one_object(spark):
    lines = _lines(spark, BAD + GOOD)
    assert {r.text for r in event_json.quarantine(lines).collect()} == set(BAD)
    assert sorted(r.text for r in event_json.good_lines(lines).collect()) == sorted(GOOD)


def test_mixed_commit_lists_keep_their_length(spark):
    rows = event_json.conform_fixed(_lines(spark, ['{"payload":{"commits":[1,{"sha":"a","sha":"b"},{"sha":"c"}]}}'])).collect()
    commits = rows[0].payload.commits
    assert len(commits) == 3 and commits[0] is None and commits[2].sha == "c"


def test_conversion_keeps_only_what_the_text_denotes(spark):
    texts = [
        '{"actor":{"id":1.5},"public":"yes"}',
        '{"actor":{"id":true},"public":1}',
        '{"actor":{"id":"42","id":"43"},"public":"true","extra":{"a":1,"a":2}}',
        '{"repo":{"a":1,"a":2},"public":false,"payload":{"commits":[1,{"sha":"a","sha":"b"}]}}',
    ]
    rows = event_json.summary(event_json.conform_inferred(_lines(spark, texts))).orderBy("line_no").collect()
    assert [r.actor_id for r in rows] == [None, None, 43, None]
    assert [r.public_field for r in rows] == [None, None, True, False]
    assert rows[3].repo.startswith("{") and rows[3].commit_count == 2


def test_an_object_with_a_repeated_key_keeps_its_text(spark):
    rows = event_json.conform_fixed(_lines(spark, ['{"repo":{"a":1,"a":2},"org":"{x"}'])).collect()
    assert (rows[0].repo, rows[0].org) == ('{"a":1,"a":2}', "{x")


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), (None,)], "x string")
    assert df.agg(approx_distinct(df.x)).first()[0] == 2


def test_updates_are_ordered_by_batch_number(spark, scratch_dir):
    for batch in (9, 10):
        spark.createDataFrame([(1, batch)], "tag int, total bigint").write.parquet(f"{scratch_dir}/u/batch={batch}")
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    spark.conf.set(key, "false")
    try:
        assert latest_per_key(spark, f"{scratch_dir}/u", ["tag"], ["total"]).first().total == 10
    finally:
        spark.conf.unset(key)


def test_no_counts_before_the_first_good_line(spark, scratch_dir):
    assert read_tag_counts(spark, f"{scratch_dir}/nothing").count() == 0
