"""Physical-plan shapes that matter at scale: no window operators for
extremes or per-row group figures, no Cartesian products, no Python in the
batch analyses, and narrow Parquet reads."""

import contextlib
import inspect
import io
import os

import pytest

from eventlens.jobs import activity, catalog, logs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _jobs(*modules):
    for mod in modules:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                yield name, fn


BATCH = list(_jobs(activity, catalog, logs))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name,job", BATCH, ids=[n for n, _ in BATCH])
def test_no_products_and_no_python(spark, tables, name, job):
    plan = _plan(job(spark, tables))
    unwanted = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
    # Spark has no function for Unicode normalisation; Python sees distinct spellings, commits or the authors' names only
    if name not in ("commit_authors_normalized", "duplicate_authors", "repo_bus_factor"):
        unwanted.append("ArrowEvalPython")
    for op in unwanted:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize(
    "name",
    [n for n, _ in BATCH if "extremes" in n or n.startswith("window_") or n == "commit_event_pairs"],
)
def test_no_window_operator(spark, tables, name):
    job = dict(BATCH)[name]
    assert "Window" not in _plan(job(spark, tables)).replace("window_", "")


@pytest.mark.parametrize(
    "name", ["commits_per_actor", "commit_extremes_repo", "top_repos_by_commits", "truncated_commit_lists"]
)
def test_commit_counts_read_one_nested_field(spark, tables, name):
    plan = _plan(dict(BATCH)[name](spark, tables))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("message" not in s and "sha" not in s for s in scans)
    assert any("commits:array<struct<distinct:boolean>>" in s for s in scans)


def test_filters_reach_the_scan(spark, tables):
    plan = _plan(activity.top_actors_by_events(spark, tables))
    assert "PushedFilters: [IsNotNull(actor)]" in plan


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def _conf(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_group_is_split_when_tags_are_joined_back(spark):
    from pyspark.sql import functions as F

    from eventlens.operators import tag_with_group_measure

    # made-up rows where one key holds half of all rows
    rows = spark.range(100000).select(
        F.col("id").cast("string").alias("event_id"),
        F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 997).alias("k"),
    )
    with _conf(spark, SKEW_CONF):
        plan = _final_plan(tag_with_group_measure(rows, ["k"], F.count(F.lit(1)), "n"))
    assert "SortMergeJoin(skew=true)" in plan


def test_prolific_author_is_split(spark):
    from pyspark.sql import functions as F

    from eventlens import schemas
    from eventlens.plans import catalog

    # made-up catalog where author 1 wrote half of all books
    books = spark.range(60000).select(
        F.col("id"),
        F.lit("t").alias("title"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 500).alias("author_id"),
        F.lit(100).alias("pages"),
        (F.lit(1950) + F.col("id") % 60).cast("string").alias("publication_year"),
        F.lit(1).cast("long").alias("publisher_id"),
    )
    authors = spark.range(500).select(
        "id", F.lit("a").alias("first_name"), F.lit("b").alias("last_name"),
        F.lit("1970").alias("birth_year"), F.lit(None).cast("string").alias("birthplace"),
    )
    assert books.schema.names == schemas.BOOKS.names
    with _conf(spark, SKEW_CONF):
        plan = _final_plan(catalog.window_first_publication(authors, books))
    assert "SortMergeJoin(skew=true)" in plan
