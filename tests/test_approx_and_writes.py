"""Sketch estimates against exact counts, and the jobs that write tables."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import activity
from eventlens.sources import catalog as catalog_source
from eventlens.sources.tables import read_catalog_table, read_repo_events


def _close(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_counts_within_bounds(spark, data_root, scale):
    ev = read_repo_events(spark, os.path.join(data_root, scale))
    est = activity.approx_count_actors_repos(ev).first()
    exact_actors = ev.filter(F.col("actor").isNotNull()).select("actor").distinct().count()
    exact_repos = ev.select("repo").distinct().count()
    assert _close(est.approx_actors, exact_actors)
    assert _close(est.approx_repos, exact_repos)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_actors_per_group_within_bounds(spark, data_root, scale):
    ev = read_repo_events(spark, os.path.join(data_root, scale))
    est = {(r.type, r.second): r.approx_actors for r in activity.approx_actors_per_type_second(ev).collect()}
    exact = {(r.type, r.second): r.actors for r in activity.actors_per_type_second(ev).collect()}
    assert est.keys() == exact.keys()
    bad = {k: (est[k], exact[k]) for k in exact if not _close(est[k], exact[k])}
    assert not bad


def test_dedupe_writes_one_row_per_id_and_is_repeatable(spark, data_root, scratch_dir):
    ev = read_repo_events(spark, os.path.join(data_root, "odd"))
    out = os.path.join(scratch_dir, "events")
    activity.deduplicated_events(ev).write.mode("overwrite").parquet(out)
    first = sorted(map(tuple, spark.read.parquet(out).select("id", "type", "repo").collect()))
    activity.deduplicated_events(ev).write.mode("overwrite").parquet(out)
    again = spark.read.parquet(out)
    assert again.columns == [*ev.columns, "copies"]
    assert again.count() == ev.select("id").distinct().count()
    assert sorted(map(tuple, again.select("id", "type", "repo").collect())) == first
    copies = activity.deduplicated_events(ev)
    assert copies.agg(F.sum("copies")).first()[0] == ev.count()


def test_catalog_load_keeps_every_row(spark, data_root, scratch_dir):
    tables_dir = os.path.join(data_root, "odd")
    written = catalog_source.write_catalog(spark, tables_dir, scratch_dir)
    for name, path in written.items():
        loaded = spark.read.parquet(path)
        source = read_catalog_table(spark, tables_dir, name)
        assert loaded.schema.simpleString() == source.schema.simpleString()
        assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, source.collect()), key=repr)


def test_dedupe_takes_all_values_from_one_copy(spark, data_root):
    ev = read_repo_events(spark, os.path.join(data_root, "odd"))
    copies = {}
    for r in ev.select("id", "type", "repo", "created_at").collect():
        copies.setdefault(r.id, []).append((r.type, r.repo, r.created_at))
    for r in activity.deduplicated_events(ev).collect():
        assert r.copies == len(copies[r.id])
        assert (r.type, r.repo, r.created_at) in copies[r.id]
