"""Repositories that share commits, against a plain union of sets."""

import os

import pytest

from eventlens import schemas
from eventlens.jobs import activity as jobs
from eventlens.plans.activity import repo_families


def _families(pairs, repos):
    """(repo, sha) pairs merged one by one."""
    family, holder = {r: {r} for r in repos}, {}
    for repo, sha in pairs:
        a, b = family[repo], family[holder.setdefault(sha, repo)]
        if a is not b:
            a |= b
            for r in b:
                family[r] = a
    return {r: (min(f, key=str.encode), len(f)) for r, f in family.items()}


def _events(spark, commits):
    entry = lambda sha: None if sha == "null entry" else {"sha": sha}
    rows = [{"id": "1", "repo": repo, "payload": {"commits": None if shas is None else [entry(s) for s in shas]}} for repo, shas in commits]
    return spark.createDataFrame(rows, schemas.EVENT)


def test_chains_common_commits_and_repositories_alone(spark):
    chain = [(f"chain{i:02}", [f"s{i}", f"s{i + 1}"]) for i in range(40)]
    forks = [(f"fork{i}", ["everywhere"]) for i in range(300)]
    alone = [("alone", None), ("Alone", []), ("nulls", [None, "null entry"]), ("nulls too", [None])]
    got = {r.repo: (r.family, r.repos) for r in repo_families(_events(spark, [*chain, *forks, *forks, *alone])).collect()}
    expected = {r: ("chain00", 40) for r, _ in chain} | {r: ("fork0", 300) for r, _ in forks} | {r: (r, 1) for r, _ in alone}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_events(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    events = spark.read.parquet(os.path.join(tables, "repo_events.parquet")).select("repo", "payload.commits.sha").collect()
    pairs = [(r.repo, sha) for r in events for sha in r.sha or [] if sha is not None]
    got = {r.repo: (r.family, r.repos) for r in jobs.repo_families(spark, tables).collect()}
    assert got == _families(pairs, {r.repo for r in events})


def test_no_events(spark):
    assert repo_families(_events(spark, [])).count() == 0
