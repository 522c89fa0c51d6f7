"""The activity analyses over stored tables: each takes ``(spark, tables_dir)``,
reads ``repo_events`` there and returns the analysis of the same name in
``eventlens.plans.activity`` as a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import accounts, activity
from eventlens.sources.tables import read_repo_events
from eventlens.workspace import run_dir


def _stored(analysis: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return analysis(read_repo_events(spark, tables_dir))

    job.__name__, job.__doc__ = analysis.__name__, analysis.__doc__
    return job


distinct_actors = _stored(activity.distinct_actors)
distinct_commit_authors = _stored(activity.distinct_commit_authors)
distinct_repos = _stored(activity.distinct_repos)
distinct_event_types = _stored(activity.distinct_event_types)
count_actors = _stored(activity.count_actors)
count_repos = _stored(activity.count_repos)
count_commits = _stored(activity.count_commits)
activity_headline_counts = _stored(activity.activity_headline_counts)
approx_count_actors_repos = _stored(activity.approx_count_actors_repos)

commit_rows = _stored(activity.commit_rows)
flatten_payload = _stored(activity.flatten_payload)

events_per_second = _stored(activity.events_per_second)
events_per_actor = _stored(activity.events_per_actor)
events_per_actor_id = _stored(activity.events_per_actor_id)
events_per_type_actor = _stored(activity.events_per_type_actor)
events_per_type_actor_repo = _stored(activity.events_per_type_actor_repo)
events_per_type_actor_repo_second = _stored(activity.events_per_type_actor_repo_second)
events_per_type_second_actor = _stored(activity.events_per_type_second_actor)
hourly_event_counts = _stored(activity.hourly_event_counts)
window_count_type_actor = _stored(activity.window_count_type_actor)
window_count_type_actor_repo = _stored(activity.window_count_type_actor_repo)
window_count_type_actor_repo_second = _stored(activity.window_count_type_actor_repo_second)

event_extremes_second = _stored(activity.event_extremes_second)
event_extremes_actor = _stored(activity.event_extremes_actor)
event_extremes_actor_id = _stored(activity.event_extremes_actor_id)
event_extremes_repo = _stored(activity.event_extremes_repo)
event_extremes_second_actor = _stored(activity.event_extremes_second_actor)
event_extremes_second_repo = _stored(activity.event_extremes_second_repo)
event_extremes_second_repo_actor = _stored(activity.event_extremes_second_repo_actor)

commits_per_actor = _stored(activity.commits_per_actor)
commits_per_type_actor = _stored(activity.commits_per_type_actor)
commits_per_type_actor_event = _stored(activity.commits_per_type_actor_event)
commits_per_type_actor_second = _stored(activity.commits_per_type_actor_second)
commit_event_pairs = _stored(activity.commit_event_pairs)
commit_extremes_second = _stored(activity.commit_extremes_second)
commit_extremes_actor = _stored(activity.commit_extremes_actor)
commit_extremes_repo = _stored(activity.commit_extremes_repo)
commit_extremes_second_actor = _stored(activity.commit_extremes_second_actor)
commit_extremes_second_repo = _stored(activity.commit_extremes_second_repo)
commit_extremes_second_repo_actor = _stored(activity.commit_extremes_second_repo_actor)

actors_per_second = _stored(activity.actors_per_second)
actors_per_type_second = _stored(activity.actors_per_type_second)
actors_per_repo_type_second = _stored(activity.actors_per_repo_type_second)
approx_actors_per_type_second = _stored(activity.approx_actors_per_type_second)
actor_extremes_second = _stored(activity.actor_extremes_second)
actor_extremes_second_type = _stored(activity.actor_extremes_second_type)
actor_extremes_second_type_repo = _stored(activity.actor_extremes_second_type_repo)

top_actors_by_events = _stored(activity.top_actors_by_events)
top_repos_by_commits = _stored(activity.top_repos_by_commits)
actor_renames = _stored(activity.actor_renames)
actor_sessions = _stored(activity.actor_sessions)
commit_authors_normalized = _stored(activity.commit_authors_normalized)
repo_case_collisions = _stored(activity.repo_case_collisions)
truncated_commit_lists = _stored(activity.truncated_commit_lists)
repo_families = _stored(activity.repo_families)
repo_bus_factor = _stored(activity.repo_bus_factor)
hot_keys = _stored(activity.hot_keys)
issue_lifecycles = _stored(activity.issue_lifecycles)
close_activity = _stored(accounts.close_activity)
account_retention = _stored(accounts.account_retention)


def rolling_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of the active accounts of each hour and return, from the
    summaries, the accounts active in the latest hour, day and week at every
    hour."""
    path = f"{run_dir(spark, 'active_accounts')}/hours"
    accounts.hourly_accounts(read_repo_events(spark, tables_dir)).write.parquet(path)
    return accounts.rolling_active_accounts(spark.read.parquet(path))


def activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write event counts for every combination of type, actor, repository and
    second, and the size and extremes of each of the 16 levels; return the
    counts."""
    out = run_dir(spark, "activity_cube")
    activity.activity_cube(read_repo_events(spark, tables_dir)).write.parquet(f"{out}/cube")
    cube = spark.read.parquet(f"{out}/cube")
    activity.cube_levels(cube).write.parquet(f"{out}/levels")
    return cube
