"""Analyses of nested activity events.

Every function takes the event DataFrame (schema ``schemas.EVENT``) and
returns a lazy DataFrame. Every row counts, repeated deliveries included.

Conventions
-----------
* An *actor* is the whole actor record: all six fields compared, so a renamed
  login or a differing display login is another actor. A null actor is a
  value of its own (and a group of its own).
* *second* is the second of the minute (0-59) of ``created_at`` in UTC, so
  different minutes share a second; a null time is its own group.
* An event's *commits* is the number of entries in ``payload.commits``; null
  and empty lists give 0 and repeated entries count each time.
* *Active actors* of a group are its distinct non-null actor records.
* Text compares exactly: case, white space and Unicode form matter.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import commit_count, second_of_minute
from eventlens.functions.names import folded_text_udf
from eventlens.operators import (
    approx_distinct,
    count_by,
    distinct_count_by,
    extremes,
    record_key,
    sum_by,
    tag_with_group_measure,
    top_with_ties,
)
from eventlens.operators.graph import components

TOP_K = 10


def with_second(ev: DataFrame) -> DataFrame:
    """Adds ``second``, the second of the minute of ``created_at``."""
    return ev.withColumn("second", second_of_minute("created_at"))


def with_commits(ev: DataFrame) -> DataFrame:
    """Adds ``commits``, the length of the event's commit list (0 if none)."""
    return ev.withColumn("commits", commit_count("payload.commits"))


def by_actor_id(ev: DataFrame) -> DataFrame:
    """The events with ``actor`` replaced by the actor's id, so every
    actor-keyed analysis groups renamed logins of one account together (a
    null actor and a null id both become null)."""
    return ev.withColumn("actor", F.col("actor.id"))


def flatten_payload(ev: DataFrame) -> DataFrame:
    """The payload's fields lifted to top-level columns."""
    return ev.select("payload.*")


# ---------------------------------------------------------------- distinct


def distinct_actors(ev: DataFrame) -> DataFrame:
    """Every distinct actor record, the null actor included once."""
    return ev.select("actor").distinct()


def commit_rows(ev: DataFrame) -> DataFrame:
    """One row per commit entry: the event's id and repository, the entry's
    1-based position in its list and its five fields unchanged."""
    return ev.select(
        F.col("id").alias("event_id"),
        "repo",
        F.posexplode("payload.commits").alias("pos", "c"),
    ).select(
        "event_id",
        "repo",
        (F.col("pos") + 1).cast("int").alias("position"),
        "c.author",
        "c.distinct",
        "c.message",
        "c.sha",
        "c.url",
    )


def distinct_commit_authors(ev: DataFrame) -> DataFrame:
    """Every distinct commit author, null included once when present.

    Explodes only the author field of the commit list, so the scan reads
    that one nested column."""
    return ev.select(F.explode("payload.commits.author").alias("author")).distinct()


def distinct_repos(ev: DataFrame) -> DataFrame:
    """Every distinct repository value."""
    return ev.select("repo").distinct()


def distinct_event_types(ev: DataFrame) -> DataFrame:
    """Every distinct event type, null included once when present."""
    return ev.select("type").distinct()


def _count_rows(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_actors(ev: DataFrame) -> DataFrame:
    """One row: the number of distinct actor values, null counted once."""
    return _count_rows(distinct_actors(ev), "actors")


def count_repos(ev: DataFrame) -> DataFrame:
    """One row: the number of distinct repositories."""
    return _count_rows(distinct_repos(ev), "repos")


def distinct_commits(ev: DataFrame) -> DataFrame:
    """Distinct commit entries, compared on all five fields (nulls equal)."""
    return ev.select(F.inline("payload.commits")).distinct()


def count_commits(ev: DataFrame) -> DataFrame:
    """One row: the number of distinct commit entries on all five fields.
    The same sha with another field different counts again."""
    return _count_rows(distinct_commits(ev), "commits")


def activity_headline_counts(ev: DataFrame) -> DataFrame:
    """One row of headline figures: events, distinct actors, distinct
    repositories, distinct types (a null value counted once in each), commit
    entries and distinct commits.

    The event-level figures are one aggregation pass; distinct commits, at
    commit-entry grain, is a scalar subquery.
    """
    def with_null(c: str):
        # count_distinct skips null; a null present counts as one more value
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    commits = count_commits(ev).scalar()
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(with_null("actor"), F.lit(0)).cast("long").alias("actors"),
        F.coalesce(with_null("repo"), F.lit(0)).cast("long").alias("repos"),
        F.coalesce(with_null("type"), F.lit(0)).cast("long").alias("types"),
        F.coalesce(F.sum(commit_count()), F.lit(0)).cast("long").alias("commit_entries"),
    ).withColumn("commits", commits)


# --------------------------------------------------------- grouped counts


def events_per_second(ev: DataFrame) -> DataFrame:
    """Events per second of the minute."""
    return count_by(with_second(ev), ["second"])


def events_per_actor(ev: DataFrame) -> DataFrame:
    """Events per actor record."""
    return count_by(ev, ["actor"])


def events_per_actor_id(ev: DataFrame) -> DataFrame:
    """Events per actor id, so renamed logins of one account fall together;
    a null actor or a null id form the null group."""
    return count_by(ev.withColumn("actor_id", F.col("actor.id")), ["actor_id"])


def events_per_type_actor(ev: DataFrame) -> DataFrame:
    """Events per event type and actor record."""
    return count_by(ev, ["type", "actor"])


def events_per_type_actor_repo(ev: DataFrame) -> DataFrame:
    """Events per event type, actor record and repository."""
    return count_by(ev, ["type", "actor", "repo"])


def events_per_type_actor_repo_second(ev: DataFrame) -> DataFrame:
    """Events per event type, actor record, repository and second."""
    return count_by(with_second(ev), ["type", "actor", "repo", "second"])


def events_per_type_second_actor(ev: DataFrame) -> DataFrame:
    """Events per event type, second and actor record."""
    return count_by(with_second(ev), ["type", "second", "actor"])


# --------------------------------------------------------- event extremes


def _event_extremes(ev: DataFrame, keys: list[str]) -> DataFrame:
    return extremes(count_by(with_second(ev), keys), "events", "events")


def event_extremes_second(ev: DataFrame) -> DataFrame:
    """Most and fewest events in one second of the minute."""
    return _event_extremes(ev, ["second"])


def event_extremes_actor(ev: DataFrame) -> DataFrame:
    """Most and fewest events of one actor record."""
    return _event_extremes(ev, ["actor"])


def event_extremes_repo(ev: DataFrame) -> DataFrame:
    """Most and fewest events on one repository."""
    return _event_extremes(ev, ["repo"])


def event_extremes_second_actor(ev: DataFrame) -> DataFrame:
    """Most and fewest events per second and actor record."""
    return _event_extremes(ev, ["second", "actor"])


def event_extremes_second_repo(ev: DataFrame) -> DataFrame:
    """Most and fewest events per second and repository."""
    return _event_extremes(ev, ["second", "repo"])


def event_extremes_second_repo_actor(ev: DataFrame) -> DataFrame:
    """Most and fewest events per second, repository and actor record."""
    return _event_extremes(ev, ["second", "repo", "actor"])


def event_extremes_actor_id(ev: DataFrame) -> DataFrame:
    """Most and fewest events per account id, so renamed logins count as one:
    a row each for groups by id, by second and id, and by second, repository
    and id.

    The finest groups are counted once; the others are sums over them."""
    finest = ["second", "repo", "actor_id"]
    groups = count_by(with_second(ev).withColumn("actor_id", F.col("actor.id")), finest)

    def row(name: str, keys: list[str]) -> DataFrame:
        found = extremes(sum_by(groups, keys, F.col("events"), "events"), "events", "events")
        return found.select(F.lit(name).alias("grouped_by"), "*")

    return (
        row("actor_id", ["actor_id"])
        .union(row("second_actor_id", ["second", "actor_id"]))
        .union(row("second_repo_actor_id", finest))
    )


# ------------------------------------------------------------ commit sums


def _commit_sums(ev: DataFrame, keys: list[str]) -> DataFrame:
    return sum_by(with_second(ev), keys, commit_count(), "commits")


def commits_per_actor(ev: DataFrame) -> DataFrame:
    """Commit entries carried by each actor record's events (0 when none)."""
    return _commit_sums(ev, ["actor"])


def commits_per_type_actor(ev: DataFrame) -> DataFrame:
    """Commit entries per event type and actor record."""
    return _commit_sums(ev, ["type", "actor"])


def commits_per_type_actor_event(ev: DataFrame) -> DataFrame:
    """Commit entries per event type, actor record and event id; an event
    delivered twice doubles its group."""
    return _commit_sums(ev.withColumnRenamed("id", "event_id"), ["type", "actor", "event_id"])


def commits_per_type_actor_second(ev: DataFrame) -> DataFrame:
    """Commit entries per event type, actor record and second."""
    return _commit_sums(ev, ["type", "actor", "second"])


def _commit_extremes(ev: DataFrame, keys: list[str]) -> DataFrame:
    return extremes(_commit_sums(ev, keys), "commits", "commits")


def commit_extremes_second(ev: DataFrame) -> DataFrame:
    """Most and fewest commit entries in one second of the minute."""
    return _commit_extremes(ev, ["second"])


def commit_extremes_actor(ev: DataFrame) -> DataFrame:
    """Most and fewest commit entries of one actor record's events."""
    return _commit_extremes(ev, ["actor"])


def commit_extremes_repo(ev: DataFrame) -> DataFrame:
    """Most and fewest commit entries pushed to one repository."""
    return _commit_extremes(ev, ["repo"])


def commit_extremes_second_actor(ev: DataFrame) -> DataFrame:
    """Most and fewest commit entries per second and actor record."""
    return _commit_extremes(ev, ["second", "actor"])


def commit_extremes_second_repo(ev: DataFrame) -> DataFrame:
    """Most and fewest commit entries per second and repository."""
    return _commit_extremes(ev, ["second", "repo"])


def commit_extremes_second_repo_actor(ev: DataFrame) -> DataFrame:
    """Most and fewest commit entries per second, repository and actor."""
    return _commit_extremes(ev, ["second", "repo", "actor"])


def commit_event_pairs(ev: DataFrame) -> DataFrame:
    """Per actor value, its event rows and the number of (commit entry,
    event) pairs formed by pairing every commit entry of the table with every
    event of that actor: ``pairs = C x events``.

    The pair count is arithmetic on two aggregates; the product itself is
    never built. C, the table's total of commit entries, is a scalar
    subquery.
    """
    total = ev.agg(F.coalesce(F.sum(commit_count()), F.lit(0)).cast("long")).scalar()
    per_actor = count_by(ev, ["actor"])
    return per_actor.withColumn("pairs", (F.col("events") * total).cast("long"))


# ------------------------------------------------------ per-row group tags


def window_count_type_actor(ev: DataFrame) -> DataFrame:
    """Every event row with the number of rows sharing its type and actor."""
    rows = ev.select(F.col("id").alias("event_id"), "type", "actor")
    return tag_with_group_measure(rows, ["type", "actor"], F.count(F.lit(1)), "n_events")


def window_count_type_actor_repo(ev: DataFrame) -> DataFrame:
    """Every event row with the number of rows sharing its type, actor and
    repository."""
    rows = ev.select(F.col("id").alias("event_id"), "type", "actor", "repo")
    return tag_with_group_measure(
        rows, ["type", "actor", "repo"], F.count(F.lit(1)), "n_events"
    )


def window_count_type_actor_repo_second(ev: DataFrame) -> DataFrame:
    """Every event row with the number of rows sharing its type, actor,
    repository and second."""
    rows = with_second(ev).select(
        F.col("id").alias("event_id"), "type", "actor", "repo", "second"
    )
    return tag_with_group_measure(
        rows, ["type", "actor", "repo", "second"], F.count(F.lit(1)), "n_events"
    )


# ----------------------------------------------------------- active actors


def _active_actors(ev: DataFrame, keys: list[str]) -> DataFrame:
    return distinct_count_by(with_second(ev), keys, "actor", "actors")


def actors_per_second(ev: DataFrame) -> DataFrame:
    """Active actors per second of the minute."""
    return _active_actors(ev, ["second"])


def actors_per_type_second(ev: DataFrame) -> DataFrame:
    """Active actors per event type and second."""
    return _active_actors(ev, ["type", "second"])


def actors_per_repo_type_second(ev: DataFrame) -> DataFrame:
    """Active actors per repository, event type and second."""
    return _active_actors(ev, ["repo", "type", "second"])


def actor_extremes_second(ev: DataFrame) -> DataFrame:
    """Most and fewest active actors in one second of the minute."""
    return extremes(_active_actors(ev, ["second"]), "actors", "actors")


def actor_extremes_second_type(ev: DataFrame) -> DataFrame:
    """Most and fewest active actors per second and event type."""
    return extremes(_active_actors(ev, ["second", "type"]), "actors", "actors")


def actor_extremes_second_type_repo(ev: DataFrame) -> DataFrame:
    """Most and fewest active actors per second, event type and repository."""
    return extremes(_active_actors(ev, ["second", "type", "repo"]), "actors", "actors")


def approx_count_actors_repos(ev: DataFrame) -> DataFrame:
    """One pass estimating distinct non-null actor records and distinct
    repositories, each within a few percent and exact for small counts."""
    return ev.agg(
        approx_distinct(record_key("actor")).alias("approx_actors"),
        approx_distinct(F.col("repo")).alias("approx_repos"),
    )


def approx_actors_per_type_second(ev: DataFrame) -> DataFrame:
    """Estimated active actors per event type and second."""
    return (
        with_second(ev)
        .groupBy("type", "second")
        .agg(approx_distinct(record_key("actor")).alias("approx_actors"))
    )


# ------------------------------------------------------------- reports


def top_actors_by_events(ev: DataFrame) -> DataFrame:
    """The ten busiest actor records by events, ties at the boundary kept;
    the null actor is left out."""
    counts = count_by(ev.filter(F.col("actor").isNotNull()), ["actor"])
    return top_with_ties(counts, "events", TOP_K)


def top_repos_by_commits(ev: DataFrame) -> DataFrame:
    """The ten repositories receiving the most commit entries, ties kept."""
    sums = sum_by(ev, ["repo"], commit_count(), "commits")
    return top_with_ties(sums, "commits", TOP_K)


def actor_renames(ev: DataFrame) -> DataFrame:
    """Actor ids seen under more than one non-null login, with the sorted
    distinct logins. Logins compare exactly.

    Distinct (id, login) pairs are found first with partial aggregation, so
    a hot actor id contributes a handful of rows, not its events.
    """
    pairs = (
        ev.filter(F.col("actor.id").isNotNull() & F.col("actor.login").isNotNull())
        .select(F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("login"))
        .distinct()
    )
    return (
        pairs.groupBy("actor_id")
        .agg(F.array_sort(F.collect_list("login")).alias("logins"))
        .filter(F.size("logins") > 1)
    )


def commit_authors_normalized(ev: DataFrame) -> DataFrame:
    """Commit authors after case folding, trimming and Unicode normalisation,
    each with its number of exact spellings. Null authors are left out.

    Only distinct spellings are normalised and shuffled."""
    spellings = distinct_commit_authors(ev).filter(F.col("author").isNotNull())
    return count_by(spellings.select(folded_text_udf()("author").alias("author")), ["author"], "spellings")


def repo_bus_factor(ev: DataFrame) -> DataFrame:
    """Per repository, its commits, their authors, and the smallest number of
    authors who together made at least half of the commits.

    A commit is a distinct pair of author and sha; authors count as one if they
    differ only in case, outer white space or Unicode form. Entries without an
    author or a sha are left out.

    Authors with equally many commits are counted together, so what is put in
    order for a repository grows with the square root of its commits at most."""
    entries = ev.select("repo", F.explode("payload.commits").alias("c")).select("repo", "c.author", "c.sha").dropna(subset=["author", "sha"])
    # spellings first: Python sees a commit once, not every entry
    commits = entries.distinct().withColumn("author", folded_text_udf()("author")).distinct()
    levels = count_by(count_by(commits, ["repo", "author"], "each"), ["repo", "each"], "authors")
    level = F.col("each") * F.col("authors")
    whole = Window.partitionBy("repo")
    above = whole.orderBy(F.desc("each")).rowsBetween(Window.unboundedPreceding, -1)
    placed = levels.select(
        "repo",
        "each",
        level.alias("level"),
        F.sum(level).over(whole).alias("commits"),
        F.sum("authors").over(whole).alias("authors"),
        F.coalesce(F.sum(level).over(above), F.lit(0)).alias("commits_above"),
        F.coalesce(F.sum("authors").over(above), F.lit(0)).alias("authors_above"),
    )
    missing = F.col("commits") - 2 * F.col("commits_above")  # twice what the authors above lack of half
    reached = placed.where((missing > 0) & (missing <= 2 * F.col("level")))
    return reached.select("repo", "commits", "authors", (F.col("authors_above") + F.ceil(missing / (2 * F.col("each")))).alias("bus_factor"))


SESSION_GAP_MINUTES = 30


def actor_sessions(ev: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of work per account id: a session ends where more than
    ``gap_minutes`` pass until the account's next event. Per session its first
    and last time, distinct event ids and distinct repositories. Events
    without an account id or a time are left out.

    Events of one account in the same slot of ``gap_minutes`` always belong
    together, so only one row per account and slot is put in order: a very
    busy account sorts its slots, not its events."""
    gap = gap_minutes * 60_000_000
    rows = ev.select(F.col("actor.id").alias("actor_id"), "created_at", "id", "repo").dropna(subset=["actor_id", "created_at"])
    rows = rows.withColumn("slot", F.floor(F.unix_micros("created_at") / F.lit(gap)))
    slots = rows.groupBy("actor_id", "slot").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    in_order = Window.partitionBy("actor_id").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(F.coalesce(idle > gap, F.lit(True)), F.col("first")))
    placed = starts.select("actor_id", "slot", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))
    return (
        rows.join(placed, ["actor_id", "slot"])
        .groupBy("actor_id", "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            F.count_distinct("id").alias("events"),
            F.count_distinct("repo").alias("repos"),
        )
    )


def deduplicated_events(ev: DataFrame) -> DataFrame:
    """One full event row per id with its number of ``copies``; when copies
    differ, the smallest row in Spark's ordering is kept, so reruns give the
    same table. Copies are merged before the shuffle, so an event delivered
    very often costs one row per task."""
    cols = ev.columns
    return (
        ev.groupBy("id")
        .agg(F.min(F.struct(*cols)).alias("_row"), F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols], "copies")
    )


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (any ``n`` rows without one).
    With an order this is a distributed top-n, never a full sort."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def repo_case_collisions(ev: DataFrame) -> DataFrame:
    """Repository values that differ only in letter case: per lower-cased
    name with more than one spelling, the sorted spellings and the events
    on all of them together.

    Spellings are first reduced to one row each with partial aggregation,
    so a hot repository adds one row, not its events."""
    spellings = ev.groupBy("repo").agg(F.count(F.lit(1)).alias("events"))
    return (
        spellings.groupBy(F.lower("repo").alias("repo_key"))
        .agg(
            F.array_sort(F.collect_list("repo")).alias("spellings"),
            F.sum("events").cast("long").alias("events"),
        )
        .filter(F.size("spellings") > 1)
    )


def truncated_commit_lists(ev: DataFrame) -> DataFrame:
    """Per repository, the events whose commit list holds fewer entries than
    the push size the payload reports (feeds cap long lists), and the
    entries missing from those lists in total. Events without a size are
    not counted; repositories without such events give no row.

    Reads only the repository, the size and one boolean per commit entry."""
    listed = commit_count()
    short = ev.filter(F.col("payload.size") > listed)
    return short.groupBy("repo").agg(
        F.count(F.lit(1)).alias("truncated_events"),
        F.sum(F.col("payload.size") - listed).cast("long").alias("missing_entries"),
    )


def hourly_event_counts(ev: DataFrame) -> DataFrame:
    """Events per hour of ``created_at`` (UTC, truncated to the hour) and
    event type; events without a time form the null hour."""
    secs = F.unix_seconds("created_at")
    hour = F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
    return count_by(ev.withColumn("hour", hour), ["hour", "type"])


def repo_families(ev: DataFrame) -> DataFrame:
    """Repositories that share commits, directly or through others, such as
    forks and mirrors: each repository with its family (named by its smallest
    member) and the number of repositories in it. One that shares no commit is
    a family of its own.

    A commit is known by its sha. Each repository is linked to the smallest
    one that has the commit, so a commit found everywhere gives a link per
    repository and not per pair.
    """
    commits = ev.select("repo", F.explode("payload.commits.sha").alias("sha")).where("sha is not null").distinct()
    shared = commits.groupBy("sha").agg(F.min("repo").alias("first"), F.max("repo").alias("last")).where("first < last")
    links = commits.join(shared, "sha").where("repo <> first").select(F.col("repo").alias("a"), F.col("first").alias("b"))
    families = components(links).select(F.col("node").alias("repo"), F.col("component").alias("family"))
    every = ev.select("repo").distinct().join(families, "repo", "left").withColumn("family", F.coalesce("family", "repo"))
    return tag_with_group_measure(every, ["family"], F.count(F.lit(1)), "repos").select("repo", "family", "repos")


CUBE_KEYS = ["type", "actor", "repo", "second"]


def activity_cube(ev: DataFrame) -> DataFrame:
    """Event counts for every combination of type, actor record, repository and
    second of the minute, totals included: one row per group of each of the 16
    choices of these columns. ``by_<column>`` tells whether a column takes part,
    so a null value and a column left out are not mixed up.

    Events are counted once, in the finest groups. Each other choice adds up the
    groups of one with a column more, so a task holds the groups of one choice at
    a time, where ``cube`` would hold those of all 16."""
    levels = {tuple(CUBE_KEYS): count_by(with_second(ev), CUBE_KEYS)}
    for size in reversed(range(len(CUBE_KEYS))):
        for keys in combinations(CUBE_KEYS, size):
            finer = next(k for k in levels if len(k) == size + 1 and set(keys) < set(k))
            levels[keys] = sum_by(levels[finer], keys, F.col("events"), "events")
    levels[()] = levels[()].where("events is not null")  # no events, no group

    def conformed(keys: tuple[str, ...]) -> DataFrame:
        kinds = levels[tuple(CUBE_KEYS)].schema
        values = [F.col(k) if k in keys else F.lit(None).cast(kinds[k].dataType).alias(k) for k in CUBE_KEYS]
        return levels[keys].select(*(F.lit(k in keys).alias(f"by_{k}") for k in CUBE_KEYS), *values, "events")

    return reduce(DataFrame.union, map(conformed, levels))


def cube_levels(cube: DataFrame) -> DataFrame:
    """For each choice of columns in an activity cube, its number of groups and
    their largest and smallest count."""
    return cube.groupBy(*(f"by_{k}" for k in CUBE_KEYS)).agg(
        F.count(F.lit(1)).alias("groups"), F.max("events").alias("max_events"), F.min("events").alias("min_events")
    )


HOT_SHARE = 0.01
# Values counted at a time by each task: errors stay below 0.1% of all rows.
TRACKED_VALUES = 16_384


def hot_keys(ev: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Values that fill at least ``share`` of a column used for joins and
    groupings (actor id, repository, organisation, commit author), with an
    estimate of how often they occur and the column's number of values.

    One pass with a sketch of the most frequent values, whose size does not
    depend on how many there are. Every value above the share is found; one a
    tenth below it is not returned."""
    named = lambda name, value: F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"))
    single = F.array(named("actor_id", F.col("actor.id")), named("repo", F.col("repo")), named("org", F.col("org")))
    authors = F.transform(F.coalesce("payload.commits.author", F.array().cast("array<string>")), lambda a: named("commit_author", a))
    values = ev.select(F.explode(F.concat(single, authors)).alias("v")).select("v.*").where("value is not null")
    most = F.call_function("approx_top_k", F.col("value"), F.lit(int(1 / share) + 20), F.lit(TRACKED_VALUES))
    sketched = values.groupBy("column_name").agg(most.alias("most"), F.count(F.lit(1)).alias("total"))
    found = sketched.select("column_name", F.explode("most").alias("x"), "total")
    return found.select("column_name", F.col("x.item").alias("value"), F.col("x.count").alias("occurrences"), "total").where(F.col("occurrences") >= share * F.col("total"))


def issue_lifecycles(ev: DataFrame) -> DataFrame:
    """Each issue and pull request with the first times it was opened and
    closed, the seconds between them, how often it was reopened, and whether its
    latest event leaves it open or closed (closed, if both happened at once)."""
    action = F.col("payload.action")
    events = ev.where(F.col("type").isin("IssuesEvent", "PullRequestEvent") & action.isin("opened", "closed", "reopened"))
    events = events.select("type", "repo", F.col("payload.number").alias("number"), action.alias("action"), "created_at", "id").dropna(subset=["number", "created_at"])
    when = lambda name, value: F.when(F.col("action") == name, F.col(value))
    items = events.groupBy("type", "repo", "number").agg(
        F.min(when("opened", "created_at")).alias("opened_at"),
        F.min(when("closed", "created_at")).alias("first_closed_at"),
        F.count_distinct(when("reopened", "id")).alias("reopenings"),
        F.max(F.struct("created_at", (F.col("action") == "closed").alias("closed"))).alias("latest"),
    )
    taken = (F.unix_micros("first_closed_at") - F.unix_micros("opened_at")) / 1e6
    state = F.when(F.col("latest.closed"), "closed").otherwise("open")
    return items.select("type", "repo", "number", "opened_at", "first_closed_at", F.when(taken >= 0, taken).alias("seconds_to_close"), "reopenings", state.alias("state"))
