"""When accounts are active: together, over ranges of hours, and again on later
days. An account is an actor id, so a renamed login stays one account; events
without an id or a time are left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOSE_SECONDS = 300
HOUR = 3600
# Hours that are put in order together.
HOURS_TOGETHER = 168
# Sketches of 2^14 buckets: a standard error under 1%, next to none for small numbers.
SKETCH_SIZE = 14


def _account_events(ev: DataFrame, *columns: str) -> DataFrame:
    return ev.select(F.col("actor.id").alias("account"), "created_at", *columns).dropna(subset=["account", "created_at"])


def close_activity(ev: DataFrame, seconds: int = CLOSE_SECONDS) -> DataFrame:
    """Per repository, the pairs of events by different accounts at most
    ``seconds`` apart, and the accounts in such pairs. Repeated deliveries count
    once; repositories without a pair give no row.

    Pairs are counted, not built: an event's partners are the events within
    reach less those of its own account. Time is cut into slots of three times
    the reach, so that a busy repository is many tasks' work; events near the
    border of a slot are also sent to the next one, to be counted there by
    others.
    """
    reach = seconds * 1_000_000
    events = _account_events(ev, "id", "repo").distinct().groupBy("repo", "account", F.unix_micros("created_at").alias("at")).agg(F.count("*").alias("n"))
    slot = lambda at: F.floor(at / F.lit(3 * reach))
    seen_from = F.explode(F.array_distinct(F.array(slot(F.col("at") - reach), slot(F.col("at")), slot(F.col("at") + reach))))
    placed = events.withColumn("slot", seen_from).withColumn("home", F.col("slot") == slot(F.col("at")))
    every, own = (Window.partitionBy("repo", "slot", *keys).orderBy("at") for keys in ([], ["account"]))
    others = lambda start, end: F.coalesce(F.sum("n").over(every.rangeBetween(start, end)), F.lit(0)) - F.coalesce(F.sum("n").over(own.rangeBetween(start, end)), F.lit(0))
    # pairs at the same time are seen from both ends
    counted = placed.withColumns({"before": others(-reach, -1), "with": others(0, 0), "after": others(1, reach)}).where("home")
    found = counted.where("before + `with` + after > 0").groupBy("repo", "account").agg(F.sum(F.expr("n * (2 * before + `with`)")).alias("ends"))
    return found.groupBy("repo").agg((F.sum("ends") / 2).cast("bigint").alias("pairs"), F.count("*").alias("accounts"))


def hourly_accounts(ev: DataFrame) -> DataFrame:
    """One compact summary (``accounts``, a sketch) of the accounts active in
    each UTC hour. Summaries of the same hour can be added later: late events
    need no other event of their hour."""
    rows = _account_events(ev).select("account", F.floor(F.unix_seconds("created_at") / HOUR).alias("hour_no"))
    return rows.groupBy("hour_no").agg(F.hll_sketch_agg("account", SKETCH_SIZE).alias("accounts"))


def accounts_between(summaries: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """One row: about how many accounts were active from ``first_hour`` to
    ``last_hour`` (hours since 1970, both included), from stored summaries."""
    some = summaries.where(F.col("hour_no").between(first_hour, last_hour))
    return some.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0)).alias("accounts"))


def rolling_active_accounts(summaries: DataFrame) -> DataFrame:
    """For every hour with an event, about how many accounts were active in
    that hour, in the 24 hours and in the 168 hours that end with it, from the
    summaries of :func:`hourly_accounts` alone.

    Hours are dealt to tasks a week at a time, each with the week before it."""
    hours = summaries.groupBy("hour_no").agg(F.hll_union_agg("accounts").alias("accounts"))
    week = F.floor(F.col("hour_no") / HOURS_TOGETHER)
    placed = hours.withColumn("week", F.explode(F.array(week, week + 1)))
    latest = lambda n: F.hll_sketch_estimate(F.hll_union_agg("accounts").over(Window.partitionBy("week").orderBy("hour_no").rangeBetween(1 - n, 0)))
    estimates = {"active_hour": F.hll_sketch_estimate("accounts"), "active_day": latest(24), "active_week": latest(HOURS_TOGETHER)}
    counted = placed.withColumns(estimates).where(F.col("week") == week)
    return counted.select(F.timestamp_seconds(F.col("hour_no") * HOUR).alias("hour"), *estimates)


def account_retention(ev: DataFrame) -> DataFrame:
    """Of the accounts first seen on a day (UTC), how many were active again
    each number of days later. Days on which none of them was active give no
    row."""
    day = F.floor(F.unix_seconds("created_at") / 86_400).cast("int")
    days = _account_events(ev).select("account", day.alias("day")).distinct()
    firsts = days.groupBy("account").agg(F.min("day").alias("first"))
    active = days.join(firsts, "account").groupBy("first", (F.col("day") - F.col("first")).alias("days_after")).agg(F.count("*").alias("active_accounts"))
    sizes = active.where("days_after = 0").select("first", F.col("active_accounts").alias("cohort_accounts"))
    cohort = F.date_from_unix_date("first").alias("cohort")
    return active.join(sizes, "first").select(cohort, "days_after", "cohort_accounts", "active_accounts", (F.col("active_accounts") / F.col("cohort_accounts")).alias("retention"))
