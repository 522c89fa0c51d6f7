"""How late events arrive, from raw event lines and the hour in the name of
the file that delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.event_json import good_lines, iso_timestamp


def late_event_share(lines: DataFrame) -> DataFrame:
    """Per hour of arrival: its events, those older than the latest time that
    any earlier hour brought, their share and their largest delay in seconds
    (0 if none is late).

    File names start with the UTC hour (``yyyy-MM-dd-HH``). Lines that are no
    JSON object or have no valid ``created_at`` are no events. Only one row
    per hour is put in order; the lines are read once more and compared with
    their hour's row."""
    name = F.regexp_extract("file", r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})[^/]*$", 1)
    created = F.from_json("text", "created_at string")["created_at"]
    events = good_lines(lines).select(
        F.try_to_timestamp(F.concat(name, F.lit(" Z")), F.lit("yyyy-MM-dd-HH X")).alias("hour"),
        F.unix_micros(iso_timestamp(created)).alias("micros"),
    ).dropna()
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("hour").agg(F.max("micros").alias("latest"))
    hours = hours.select("hour", F.max("latest").over(earlier).alias("seen"))
    delay = F.greatest(F.col("seen") - F.col("micros"), F.lit(0))
    return (
        events.join(hours, "hour")
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("micros") < F.col("seen")).alias("late_events"),
            (F.max(delay) / 1_000_000).alias("max_delay_seconds"),
        )
        .select("hour", "events", "late_events", (F.col("late_events") / F.col("events")).alias("late_share"), "max_delay_seconds")
    )
