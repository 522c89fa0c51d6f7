"""Fixed Spark schemas.

Events follow the shape of a public code-hosting activity feed: an event with
an actor record, a repository, a type-specific payload and a commit list.
Catalog tables are authors, publishers, books and films. Log records are
``time, message, tag`` lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTOR = T.StructType(
    [
        T.StructField("avatar_url", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("gravatar_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

COMMIT = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("distinct", T.BooleanType()),
        T.StructField("message", T.StringType()),
        T.StructField("sha", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("action", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("commits", T.ArrayType(COMMIT)),
        T.StructField("description", T.StringType()),
        T.StructField("distinct_size", T.LongType()),
        T.StructField("forkee", T.StringType()),
        T.StructField("head", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("master_branch", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("pull_request", T.StringType()),
        T.StructField("push_id", T.LongType()),
        T.StructField("pusher_type", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("ref_type", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("size", T.LongType()),
    ]
)

# The stored event table. The JSON key ``public`` is kept under that name in
# Parquet; ``sources.events.rename_public`` gives the ``publicField`` spelling.
EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("org", T.StringType()),
        T.StructField("actor", ACTOR),
        T.StructField("public", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("payload", PAYLOAD),
        T.StructField("created_at", T.TimestampType()),
    ]
)

AUTHORS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_year", T.StringType()),
        T.StructField("birthplace", T.StringType()),
    ]
)

PUBLISHERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

BOOKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("publication_year", T.StringType()),
        T.StructField("publisher_id", T.LongType()),
    ]
)

FILMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("book_id", T.LongType()),
        T.StructField("release_year", T.StringType()),
    ]
)

CATALOG = {
    "authors": AUTHORS,
    "publishers": PUBLISHERS,
    "books": BOOKS,
    "films": FILMS,
}

# Raw text lines with their origin: one row per line of a delivered file.
EVENT_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LOG_RECORD = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("message", T.StringType()),
        T.StructField("tag", T.IntegerType()),
    ]
)
