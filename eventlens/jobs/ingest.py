"""Entry points for the ingest jobs over stored raw lines and the catalog
tables. Each writes its tables into a fresh folder under the session's
shared checkpoint folder and returns a view of what it wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import activity, arrivals, catalog
from eventlens.sources import catalog as catalog_source
from eventlens.sources import event_json
from eventlens.sources.tables import read_catalog_table, read_event_lines, read_repo_events
from eventlens.workspace import run_dir


def ingest_event_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the raw event lines with the fixed schema, write the nested
    event table and the quarantine, and return the flat view of the
    events."""
    where = event_json.write_ingest(
        read_event_lines(spark, tables_dir), run_dir(spark, "ingest_event_json")
    )
    return event_json.summary(spark.read.parquet(where["events"]))


def ingest_event_json_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``ingest_event_json``, binding self-described lines by field name
    with conversion; also writes the report of the schema the lines
    describe (keys dropped, fixed fields never seen)."""
    where = event_json.write_ingest(
        read_event_lines(spark, tables_dir),
        run_dir(spark, "ingest_event_json_inferred"),
        inferred=True,
    )
    return event_json.summary(spark.read.parquet(where["events"]))


def quarantine_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event lines that are not one JSON object."""
    return event_json.quarantine(read_event_lines(spark, tables_dir))


def late_event_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late events per hour of arrival, to size a watermark."""
    return arrivals.late_event_share(read_event_lines(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated nested event table (one row per id, all columns
    and the number of copies) and return from it each id's copies, type,
    repository and time."""
    out = os.path.join(run_dir(spark, "dedupe_events"), "events")
    activity.deduplicated_events(read_repo_events(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out).select("id", "copies", "type", "repo", "created_at")


def book_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one nested JSON document per book, one per line, and return the
    documents as read back."""
    tables = [read_catalog_table(spark, tables_dir, name) for name in ("authors", "publishers", "books", "films")]
    documents = catalog.book_documents(*tables)
    out = os.path.join(run_dir(spark, "book_documents"), "books")
    documents.write.option("ignoreNullFields", "false").json(out)
    return spark.read.schema(documents.schema).json(out)


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four catalog tables with their fixed schemas, write them as
    typed tables and return each table's row count as written."""
    out = run_dir(spark, "catalog_load")
    written = catalog_source.write_catalog(spark, tables_dir, out)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, path in written.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
