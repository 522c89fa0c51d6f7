"""Loading of the catalog tables with their fixed schemas.

Each table is read with exactly the columns and types of
``schemas.CATALOG`` (ids BIGINT, pages and minutes INT, years kept as text),
matched by name, so no row is dropped, changed or added whatever its values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.sources.tables import read_catalog_table

CATALOG_TABLES = ["authors", "publishers", "books", "films"]


def conform_catalog(df: DataFrame, name: str) -> DataFrame:
    """Any DataFrame holding a catalog table's columns, cast by name to the
    fixed types and put in schema order; missing columns become typed
    nulls."""
    schema = schemas.CATALOG[name]
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def load_catalog(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One catalog table read from Parquet with its fixed schema."""
    return conform_catalog(read_catalog_table(spark, tables_dir, name), name)


def write_catalog(
    spark: SparkSession, tables_dir: str, output: str, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write the four typed tables under ``output``; returns their
    locations. Existing tables make the write fail unless ``mode`` is
    ``"overwrite"``."""
    where = {}
    for name in CATALOG_TABLES:
        path = os.path.join(output, name)
        load_catalog(spark, tables_dir, name).write.mode(mode).parquet(path)
        where[name] = path
    return where
