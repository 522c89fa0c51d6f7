"""Reading activity events from JSON-lines files.

``read_events`` scans a folder of JSON-lines files with the fixed event
schema (no inference pass), or lets Spark infer a schema and then binds it to
the fixed one by field name with ``conform_events``. Use
``sources.event_json`` instead when bad lines must be set aside with their
file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import schemas


def read_events(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Events from JSON-lines files, shaped as ``schemas.EVENT``.

    With ``infer=False`` the fixed schema is given to the reader, so no
    inference job runs and Parquet-style column pruning applies to the JSON
    parse. With ``infer=True`` the schema is discovered from all lines first
    and the result is conformed by name.
    """
    if infer:
        return conform_events(spark.read.json(path))
    return spark.read.schema(schemas.EVENT).json(path)


def _conform(value: Column, have: T.DataType, want: T.DataType) -> Column:
    """Bind ``value`` of type ``have`` to type ``want`` by field name: missing
    fields become typed nulls, unknown ones are dropped, a null struct stays
    null, and leaves are cast (invalid text gives null)."""
    if isinstance(want, T.StructType):
        if not isinstance(have, T.StructType):
            return F.lit(None).cast(want)
        present = {f.name: f.dataType for f in have.fields}
        fields = [
            (
                _conform(value.getField(f.name), present[f.name], f.dataType)
                if f.name in present
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in want.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(want, T.ArrayType):
        if not isinstance(have, T.ArrayType):
            return F.lit(None).cast(want)
        return F.transform(value, lambda x: _conform(x, have.elementType, want.elementType))
    if isinstance(have, (T.StructType, T.ArrayType, T.MapType)) and isinstance(want, T.StringType):
        return F.to_json(value)
    return value.try_cast(want)


def conform_events(df: DataFrame, schema: T.StructType = schemas.EVENT) -> DataFrame:
    """Any DataFrame of events (for example an inferred JSON read) bound to
    the fixed schema by field name at every nesting level."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(_conform(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def rename_public(events: DataFrame) -> DataFrame:
    """The visibility flag under its record name ``publicField``."""
    return events.withColumnRenamed("public", "publicField")
