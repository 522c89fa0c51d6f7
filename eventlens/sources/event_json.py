"""Ingest of raw JSON event lines into the typed nested event table.

Input rows are ``file, line_no, text`` (``schemas.EVENT_LINES``), one per line
of a delivered file (``sources.files.read_line_files`` makes them from a
folder of files). A line is *good* when it is one JSON object; blank,
truncated, non-JSON and non-object lines are *bad* and are set aside in a
quarantine with their file and line number. Good and bad lines together
cover every input line exactly once.

Two readers bind the good lines to the fixed nested schema:

``conform_fixed``
    Parses with the fixed schema. Keys match by exact name; missing keys,
    JSON null and values of the wrong kind give null (a quoted number is not
    a number, the string ``"true"`` is not a boolean); unknown keys are
    dropped. ``repo`` and ``org`` keep a string's value or an object's text
    as written in the line.
``conform_inferred``
    Lets each value describe itself (read as Spark's semi-structured
    ``VARIANT``), then binds fields to the fixed schema by name, converting a
    value of another kind when its text denotes a valid value of the target
    type (``"42"`` to 42, ``"true"`` to true, but not 1.5 to 1 or 1 to true). Objects in ``repo``/``org``
    keep their JSON text, re-serialised.

In both, ``created_at`` is ISO-8601 text: ``T`` or a space between date and
time, optional fraction, optional ``Z`` or ``+hh:mm`` offset, none meaning
UTC; anything else gives null. The key ``public`` becomes ``publicField``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens import schemas
from eventlens.functions.json_text import member_text_udf

# ISO-8601 date-time as the event feed writes it.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
OPAQUE_TEXT_KEYS = ["repo", "org"]

# The fixed event schema as read from JSON: created_at is taken as text and
# parsed by ``iso_timestamp``.
_JSON_FIELDS = [
    T.StructField("created_at", T.StringType()) if f.name == "created_at" else f
    for f in schemas.EVENT.fields
]


def _with_variants(data_type: T.DataType, every: bool = False) -> T.DataType:
    """The same shape with every string leaf (or ``every`` leaf) read as
    ``VARIANT``, so the JSON kind of each value can be checked after
    parsing."""
    if isinstance(data_type, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType, every)) for f in data_type.fields])
    if isinstance(data_type, T.ArrayType):
        # records in a list are taken as text and parsed one by one, so that
        # an entry of another kind does not cost the whole list
        records = isinstance(data_type.elementType, T.StructType)
        return T.ArrayType(T.StringType() if records else _with_variants(data_type.elementType, every))
    return T.VariantType() if every or isinstance(data_type, T.StringType) else data_type


def _read_schema(every: bool) -> T.StructType:
    """The event schema with leaves as ``VARIANT``, except created_at, which is
    parsed from its text."""
    return T.StructType(
        [f if f.name == "created_at" else T.StructField(f.name, _with_variants(f.dataType, every)) for f in _JSON_FIELDS]
    )


EVENT_JSON_KINDS = _read_schema(every=False)
EVENT_JSON_VARIANTS = _read_schema(every=True)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _bound(value: Column, data_type: T.DataType, convert: bool = False) -> Column:
    """Back from the kind-preserving read to the fixed type. A string leaf
    keeps only JSON strings, anything else becomes null; with ``convert``,
    every leaf takes what its text denotes."""
    if isinstance(data_type, T.StructType):
        fields = [_bound(value.getField(f.name), f.dataType, convert).alias(f.name) for f in data_type.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StructType):
        entry = data_type.elementType
        read = lambda x: F.when(x.startswith("{"), _bound(F.from_json(x, _with_variants(entry, convert)), entry, convert))
        return F.transform(value, read)
    if isinstance(data_type, T.ArrayType) and (convert or isinstance(data_type.elementType, T.StringType)):
        return F.transform(value, lambda x: _bound(x, data_type.elementType, convert))
    if convert:
        return _converted(value, data_type)
    if isinstance(data_type, T.StringType):
        return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def _converted(value: Column, data_type: T.DataType) -> Column:
    """A leaf of any JSON kind as the fixed type: whole numbers only from
    whole numbers or their text, booleans only from true and false."""
    text = F.try_variant_get(value, "$", "string")
    if isinstance(data_type, T.StringType):
        return text
    text = F.lower(F.trim(text))
    if isinstance(data_type, T.BooleanType):
        return F.when(text.isin("true", "false"), text == "true")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(data_type))


CONFORMED_COLUMNS = [
    "file",
    "line_no",
    "id",
    "org",
    "actor",
    "publicField",
    "type",
    "repo",
    "payload",
    "created_at",
]


# Strict JSON: neither single quotes nor NaN; a text that breaks it is kept in _bad.
_SYNTAX_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_bad",
}


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object: an object at the top,
    valid to the last character, with nothing beside it.

    The keys are readable only if the text starts with an object. As the only
    element of a list it must count as one, and as the first of two as two,
    so nothing can follow it or close the list early."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    checked = F.from_json(text, "_none variant, _bad string", _SYNTAX_OPTIONS)
    good = F.json_object_keys(text).isNotNull() & alone & followed & checked["_bad"].isNull()
    return F.coalesce(good, F.lit(False))


def iso_timestamp(text: Column) -> Column:
    """Timestamp from ISO-8601 text; no offset means UTC; other text null."""
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIME_PATTERN), zoned.try_cast("timestamp"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object: ``file, line_no, text``."""
    return lines.filter(~is_json_object(F.col("text"))).select("file", "line_no", "text")


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object; the complement of ``quarantine``."""
    return lines.filter(is_json_object(F.col("text")))


def conform_fixed(lines: DataFrame) -> DataFrame:
    """Good lines parsed with the fixed nested schema (see module notes).

    String fields are read as ``VARIANT`` so their JSON kind is known: only
    JSON strings are kept. ``repo`` and ``org`` also keep objects, as their
    source text; only the lines holding such an object pass through
    the Python span helper."""
    text = F.col("text")
    parsed = good_lines(lines).select(
        "file",
        F.col("line_no").cast("long").alias("line_no"),
        "text",
        F.from_json(text, EVENT_JSON_KINDS).alias("e"),
    )
    # an object that repeats a key is no valid VARIANT, but its text is kept all the same
    is_object = {
        k: F.coalesce(_kind(F.col(f"e.{k}")).startswith("OBJECT"), F.get_json_object("text", f"$.{k}").startswith("{"))
        for k in OPAQUE_TEXT_KEYS
    }
    any_object = F.coalesce(is_object["repo"] | is_object["org"], F.lit(False))
    exact = member_text_udf(OPAQUE_TEXT_KEYS)(F.when(any_object, text))
    fields = {f.name: f.dataType for f in schemas.EVENT.fields}

    def opaque(key):
        value = F.col(f"e.{key}")
        return F.when(is_object[key], exact[key]).otherwise(_bound(value, T.StringType()))

    return parsed.select(
        "file",
        "line_no",
        _bound(F.col("e.id"), fields["id"]).alias("id"),
        opaque("org").alias("org"),
        _bound(F.col("e.actor"), fields["actor"]).alias("actor"),
        F.col("e.public").alias("publicField"),
        _bound(F.col("e.type"), fields["type"]).alias("type"),
        opaque("repo").alias("repo"),
        _bound(F.col("e.payload"), fields["payload"]).alias("payload"),
        iso_timestamp(F.col("e.created_at")).alias("created_at"),
    )


def conform_inferred(lines: DataFrame) -> DataFrame:
    """Good lines bound to the fixed nested schema by field name, with
    conversion of other kinds (see module notes).

    Every leaf is read as ``VARIANT``; a value that does not convert makes that
    field null, not the record. Of equal keys the last one counts."""
    parsed = good_lines(lines).select(
        "file",
        F.col("line_no").cast("long").alias("line_no"),
        "text",
        F.from_json("text", EVENT_JSON_VARIANTS).alias("e"),
    )
    fields = {f.name: f.dataType for f in schemas.EVENT.fields}

    def bound(key):
        value = F.col(f"e.{key}")
        if key in OPAQUE_TEXT_KEYS:
            # an object that repeats a key is no valid VARIANT, but its text is kept all the same
            source = F.get_json_object("text", f"$.{key}")
            return F.coalesce(_converted(value, T.StringType()), F.when(source.startswith("{"), source)).alias(key)
        return _bound(value, fields.get(key, T.BooleanType()), convert=True).alias(key)

    return parsed.select(
        "file",
        "line_no",
        *[bound(key) for key in ("id", "org", "actor")],
        bound("public").alias("publicField"),
        *[bound(key) for key in ("type", "repo", "payload")],
        iso_timestamp(F.col("e.created_at")).alias("created_at"),
    )


def discover_event_schema(lines: DataFrame) -> str:
    """The schema the good lines themselves describe, merged over all lines
    (conflicting kinds become ``VARIANT``). One aggregate row."""
    return (
        good_lines(lines)
        .select(F.schema_of_variant_agg(F.try_parse_json("text")).alias("s"))
        .first()["s"]
    )


def schema_report(lines: DataFrame) -> DataFrame:
    """One row describing how the lines' own schema meets the fixed one:
    ``discovered`` (the merged schema of all good lines), ``unknown_keys``
    (top-level keys found in the data that the fixed schema drops) and
    ``missing_fields`` (fixed top-level fields found in no line).

    Both are one distributed aggregation over the good lines; only one row
    reaches the driver."""
    fixed = [f.name for f in schemas.EVENT.fields]
    good = good_lines(lines)
    keys = good.select(F.explode(F.json_object_keys("text")).alias("key")).distinct()
    merged = good.agg(F.schema_of_variant_agg(F.try_parse_json("text")).alias("discovered"))
    known = F.array(*[F.lit(n) for n in fixed])
    key_list = keys.agg(F.array_sort(F.collect_list("key")).alias("keys"))
    return merged.withColumn("keys", key_list.select("keys").scalar()).select(
        "discovered",
        F.array_except("keys", known).alias("unknown_keys"),
        F.array_except(known, "keys").alias("missing_fields"),
    )


def summary(events: DataFrame) -> DataFrame:
    """The flat view of conformed events used for checks and reports."""
    return events.select(
        "file",
        "line_no",
        "id",
        "type",
        F.col("actor.id").alias("actor_id"),
        F.col("actor.login").alias("actor_login"),
        "repo",
        "org",
        F.col("publicField").alias("public_field"),
        "created_at",
        F.array_size("payload.commits").alias("commit_count"),
    )


def write_ingest(
    lines: DataFrame, output: str, inferred: bool = False, mode: str = "errorifexists"
) -> dict[str, str]:
    """Write the conformed nested event table and the quarantine of bad
    lines under ``output`` (and, for the inferred reader, the schema report);
    returns their locations.

    Existing tables there are left alone and the write fails, unless the
    caller passes ``mode="overwrite"`` to replace them; the output is a
    function of the input, so a rerun with overwrite gives the same tables."""
    events = conform_inferred(lines) if inferred else conform_fixed(lines)
    where = {
        "events": os.path.join(output, "events"),
        "quarantine": os.path.join(output, "quarantine"),
    }
    events.write.mode(mode).parquet(where["events"])
    quarantine(lines).write.mode(mode).parquet(where["quarantine"])
    if inferred:
        where["schema"] = os.path.join(output, "schema")
        schema_report(lines).write.mode(mode).parquet(where["schema"])
    return where
