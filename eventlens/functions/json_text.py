"""Exact source text of top-level JSON members.

Spark's JSON reader turns an object found where a string is expected into
*re-serialised* JSON text (``{"a":1}``), not the text as written in the line
(``{"a": 1}``). For fields whose rule is "the string's value, or the
object's text as written", this helper walks the top level of the line with
the standard library's decoder and slices the member's source span.

It is a vectorised (Arrow) UDF, and callers pass text only for the rows
that need it (the JVM-side parse tells which), so ordinary rows never pay
for Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

def member_text_udf(keys: list[str]):
    """A pandas UDF ``text -> struct<key: string, ...>``: for each of
    ``keys`` at the top level of the JSON object, the string's value, the
    object's source text as written, or null for other kinds, absence or
    unparseable text. Duplicate keys: the last one wins."""
    wanted = list(keys)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in wanted])

    def members(texts: pd.Series) -> pd.DataFrame:
        import json
        from json.decoder import scanstring

        decoder = json.JSONDecoder()
        space = " \t\n\r"

        def skip(s, i):
            while i < len(s) and s[i] in space:
                i += 1
            return i

        def one(s):
            found = {}
            if s is None:
                return found
            try:
                i = skip(s, 0)
                if s[i] != "{":
                    return {}
                i = skip(s, i + 1)
                if s[i] == "}":
                    return {}
                while True:
                    if s[i] != '"':
                        return {}
                    key, i = scanstring(s, i + 1)
                    i = skip(s, i)
                    if s[i] != ":":
                        return {}
                    i = skip(s, i + 1)
                    start = i
                    value, i = decoder.raw_decode(s, i)
                    if key in wanted:
                        if isinstance(value, str):
                            found[key] = value
                        elif isinstance(value, dict):
                            found[key] = s[start:i]
                        else:
                            found[key] = None
                    i = skip(s, i)
                    if s[i] == ",":
                        i = skip(s, i + 1)
                        continue
                    if s[i] == "}":
                        return found
                    return {}
            except (ValueError, IndexError):
                return {}

        rows = [one(s) for s in texts]
        return pd.DataFrame({k: [r.get(k) for r in rows] for k in wanted})

    return F.pandas_udf(members, schema)
