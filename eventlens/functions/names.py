"""Text as people mean it: without differences of case, outer white space or
Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680\u2000\u2001\u2002\u2003"
    "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def folded_text_udf():
    """A pandas UDF giving the case-folded text in Unicode form NFC, without
    white space at its ends. Spark has no function that returns this form, so
    callers pass distinct texts only."""
    blanks = WHITE_SPACE

    def fold(texts: pd.Series) -> pd.Series:
        from unicodedata import normalize

        return texts.map(lambda t: normalize("NFC", normalize("NFD", t).casefold()).strip(blanks), na_action="ignore")

    return F.pandas_udf(fold, "string")
