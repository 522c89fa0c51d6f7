"""Stored vectors as rows of whole numbers of one length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger components are held at this size, so that sums and squares stay exact.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, vector: str, scale: int, multiple: int = 1) -> DataFrame:
    """``rows`` with ``x``, the components of ``vector`` times ``scale``,
    rounded down. Rows whose vector is null or holds a null or a number that
    is not finite are dropped. Shorter vectors are filled up with zeros to the
    longest length, made a multiple of ``multiple``."""
    values = F.transform(vector, lambda c: c.cast("double"))
    good = rows.where(F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))))
    width = max(1, good.agg(F.max(F.size(vector))).first()[0] or 1)
    width = -(-width // multiple) * multiple
    whole = lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    filled = F.concat(F.transform(values, whole), F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(vector)))
    return good.withColumn("x", filled)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of one length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
