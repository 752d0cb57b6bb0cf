"""Embedding vectors on an integer grid, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specnorm.llm.frames import quoted

#: Grid steps in one unit of a vector's entries.
SCALE = 256


def on_grid(rows: DataFrame, vector: str, *kept: Column, scale: int = SCALE) -> DataFrame:
    """The `kept` columns and x, the vector's entries times `scale`, rounded down.

    Leaves out rows whose vector is null, empty or holds a null or non-finite entry, and rows whose
    vector is shorter or longer than most. Entries are expected to stay below 2**20 in size.
    """
    entry = quoted(vector)
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = rows.where(entry.isNotNull() & (F.size(entry) > 0) & ~bad)
    widths = whole.groupBy(F.size(entry).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    x = F.transform(entry, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return whole.where(F.size(entry) == (widths.width if widths else 0)).select(*kept, x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix with one row for each list; all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A list column with one list for each row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], np.ascontiguousarray(rows).ravel())
