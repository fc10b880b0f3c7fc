"""Vectors as whole numbers: kept rows of a table of embeddings, and batches of them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str, dimensions: int, scale: int, limit: int) -> DataFrame:
    """Rows whose vector has ``dimensions`` components, none of them null or non-finite, with ``floor(scale * x)`` in its place.

    Components are multiplied as doubles. Results beyond ``limit`` on either
    side are set to it, so that squared distances stay exact.
    """
    v = F.col(vector_col)
    usable = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    bounded = lambda x: F.greatest(F.lit(float(-limit)), F.least(F.lit(float(limit)), x.cast("double") * scale))
    whole = F.transform(v, lambda x: F.floor(bounded(x)).cast("int"))
    return rows.where((F.size(v) == dimensions) & usable).withColumn(vector_col, whole)


def matrix(column: pa.Array, dimensions: int, dtype=np.int64) -> np.ndarray:
    """An array column without nulls, as one row of numbers per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), dimensions)


def blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches: each but the last has at least ``rows`` of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)
