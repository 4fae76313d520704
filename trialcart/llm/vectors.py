"""Reading embedding columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the rows that can be compared.

    Vectors that are null, empty, zero, or hold null or non-finite components
    are left out, and so are those that do not have the most common length.
    """
    x = F.col("embedding")
    sound = (x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
             & F.exists(x, lambda c: c != 0))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(F.coalesce(sound, F.lit(False)))
    sizes = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size("embedding") == (sizes["n"] if sizes else 0))


def stack(column: pd.Series) -> np.ndarray:
    """The vectors of a column as rows of a matrix."""
    return np.stack(column.to_numpy()).astype(np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled first, so that very large or small ones survive squaring."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def runs(batches: Iterator[pd.DataFrame], keys: list[str], most: int | None = None) -> Iterator[pd.DataFrame]:
    """Cuts sorted batches into runs of rows with equal ``keys``, of at most ``most`` rows if given."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = (held[keys].to_numpy()[1:] != held[keys].to_numpy()[:-1]).any(axis=1)
        edges = [0, *(np.flatnonzero(new) + 1).tolist()]
        for start, end in zip(edges[:-1], edges[1:]):
            yield from _cut(held.iloc[start:end], most)
        held = held.iloc[edges[-1]:]
        while most and len(held) > most:
            yield held.iloc[:most]
            held = held.iloc[most:]
    if held is not None and len(held):
        yield from _cut(held, most)


def _cut(run: pd.DataFrame, most: int | None) -> Iterator[pd.DataFrame]:
    for at in range(0, len(run), most or len(run)):
        yield run.iloc[at:at + (most or len(run))]
