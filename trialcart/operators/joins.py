"""Joins against a side that is usually small but not bounded by design.

Spark's planner estimates sizes from file statistics and does not multiply
by ``explode``, so a grid-expanded side can be broadcast on a gross
under-estimate.  These joins decide from a bounded row count instead: the
small side is broadcast only when counting at most ``max_rows + 1`` rows
proves it small, and otherwise both sides are shuffled and the small side is
hashed -- the large side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small_side(big: DataFrame, small: DataFrame, on, how: str = "inner",
                    max_rows: int = BROADCAST_ROWS, few: bool | None = None) -> DataFrame:
    """``big.join(small)``, broadcasting ``small`` only after a size check.

    ``few`` is the outcome of a check already made, for sides that are joined more than once.
    """
    if is_small(small, max_rows) if few is None else few:
        return big.join(F.broadcast(small), on, how)
    return big.join(small.hint("shuffle_hash"), on, how)
