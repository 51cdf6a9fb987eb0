"""Joins of large facts to dimensions whose size is checked before broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every task. Beyond it the
# join is left to the planner: a shuffled sort-merge join, which adaptive
# execution may still turn into a broadcast from measured sizes, and whose
# skewed partitions it splits.
BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count adds up per partition, so no row moves for the check.
    """
    return df.count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Joins ``big`` to ``small``, broadcasting ``small`` only after its size check."""
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on=on, how=how)
