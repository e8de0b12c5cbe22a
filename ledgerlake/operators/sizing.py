"""Broadcast a join side only when its row count is checked against a bound.

Beyond the bound the hint is dropped and the planner picks the join (a shuffle join, which
adaptive execution can still turn into a broadcast at run time when the side proves small).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.checkpoints import keep

# Keys broadcast to pick out the few rows that need more work than the others.
MAX_BROADCAST_KEYS = 2_000_000

_COUNTING = ContextVar("counting", default=True)


@contextmanager
def uncounted() -> Iterator[None]:
    """Within the block, plans are made without counting any rows, for whoever only asks for their columns."""
    before = _COUNTING.set(False)
    try:
        yield
    finally:
        _COUNTING.reset(before)


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged.

    The count stops after ``max_rows + 1`` rows, so checking a large side costs little.
    """
    if not _COUNTING.get():
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def few_keys(keys: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """``keys``, computed once and broadcast, or None when there are more than ``max_rows`` of them.

    Spark plans a join before it knows how few rows a side will have, and by then it has shuffled the
    other side. Computing the keys first leaves a large table where it is.
    """
    if not _COUNTING.get():
        return None
    kept = keep(keys)
    return F.broadcast(kept) if kept.count() <= (MAX_BROADCAST_KEYS if max_rows is None else max_rows) else None
