"""One :class:`BankLake` per session and raw folder, so that jobs share memoised plans.

When the session names a checkpoint directory, the shared lake checkpoints its dimension tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerlake.operators.sizing import uncounted
from ledgerlake.plans.lake import BankLake

_LAKES: dict[tuple[int, str], BankLake] = {}


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session was started with a checkpoint directory, where dimensions can be checkpointed."""
    return bool(spark.conf.get("spark.checkpoint.dir", None))


def lake(spark: SparkSession, raw_dir: str) -> BankLake:
    k = (id(spark), raw_dir.rstrip("/"))
    found = _LAKES.get(k)
    if found is None or found.spark is not spark:
        found = BankLake(spark, raw_dir.rstrip("/"), materialize_dimensions=has_checkpoint_dir(spark))
        _LAKES[k] = found
    return found


@contextmanager
def schemas_only(spark: SparkSession, raw_dir: str) -> Iterator[BankLake]:
    """Within the block, jobs over ``raw_dir`` give plans with the right columns and no rows."""
    with uncounted(), using(spark, raw_dir, BankLake(spark, raw_dir.rstrip("/"), schemas_only=True)) as empty:
        yield empty


@contextmanager
def using(spark: SparkSession, raw_dir: str, built: BankLake) -> Iterator[BankLake]:
    """Within the block, jobs over ``raw_dir`` read ``built`` (for example the written silver tables)."""
    k = (id(spark), raw_dir.rstrip("/"))
    before = _LAKES.get(k)
    _LAKES[k] = built
    try:
        yield built
    finally:
        if before is None:
            _LAKES.pop(k, None)
        else:
            _LAKES[k] = before
