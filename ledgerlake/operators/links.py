"""Foreign-key membership flags.

Each flag is a left join to the distinct, non-NULL parent keys with a marker column (a "mark
join"). A NULL child key never matches. Spark's adaptive execution broadcasts the parent keys when
they are small at run time and otherwise uses a shuffle join that can split a skewed child key. It splits
only where both sides are shuffled right before the join. A plain equality would reuse the shuffle of the
``distinct`` below it; the NULL-safe one asks for a new shuffle, of the parent keys alone.

Most child rows have a parent, so a large child is flagged through the few keys without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import few_keys


def distinct_keys(parent: DataFrame, column: str) -> DataFrame:
    return parent.select(F.col(column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def with_member(child: DataFrame, child_col: str | Column, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Add boolean ``name``: whether the child key occurs among the parent keys (NULL key: false)."""
    keys = distinct_keys(parent, parent_col).withColumnRenamed("_pk", f"_pk_{name}").withColumn(f"_hit_{name}", F.lit(True))
    ck = F.col(child_col) if isinstance(child_col, str) else child_col
    joined = child.join(keys, ck.eqNullSafe(F.col(f"_pk_{name}")), "left")
    return joined.withColumn(name, F.coalesce(F.col(f"_hit_{name}"), F.lit(False))).drop(f"_pk_{name}", f"_hit_{name}")


def with_few(child: DataFrame, column: str, keys: DataFrame, name: str) -> DataFrame:
    """As :func:`with_member` for keys that are expected to be few: unless they are many, no child row is shuffled."""
    few = few_keys(distinct_keys(keys, column))
    if few is None:
        return with_member(child, column, keys, column, name)
    return child.join(few, F.col(column) == F.col("_pk"), "left").withColumn(name, F.col("_pk").isNotNull()).drop("_pk")


def with_parent(child: DataFrame, source: DataFrame, column: str, parent: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: whether the child key occurs in the same column of ``parent`` (NULL key: false).

    ``source`` has all keys of ``child`` and is cheaper to read.
    """
    lost = distinct_keys(source, column).join(parent.select(column), F.col("_pk") == F.col(column), "left_anti").withColumnRenamed("_pk", column)
    flagged = with_few(child, column, lost, "_lost")
    return flagged.withColumn(name, F.col(column).isNotNull() & ~F.col("_lost")).drop("_lost")


def orphan(child_key: Column, member_flag: str) -> Column:
    """A non-NULL key that has no parent."""
    return child_key.isNotNull() & ~F.col(member_flag)
