"""Latest-version ranking and deduplication.

A window partitioned by the raw key ranks the versions of each record. Rows whose raw key is NULL
can never be valid (their key rule fires first), so when ``spread_nulls`` is set they are scattered
over the window partitions by their file and ingestion time instead of piling into one task; the
ranking reads these two anyway, so no further column is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.sizing import few_keys


def latest_ingest() -> tuple[Column, ...]:
    """Order of versions: latest ingestion first, then the later file name."""
    return (F.col("_ingested_at").desc_nulls_last(), F.col("_source_file").desc_nulls_last())


def rank_latest(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column] | None = None,
    name: str = "_rn",
    spread_nulls: bool = False,
) -> DataFrame:
    """Add ``name``: 1 for the newest row of each key, 2 and more for older versions."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    if spread_nulls and len(parts) == 1:
        spread = F.when(parts[0].isNull(), F.xxhash64("_source_file", "_ingested_at"))
        parts = [parts[0], spread]
    w = Window.partitionBy(*parts).orderBy(*(order if order is not None else latest_ingest()))
    return df.withColumn(name, F.row_number().over(w))


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose key no other row has, and the rest: only the rest needs a shuffle to be compared by key.

    Keys are told apart by a hash, so the rest may hold a few single rows. A NULL key counts as single.
    With too many repeated keys to broadcast, all rows are the rest and the first part is None.
    """
    code = F.xxhash64(*keys)
    present = df.where(" and ".join(f"`{key}` is not null" for key in keys))
    repeated = few_keys(present.groupBy(code.alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_repeated"))
    if repeated is None:
        return None, df
    same = code == F.col("_repeated")
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def keep_latest(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column] | None = None) -> DataFrame:
    """Keep only the newest row of each key (NULL keys form one group)."""
    return rank_latest(df, keys, order, "_keep_rn").where(F.col("_keep_rn") == 1).drop("_keep_rn")


def shared_value_flag(df: DataFrame, column: str, name: str) -> DataFrame:
    """True where another row shares the value of ``column``; NULLs form one group.

    Rows per value come from an aggregate, combined map-side so that a value held by a large
    share of the rows (or the NULL group) costs one partial row per task, and are joined back on a
    null-safe key: adaptive execution broadcasts the counts when they are small and otherwise
    splits a skewed partition of the rows across several tasks.
    """
    v = F.col(column)
    counts = df.groupBy(v.alias("_sv")).agg(F.count(F.lit(1)).alias("_sn"))
    joined = df.join(counts, v.eqNullSafe(F.col("_sv")), "left")
    return joined.withColumn(name, F.col("_sn") > 1).drop("_sv", "_sn")
