"""Delete-then-insert by key, expressed as one declarative step.

Applying deliveries in ascending ``_ingested_at`` order, where each delivery deletes every earlier
row sharing one of its non-NULL keys and inserts all its rows, leaves exactly: every row whose key
is NULL, plus, for each non-NULL key, the rows of the latest delivery holding that key. That final
state does not depend on how deliveries are grouped or in which order they arrive, so a batch job,
an incremental run and a streaming micro-batch all reduce to the same window over the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import split_repeated


def apply_deliveries(rows: DataFrame, key: str, delivery: str = "_ingested_at") -> DataFrame:
    """Final target after applying all deliveries in ``rows`` (each row tagged with its delivery).

    Rows with a NULL key never delete anything and are kept apart from the window, so a large
    NULL group never lands in one task. Neither do rows whose key comes only once.
    """
    k = F.col(key)
    once, repeated = split_repeated(rows.where(k.isNotNull()), [key])
    latest = F.max(delivery).over(Window.partitionBy(key))
    kept = repeated.withColumn("_latest", latest).where(F.col(delivery) == F.col("_latest")).drop("_latest")
    if once is not None:
        kept = kept.unionByName(once.where(F.col(delivery).isNotNull()))
    return kept.unionByName(rows.where(k.isNull()))
