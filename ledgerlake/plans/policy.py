"""What a NULL means in each silver column, read off the tables themselves.

Meanings:
  derivable     the table says where else the value can be found (a source or resolved column beside it)
  not_in_source no row has a value
  structural    whether there is a value follows from what kind of thing the row is
  state         whether there is a value follows from how far the record has come
  missing_real  the value is optional, or a flag beside it marks the gap

A column with NULLs and none of these has an unexplained gap.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col

# Per table, the columns that tell what kind of thing a row is, and those that tell how far it has come.
KINDS = {
    "products": ("product_type",), "transactions": ("transaction_type", "channel"), "interactions": ("interaction_type", "has_transcript"),
    "satisfaction_surveys": ("survey_type",), "campaign_sends": ("send_channel", "send_status"),
    "digital_events": ("event_type", "channel", "is_anonymous"),
}
STATES = {"complaints": ("status",), "campaign_sends": ("was_opened", "was_clicked", "had_conversion")}
# Values that customers, agents or models may leave out: contact details, circumstances, remarks and estimates.
OPTIONAL = (r"email|(\w+_)?(phone|address|accent|confidence|keywords|entities|intents|products|comments|sentiment|score|csat)|occupation"
            r"|(\w+_)?(income|level|status|code|subcategory|specialty|cost|rate|quality|used|interactions|text|response|amount|currency|branch_id|product_id|city)"
            r"|utm_\w+|page_\w+|platform|action|element_id|referrer")
DIRTY = 0.05  # share of values that may be present where none belongs
SMALLEST = 0.01  # share of the table from which on a kind or state counts


def table_policy(table: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, null_type) of one table, from one pass that counts NULLs per kind and state.

    NULLs follow from a kind or state if one of its values (nearly) rules out a value and another mostly has one.
    """
    keys = [*(("structural", key) for key in KINDS.get(table, ())), *(("state", key) for key in STATES.get(table, ()))]
    known = {key for _, key in keys}
    columns = [name for name in df.columns if not name.startswith("_") and name not in (*known, "quarantine_reason")]
    counts = df.groupBy(*[c(key).cast("string").alias(f"by_{key}") for key in known]).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c(name).isNull()).alias(name) for name in columns])
    groups = F.array(F.struct(F.lit("all").alias("follows"), F.lit("").alias("key"), F.lit("").alias("value")), *[
        F.struct(F.lit(meaning).alias("follows"), F.lit(key).alias("key"), c(f"by_{key}").alias("value")) for meaning, key in keys])
    long = counts.unpivot([*(f"by_{key}" for key in known), "rows"], columns, "column_name", "nulls").select(
        "column_name", "rows", "nulls", F.explode(groups).alias("g"))
    per_value = long.groupBy("column_name", "g").agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"))
    total = F.max(F.when(c("g.follows") == "all", c("rows")))
    shares = F.collect_list(F.struct("g.follows", "g.key", "rows", (c("nulls") / c("rows")).alias("share")))
    found = per_value.groupBy("column_name").agg(total.alias("rows"), F.max(F.when(c("g.follows") == "all", c("nulls"))).alias("nulls"), shares.alias("shares"))

    def follows(meaning: str) -> Column:
        def decides(key: str) -> Column:
            own = F.filter("shares", lambda s: (s["follows"] == meaning) & (s["key"] == key) & (s["rows"] >= SMALLEST * c("rows")))
            return F.exists(own, lambda s: s["share"] >= 1 - DIRTY) & F.exists(own, lambda s: s["share"] <= 0.5)

        return functools.reduce(Column.__or__, [decides(key) for own, key in keys if own == meaning], F.lit(False))

    beside = set(df.columns)
    elsewhere = [name for name in columns if {f"{name}_source", f"{name}_resolved", f"{name.removesuffix('_reported')}_source"} & beside]
    applicable = [name for name in columns if f"{name}_applicable" in beside]
    flagged = [name for name in columns if f"is_missing_{name}" in beside]
    meaning = (F.when(c("column_name").isin(*elsewhere), "derivable")
               .when(c("column_name").isin(*applicable), "structural")
               .when(c("nulls") == c("rows"), "not_in_source")
               .when(follows("state"), "state").when(follows("structural"), "structural")
               .when(c("column_name").isin(*flagged) | c("column_name").rlike(f"^({OPTIONAL})$"), "missing_real"))
    return found.where("nulls > 0").select(F.lit(table).alias("table_name"), "column_name", meaning.alias("null_type")).where("null_type is not null")


def null_policy(tables: dict[str, DataFrame]) -> DataFrame:
    """The policy of all tables: (table_name, column_name, null_type) for the columns whose NULLs are explained."""
    return functools.reduce(DataFrame.unionByName, [table_policy(name, df) for name, df in tables.items()])
