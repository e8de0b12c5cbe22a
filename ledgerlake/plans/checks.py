"""Data assertions over the silver and canonical tables.

Each check returns the rows that signal a problem, so an empty result means the check passes.
Every check is a grouped aggregate or an anti-join over pre-aggregated keys: a foreign key is
counted per value before it meets its parent, so a hot key (the corporate customer) costs one
partial-aggregation row per task rather than a skewed join partition.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col
NULL_MARK = "∅"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _key_text(cols: list[str], mark_nulls: bool) -> Column:
    parts = [c(k).cast("string") for k in cols]
    if mark_nulls:
        parts = [F.coalesce(p, F.lit(NULL_MARK)) for p in parts]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def repeated_keys(table: str, df: DataFrame, cols: list[str], skip_nulls: bool) -> DataFrame:
    """Key values occurring more than once, with their count."""
    src = df.where(c(cols[0]).isNotNull()) if skip_nulls and len(cols) == 1 else df
    k = _key_text(cols, mark_nulls=not skip_nulls or len(cols) > 1)
    return (
        src.groupBy(k.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(c("n") > 1)
        .select(F.lit(table).alias("table_name"), "key_value", "n")
    )


def check_unique(keyed: list[tuple[str, DataFrame, list[str], bool]]) -> DataFrame:
    """``keyed`` holds (table, valid rows, key columns, skip NULLs)."""
    return _union([repeated_keys(t, df, cols, skip) for t, df, cols, skip in keyed])


def check_accepted_values(domains: list[tuple[str, DataFrame, dict[str, tuple[str, ...]]]]) -> DataFrame:
    """Values outside a declared vocabulary; NULL never violates. One pass per table.

    The columns of one table are stacked into (column, value) pairs with ``stack`` and counted
    in a single aggregate, so each table is scanned once whatever the number of columns.
    """
    parts = []
    for table, df, cols in domains:
        bad = [
            F.struct(F.lit(name).alias("column_name"), c(name).cast("string").alias("value"))
            for name, allowed in cols.items()
        ]
        flagged = [
            F.when(c(name).isNotNull() & ~c(name).isin(*allowed), s) for (name, allowed), s in zip(cols.items(), bad)
        ]
        exploded = df.select(F.explode(F.array(*flagged)).alias("v")).where(c("v").isNotNull())
        parts.append(
            exploded.groupBy(c("v.column_name").alias("column_name"), c("v.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "n")
        )
    return _union(parts)


def orphans(relationship: str, child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL foreign key values without a parent, with the number of child rows.

    The child is reduced to one row per key value first (map-side combined), then anti-joined
    against the distinct parent keys.
    """
    counted = child.where(c(fk).isNotNull()).groupBy(c(fk).alias("fk_value")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(c(pk).alias("_pk")).where(c("_pk").isNotNull()).distinct()
    return counted.join(keys, c("fk_value") == c("_pk"), "left_anti").select(
        F.lit(relationship).alias("relationship"), "fk_value", "n"
    )


def check_relationships(rels: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    return _union([orphans(*r) for r in rels])


def check_table_contract(df: DataFrame, declared: list[tuple[str, str]], not_null: tuple[str, ...],
                         valid_rows: DataFrame) -> DataFrame:
    """Schema problems against ``declared`` (name, type) plus NULLs in not-NULL columns of valid rows."""
    spark = df.sparkSession
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    got_pos = {n: i for i, (n, _) in enumerate(got)}
    got_type = dict(got)
    want_pos = {n: i for i, (n, _) in enumerate(declared)}
    problems: list[tuple[str, str, int]] = []
    for i, (name, typ) in enumerate(declared):
        if name not in got_type:
            problems.append(("missing_column", name, 1))
            continue
        if got_type[name] != typ:
            problems.append(("wrong_type", name, 1))
        if got_pos[name] != i:
            problems.append(("wrong_position", name, 1))
    for name, _ in got:
        if name not in want_pos:
            problems.append(("unexpected_column", name, 1))
    schema = spark.createDataFrame(problems, "problem string, column_name string, n bigint")
    present = [n for n in not_null if n in got_type]
    if not present:
        return schema
    counts = valid_rows.agg(*[F.count_if(c(n).isNull()).alias(n) for n in present])
    nulls = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), c(n).alias("n")) for n in present])).alias("p")
    ).select(F.lit("null_in_not_null").alias("problem"), "p.column_name", "p.n").where(c("n") > 0)
    return schema.unionByName(nulls)


def check_raw_duplicates(raws: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Rows over distinct non-NULL raw keys per raw table; every table is listed."""
    parts = []
    for table, df, keys in raws:
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(*[c(k) for k in keys]).alias("distinct_keys"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit("|".join(keys)).alias("key_column"),
                "rows",
                "distinct_keys",
                (c("rows") - c("distinct_keys")).alias("dup_rows"),
            )
        )
    return _union(parts)


def _rule_rows(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (rule, key) for each rule true on a row; NULL tests never fire."""
    fired = F.array(*[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules])
    return df.select(F.explode(fired).alias("rule"), c(key).alias("row_id")).where(c("rule").isNotNull())


def check_structural_nulls(products: DataFrame, events: DataFrame, interactions: DataFrame, surveys: DataFrame,
                           transactions: DataFrame) -> DataFrame:
    """Values present where the business says none applies, or missing where one is required."""
    nn, null = (lambda x: c(x).isNotNull()), (lambda x: c(x).isNull())
    calls = ("Inbound Call", "Outbound Call")
    parts = [
        _rule_rows(products, "product_id", [("credit_limit", nn("credit_limit") & ~c("credit_limit_applicable"))]),
        _rule_rows(events, "event_id", [
            ("event_duration", nn("duration_seconds") & (c("event_type") != "PageView")),
            ("event_value", nn("event_value") & ~c("event_type").isin("FormSubmit", "Purchase")),
            ("event_browser", nn("browser") & c("channel").isin("Android App", "iOS App")),
            ("event_app_version", nn("app_version") & c("channel").isin("Desktop Web", "Mobile Web")),
        ]),
        _rule_rows(interactions, "interaction_id", [
            ("interaction_duration",
             (null("duration_seconds") & c("interaction_type").isin(*calls, "Video"))
             | (nn("duration_seconds") & c("interaction_type").isin("Chat", "Email"))),
            ("interaction_wait",
             (null("wait_time_seconds") & (c("interaction_type") == "Inbound Call"))
             | (nn("wait_time_seconds") & (c("interaction_type") != "Inbound Call"))),
        ]),
        _rule_rows(surveys, "survey_id", [("nps_category", nn("nps_category") & (c("survey_type") != "NPS"))]),
        _rule_rows(transactions, "transaction_id", [
            ("merchant", (nn("merchant_name") | nn("transaction_category"))
             & ~c("transaction_type").isin("purchase", "payment")),
            ("branch", nn("branch_id") & ~c("channel").isin("atm", "branch")),
        ]),
    ]
    return _union(parts)


def check_funnel_state(sends: DataFrame) -> DataFrame:
    """Sends whose open, click and conversion flags disagree with their times or the funnel order."""
    opened = F.coalesce(c("was_opened"), F.lit(False))
    rules = [
        c("was_opened") & c("open_ts").isNull(),
        ~opened & c("open_ts").isNotNull(),
        c("was_clicked") & c("click_ts").isNull(),
        ~c("was_clicked") & c("click_ts").isNotNull(),
        c("had_conversion") & c("conversion_ts").isNull(),
        ~c("had_conversion") & c("conversion_ts").isNotNull(),
        c("was_clicked") & ~opened,
        c("had_conversion") & ~c("was_clicked"),
        c("was_opened").isNotNull() & (~c("was_delivered") | c("send_channel").isin("Voice", "WhatsApp")),
    ]
    bad = reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules])
    return sends.where(bad).select("send_id", "send_channel", "was_delivered", "was_opened")


def check_missing_flag(products: DataFrame) -> DataFrame:
    expected = c("credit_limit_applicable") & c("credit_limit").isNull()
    return products.where(~c("is_missing_credit_limit").eqNullSafe(expected)).select(
        "product_id", "credit_limit_applicable", "credit_limit", "is_missing_credit_limit"
    )


def check_fx_tolerance(transactions: DataFrame, rates: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Mean relative gap between reported USD amounts and same-day conversions.

    Rates to USD are a bounded dimension (one row per day and currency), joined on day and currency.
    """
    usd = rates.where(c("target_currency") == "USD").select(
        c("rate_date").alias("_d"), c("source_currency").alias("_cur"), "exchange_rate"
    )
    t = transactions.where(c("amount_usd_reported").isNotNull() & (c("currency") != "USD"))
    j = t.join(usd, (c("event_date") == c("_d")) & (c("currency") == c("_cur")), "inner")
    rep = c("amount_usd_reported").cast("double")
    conv = F.round(c("amount") * c("exchange_rate"), 2).cast("double")
    gap = F.when(rep != 0, F.abs(rep - conv) / rep)
    return j.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.count_if(rep == 0).alias("zero_reported"),
        F.avg(gap).alias("mean_rel_diff"),
    ).select("rows_compared", "zero_reported", "mean_rel_diff",
             F.coalesce(c("mean_rel_diff") > tolerance, F.lit(False)).alias("violated"))


def check_calendar_complete(rates: DataFrame, pairs_per_day: int = 12) -> DataFrame:
    return rates.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("rate_date").alias("days"),
        (F.datediff(F.max("rate_date"), F.min("rate_date")) + 1).cast("bigint").alias("span_days"),
    ).select(
        "pairs", "days", F.coalesce(c("span_days"), F.lit(0).cast("bigint")).alias("span_days"),
        ((c("pairs") != F.lit(pairs_per_day) * c("days")) | (c("days") != F.coalesce(c("span_days"), F.lit(0))))
        .alias("violated"),
    )


def check_flag_rate(tables: list[tuple[str, DataFrame]], limit: float = 0.10) -> DataFrame:
    return _union([
        df.agg(F.count_if(c("is_last_updated_future")).alias("future_rows"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "future_rows", "rows",
            (c("future_rows") > F.lit(limit) * c("rows")).alias("violated"))
        for name, df in tables
    ])


def check_functional_dependency(events: DataFrame) -> DataFrame:
    """Sessions mapping to more than one customer. Distinct (session, customer) pairs are formed first."""
    pairs = events.where(c("session_id").isNotNull() & c("customer_id").isNotNull()).select(
        "session_id", "customer_id").distinct()
    return pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(c("n") > 1)


def null_counts(table: str, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count per column of one table in a single aggregate pass (only SQL NULL counts)."""
    cols = columns if columns is not None else df.columns
    agg = df.agg(*[F.count_if(c(n).isNull()).alias(f"_{i}") for i, n in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), c(f"_{i}").alias("n")) for i, n in enumerate(cols)])
    return agg.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "p.n"
    )


def check_not_null(declared: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    return _union([null_counts(t, df, cols) for t, df, cols in declared]).where(c("n") > 0)


def check_not_null(declared: list[tuple[str, DataFrame, tuple[str, ...]]]) -> DataFrame:
    """NULL counts of columns declared never-NULL, one aggregate pass per table; only failing pairs.

    Only SQL NULL counts (an empty string is a value) and repeated rows count each time.
    """
    parts = []
    for table, df, cols in declared:
        counts = df.agg(*[F.count_if(c(k).isNull()).alias(k) for k in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("column_name"), c(k).alias("n")) for k in cols])).alias("p"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "p.column_name", "p.n").where(c("n") > 0))
    return _union(parts)


# Reference SQL of ``check_raw_duplicates`` over the raw tables registered as views, for testing.
RAW_KEY_DUPLICATES_SQL = Path(__file__).with_name("raw_key_duplicates.sql").read_text(encoding="utf-8")

# Reference SQL of ``check_calendar_complete`` over fx_daily_rates registered as a view, for testing.
EXCHANGE_RATE_CALENDAR_SQL = Path(__file__).with_name("exchange_rate_calendar.sql").read_text(encoding="utf-8")
