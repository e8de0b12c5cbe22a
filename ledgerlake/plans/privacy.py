"""Masked read models, pseudonyms, leak audits and text scans.

Masked tables are generated from a read model and the sensitivity of its columns, column by column; a
column without a class stops the masking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import masking as M
from ledgerlake.functions.pseudonym import pseudonym_column, resolve_secret
from ledgerlake.plans.sensitivity import AGE_BAND, DROP, PSEUDONYM, SCRUB, UndeclaredColumn, sensitivity

c = F.col


def column_inventory(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """(zone, table_name, column_name, data_type, position) for every column of the given tables; metadata only."""
    rows = [
        (zone, name, f.name, f.dataType.simpleString(), i + 1)
        for (zone, name), df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "zone string, table_name string, column_name string, data_type string, position int")


def classify_columns(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Class and treatment of every column of the given tables; both are NULL for a name that no rule covers."""
    rows = []
    for (zone, name), df in tables.items():
        for column in df.columns:
            found = sensitivity(column)
            rows.append((zone, name, column, found and found.cls, found and found.treatment))
    return spark.createDataFrame(rows, "zone string, table_name string, column_name string, class string, treatment string")


def pseudonym_map(customers: DataFrame, secret: str | None = None) -> DataFrame:
    """One pseudonym per distinct valid customer id. Fails without a secret; never published."""
    key = resolve_secret(secret)
    ids = customers.select("customer_id").where(c("customer_id").isNotNull()).distinct()
    return ids.select("customer_id", pseudonym_column(c("customer_id"), key).alias("customer_pseudo"))


def mask_table(df: DataFrame, pseudonyms: DataFrame, as_of_year: int) -> DataFrame:
    """Masked copy of a read model, column by column in order.

    customer_id becomes customer_pseudo (left join to the map: no match gives NULL); direct identifiers are
    masked into ``<column>_masked``; quasi-identifiers are dropped or generalised; untrusted text is scrubbed;
    financial and public columns pass. A column without a class raises :class:`UndeclaredColumn`.
    """
    treatments = {}
    for name in df.columns:
        found = sensitivity(name)
        if found is None:
            raise UndeclaredColumn(f"column {name!r} has no sensitivity class")
        treatments[name] = found.treatment if found.cls != "public" and found.cls != "financial" else None
    if "customer_id" in df.columns:
        known = pseudonyms.select("customer_id", c("customer_pseudo").alias("_pseudonym"))
        df = df.join(known, "customer_id", "left")
    out = []
    for name, treatment in treatments.items():
        if treatment is None:
            out.append(c(name))
        elif treatment == PSEUDONYM and name == "customer_id":
            out.append(c("_pseudonym").alias("customer_pseudo"))
        elif treatment == AGE_BAND:
            out.append(M.age_bucket(c(name), as_of_year).alias("age_bucket"))
        elif treatment == SCRUB:
            out.append(M.scrub_text(c(name)).alias(name))
        elif treatment != DROP:
            out.append(M.mask_direct(c(name), treatment).alias(f"{name}_masked"))
    return df.select(*out)


def masked_tables(read_models: dict[str, DataFrame], pseudonyms: DataFrame, as_of_year: int) -> dict[str, DataFrame]:
    return {f"masked_{n}": mask_table(df, pseudonyms, as_of_year) for n, df in read_models.items()}


VISIBLE_TRAITS = ("age_bucket", "country_iso2", "segment", "customer_status")


def reidentification_risk(masked_profile: DataFrame, traits: tuple[str, ...] = VISIBLE_TRAITS, k: int = 5) -> DataFrame:
    """How many customers share each combination of traits that a masked profile still shows.

    A combination held by fewer than ``k`` customers could single someone out (``below_k``). A missing trait is
    a value of its own, and repeated rows of a customer count once.
    """
    shared = masked_profile.groupBy(*traits).agg(F.countDistinct("customer_pseudo").alias("customers"))
    return shared.withColumn("below_k", c("customers") < k)


def transcript_scrub(transcripts: DataFrame) -> DataFrame:
    return transcripts.select(
        "transcript_id",
        "interaction_id",
        *[M.scrub_text(c(x)).alias(x) for x in ("full_text", "customer_text", "agent_text")],
    )


def pii_text_scan(fields: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows whose text still holds an email or a long digit run, per (table, column); one pass per table."""
    by_table: dict[str, tuple[DataFrame, list[str]]] = {}
    for (table, column), df in fields.items():
        by_table.setdefault(table, (df, []))[1].append(column)
    out = None
    for table, (df, cols) in by_table.items():
        agg = df.agg(*[F.count_if(M.has_pii(c(x))).alias(x) for x in cols])
        long = agg.unpivot([], cols, "column_name", "rows_with_pii").select(
            F.lit(table).alias("table_name"), "column_name", c("rows_with_pii").cast("bigint")
        )
        out = long if out is None else out.unionByName(long)
    return out


def identifies(column: str) -> bool:
    """Whether a column names or narrows down a person and so must not be in a masked table as it is."""
    found = sensitivity(column)
    return column != "customer_pseudo" and found is not None and found.cls in ("pii_direct", "pii_quasi")


AUDIT_KINDS = ("masked_equals_raw", "document_too_long", "row_count_mismatch", "null_pseudonym", "forbidden_column")


def _audit_one(restricted: DataFrame, masked: DataFrame, pmap: DataFrame) -> DataFrame:
    """(violation, n) rows for one masked table; each count is one aggregate over its side."""
    masked_cols = [x for x in masked.columns if x.endswith("_masked")]
    passing = [x for x in masked.columns if x in restricted.columns]
    forbidden = [x for x in masked.columns if identifies(x)]
    pm = pmap.select(c("customer_id").alias("_pid"), c("customer_pseudo").alias("_ppseudo"))
    r = restricted.join(pm, c("customer_id") == c("_pid"), "left")
    r = r.withColumn("_k", F.xxhash64(c("_ppseudo"), *[c(x) for x in passing]))
    m = masked.withColumn("_k", F.xxhash64(c("customer_pseudo"), *[c(x) for x in passing]))
    w = Window.partitionBy("_k").orderBy("_k")
    r = r.withColumn("_o", F.row_number().over(w)).select(
        "_k", "_o", *[c(x[: -len("_masked")]).alias("_raw_" + x) for x in masked_cols]
    )
    m = m.withColumn("_o", F.row_number().over(w)).select("_k", "_o", *masked_cols)
    paired = m.join(r, ["_k", "_o"], "inner")
    leak = F.lit(0).cast("bigint")
    for x in masked_cols:
        leak = leak + F.count_if(c("_raw_" + x).isNotNull() & (c(x) == c("_raw_" + x)))
    too_long = (
        F.count_if(F.length(c("document_number_masked")) > 7) if "document_number_masked" in masked.columns else F.lit(0)
    )
    masked_side = masked.agg(
        too_long.cast("bigint").alias("document_too_long"),
        F.count(F.lit(1)).alias("_m"),
        F.count_if(c("customer_pseudo").isNull()).alias("_mn"),
    )
    restricted_side = restricted.agg(F.count(F.lit(1)).alias("_r"), F.count_if(c("customer_id").isNull()).alias("_rn"))

    def row(kind: str, n) -> DataFrame:
        return n.select(F.lit(kind).alias("violation"), c("n").cast("bigint").alias("n"))

    counts = masked_side.unpivot([], ["_m", "_mn"], "k", "v").unionByName(
        restricted_side.unpivot([], ["_r", "_rn"], "k", "v")
    )
    totals = counts.groupBy().pivot("k", ["_m", "_mn", "_r", "_rn"]).agg(F.first("v"))
    return (
        row("masked_equals_raw", paired.agg(leak.alias("n")))
        .unionByName(row("document_too_long", masked_side.select(c("document_too_long").alias("n"))))
        .unionByName(row("row_count_mismatch", totals.select(F.abs(c("_m") - c("_r")).alias("n"))))
        .unionByName(row("null_pseudonym", totals.select(F.greatest(c("_mn") - c("_rn"), F.lit(0)).alias("n"))))
        .unionByName(row("forbidden_column", masked_side.select(F.lit(len(forbidden)).alias("n"))))
    )


def mask_leak_audit(pairs: list[tuple[DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Audit masked tables against their restricted sources; all five kinds are always listed.

    Each entry is (restricted, masked, pseudonym map). Rows are paired on the pseudonym and the
    columns that pass unchanged (identical rows pair arbitrarily, which cannot change a count).
    """
    out = None
    for restricted, masked, pmap in pairs:
        part = _audit_one(restricted, masked, pmap)
        out = part if out is None else out.unionByName(part)
    return out.groupBy("violation").agg(F.sum("n").cast("bigint").alias("n"))
