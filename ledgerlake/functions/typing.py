"""Lenient typing of raw string columns.

Raw tables carry every business value as delivered text. These helpers turn that text into typed
values without failing: anything that does not parse becomes NULL. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Accepted shapes: a date, optionally followed by a time of day (seconds and fraction optional).
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_TS_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
_SLASHED = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: ColumnLike) -> Column:
    """Business key: spaces trimmed, blank becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def blank_null(c: ColumnLike) -> Column:
    """Optional text: the empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def is_missing(c: ColumnLike) -> Column:
    """True when the raw text is NULL or empty (unparseable text is not missing)."""
    x = _col(c)
    return x.isNull() | (x == F.lit(""))


def _normalise_date_text(c: ColumnLike) -> Column:
    x = F.trim(_col(c))
    return F.when(x.rlike(_SLASHED), F.translate(x, "/", "-")).otherwise(x)


def to_ts(c: ColumnLike) -> Column:
    """Zoneless timestamp from 'YYYY-MM-DD[ HH:MM:SS]' (slashes accepted in the date); else NULL."""
    x = _normalise_date_text(c)
    return F.when(x.rlike(_TS_SHAPE), x.try_cast("timestamp_ntz"))


def to_date(c: ColumnLike) -> Column:
    """Date from 'YYYY-MM-DD' (slashes accepted, a trailing time of day ignored); else NULL."""
    x = _normalise_date_text(c)
    return F.when(x.rlike(_DATE_SHAPE), x.try_cast("date")).when(
        x.rlike(_TS_SHAPE), F.to_date(x.try_cast("timestamp_ntz"))
    )


def to_int(c: ColumnLike) -> Column:
    """Integer through an exact decimal, so '700.0' is 700, '1e2' is 100 and halves round away from zero."""
    return _col(c).try_cast("decimal(38,0)").try_cast("int")


def to_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    """Decimal of the given precision and scale; overflow or junk gives NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def to_bool(c: ColumnLike) -> Column:
    """Two-state boolean: lower(text) = 'true'. Junk is false and NULL stays NULL."""
    return F.lower(_col(c)) == F.lit("true")


def to_bool3(c: ColumnLike) -> Column:
    """Three-state boolean: 'true' and 'false' (any case) parse; anything else is NULL."""
    x = F.lower(_col(c))
    return F.when(x == "true", F.lit(True)).when(x == "false", F.lit(False))


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose predicate is true; a NULL predicate never fires."""
    expr = None
    for name, pred in rules:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.cast("string") if expr is not None else F.lit(None).cast("string")
