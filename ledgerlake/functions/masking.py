"""Masking and scrubbing expressions for personal data. NULL always stays NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An email address, and a run of digits possibly broken by spaces, dots, commas or hyphens.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
LONG_NUMBER_PATTERN = r"[0-9][0-9 .,-]{4,}[0-9]"
# Separators removed before looking for six digits in a row.
DIGIT_SEPARATORS = r"[ .,-]"
# An unfilled template placeholder such as {NAME}.
PLACEHOLDER_PATTERN = r"\{[A-Z_]+\}"

HIDDEN = "[oculto]"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def mask_name(x: Column | str) -> Column:
    """First character, then '***'."""
    return F.concat(F.substring(_c(x), 1, 1), F.lit("***"))


def mask_last4(x: Column | str) -> Column:
    """'***' then the last four characters (a shorter value is shown whole)."""
    return F.concat(F.lit("***"), F.right(_c(x), F.lit(4)))


def mask_email(x: Column | str) -> Column:
    """First character, then '***@***'."""
    return F.concat(F.substring(_c(x), 1, 1), F.lit("***@***"))


def mask_hidden(x: Column | str) -> Column:
    return F.when(_c(x).isNotNull(), F.lit(HIDDEN))


# Direct-identifier tag to its mask.
MASK_BY_TAG = {"name": mask_name, "doc": mask_last4, "tel": mask_last4, "prod": mask_last4, "email": mask_email}


def mask_direct(x: Column | str, tag: str) -> Column:
    return MASK_BY_TAG.get(tag, mask_hidden)(x)


def scrub_text(x: Column | str) -> Column:
    """Replace every email with '[email]', then every long number with '[num]'."""
    no_email = F.regexp_replace(_c(x), EMAIL_PATTERN, "[email]")
    return F.regexp_replace(no_email, LONG_NUMBER_PATTERN, "[num]")


def has_pii(x: Column | str) -> Column:
    """True when the text holds an email, or six digits in a row once separators are removed."""
    t = _c(x)
    return F.coalesce(
        t.rlike(EMAIL_PATTERN) | F.regexp_replace(t, DIGIT_SEPARATORS, "").rlike("[0-9]{6}"), F.lit(False)
    )


def age_bucket(birth: Column | str, as_of_year: int, width: int = 10) -> Column:
    """'L-H' band of the difference in calendar years, e.g. '30-39'."""
    low = (F.floor((F.lit(as_of_year) - F.year(_c(birth))) / width) * width).cast("int")
    return F.when(_c(birth).isNotNull(), F.concat(low.cast("string"), F.lit("-"), (low + width - 1).cast("string")))
