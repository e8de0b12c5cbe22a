"""Keyed pseudonyms: 'cus_' plus the first 20 hex digits of HMAC-SHA256(secret, id).

Spark has no HMAC function, and an expression built from the key would print the key in query
plans. The key therefore lives only inside a vectorised (Arrow-batched) UDF closure, which Spark
ships to executors without rendering it in plans or logs.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SECRET_ENV = "LEDGERLAKE_PSEUDONYM_SECRET"
PREFIX = "cus_"
HEX_DIGITS = 20


def resolve_secret(secret: str | None) -> str:
    """The given secret, else the one in the environment; fail when there is none."""
    value = secret if secret is not None else os.environ.get(SECRET_ENV)
    if not value:
        raise ValueError(f"a pseudonym secret is required (pass it or set {SECRET_ENV})")
    return value


def pseudonym_column(ids: Column, secret: str) -> Column:
    key = resolve_secret(secret).encode("utf-8")

    @pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        import hashlib
        import hmac

        def one(v):
            if v is None or (isinstance(v, float) and v != v):
                return None
            return PREFIX + hmac.new(key, v.encode("utf-8"), hashlib.sha256).hexdigest()[:HEX_DIGITS]

        return values.map(one)

    return pseudonym(ids)
