"""Vocabularies and fixed parameters of the bank's data.

Lookups are exact and case-sensitive. They are tiny, so they are applied as literal map
expressions evaluated inside generated code rather than as joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw country names to ISO 3166 alpha-2 codes.
COUNTRY_ISO2 = {
    "Colombia": "CO",
    "México": "MX",
    "Mexico": "MX",
    "Argentina": "AR",
    "USA": "US",
    "Spain": "ES",
    "Brazil": "BR",
}

# Raw identity-document types to canonical names.
DOCUMENT_TYPE = {
    "CC": "citizen_id",
    "DNI": "national_id",
    "CE": "foreign_resident_id",
    "Pasaporte": "passport",
}

# Raw product types to (canonical name, has a credit limit).
PRODUCT_TYPE = {
    "Cuenta Ahorro": ("savings_account", False),
    "Cuenta Corriente": ("checking_account", False),
    "Tarjeta Crédito": ("credit_card", True),
    "Tarjeta Débito": ("debit_card", False),
    "Préstamo Personal": ("personal_loan", True),
    "Préstamo Hipotecario": ("mortgage", True),
    "Inversión": ("investment", False),
    "Seguro": ("insurance", False),
}

# Complaint reception channel to (case channel, case origin).
RECEPTION_CHANNEL = {
    "App": ("app_chat", "customer"),
    "Branch": ("phone", "branch"),
    "Call Center": ("phone", "customer"),
    "Email": ("email", "customer"),
    "Regulator": ("phone", "regulator"),
    "Web": ("web_chat", "customer"),
}

# Contact-centre interaction channel to case channel.
INTERACTION_CHANNEL = {
    "Phone": "phone",
    "Email": "email",
    "App": "app_chat",
    "WhatsApp": "whatsapp",
    "Web Chat": "web_chat",
    "Web": "video",
}

# Complaint subcategories that are card-charge disputes.
DISPUTE_TOPIC = {
    "Cobro no reconocido": "disputar_cargo",
    "Cargo indebido": "disputar_cargo",
}

# Complaint resolution text to resolution code.
RESOLUTION_CODE = {
    "Ajuste aplicado": "adjustment",
    "Escalado": "escalated_to_area",
    "Explicación dada": "explained",
    "Compensación": "compensation",
    "Corrección": "correction",
}

ACCEPTED_CURRENCIES = ("USD", "COP", "ARS")

# Valid branches are BR001 to BR060.
VALID_BRANCHES = tuple(f"BR{i:03d}" for i in range(1, 61))


@dataclass(frozen=True)
class Calendar:
    """Business window and as-of date. Recency is measured from the cutoff, never from the clock."""

    window_start: dt.date = dt.date(2023, 6, 17)
    cutoff: dt.date = dt.date(2026, 6, 18)
    recent_days: int = 90

    @property
    def last_full_day(self) -> dt.date:
        return self.cutoff - dt.timedelta(days=1)


DEFAULT_CALENDAR = Calendar()


def lookup(mapping: dict, column: Column | str, part: int | None = None) -> Column:
    """Exact lookup of ``column`` in ``mapping`` (NULL when absent); ``part`` selects a tuple element."""
    pairs = []
    for k, v in mapping.items():
        value = v[part] if part is not None else v
        pairs += [F.lit(k), F.lit(value)]
    c = F.col(column) if isinstance(column, str) else column
    return F.try_element_at(F.create_map(*pairs), c)


def branch_valid(column: Column | str) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.isin(list(VALID_BRANCHES)), F.lit(False))
