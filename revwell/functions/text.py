"""Cleaning and canonical spellings for free-text and enumerated columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the star schema's enumerated columns, in their canonical spelling.
SEGMENTS = ("Enterprise", "Mid-Market", "SMB")
BILLING_FREQUENCIES = ("Monthly", "Quarterly", "Annual")
RECEIPT_STATUSES = ("settled", "pending", "failed")
USAGE_EVENT_TYPES = ("login", "feature_use", "api_call", "logout")
TICKET_EVENT_TYPES = (
    "opened",
    "status_changed",
    "escalated",
    "priority_changed",
    "comment",
    "closed",
    "reopened",
    "rated",
)
TICKET_STATUSES = ("Open", "In Progress", "Resolved", "Closed")
TICKET_PRIORITIES = ("Low", "Medium", "High", "Critical")
CUSTOMER_STATUSES = ("Active", "Churned", "At Risk", "Inactive")
CONTRACT_STATUSES = ("Active", "Expired", "Cancelled", "Pending Renewal")
INVOICE_STATUSES = ("Paid", "Open", "Overdue", "Cancelled")
PAYMENT_STATUSES = ("Paid", "Partial", "Pending", "Failed")
RENEWAL_STATUSES = ("Renewed", "Churned", "Downgraded", "Upsold", "Pending")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, keeping case and inner text."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def fold(c: Column) -> Column:
    """Trimmed and lower-cased, for case-insensitive matching."""
    return F.lower(strip_ws(c))


def canonical(c: Column, allowed: Sequence[str], keep_other: bool = False, space_is_hyphen: bool = False) -> Column:
    """Map a value to its canonical spelling when it matches one ignoring case and outer spaces.

    Unmatched values become null, or stay trimmed when ``keep_other`` is set.
    With ``space_is_hyphen`` a space and a hyphen compare equal.
    """
    key = fold(c)
    if space_is_hyphen:
        key = F.translate(key, " ", "-")
    out = None
    for value in allowed:
        probe = value.lower().replace(" ", "-") if space_is_hyphen else value.lower()
        out = (F.when(key == probe, F.lit(value))) if out is None else out.when(key == probe, F.lit(value))
    fallback = strip_ws(c) if keep_other else F.lit(None).cast("string")
    return out.otherwise(fallback)
