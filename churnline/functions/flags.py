"""Conversions between wire-format flags and stored booleans.

A missing or unrecognized flag is stored as false, never as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnline.model.record import YES_NO_FIELDS


def yes_flag(value: Column) -> Column:
    """Return true only if the value is exactly "Yes"."""
    return value.eqNullSafe("Yes")


def churn_flag(churn: Column) -> Column:
    """Return true only if `churn` is 1."""
    return churn.eqNullSafe(1)


def discount_flag(amount: Column) -> Column:
    """Return true if `amount` is positive or NaN, which Spark orders above every number."""
    return (amount > 0).eqNullSafe(True)


def reported_churn(churn: Column) -> Column:
    """Return a message's churn status: true for 1, false for 0, otherwise null."""
    return F.when(churn.isin(0, 1), churn == 1)


def to_yes_no(flag: Column) -> Column:
    """Convert a stored boolean to the wire format's "Yes" or "No", preserving nulls."""
    return F.when(flag, "Yes").when(~flag, "No")


STORED_FLAGS = {
    **dict.fromkeys(YES_NO_FIELDS, yes_flag),
    "churn": churn_flag,
    "discount_applied": discount_flag,
}
