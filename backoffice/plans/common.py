"""Predicates and small helpers shared by the products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Paid-check cutoff of the check and invoice views: checks dated after this instant.
CHECK_CUTOFF = dt.datetime(2015, 12, 31, 0, 0, 0)
# First fiscal year shown by the purchase order view (two-digit text).
PO_VIEW_MIN_YEAR = "19"
# Order-date cutoff of the requestor view.
REQUESTOR_SINCE = dt.datetime(2019, 10, 1, 0, 0, 0)
# Pay code of regular pay.
REGULAR_PAY = "001"


def is_paid(check_no: Column | str = "check_no") -> Column:
    """A ledger line is paid when its check number sorts after '0' as text.

    So ``000`` and ``VOID`` count as paid while ``0``, blank and NULL do not.
    """
    c = F.col(check_no) if isinstance(check_no, str) else check_no
    return c > F.lit("0")


def is_unpaid(check_no: Column | str = "check_no") -> Column:
    """The complement of :func:`is_paid`, NULL included."""
    c = F.col(check_no) if isinstance(check_no, str) else check_no
    return c.isNull() | ~(c > F.lit("0"))


def is_settled(check_no: str = "check_no") -> Column:
    """Paid by a real check: the markers ``000`` and ``VOID`` sort after '0' but pay nothing."""
    return is_paid(check_no) & ~F.col(check_no).isin("000", "VOID")


def one_per_key(df: DataFrame, key: str = "empl_no") -> DataFrame:
    """One row per key for tables whose rows with an equal key are copies."""
    return df.dropDuplicates([key])
