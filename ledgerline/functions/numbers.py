"""Amounts written with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions._col import as_col

# A readable amount: optional minus, digits, optional fraction after a comma or a point.
AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"


def is_amount(c: Column | str) -> Column:
    """True when the text is a readable amount (NULL for NULL text)."""
    return as_col(c).rlike(AMOUNT_PATTERN)


def parse_amount(c: Column | str) -> Column:
    """decimal(18,2) from ``1046,40``-style text, rounded half up; NULL when unreadable.

    Amounts too large for decimal(18,2) are NULL as well.
    """
    # The cast reads all digits and rounds once, half up.
    value = F.replace(as_col(c), F.lit(","), F.lit(".")).try_cast("decimal(18,2)")
    return F.when(is_amount(c), value)
