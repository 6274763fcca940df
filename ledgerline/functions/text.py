"""Text cleaning: blanks, card numbers and full names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions._col import as_col


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only spaces."""
    c = as_col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or only-space text; any other text unchanged."""
    c = as_col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def normalize_card(c: Column | str) -> Column:
    """Card number with every space removed.

    Bank tables write ``dddd dddd dddd dddd`` and feeds sometimes drop the
    spaces; removing them makes both forms one join key and never loses a
    number written without spaces.
    """
    return F.replace(as_col(c), F.lit(" "), F.lit(""))


def full_name(first: Column | str, last: Column | str, patronymic: Column | str) -> Column:
    """First name, space, last name, space, patronymic.

    A NULL part counts as empty text and both spaces always stay, so the
    result is never NULL; nothing is trimmed.
    """
    parts = [F.coalesce(as_col(p), F.lit("")) for p in (first, last, patronymic)]
    return F.concat_ws(" ", *parts)
