"""Pairs of document numbers that differ by one writing slip.

A slip adds, leaves out or replaces one character, or swaps two neighbours. Numbers that
are one slip apart always share a key if each is filed under itself and under every text
that leaving out one of its characters gives. Joining on these keys finds all pairs, and an
exact test then decides. Distinct numbers are joined, and only so many of them can share a
key as there are characters to put in, so no key becomes a crowd.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import is_blank


def _keys(text: Column) -> Column:
    """The text itself and each of its versions that lack one character."""
    def without(i: Column) -> Column:
        return F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text)))
    return F.array_distinct(F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.length(text)), without)))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether one slip turns ``a`` into ``b``. Every character counts, spaces and case included."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, 1, i - 1), F.substring(a, i + 1, 1), F.substring(a, i, 1), F.substring(a, i + 2, F.length(a))) == b
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (a != b) & F.exists(places, swapped))


def near_numbers(left: DataFrame, right: DataFrame, column: str, other: str) -> DataFrame:
    """Distinct pairs (column, other) of a number in ``left`` and one in ``right`` that are one slip apart.

    ``column`` names the number in ``left`` and ``other`` that in ``right``. NULL and blank numbers match nothing.
    """
    def keyed(rows: DataFrame, name: str) -> DataFrame:
        numbers = rows.select(name).where(~is_blank(name)).distinct()
        return numbers.select(name, F.explode(_keys(F.col(name))).alias("key"))
    pairs = keyed(left, column).join(keyed(right, other), "key").select(column, other)
    return pairs.where(one_slip_apart(F.col(column), F.col(other))).distinct()
