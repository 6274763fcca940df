"""Differences between a history's live versions and the full table that it follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.scd2 import Scd2Spec, current


def differences(history: DataFrame, staged: DataFrame, spec: Scd2Spec, table_name: str) -> DataFrame:
    """One row per differing value of each key, both values as text; NULL equals NULL.

    A key that only one side lists gives a single row, named ``key``. Of several staged rows with one key, the
    latest change counts, as in the merge. Rows without a key are left out.
    """
    def side(rows: DataFrame, order: str, name: str) -> DataFrame:
        row = F.max(F.struct(order, *spec.columns)).alias(name)
        return rows.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(row)

    kept, source, key = F.col("kept"), F.col("source"), F.col(spec.key)

    def row(column: str, ours: Column, theirs: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), ours.cast("string").alias("history_value"), theirs.cast("string").alias("source_value"))

    values = F.filter(F.array(*(row(c, kept[c], source[c]) for c in spec.columns)),
                      lambda v: ~v["history_value"].eqNullSafe(v["source_value"]))
    alone = F.array(row("key", F.when(kept.isNotNull(), key), F.when(source.isNotNull(), key)))
    both = side(current(history), "effective_from", "kept").join(side(staged, "change_ts", "source"), spec.key, "full")
    return both.select(F.lit(table_name).alias("table_name"), key.alias("source_key"),
                       F.inline(F.when(kept.isNotNull() & source.isNotNull(), values).otherwise(alone)))
