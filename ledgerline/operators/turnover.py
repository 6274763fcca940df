"""Turnover of card operations by place and kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def placed(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Transactions with the ``terminal_city`` and ``terminal_type`` of their terminal.

    A transaction takes its place from the terminal version valid at its time, or from
    the terminal's first version when it is older. Both are NULL for an unknown or
    removed terminal, and every transaction stays exactly once.
    """
    by_time = Window.partitionBy("terminal_id").orderBy("effective_from")
    live = F.col("deleted_flg") == "N"
    versions = terminals.select(
        "terminal_id", F.when(live, F.col("terminal_city")).alias("terminal_city"),
        F.when(live, F.col("terminal_type")).alias("terminal_type"), "effective_from", "effective_to",
        F.lag("effective_from").over(by_time).isNull().alias("is_first"))
    at = F.col("trans_date")
    valid = (F.col("is_first") | (F.col("effective_from") <= at)) & (at <= F.col("effective_to"))
    return transactions.join(versions, (F.col("terminal") == F.col("terminal_id")) & valid, "left")


def daily_turnover(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Operations, declined ones and successful money per day, city, terminal type and operation type."""
    result = F.col("oper_result")
    return (placed(transactions, terminals).groupBy(F.to_date("trans_date").alias("day"), "terminal_city", "terminal_type", "oper_type")
            .agg(F.count(F.lit(1)).alias("operations"),
                 F.count(F.when(result == "REJECT", 1)).alias("declined"),
                 F.coalesce(F.sum(F.when(result == "SUCCESS", F.col("amt"))), F.lit(0))
                 .cast("decimal(28,2)").alias("success_amt")))
