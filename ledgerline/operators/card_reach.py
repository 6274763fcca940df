"""How many different cards a city sees over any span of days, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Registers of a summary as a power of two: 2 ** 14 give a standard error of 0.8 %.
PRECISION = 14


def daily_summaries(placed: DataFrame, precision: int = PRECISION) -> DataFrame:
    """One mergeable summary of the cards used per ``terminal_city`` and day."""
    return placed.groupBy("terminal_city", F.to_date("trans_date").alias("day")).agg(F.hll_sketch_agg("card_num", precision).alias("cards"))


def reach(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Different cards per city in the ``days`` up to and including each ``last_day`` that has a summary.

    A card used on several days counts once. Only summaries are read, never transactions.
    """
    number = summaries.withColumn("number", F.date_diff("day", F.to_date(F.lit("1970-01-01"))))
    city = Window.partitionBy("terminal_city").orderBy("number")
    counts = [F.struct(F.lit(days).alias("days"), F.hll_sketch_estimate(F.hll_union_agg("cards").over(city.rangeBetween(1 - days, 0))).alias("cards"))
              for days in spans]
    found = number.select("terminal_city", F.col("day").alias("last_day"), F.array(*counts).alias("found"))
    return found.select("terminal_city", "last_day", F.inline("found"))
