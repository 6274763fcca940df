"""Where cards were probably copied: terminals that later-flagged cards used unusually often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of the confidence interval in standard errors; 1.96 gives 95 %.
Z = 1.96


def wilson_lower(share: Column, n: Column, z: float = Z) -> Column:
    """Lower end of the Wilson interval of a ``share`` seen among ``n``. It stays low while ``n`` is small."""
    spread = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - spread) / (1 + z * z / n)


def compromised_terminals(transactions: DataFrame, flagged: DataFrame) -> DataFrame:
    """How many cards used each terminal, how many of them are flagged, and how far that exceeds their overall share.

    ``flagged`` lists the ``card_num`` of flagged cards. A card counts once per terminal however often it was used,
    which also takes the weight off a card with a large share of all transactions. ``score`` is the lower bound of
    the terminal's share of flagged cards over the share among all cards; NULL when no card is flagged.
    """
    marks = flagged.select("card_num").distinct().withColumn("is_flagged", F.lit(1))
    used = transactions.where(F.col("terminal").isNotNull()).select("terminal", "card_num").distinct()
    used = used.join(marks, "card_num", "left").select("terminal", "card_num", F.coalesce("is_flagged", F.lit(0)).alias("is_flagged"))
    per_terminal = used.groupBy("terminal").agg(F.count("*").alias("cards"), F.sum("is_flagged").alias("flagged_cards"))
    overall = used.select("card_num", "is_flagged").distinct().agg(F.count("*").alias("all_cards"), F.sum("is_flagged").alias("all_flagged"))
    share = F.col("flagged_cards") / F.col("cards")
    score = wilson_lower(share, F.col("cards").cast("double")) / (F.col("all_flagged") / F.col("all_cards"))
    # ``overall`` is a single row.
    return per_terminal.join(F.broadcast(overall)).select(
        "terminal", "cards", "flagged_cards",
        F.when(F.col("all_flagged") > 0, F.when(F.col("flagged_cards") == 0, 0.0).otherwise(score)).alias("score"))
