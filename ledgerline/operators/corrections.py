"""Corrections to an earlier fraud report by what is known now.

At a run time every rule depends on the card alone. Old and new verdicts are therefore
compared per card, and only the transactions of cards whose verdict changed are touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ts_literal

WITHDRAWN, ADDED = "WITHDRAWN", "ADDED"
_SHOWN = ("passport_num", "fio", "phone", "event_type")


def changed_verdicts(before: DataFrame, now: DataFrame, before_ts: datetime, now_ts: datetime) -> DataFrame:
    """Cards whose report rows change, with what to withdraw and what to add.

    ``before`` and ``now`` hold the flagged cards of the two runs. A card flagged in only one of them, or shown
    with another passport, name, phone or event type, changes.
    """
    def verdicts(flagged: DataFrame, correction: str, run_ts: datetime) -> DataFrame:
        row = F.struct(F.lit(correction).alias("correction"), *_SHOWN, ts_literal(run_ts).alias("report_dt"))
        return flagged.select("card_num", row.alias(correction))

    old, new = F.col(WITHDRAWN), F.col(ADDED)
    same = F.struct(*(old[name] for name in _SHOWN)) == F.struct(*(new[name] for name in _SHOWN))
    both = verdicts(before, WITHDRAWN, before_ts).join(verdicts(now, ADDED, now_ts), "card_num", "full")
    both = both.where(old.isNull() | new.isNull() | ~same)
    return both.select("card_num", F.inline(F.array_compact(F.array(old, new))))


def corrections(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per transaction and correction. The earlier report less the withdrawn rows, plus the added ones, is a fresh report."""
    return transactions.select("trans_id", "trans_date", "card_num").join(changes, "card_num").select(
        "trans_id", "correction", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone",
        "event_type", "report_dt")
