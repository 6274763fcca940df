"""Validation, typing and deduplication of the transaction and passport feeds.

Each feed row is either valid or quarantined with the first reason it fails,
so no row is silently lost. Valid rows are typed once, here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    blank_to_null, is_blank, normalize_card, parse_amount, parse_feed_timestamp, parse_passport_date,
)
from ledgerline.schemas import TRANSACTION_FACT_COLUMNS, TRANSACTION_FILE_SCHEMA

TRANSACTION_REJECT_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "card_num", "file_name", "reason")
PASSPORT_REJECT_COLUMNS = ("entry_date", "passport", "file_name", "reason")

# Order in which transaction checks run; the first failing one is the reason.
TRANSACTION_CHECKS = ("missing_id", "bad_date", "bad_amount", "missing_card")
PASSPORT_CHECKS = ("bad_date", "missing_passport")


def check_transactions(feed: DataFrame) -> DataFrame:
    """Feed rows with typed columns and ``reason`` (NULL for a valid row).

    An amount is unreadable exactly when parse_amount gives NULL, so one
    expression both types and validates it. The reason reads the typed columns
    of an inner projection: written out again, it would parse every text twice.
    """
    typed = feed.select("*", parse_feed_timestamp("transaction_date").alias("_trans_date"),
                        parse_amount("amount").alias("_amt"))
    reason = (
        F.when(is_blank("transaction_id"), "missing_id")
        .when(F.col("_trans_date").isNull(), "bad_date")
        .when(F.col("_amt").isNull(), "bad_amount")
        .when(is_blank("card_num"), "missing_card")
    )
    return typed.select("*", reason.alias("reason"))


def transactions_content(feed: DataFrame) -> DataFrame:
    """One row that changes with the rows of a transaction feed, but not with their order."""
    # A hash skips NULLs, so a value would count the same in the column beside a NULL.
    texts = [F.coalesce(name, F.lit("\0")) for name in (*TRANSACTION_FILE_SCHEMA.fieldNames(), "file_name")]
    rows = feed.select(F.xxhash64(*texts).alias("h"))
    return rows.agg(F.count("h").alias("n_rows"), F.bit_xor("h").alias("bits"),
                    F.sum(F.col("h").bitwiseAND(F.lit(2**31 - 1))).alias("total"))


def transaction_rejects(feed: DataFrame) -> DataFrame:
    """Invalid transaction feed rows, repeats kept, with the first failing check."""
    return (check_transactions(feed)
            .where(F.col("reason").isNotNull())
            .select(*TRANSACTION_REJECT_COLUMNS))


def _fact_shape(checked: DataFrame) -> DataFrame:
    return checked.select(
        F.col("transaction_id").alias("trans_id"),
        F.col("_trans_date").alias("trans_date"),
        F.col("_amt").alias("amt"),
        normalize_card("card_num").alias("card_num"),
        blank_to_null("oper_type").alias("oper_type"),
        blank_to_null("oper_result").alias("oper_result"),
        blank_to_null("terminal").alias("terminal"),
        "file_name",
        "reason",
    )


def clean_transactions(feed: DataFrame) -> DataFrame:
    """Valid feed rows in fact shape, plus ``file_name``; repeats still present."""
    return _fact_shape(check_transactions(feed)).where(F.col("reason").isNull()).drop("reason")


def transactions_fact(feed: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """All feed rows to the transaction fact: valid, typed, one row per trans_id.

    Of the rows with one id, the smallest file_name wins, then the smallest row:
    a ``min`` over a struct compares field by field with NULLs first. It needs
    its rows sorted by id. They are shuffled before that, so a task sorts the share
    of one partition, never all that it reads from the feed.

    Validity is folded into the aggregate (``min`` skips the NULL of an invalid
    row): a filter would be pushed below the typing projection and parse every
    text twice. Rows without an id are invalid and would all meet in one task,
    so they are dropped before the shuffle.

    Rows of a trans_id in ``stored_ids`` are left out before any text is parsed.
    """
    return first_transactions(feed, stored_ids).select(*TRANSACTION_FACT_COLUMNS)


def first_transactions(feed: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """The rows of ``transactions_fact``, each with the ``file_name`` it was taken from."""
    order = F.struct("file_name", *TRANSACTION_FACT_COLUMNS[1:])
    named = feed.where(~is_blank("transaction_id"))
    if stored_ids is not None:
        named = named.join(stored_ids, F.col("transaction_id") == F.col("trans_id"), "left_anti")
    return (_fact_shape(check_transactions(named.repartition("transaction_id")))
            .groupBy("trans_id")
            .agg(F.min(F.when(F.col("reason").isNull(), order)).alias("w"))
            .where(F.col("w").isNotNull())
            .select("trans_id", *[F.col(f"w.{c}").alias(c) for c in (*TRANSACTION_FACT_COLUMNS[1:], "file_name")]))


def check_passports(feed: DataFrame) -> DataFrame:
    entry_dt = parse_passport_date("entry_date")
    reason = (F.when(entry_dt.isNull(), "bad_date")
              .when(is_blank("passport"), "missing_passport"))
    return feed.select("*", entry_dt.alias("_entry_dt"), reason.alias("reason"))


def passport_rejects(feed: DataFrame) -> DataFrame:
    """Unreadable stolen-passport rows, repeats kept, with the first failing check."""
    return (check_passports(feed)
            .where(F.col("reason").isNotNull())
            .select(*PASSPORT_REJECT_COLUMNS))


def blacklist_entries(feed: DataFrame) -> DataFrame:
    """One row per listed passport with its earliest valid entry date.

    The passport text is kept exactly; every daily file repeats earlier
    entries, and the aggregate collapses them map-side before the shuffle.
    """
    return (check_passports(feed)
            .where(F.col("reason").isNull())
            .groupBy(F.col("passport").alias("passport_num"))
            .agg(F.min("_entry_dt").alias("entry_dt")))
