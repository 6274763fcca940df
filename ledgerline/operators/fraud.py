"""Card-holder profiles and the fraud rules.

Type 1: the holder's passport has expired, or is on the stolen-passport
blacklist. Type 2: otherwise, the card's account has expired. Rules are judged
at the run time by default; ``evaluate_at="event"`` judges each transaction at
its own time instead. The stored 1900-01-01 stand-in for a missing expiry
counts as expired unless ``null_expiry="never"``.

Join plan. Under run-time judgement every test depends on the card alone, so
the rules are evaluated once per card on the (much smaller) profile, and only
flagged cards meet the transactions. No join side is forced to broadcast:
adaptive execution broadcasts a side only after measuring it, and splits the
partition of a hot card (one card may carry a tenth of all transactions)
otherwise.
"""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import full_name, ts_literal
from ledgerline.operators.scd2 import as_of
from ledgerline.schemas import NO_DATE, REPORT_COLUMNS

PROFILE_COLUMNS = ("card_num", "account_num", "account_valid_to", "client_id", "passport_num",
                   "passport_valid_to", "phone", "fio")
ENRICHED_COLUMNS = ("trans_id", "trans_date", "card_num", "account_num", "account_valid_to",
                    "client_id", "passport_num", "passport_valid_to", "fio", "phone")


def _card_versions(cards: DataFrame, at: datetime | Column) -> DataFrame:
    return as_of(cards, at).select("card_num", "account_num")


def _account_versions(accounts: DataFrame, at: datetime | Column) -> DataFrame:
    return as_of(accounts, at).select("account_num", F.col("valid_to").alias("account_valid_to"),
                                      F.col("client").alias("client_id"))


def _client_versions(clients: DataFrame, at: datetime | Column) -> DataFrame:
    return as_of(clients, at).select(
        "client_id", "passport_num", "passport_valid_to", "phone",
        full_name("first_name", "last_name", "patronymic").alias("fio"))


def card_profile(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                 at: datetime) -> DataFrame:
    """One row per card whose card, account and client versions are all live at ``at``."""
    return (_card_versions(cards, at)
            .join(_account_versions(accounts, at), "account_num")
            .join(_client_versions(clients, at), "client_id")
            .select(*PROFILE_COLUMNS))


def holder_periods(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Who held each card over its whole life: one row per card, account and client version that overlap.

    ``held_from`` and ``held_to`` bound the seconds that the three versions share, both
    inclusive. The periods that hold an instant are exactly ``card_profile`` at that instant.
    """
    def live(history: DataFrame, prefix: str, *columns: Column | str) -> DataFrame:
        return history.where(F.col("deleted_flg") == "N").select(
            *columns, F.col("effective_from").alias(f"{prefix}_from"), F.col("effective_to").alias(f"{prefix}_to"))

    card = live(cards, "card", "card_num", "account_num")
    account = live(accounts, "account", "account_num", F.col("valid_to").alias("account_valid_to"),
                   F.col("client").alias("client_id"))
    client = live(clients, "client", "client_id", "passport_num", "passport_valid_to", "phone",
                  full_name("first_name", "last_name", "patronymic").alias("fio"))
    return (card.join(account, "account_num").join(client, "client_id")
            .withColumn("held_from", F.greatest("card_from", "account_from", "client_from"))
            .withColumn("held_to", F.least("card_to", "account_to", "client_to"))
            .where(F.col("held_from") <= F.col("held_to"))
            .select("card_num", "held_from", "held_to", *PROFILE_COLUMNS[1:]))


def enrich(transactions: DataFrame, profile: DataFrame) -> DataFrame:
    """Every transaction with its card's profile; NULL profile fields for unknown cards."""
    return (transactions.select("trans_id", "trans_date", "card_num")
            .join(profile.drop("trans_id"), "card_num", "left")
            .select(*ENRICHED_COLUMNS))


def unprofiled(transactions: DataFrame, profile: DataFrame) -> DataFrame:
    """Transactions whose card has no live profile; the report never flags them."""
    return (transactions.join(profile.select("card_num"), "card_num", "left_anti")
            .select("trans_id", "trans_date", "card_num", "amt"))


def _listed(blacklist: DataFrame) -> DataFrame:
    """Distinct listed passports with their earliest entry date."""
    return blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("listed_since"))


def _expired(valid_to: Column, at: Column, null_expiry: str) -> Column:
    expired = valid_to < at
    if null_expiry == "never":
        expired = expired & ~valid_to.eqNullSafe(ts_literal(NO_DATE))
    return F.coalesce(expired, F.lit(False))


def event_type(passport_valid_to: Column, listed: Column, account_valid_to: Column,
               at: Column, null_expiry: str = "expired") -> Column:
    """1 for an expired or listed passport, else 2 for an expired account, else NULL."""
    return (F.when(_expired(passport_valid_to, at, null_expiry) | F.coalesce(listed, F.lit(False)), 1)
            .when(_expired(account_valid_to, at, null_expiry), 2)
            .cast("int"))


def judged_cards(profile: DataFrame, blacklist: DataFrame, run_ts: datetime,
                 null_expiry: str = "expired") -> DataFrame:
    """Every profile with the event type of its card at ``run_ts``, NULL when it breaks no rule."""
    at = ts_literal(run_ts)
    return profile.join(_listed(blacklist), "passport_num", "left").select(
        *PROFILE_COLUMNS,
        event_type(F.col("passport_valid_to"), F.col("listed_since").isNotNull(),
                   F.col("account_valid_to"), at, null_expiry).alias("event_type"))


def flagged_cards(profile: DataFrame, blacklist: DataFrame, run_ts: datetime,
                  null_expiry: str = "expired") -> DataFrame:
    """Profiles whose card breaks a rule at ``run_ts``, with the event type."""
    return judged_cards(profile, blacklist, run_ts, null_expiry).where(F.col("event_type").isNotNull())


def _report_rows(df: DataFrame, run_ts: datetime, *keep: str) -> DataFrame:
    return df.select(
        *keep,
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio", "phone", "event_type",
        ts_literal(run_ts).alias("report_dt"),
    )


def fraud_report(transactions: DataFrame, cards: DataFrame, accounts: DataFrame,
                 clients: DataFrame, blacklist: DataFrame, run_ts: datetime,
                 since: datetime | None = None,
                 evaluate_at: Literal["run", "event"] = "run",
                 null_expiry: Literal["expired", "never"] = "expired") -> DataFrame:
    """One report row per flagged transaction (equal rows both stay).

    ``since`` keeps only transactions strictly after a report mark.
    """
    tx = transactions
    if since is not None:
        tx = tx.where(F.col("trans_date") > ts_literal(since))
    if evaluate_at == "run":
        flagged = flagged_cards(card_profile(cards, accounts, clients, run_ts), blacklist,
                                run_ts, null_expiry)
        judged = judge_with_flagged(tx, flagged)
    elif evaluate_at == "event":
        judged = _judge_at_event(tx, cards, accounts, clients, blacklist, null_expiry)
    else:
        raise ValueError(f"evaluate_at must be 'run' or 'event', not {evaluate_at!r}")
    return _report_rows(judged, run_ts)


def judge_with_flagged(transactions: DataFrame, flagged: DataFrame) -> DataFrame:
    """Transactions on flagged cards, with the card's event type and holder fields."""
    return transactions.select("trans_id", "trans_date", "card_num").join(flagged, "card_num")


def report_rows(judged: DataFrame, run_ts: datetime, *keep: str) -> DataFrame:
    """Report columns of judged transactions, stamped with ``run_ts``, after the columns named in ``keep``."""
    return _report_rows(judged, run_ts, *keep)


def _judge_at_event(tx: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                    blacklist: DataFrame, null_expiry: str) -> DataFrame:
    """Transactions judged against the versions and the blacklist at their own time.

    The histories and the blacklist meet first, and only periods in which a rule
    can break go on, so the transactions are joined once, on card and time.
    """
    periods = (holder_periods(cards, accounts, clients).join(_listed(blacklist), "passport_num", "left")
               .where((F.col("passport_valid_to") < F.col("held_to")) | (F.col("listed_since") <= F.col("held_to"))
                      | (F.col("account_valid_to") < F.col("held_to"))))
    at = F.col("trans_date")
    judged = (tx.select("trans_id", "trans_date", "card_num").join(periods, "card_num")
              .where((F.col("held_from") <= at) & (at <= F.col("held_to"))))
    rule = event_type(F.col("passport_valid_to"), F.col("listed_since") <= at, F.col("account_valid_to"),
                      at, null_expiry)
    return judged.withColumn("event_type", rule).where(F.col("event_type").isNotNull())


def holder_cases(transactions: DataFrame, flagged: DataFrame) -> DataFrame:
    """One case per holder of flagged cards that have transactions: contact data, events and money.

    A rule breaks for a card as a whole, so transactions are summed per card inside
    each task before any shuffle; a card with a large share of all rows is no burden.
    """
    success = F.when(F.col("oper_result") == "SUCCESS", F.col("amt"))
    per_card = transactions.groupBy("card_num").agg(
        F.count(F.lit(1)).alias("events"), F.sum(success).alias("success_amt"),
        F.min("trans_date").alias("first_dt"), F.max("trans_date").alias("last_dt"))

    def events(of_type: int) -> Column:
        return F.sum(F.when(F.col("event_type") == of_type, F.col("events")).otherwise(0))

    return (flagged.join(per_card, "card_num").groupBy("client_id")
            .agg(F.max(F.struct("passport_num", "fio", "phone")).alias("holder"),
                 events(1).alias("passport_events"), events(2).alias("account_events"),
                 F.count_distinct("card_num").alias("cards"),
                 F.coalesce(F.sum("success_amt"), F.lit(0)).cast("decimal(28,2)").alias("success_amt"),
                 F.min("first_dt").alias("first_event_dt"), F.max("last_dt").alias("last_event_dt"))
            .select("client_id", F.col("holder.passport_num").alias("passport"), "holder.fio", "holder.phone",
                    "passport_events", "account_events", "cards", "success_amt", "first_event_dt", "last_event_dt"))


__all__ = ["PROFILE_COLUMNS", "ENRICHED_COLUMNS", "REPORT_COLUMNS", "card_profile", "enrich",
           "unprofiled", "holder_periods", "holder_cases", "judged_cards", "flagged_cards", "event_type", "fraud_report", "judge_with_flagged", "report_rows"]
