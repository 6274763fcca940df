"""Staging of the operational bank tables and their load marks.

Staging gives each source row its history shape: blank text as NULL, missing
expiry dates as the 1900-01-01 stand-in, and one second-grain ``change_ts``.
The incremental extract keeps rows changed strictly after the stored mark;
the mark is read once as a literal so the filter reaches the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import blank_to_null, change_ts, normalize_card, second_grain, ts_literal
from ledgerline.schemas import NO_DATE


def _expiry(c: str) -> Column:
    return F.coalesce(second_grain(c), ts_literal(NO_DATE))


def stage_clients(clients: DataFrame) -> DataFrame:
    """bank_clients in staging shape, one row per source row."""
    return clients.select(
        "client_id",
        *[blank_to_null(c).alias(c) for c in ("last_name", "first_name", "patronymic")],
        "date_of_birth",
        blank_to_null("passport_num").alias("passport_num"),
        _expiry("passport_valid_to").alias("passport_valid_to"),
        blank_to_null("phone").alias("phone"),
        change_ts("update_dt", "create_dt").alias("change_ts"),
    )


def stage_accounts(accounts: DataFrame) -> DataFrame:
    """bank_accounts in staging shape; the key ``account`` becomes ``account_num``."""
    return accounts.select(
        F.col("account").alias("account_num"),
        _expiry("valid_to").alias("valid_to"),
        blank_to_null("client").alias("client"),
        change_ts("update_dt", "create_dt").alias("change_ts"),
    )


def stage_cards(cards: DataFrame) -> DataFrame:
    """bank_cards in staging shape, keyed by the card number without spaces."""
    return cards.select(
        blank_to_null(normalize_card("card_num")).alias("card_num"),
        blank_to_null("account").alias("account_num"),
        change_ts("update_dt", "create_dt").alias("change_ts"),
    )


def client_keys(clients: DataFrame) -> DataFrame:
    """The staged keys of bank_clients rows."""
    return clients.select("client_id")


def account_keys(accounts: DataFrame) -> DataFrame:
    """The staged keys of bank_accounts rows."""
    return accounts.select(F.col("account").alias("account_num"))


def card_keys(cards: DataFrame) -> DataFrame:
    """The staged keys of bank_cards rows."""
    return cards.select(blank_to_null(normalize_card("card_num")).alias("card_num"))


@dataclass(frozen=True)
class SourceTable:
    """One operational table, its key and the load mark that tracks it."""
    table_name: str
    schema_name: str
    mark_table: str


CLIENTS = SourceTable("CLIENTS", "BANK", "CLIENTS")
ACCOUNTS = SourceTable("ACCOUNTS", "BANK", "ACCOUNTS")
CARDS = SourceTable("CARDS", "BANK", "CARDS")


def read_mark(marks: DataFrame, schema_name: str, table_name: str) -> datetime | None:
    """The stored high-water mark, or None when it was never set.

    The marks table has one row per (schema, table); this reads one value.
    """
    row = (marks.where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name))
           .agg(F.max("max_update_dt").alias("m")).first())
    return None if row is None else row["m"]


def changed_since(staged: DataFrame, mark: datetime | None,
                  update_dt: Column | None = None, create_dt: Column | None = None) -> DataFrame:
    """Staged rows with ``change_ts`` strictly after ``mark`` (all when None).

    When the raw audit columns are given, a looser filter on them comes first:
    it can be pushed to the Parquet or JDBC scan, and the exact second-grain
    test then runs on what is left.
    """
    if mark is None:
        return staged
    m = ts_literal(mark)
    if update_dt is not None and create_dt is not None:
        staged = staged.where((update_dt > m) | (update_dt.isNull() & ((create_dt > m) | create_dt.isNull())))
    return staged.where(F.col("change_ts") > m)


def pushable_change_filter(mark: datetime | None) -> Column | None:
    """Filter on the raw ``update_dt``/``create_dt`` that keeps every changed row."""
    if mark is None:
        return None
    m = ts_literal(mark)
    u, c = F.col("update_dt"), F.col("create_dt")
    return (u > m) | (u.isNull() & ((c > m) | c.isNull()))


def advance_marks(marks: DataFrame, updates: DataFrame) -> DataFrame:
    """New marks table: each mark becomes the greater of its old and new value.

    ``updates`` has schema_name, table_name and the latest max_update_dt seen
    by this run; a NULL update (nothing new arrived) keeps the old mark, and a
    missing row is inserted only when a value is known. Marks never decrease.
    """
    cols = ("schema_name", "table_name", "max_update_dt")
    return (marks.select(*cols)
            .unionByName(updates.select(*cols).where(F.col("max_update_dt").isNotNull()))
            .groupBy("schema_name", "table_name")
            .agg(F.max("max_update_dt").alias("max_update_dt")))


def latest_change(delta: DataFrame, schema_name: str, table_name: str) -> DataFrame:
    """One mark row: the latest change_ts of ``delta`` (NULL when it is empty)."""
    return delta.agg(F.max("change_ts").alias("max_update_dt")).select(
        F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"),
        "max_update_dt")
