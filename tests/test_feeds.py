"""Feed validation: every row is either clean or rejected once, with the first reason."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ledgerline.operators import feeds

TX_DDL = ("transaction_id string, transaction_date string, amount string, card_num string, "
          "oper_type string, oper_result string, terminal string, file_name string")


def test_transaction_checks_and_winner(spark):
    rows = [
        ("007", "2024-03-01 10:00:00", "1046,40", "4000 1111 2222 3333", "PAYMENT", "SUCCESS", "T1", "transactions_01032024_00.txt"),
        # the same id again in the next day's file: the first file wins
        ("007", "2024-03-01 10:00:00", "9,99", "4000111122223333", "PAYMENT", "SUCCESS", "T1", "transactions_02032024_00.txt"),
        # repeated twice in one file with different amounts: the smaller row wins
        ("008", "2024-03-01 11:00:00", "5,00", "4000111122223333", "", None, "  ", "transactions_01032024_00.txt"),
        ("008", "2024-03-01 11:00:00", "4,00", "4000111122223333", "", None, "  ", "transactions_01032024_00.txt"),
        (None, "2024-03-01 10:00:00", "1,00", "1", "PAYMENT", "SUCCESS", "T", "transactions_01032024_00.txt"),
        ("  ", "junk", "abc", None, None, None, None, "transactions_01032024_00.txt"),
        ("010", "2024-02-30 10:00:00", "1,00", "1", None, None, None, "transactions_01032024_00.txt"),
        ("011", "2024-03-01 10:00:00", "1 000,00", "1", None, None, None, "transactions_01032024_00.txt"),
        ("012", "2024-03-01 10:00:00", "1,00", "   ", None, None, None, "transactions_01032024_00.txt"),
    ]
    feed = spark.createDataFrame(rows, TX_DDL)
    reasons = sorted((r.transaction_id or "<null>", r.reason) for r in feeds.transaction_rejects(feed).collect())
    assert reasons == sorted([("<null>", "missing_id"), ("  ", "missing_id"), ("010", "bad_date"),
                              ("011", "bad_amount"), ("012", "missing_card")])
    fact = {r.trans_id: r for r in feeds.transactions_fact(feed).collect()}
    assert set(fact) == {"007", "008"}
    assert fact["007"].amt == Decimal("1046.40") and fact["007"].card_num == "4000111122223333"
    assert fact["008"].amt == Decimal("4.00")
    assert fact["008"].oper_type is None and fact["008"].terminal is None
    assert fact["007"].trans_date == datetime(2024, 3, 1, 10)
    assert feed.count() == feeds.transaction_rejects(feed).count() + feeds.clean_transactions(feed).count()


def test_blacklist_first_listing(spark):
    rows = [("2024-01-10", "1234 567890", "passport_blacklist_01032024_00.xlsx"),
            ("45293", "1234 567890", "passport_blacklist_02032024_00.xlsx"),
            ("05.01.2024", "1234 567890", "passport_blacklist_02032024_00.xlsx"),
            ("n/a", "9999 000000", "passport_blacklist_02032024_00.xlsx"),
            ("2024-01-01", "  ", "passport_blacklist_02032024_00.xlsx"),
            (None, None, "passport_blacklist_02032024_00.xlsx")]
    feed = spark.createDataFrame(rows, "entry_date string, passport string, file_name string")
    got = {r.passport_num: r.entry_dt for r in feeds.blacklist_entries(feed).collect()}
    assert got == {"1234 567890": datetime(2024, 1, 2)}
    rejects = sorted((r.passport or "", r.reason) for r in feeds.passport_rejects(feed).collect())
    assert rejects == [("", "bad_date"), ("  ", "missing_passport"), ("9999 000000", "bad_date")]


def test_stored_transactions_stay_out_of_the_fact(spark):
    row = ("2024-03-01 10:00:00", "1,00", "4000111122223333", "PAYMENT", "SUCCESS", "T1", "transactions_01032024_00.txt")
    feed = spark.createDataFrame([("1", *row), ("2", *row), ("2", *row), ("3", *row), (None, *row)], TX_DDL)
    stored = spark.createDataFrame([("2",), ("2",), (None,)], "trans_id string")
    assert sorted(r.trans_id for r in feeds.transactions_fact(feed, stored).collect()) == ["1", "3"]
