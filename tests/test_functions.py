"""Cleaning and parsing expressions on hand-built rows, odd ones included."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline import functions as LF


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_card(spark):
    df = _one_col(spark, ["4000 1111 2222 3333", "4000111122223333", " 4000 1111 2222 3333 ", None, ""])
    got = [r[0] for r in df.select(LF.normalize_card("s")).collect()]
    assert got == ["4000111122223333", "4000111122223333", "4000111122223333", None, ""]


def test_parse_amount(spark):
    cases = {"1046,40": Decimal("1046.40"), "500": Decimal("500.00"), "12.50": Decimal("12.50"),
             "abc": None, "": None, "12,3,4": None, "-": None, "1 000,00": None,
             "0,005": Decimal("0.01"), "0,0049999": Decimal("0.00"), "-2,345": Decimal("-2.35"),
             "0,0049" + "9" * 60: Decimal("0.00"), "1,2.3": None, "9999999999999999,995": None,
             "007,5": Decimal("7.50"), "99999999999999999999,5": None, None: None}
    df = _one_col(spark, list(cases))
    got = {r[0]: r[1] for r in df.select("s", LF.parse_amount("s")).collect()}
    assert got == cases


def test_parse_feed_timestamp_is_strict(spark):
    cases = {"2024-03-01 10:00:00": datetime(2024, 3, 1, 10), "2024-02-30 10:00:00": None,
             "2024-03-01 25:00:00": None, "junk": None, "": None, " 2024-03-01 10:00:00": None,
             "2024-03-01T10:00:00": None, "03/02/2024 10:11": None, "2024-3-1 1:2:3": None, None: None}
    df = _one_col(spark, list(cases))
    assert {r[0]: r[1] for r in df.select("s", LF.parse_feed_timestamp("s")).collect()} == cases


def test_parse_passport_date_layouts(spark):
    cases = {"2024-03-01": datetime(2024, 3, 1), "2024-03-01 00:00:00": datetime(2024, 3, 1),
             "45293": datetime(2024, 1, 2), " 45352 ": datetime(2024, 3, 1), "29.03.2023": datetime(2023, 3, 29),
             "31.02.2023": None, "2024-02-30": None, "n/a": None, "99999999": None, None: None}
    df = _one_col(spark, list(cases))
    assert {r[0]: r[1] for r in df.select("s", LF.parse_passport_date("s")).collect()} == cases


def test_full_name_keeps_both_spaces(spark):
    df = spark.createDataFrame([("Ann", "Lee", None), (None, None, None), ("Иван", "Петров", "  ")],
                               "f string, l string, p string")
    got = [r[0] for r in df.select(LF.full_name("f", "l", "p")).collect()]
    assert got == ["Ann Lee ", "  ", "Иван Петров   "]


def test_blank_to_null(spark):
    df = _one_col(spark, ["", "   ", None, " x ", "Москва"])
    assert [r[0] for r in df.select(LF.blank_to_null("s")).collect()] == [None, None, None, " x ", "Москва"]


def test_second_grain_never_rounds_up(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 4, 10, 0, 0, 999999),), (datetime(2024, 3, 4, 10, 0, 1),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(LF.second_grain("t")).collect()]
    assert got == [datetime(2024, 3, 4, 10, 0, 0), datetime(2024, 3, 4, 10, 0, 1)]


def test_change_ts_falls_back(spark):
    df = spark.createDataFrame([(None, None), (datetime(2024, 1, 1, 5), None),
                                (datetime(2024, 1, 1, 5), datetime(2024, 2, 1, 6, 0, 0, 500))],
                               "c timestamp_ntz, u timestamp_ntz")
    got = [r[0] for r in df.select(LF.change_ts("u", "c")).collect()]
    assert got == [datetime(1900, 1, 1), datetime(2024, 1, 1, 5), datetime(2024, 2, 1, 6)]


def test_file_day(spark):
    df = _one_col(spark, ["transactions_01032024_00.txt", "passport_blacklist_03032024_01.xlsx", "readme.txt"])
    assert [r[0] for r in df.select(LF.file_day("s")).collect()] == [date(2024, 3, 1), date(2024, 3, 3), None]


def test_session_zone_does_not_move_times(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 2, 30, 0, 700),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = df.select(LF.second_grain("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == datetime(2024, 3, 31, 2, 30, 0)
    assert F is not None
