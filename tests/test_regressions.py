"""One small case per fixed defect of the original job, on hand-built rows."""

from __future__ import annotations

from datetime import datetime

from ledgerline.daily import BankSources, Changes, DailyRun, Feeds, InitialState, run_daily
from ledgerline.functions import parse_amount, parse_feed_timestamp, parse_passport_date
from ledgerline.operators import scd2, snapshots, staging
from ledgerline.operators.scd2 import ACCOUNT_SPEC, TERMINAL_SPEC
from tests.histories import (
    ACCOUNT_HISTORY_DDL, CARD_HISTORY_DDL, CLIENT_HISTORY_DDL, MARKS_DDL, OPEN, empty,
)

RUN = datetime(2024, 3, 4, 15, 33)
ACCOUNTS_DDL = "account string, valid_to timestamp_ntz, client string, create_dt timestamp_ntz, update_dt timestamp_ntz"


def test_account_moved_to_another_client_opens_a_version(spark):
    hist = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C1", datetime(2023, 1, 1), OPEN, "N")],
                                 ACCOUNT_HISTORY_DDL)
    source = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C2", datetime(2023, 1, 1),
                                     datetime(2024, 3, 4, 9))], ACCOUNTS_DDL)
    out = scd2.scd2_merge(hist, staging.stage_accounts(source), ACCOUNT_SPEC, RUN, since=datetime(2024, 3, 3))
    got = sorted((r.client, r.effective_from, r.effective_to) for r in out.collect())
    assert got == [("C1", datetime(2023, 1, 1), datetime(2024, 3, 4, 8, 59, 59)),
                   ("C2", datetime(2024, 3, 4, 9), OPEN)]


def test_update_with_equal_tracked_values_changes_nothing(spark):
    hist = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C1", datetime(2023, 1, 1), OPEN, "N")],
                                 ACCOUNT_HISTORY_DDL)
    source = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C1", datetime(2023, 1, 1),
                                     datetime(2024, 3, 4, 9))], ACCOUNTS_DDL)
    out = scd2.scd2_merge(hist, staging.stage_accounts(source), ACCOUNT_SPEC, RUN, since=datetime(2024, 3, 3))
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in hist.collect()]


def test_removed_terminal_gets_one_tombstone_and_closed_rows_get_none(spark):
    feed = spark.createDataFrame([
        ("A1", "ATM", "X", "a", "terminals_01032024_00.xlsx"), ("A2", "POS", "Y", "b", "terminals_01032024_00.xlsx"),
        ("A1", "ATM", "X", "a", "terminals_02032024_00.xlsx"),
        ("A1", "ATM", "X", "a2", "terminals_03032024_00.xlsx")],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string")
    hist = snapshots.replay(snapshots.snapshot_rows(feed, TERMINAL_SPEC), TERMINAL_SPEC)
    a2 = sorted((r.effective_from, r.deleted_flg) for r in hist.collect() if r.terminal_id == "A2")
    assert a2 == [(datetime(2024, 3, 1, 15, 33), "N"), (datetime(2024, 3, 2, 15, 33), "Y")]
    assert scd2.validate(hist, "terminal_id", "t").count() == 0


def test_null_key_in_the_source_does_not_block_deletes(spark):
    hist = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C1", datetime(2023, 1, 1), OPEN, "N")],
                                 ACCOUNT_HISTORY_DDL)
    staged = spark.createDataFrame([(None, datetime(2030, 1, 1), "C9", datetime(2024, 3, 4))],
                                   "account_num string, valid_to timestamp_ntz, client string, change_ts timestamp_ntz")
    out = scd2.scd2_merge(hist, staged, ACCOUNT_SPEC, RUN)
    assert sorted(r.deleted_flg for r in out.collect()) == ["N", "Y"]
    assert all(r.account_num == "ACC1" for r in out.collect())


def _initial(spark):
    return InitialState(client_history=empty(spark, CLIENT_HISTORY_DDL),
                        account_history=empty(spark, ACCOUNT_HISTORY_DDL),
                        card_history=empty(spark, CARD_HISTORY_DDL), load_marks=empty(spark, MARKS_DDL))


def test_a_run_that_reports_nothing_leaves_the_report_mark_unset(spark, tmp_path):
    # Made-up transaction on a card no history knows.
    feed = spark.createDataFrame([("1", "2024-03-01 10:00:00", "1,00", "4000 0000 0000 0009", "PAYMENT",
                                   "SUCCESS", "T1", "transactions_01032024_00.txt")],
                                 "transaction_id string, transaction_date string, amount string, card_num string, "
                                 "oper_type string, oper_result string, terminal string, file_name string")
    root = str(tmp_path / "wh")
    assert run_daily(spark, root, RUN, Feeds(transactions=feed), None, _initial(spark)).count() == 0
    after = DailyRun(spark, root, RUN.replace(hour=16), _initial(spark))
    assert after.mark("DWH", "REPORT") is None
    assert after.mark("BANK", "CLIENTS") is None


def test_blacklist_reload_adds_nothing_and_only_an_empty_bank_table_deletes(spark, tmp_path):
    # Made-up passports for the test.
    feed = spark.createDataFrame([("2024-01-10", "1000 000001", "passport_blacklist_01032024_00.xlsx"),
                                  ("2024-01-10", "1000 000001", "passport_blacklist_02032024_00.xlsx"),
                                  ("45300", "1000 000002", "passport_blacklist_02032024_00.xlsx")],
                                 "entry_date string, passport string, file_name string")
    hist = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C1", datetime(2023, 1, 1), OPEN, "N")],
                                 ACCOUNT_HISTORY_DDL)
    initial = InitialState(empty(spark, CLIENT_HISTORY_DDL), hist, empty(spark, CARD_HISTORY_DDL),
                           empty(spark, MARKS_DDL))
    root = str(tmp_path / "wh")
    run_daily(spark, root, RUN, Feeds(passports=feed), None, initial)
    after = DailyRun(spark, root, RUN.replace(hour=16), initial)
    assert [r.deleted_flg for r in after.table("account_history").collect()] == ["N"]
    empty_accounts = BankSources(accounts=spark.createDataFrame([], ACCOUNTS_DDL))
    run_daily(spark, root, RUN.replace(hour=16), Feeds(passports=feed), empty_accounts, initial)
    after = DailyRun(spark, root, RUN.replace(hour=17), initial)
    listed = spark.read.parquet(f"{root}/blacklist").collect()
    assert sorted(r.passport_num for r in listed) == ["1000 000001", "1000 000002"]
    assert sorted(r.deleted_flg for r in after.table("account_history").collect()) == ["N", "Y"]


def test_texts_with_a_trailing_line_feed_are_unreadable_and_serials_may_have_leading_zeros(spark):
    texts = spark.createDataFrame([("12,50\n", "2024-03-01 10:00:00\n", "45352\n", "00000000045352")],
                                  "amount string, time string, day string, padded string")
    row = texts.select(parse_amount("amount"), parse_feed_timestamp("time"), parse_passport_date("day"),
                       parse_passport_date("padded")).first()
    assert tuple(row) == (None, None, None, datetime(2024, 3, 1))


def test_an_inverted_version_overlaps_nothing(spark):
    hist = spark.createDataFrame([("ACC1", None, "C1", datetime(2023, 1, 5), datetime(2023, 1, 1), "N"),
                                  ("ACC1", None, "C1", datetime(2023, 1, 1), datetime(2023, 1, 4, 23, 59, 59), "N"),
                                  ("ACC1", None, "C1", datetime(2023, 1, 5), OPEN, "N")], ACCOUNT_HISTORY_DDL)
    problems = {r.problem for r in scd2.validate(hist, "account_num", "account_history").collect()}
    assert "inverted" in problems and "overlap" not in problems


def test_a_second_open_version_survives_the_merge(spark):
    hist = spark.createDataFrame([("ACC1", None, "C1", datetime(2023, 1, 1), OPEN, "N"),
                                  ("ACC1", None, "C2", datetime(2023, 2, 1), OPEN, "N")], ACCOUNT_HISTORY_DDL)
    nothing = staging.stage_accounts(spark.createDataFrame([], ACCOUNTS_DDL))
    out = scd2.scd2_merge(hist, nothing, ACCOUNT_SPEC, RUN, full_snapshot=False)
    assert sorted(r.client for r in out.collect()) == ["C1", "C2"]


def test_each_run_replaces_only_its_own_rejects(spark, tmp_path):
    # Made-up unreadable passport entry for the test.
    ddl = "entry_date string, passport string, file_name string"
    bad = spark.createDataFrame([("n/a", "1000 000001", "passport_blacklist_01032024_00.xlsx")], ddl)
    root, was = str(tmp_path / "wh"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        run_daily(spark, root, RUN, Feeds(passports=bad), None, _initial(spark))
        run_daily(spark, root, RUN.replace(hour=16), Feeds(passports=bad), None, _initial(spark))
        assert spark.read.parquet(f"{root}/passport_rejects").count() == 2
        run_daily(spark, root, RUN.replace(hour=16), Feeds(passports=bad.limit(0)), None, _initial(spark))
        assert spark.read.parquet(f"{root}/passport_rejects").count() == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", was)


def test_changed_rows_delete_only_by_the_key_list(spark, tmp_path):
    hist = spark.createDataFrame([(a, datetime(2030, 1, 1), "C1", datetime(2023, 1, 1), OPEN, "N")
                                  for a in ("ACC1", "ACC2", "ACC3")], ACCOUNT_HISTORY_DDL)
    initial = InitialState(empty(spark, CLIENT_HISTORY_DDL), hist, empty(spark, CARD_HISTORY_DDL), empty(spark, MARKS_DDL))
    changed = spark.createDataFrame([("ACC1", datetime(2030, 1, 1), "C2", datetime(2023, 1, 1), datetime(2024, 3, 4, 9))],
                                    ACCOUNTS_DDL)

    def open_versions(name, keys):
        run = DailyRun(spark, str(tmp_path / name), RUN, initial)
        run.load_bank(BankSources(accounts=Changes(changed, keys)))
        return sorted((r.account_num, r.client, r.deleted_flg)
                      for r in run.table("account_history").where("effective_to > '9999-01-01'").collect())

    assert open_versions("none", None) == [("ACC1", "C2", "N"), ("ACC2", "C1", "N"), ("ACC3", "C1", "N")]
    keys = spark.createDataFrame([("ACC1",), ("ACC2",), (None,)], "account string")
    assert open_versions("some", keys) == [("ACC1", "C2", "N"), ("ACC2", "C1", "N"), ("ACC3", "C1", "Y")]
    assert open_versions("empty", keys.limit(0)) == [("ACC1", "C1", "Y"), ("ACC2", "C1", "Y"), ("ACC3", "C1", "Y")]
