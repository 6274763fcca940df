"""The whole daily batch: one run, a run restarted after a stop, and three days in a row."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.daily import BankSources, DailyRun, Feeds, RunStopped, read_transactions, run_daily
from ledgerline.functions import file_day, ts_literal
from ledgerline.operators import feeds, fraud
from ledgerline.plans.fraud import _base_sql, report_sql
from ledgerline.plans.history import (
    ACCOUNT_HISTORY_AFTER_RUN_SQL, CARD_HISTORY_AFTER_RUN_SQL, CLIENT_HISTORY_AFTER_RUN_SQL, RUN_TS,
)
from ledgerline.plans.sql_parts import TRANSACTION_CHECKS_SQL, profile_sql
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import BLACKLIST_SCHEMA, REPORT_SCHEMA

# Steps after which the restart job stops its first two attempts: once after the
# histories are written but before their marks, once after the report but before its mark.
RESTART_STOPS = ("cards", "report")
# daily_run_multi_day: the first file day and the number of consecutive runs.
FIRST_FILE_DAY = date(2024, 3, 1)
MULTI_DAY_RUNS = 3
DAILY_RUN_TIME = time(15, 33, 0)
# Per run: the last file day it sees and its time, on the day after.
RUN_DAYS = [(FIRST_FILE_DAY + timedelta(days=k), datetime.combine(FIRST_FILE_DAY + timedelta(days=k + 1), DAILY_RUN_TIME))
         for k in range(MULTI_DAY_RUNS)]


def _feeds(t: Tables) -> Feeds:
    return Feeds(transactions=t.transaction_feed, terminals=t.terminal_feed, passports=t.passport_feed)


def _file_days(feed: DataFrame) -> dict[str, date | None]:
    """The day of each file of a feed: a listing, not data. Each name is read once, not once per row."""
    names = feed.select("file_name").distinct()
    return {r["file_name"]: r["day"] for r in names.select("file_name", file_day("file_name").alias("day")).collect()}


def _in_files_upto(days: dict[str, date | None], last_day: date) -> Column:
    """True for the rows of files that were delivered by ``last_day``."""
    return F.col("file_name").isin([name for name, day in days.items() if day is not None and day <= last_day])


def _delivered(feeds: Feeds) -> Callable[[date], Feeds]:
    """The feeds as far as they were delivered by a day."""
    listed = {name: (feed, _file_days(feed)) for name, feed in vars(feeds).items()}
    return lambda last_day: Feeds(**{
        name: feed.where(_in_files_upto(days, last_day)) for name, (feed, days) in listed.items()})


def _bank(t: Tables) -> BankSources:
    return BankSources(clients=t.bank_clients, accounts=t.bank_accounts, cards=t.bank_cards)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run over all feed files and the bank tables; the report rows it appends."""
    t = Tables(spark, tables_dir)
    return run_daily(spark, new_work_dir(spark, "warehouse"), RUN_TS, _feeds(t), _bank(t),
                     t.initial_state())


def daily_run_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily run stopped part way twice and started again; the report rows it appends.

    The result, and every stored table, equals one uninterrupted run.
    """
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "warehouse")
    for stop in RESTART_STOPS:
        try:
            run_daily(spark, root, RUN_TS, _feeds(t), _bank(t), t.initial_state(), stop_after=stop)
        except RunStopped:
            pass
    return run_daily(spark, root, RUN_TS, _feeds(t), _bank(t), t.initial_state())


def _consecutive_runs(spark: SparkSession, tables_dir: str) -> tuple[DailyRun, dict[datetime, datetime | None]]:
    """Make the daily runs one after another over the feed files delivered so far.

    Run k runs on file day k + 1 and reads the files of days 1..k. The bank
    tables are the last day's source, so only the last run applies them.
    Returns a view of the warehouse after them, and per run time the report mark it started from.
    """
    t = Tables(spark, tables_dir)
    root = new_work_dir(spark, "warehouse")
    marks, delivered = {}, _delivered(_feeds(t))
    for last_day, run_ts in RUN_DAYS:
        marks[run_ts] = DailyRun(spark, root, run_ts, t.initial_state()).mark("DWH", "REPORT")
        bank = _bank(t) if run_ts == RUN_DAYS[-1][1] else None
        run_daily(spark, root, run_ts, delivered(last_day), bank, t.initial_state())
    return DailyRun(spark, root, RUN_DAYS[-1][1] + timedelta(seconds=1), t.initial_state()), marks


def daily_run_multi_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three daily runs, each seeing the feed files delivered so far; all report rows."""
    after, _ = _consecutive_runs(spark, tables_dir)
    report = after.wh.read_append_only("fraud_report", REPORT_SCHEMA)
    return report if report is not None else spark.createDataFrame([], REPORT_SCHEMA)


def fraud_report_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud that no daily report shows, as the transaction came after the report mark had passed it."""
    after, marks = _consecutive_runs(spark, tables_dir)
    feed = Tables(spark, tables_dir).transaction_feed
    days = _file_days(feed)
    first_run = F.coalesce(*[F.when(_in_files_upto(days, last_day), ts_literal(run_ts)) for last_day, run_ts in RUN_DAYS])
    clean = feeds.clean_transactions(feed)
    read = clean.groupBy("trans_id").agg(F.min(first_run).alias("run_dt"))
    passed = reduce(lambda a, b: a | b, [
        (F.col("run_dt") == ts_literal(run_ts)) & (F.col("trans_date") <= ts_literal(mark))
        for run_ts, mark in marks.items() if mark is not None], F.lit(False))
    missed = read_transactions(after.wh).join(read, "trans_id").where(passed)
    profile = fraud.card_profile(after.table("card_history"), after.table("account_history"),
                                 after.table("client_history"), RUN_TS)
    flagged = fraud.flagged_cards(profile, after.wh.read_append_only("blacklist", BLACKLIST_SCHEMA), RUN_TS)
    return missed.join(flagged, "card_num").select(
        "trans_id", "run_dt", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"),
        "fio", "phone", "event_type", ts_literal(RUN_TS).alias("report_dt"))


# ----- DuckDB reference queries ---------------------------------------------

_NEW_HISTORIES_SQL = (f"new_client_history AS ({CLIENT_HISTORY_AFTER_RUN_SQL}),\n"
                      f"new_account_history AS ({ACCOUNT_HISTORY_AFTER_RUN_SQL}),\n"
                      f"new_card_history AS ({CARD_HISTORY_AFTER_RUN_SQL}),\n")

DAILY_RUN_REPORT_SQL = report_sql(
    "e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
    "e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
    "e.trans_date > coalesce((SELECT max(max_update_dt) FROM load_marks WHERE schema_name = 'DWH' "
    "AND table_name = 'REPORT'), TIMESTAMP '1800-01-01')",
    base=_base_sql(profile_sql("new_card_history", "new_account_history", "new_client_history"),
                   prefix=_NEW_HISTORIES_SQL))

# File day of a feed row, as the feed's file name carries it.
_FILE_DAY_SQL = r"try_strptime(regexp_extract(file_name, '_([0-9]{8})(_|\.|$)', 1), '%d%m%Y')::DATE"


def _run_report_sql(last_day: date, run_ts: datetime, mark: str, histories: tuple[str, str, str]) -> str:
    """Report rows of one run that reads the files up to ``last_day``."""
    at = run_ts.strftime("%Y-%m-%d %H:%M:%S")
    tx = f"(SELECT * FROM transaction_feed WHERE {_FILE_DAY_SQL} <= DATE '{last_day}')"
    pp = f"(SELECT * FROM passport_feed WHERE {_FILE_DAY_SQL} <= DATE '{last_day}')"
    cards, accounts, clients = histories
    base = _base_sql(profile_sql(cards, accounts, clients, at)).replace(
        "FROM transaction_feed f", f"FROM {tx} f").replace("FROM passport_feed f", f"FROM {pp} f")
    return report_sql(f"e.passport_valid_to < TIMESTAMP '{at}'", f"e.account_valid_to < TIMESTAMP '{at}'",
                      f"e.trans_date > {mark}", base=base, at=at)


def _multi_day_parts() -> list[str]:
    """The updated histories, then each run's report rows and the report mark after it."""
    parts = [_NEW_HISTORIES_SQL.rstrip().rstrip(","),
             "mark0 AS (SELECT coalesce(max(max_update_dt), TIMESTAMP '1800-01-01') AS m FROM load_marks "
             "WHERE schema_name = 'DWH' AND table_name = 'REPORT')"]
    for k, (last_day, run_ts) in enumerate(RUN_DAYS, start=1):
        histories = _UPDATED if k == MULTI_DAY_RUNS else ("card_history", "account_history", "client_history")
        body = _run_report_sql(last_day, run_ts, f"(SELECT m FROM mark{k - 1})", histories)
        parts.append(f"run{k} AS ({body})")
        parts.append(f"mark{k} AS (SELECT greatest((SELECT m FROM mark{k - 1}), "
                     f"coalesce((SELECT max(event_dt) FROM run{k}), TIMESTAMP '1800-01-01')) AS m)")
    return parts


_UPDATED = ("new_card_history", "new_account_history", "new_client_history")

# All report rows of three daily runs on consecutive days.
MULTI_DAY_REPORT_SQL = "WITH " + ",\n".join(_multi_day_parts()) + "\n" + " UNION ALL ".join(
    f"SELECT * FROM run{k}" for k in range(1, MULTI_DAY_RUNS + 1))

# Flagged transactions whose first file came when the report mark had already passed them.
MISSED_FRAUD_SQL = "WITH " + ",\n".join(_multi_day_parts()) + ",\nflagged AS (" + report_sql(
    "e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00'", "e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
    base=_base_sql(profile_sql(*_UPDATED)), keep="trans_id,") + "),\n" + TRANSACTION_CHECKS_SQL + f""",
runs AS ({" UNION ALL ".join(f"SELECT DATE '{last_day}' AS last_day, TIMESTAMP '{run_ts}' AS run_dt, m FROM mark{k}"
                            for k, (last_day, run_ts) in enumerate(RUN_DAYS))}),
first_read AS (SELECT transaction_id AS trans_id, min(run_dt) AS run_dt
  FROM (SELECT *, {_FILE_DAY_SQL} AS day FROM tx_checked WHERE reason IS NULL) JOIN runs ON day <= last_day GROUP BY 1)
SELECT f.trans_id, r.run_dt, event_dt, passport, fio, phone, event_type, report_dt
FROM flagged f JOIN first_read r ON r.trans_id = f.trans_id JOIN runs ON runs.run_dt = r.run_dt
WHERE event_dt <= m"""
