"""Jobs over the daily full terminal snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.daily import DailyRun
from ledgerline.functions import file_day
from ledgerline.operators import card_reach, feeds, snapshots, turnover
from ledgerline.operators.scd2 import TERMINAL_SPEC
from ledgerline.plans.history import RUN_TS
from ledgerline.plans.sql_parts import TRANSACTION_FACT_SQL
from ledgerline.session import new_work_dir, stored
from ledgerline.sources.tables import Tables


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_rows(Tables(spark, tables_dir).terminal_feed, TERMINAL_SPEC)


def latest_change_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each terminal's row from the latest snapshot listing it, with that day."""
    return snapshots.latest_per_key(_rows(spark, tables_dir), TERMINAL_SPEC)


def terminal_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day after the first: terminals new, changed, deleted or returned."""
    return snapshots.diff(_rows(spark, tables_dir), TERMINAL_SPEC)


def dim_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal history from every snapshot, oldest first, written as a table version."""
    t = Tables(spark, tables_dir)
    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, t.initial_state())
    run.load_terminals(t.terminal_feed)
    run.finish()
    return run.table("terminal_history")


def dim_terminals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal history built one snapshot per daily run, as a running warehouse does.

    Each run merges only its own day's snapshot into the stored history; the
    result equals dim_terminals, which replays all snapshots in one pass.
    """
    t = Tables(spark, tables_dir)
    feed = t.terminal_feed
    root = new_work_dir(spark, "warehouse")
    days = [r["d"] for r in feed.select(file_day("file_name").alias("d")).distinct()
            .where(F.col("d").isNotNull()).orderBy("d").collect()]
    run = None
    for day in days:
        run_ts = datetime.combine(day, snapshots.DEFAULT_BATCH_TIME)
        run = DailyRun(spark, root, run_ts, t.initial_state())
        run.load_terminals(feed.where(file_day("file_name") <= F.lit(day)))
        run.finish()
    return run.table("terminal_history")


def daily_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover and declined operations per day, city, terminal type and operation type."""
    transactions = feeds.transactions_fact(Tables(spark, tables_dir).transaction_feed)
    return turnover.daily_turnover(transactions, dim_terminals(spark, tables_dir))


def city_card_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different cards used per city over the last day, week and 30 days, answered from stored daily summaries."""
    transactions = feeds.transactions_fact(Tables(spark, tables_dir).transaction_feed)
    summaries = card_reach.daily_summaries(turnover.placed(transactions, dim_terminals(spark, tables_dir)))
    return card_reach.reach(stored(summaries, "city-cards"))


# ----- DuckDB reference queries ---------------------------------------------

# Terminal feed rows by file day, blanks NULL, one row per (day, terminal): the greatest values.
_SNAPSHOT_ROWS_SQL = r"""
raw AS (
  SELECT try_strptime(regexp_extract(file_name, '_([0-9]{8})(_|\.|$)', 1), '%d%m%Y')::DATE AS day,
    CASE WHEN trim(terminal_id) <> '' THEN terminal_id END AS terminal_id,
    CASE WHEN trim(terminal_type) <> '' THEN terminal_type END AS terminal_type,
    CASE WHEN trim(terminal_city) <> '' THEN terminal_city END AS terminal_city,
    CASE WHEN trim(terminal_address) <> '' THEN terminal_address END AS terminal_address
  FROM terminal_feed),
snap AS (
  SELECT day, terminal_id, terminal_type, terminal_city, terminal_address FROM (
    SELECT *, row_number() OVER (PARTITION BY day, terminal_id ORDER BY terminal_type DESC NULLS LAST,
              terminal_city DESC NULLS LAST, terminal_address DESC NULLS LAST) AS rn
    FROM raw WHERE terminal_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS r FROM (SELECT DISTINCT day FROM snap))"""

LATEST_TERMINAL_ROWS_SQL = "WITH " + _SNAPSHOT_ROWS_SQL + r"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, day FROM (
  SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY day DESC) AS rn FROM snap) WHERE rn = 1"""

TERMINAL_SNAPSHOT_CHANGES_SQL = "WITH " + _SNAPSHOT_ROWS_SQL + r""",
pairs AS (SELECT d.day, p.day AS prev_day FROM days d JOIN days p ON p.r = d.r - 1)
SELECT x.day, c.terminal_id,
  CASE WHEN EXISTS (SELECT 1 FROM snap e WHERE e.terminal_id = c.terminal_id AND e.day < x.prev_day)
       THEN 'returned' ELSE 'new' END AS action
FROM pairs x JOIN snap c ON c.day = x.day
WHERE NOT EXISTS (SELECT 1 FROM snap p WHERE p.day = x.prev_day AND p.terminal_id = c.terminal_id)
UNION ALL
SELECT x.day, c.terminal_id, 'changed' FROM pairs x JOIN snap c ON c.day = x.day
JOIN snap p ON p.day = x.prev_day AND p.terminal_id = c.terminal_id
WHERE c.terminal_type IS DISTINCT FROM p.terminal_type OR c.terminal_city IS DISTINCT FROM p.terminal_city
   OR c.terminal_address IS DISTINCT FROM p.terminal_address
UNION ALL
SELECT x.day, p.terminal_id, 'deleted' FROM pairs x JOIN snap p ON p.day = x.prev_day
WHERE NOT EXISTS (SELECT 1 FROM snap c WHERE c.day = x.day AND c.terminal_id = p.terminal_id)"""

# Each terminal's state on every snapshot day since it first appeared; a version
# starts wherever the state (present with given values, or absent) changes.
TERMINAL_HISTORY_SQL = "WITH " + _SNAPSHOT_ROWS_SQL + r""",
firsts AS (SELECT terminal_id, min(day) AS first_day FROM snap GROUP BY terminal_id),
grid AS (SELECT f.terminal_id, d.day, d.r FROM firsts f JOIN days d ON d.day >= f.first_day),
st AS (SELECT g.terminal_id, g.day, g.r, s.terminal_id IS NOT NULL AS present,
         s.terminal_type, s.terminal_city, s.terminal_address
       FROM grid g LEFT JOIN snap s ON s.terminal_id = g.terminal_id AND s.day = g.day),
ch AS (SELECT *, lag(present) OVER w AS pp, lag(terminal_type) OVER w AS pt, lag(terminal_city) OVER w AS pc,
         lag(terminal_address) OVER w AS pa
       FROM st WINDOW w AS (PARTITION BY terminal_id ORDER BY r)),
starts AS (SELECT * FROM ch WHERE pp IS NULL OR present <> pp OR (present AND (
  terminal_type IS DISTINCT FROM pt OR terminal_city IS DISTINCT FROM pc OR terminal_address IS DISTINCT FROM pa))),
v AS (SELECT terminal_id,
  CASE WHEN present THEN terminal_type ELSE pt END AS terminal_type,
  CASE WHEN present THEN terminal_city ELSE pc END AS terminal_city,
  CASE WHEN present THEN terminal_address ELSE pa END AS terminal_address,
  CAST(day AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 33 MINUTE AS effective_from,
  CASE WHEN present THEN 'N' ELSE 'Y' END AS deleted_flg FROM starts)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
  coalesce(lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from) - INTERVAL 1 SECOND,
           TIMESTAMP '9999-12-31 00:00:00') AS effective_to, deleted_flg
FROM v"""

DAILY_TURNOVER_SQL = "WITH versions AS (" + TERMINAL_HISTORY_SQL + "), " + TRANSACTION_FACT_SQL + r""",
firsts AS (SELECT terminal_id, min(effective_from) AS first_from FROM versions GROUP BY terminal_id),
placed AS (
  SELECT t.*, v.terminal_city, v.terminal_type FROM tx_fact t LEFT JOIN firsts f ON f.terminal_id = t.terminal
  LEFT JOIN versions v ON v.terminal_id = t.terminal AND v.deleted_flg = 'N'
    AND greatest(t.trans_date, f.first_from) BETWEEN v.effective_from AND v.effective_to)
SELECT CAST(trans_date AS DATE), terminal_city, terminal_type, oper_type, count(*),
  count(*) FILTER (oper_result = 'REJECT'),
  CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS DECIMAL(28,2))
FROM placed GROUP BY ALL"""
