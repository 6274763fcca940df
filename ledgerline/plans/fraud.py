"""Fraud report jobs: profiles, enrichment, the three rules and the report variants."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.daily import BankSources, DailyRun
from ledgerline.functions import file_day, ts_literal
from ledgerline.operators import (
    card_patterns, compromise, corrections, feeds, fraud, near_numbers, recent_use, rings, snapshots,
)
from ledgerline.operators.scd2 import TERMINAL_SPEC, current
from ledgerline.plans.history import (
    ACCOUNT_HISTORY_AFTER_RUN_SQL, CARD_HISTORY_AFTER_RUN_SQL, CLIENT_HISTORY_AFTER_RUN_SQL, RUN_TS,
)
from ledgerline.plans.sql_parts import PASSPORT_CHECKS_SQL, PROFILE_AT_RUN_SQL, TRANSACTION_FACT_SQL, profile_sql
from ledgerline.plans.terminals import LATEST_TERMINAL_ROWS_SQL
from ledgerline.session import new_work_dir, stored
from ledgerline.sources.tables import Tables

# The daily run whose report is corrected.
EARLIER_RUN_TS = datetime(2024, 3, 3, 15, 33, 0)


class Inputs:
    """Clean transactions, blacklist and histories of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        t = Tables(spark, tables_dir)
        self.tables = t
        self.transactions = feeds.transactions_fact(t.transaction_feed)
        self.blacklist = feeds.blacklist_entries(t.passport_feed)
        self.cards, self.accounts, self.clients = t.card_history, t.account_history, t.client_history

    def profile(self) -> DataFrame:
        return fraud.card_profile(self.cards, self.accounts, self.clients, RUN_TS)

    def enriched(self) -> DataFrame:
        return fraud.enrich(self.transactions, self.profile())


def card_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-holder profile of every card live at the run time."""
    return Inputs(spark, tables_dir).profile()


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean transaction with its card's live profile (NULLs for unknown cards)."""
    return Inputs(spark, tables_dir).enriched()


def unknown_card_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions whose card has no live profile at the run time."""
    i = Inputs(spark, tables_dir)
    return fraud.unprofiled(i.transactions, i.profile())


def fraud_blacklisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose holder's passport is blacklisted, with its first listing date."""
    i = Inputs(spark, tables_dir)
    # Cards meet the list first, so the transactions are shuffled once, on their card.
    listed = i.profile().join(i.blacklist, "passport_num")
    return (i.transactions.join(listed, "card_num")
            .select("trans_id", "trans_date", "passport_num", "entry_dt"))


def _expired_passport(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("passport_valid_to") < ts_literal(RUN_TS))


def fraud_expired_passport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose holder's passport had expired by the run time."""
    return _expired_passport(Inputs(spark, tables_dir).enriched()).select(
        "trans_id", "trans_date", "passport_num", "passport_valid_to")


def fraud_expired_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions on an expired account whose passport is neither expired nor listed."""
    i = Inputs(spark, tables_dir)
    run = ts_literal(RUN_TS)
    # All tests depend on the card alone, so they run before the transactions join.
    cards = i.profile().join(i.blacklist.select("passport_num"), "passport_num", "left_anti")
    expired = cards.where((F.col("account_valid_to") < run)
                          & ~F.coalesce(F.col("passport_valid_to") < run, F.lit(False)))
    return (i.transactions.join(expired, "card_num")
            .select("trans_id", "trans_date", "account_num", "account_valid_to"))


def fraud_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud report over all transactions, judged at the run time."""
    i = Inputs(spark, tables_dir)
    return fraud.fraud_report(i.transactions, i.cards, i.accounts, i.clients, i.blacklist, RUN_TS)


def fraud_report_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud report judging each transaction at its own time."""
    i = Inputs(spark, tables_dir)
    return fraud.fraud_report(i.transactions, i.cards, i.accounts, i.clients, i.blacklist, RUN_TS,
                              evaluate_at="event")


def fraud_report_null_never(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fraud report where a missing expiry never counts as expired."""
    i = Inputs(spark, tables_dir)
    return fraud.fraud_report(i.transactions, i.cards, i.accounts, i.clients, i.blacklist, RUN_TS,
                              null_expiry="never")


def fraud_report_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows appended for transactions after the DWH/REPORT mark; the mark follows.

    The feeds are landed first so the report reads the stored transaction
    fact and blacklist; the histories are the stored ones.
    """
    t = Tables(spark, tables_dir)
    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, t.initial_state())
    run.load_transactions(t.transaction_feed)
    run.load_blacklist(t.passport_feed)
    run.report()
    run.finish()
    return run.report_rows()


def fraud_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One case per card holder with flagged transactions, for the fraud desk."""
    i = Inputs(spark, tables_dir)
    return fraud.holder_cases(i.transactions, fraud.flagged_cards(i.profile(), i.blacklist, RUN_TS))


def card_holder_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held each card, on which account and passport, over its whole life."""
    t = Tables(spark, tables_dir)
    return fraud.holder_periods(t.card_history, t.account_history, t.client_history)


def all_transactions(t: Tables) -> DataFrame:
    """The transaction fact over the earlier files and those of the run day."""
    return feeds.transactions_fact(t.transaction_feed.unionByName(t.run_day_feed))


def latest_terminals(t: Tables) -> DataFrame:
    """Each terminal's row from the latest snapshot that lists it."""
    return snapshots.latest_per_key(snapshots.snapshot_rows(t.terminal_feed, TERMINAL_SPEC), TERMINAL_SPEC)


def sound_profiles(i: Inputs) -> DataFrame:
    """Profiles of the cards that break neither the passport nor the account rule."""
    return fraud.judged_cards(i.profile(), i.blacklist, RUN_TS).where(F.col("event_type").isNull()).drop("event_type")


def _suspicious_use(i: Inputs, transactions: DataFrame) -> DataFrame:
    """Suspicious transactions on sound cards, with the card's profile."""
    found = card_patterns.suspicious_transactions(card_patterns.with_city(transactions, latest_terminals(i.tables)))
    return found.join(sound_profiles(i), "card_num")


def fraud_rules_extra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious card use (types 3 and 4) on cards that break neither the passport nor the account rule."""
    i = Inputs(spark, tables_dir)
    found = _suspicious_use(i, all_transactions(i.tables))
    return fraud.report_rows(found, RUN_TS, "trans_id")


def compromised_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals that the cards flagged on the run day used unusually often in the days before."""
    i = Inputs(spark, tables_dir)
    transactions = stored(all_transactions(i.tables), "transactions")
    midnight = ts_literal(datetime.combine(RUN_TS, time()))
    flagged = _suspicious_use(i, transactions).where((F.col("trans_date") >= midnight) & (F.to_date("trans_date") == F.to_date(midnight)))
    return compromise.compromised_terminals(transactions.where(F.col("trans_date") < midnight), flagged)


def blacklist_near_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live clients whose passport number is one writing slip away from a listed one, with its listing date."""
    i = Inputs(spark, tables_dir)
    clients = current(i.clients).select("client_id", "passport_num")
    listed = i.blacklist.select(F.col("passport_num").alias("listed_passport"), "entry_dt")
    pairs = near_numbers.near_numbers(clients, listed, "passport_num", "listed_passport")
    return (pairs.join(listed, "listed_passport").join(clients, "passport_num")
            .select("client_id", "passport_num", "listed_passport", "entry_dt"))


def holder_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rings of clients that share a phone, passport or account, directly or through others."""
    t = Tables(spark, tables_dir)
    return rings.holder_rings(t.client_history, t.account_history)


def card_recent_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its card's use in the hour, day and 30 days before."""
    return recent_use.recent_use(stored(all_transactions(Tables(spark, tables_dir)), "transactions"))


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to withdraw from the report of the day before, and rows to add, by what the bank knows now."""
    t = Tables(spark, tables_dir)

    def delivered(feed: DataFrame) -> DataFrame:
        return feed.where(file_day("file_name") < F.to_date(ts_literal(EARLIER_RUN_TS)))

    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, t.initial_state())
    run.load_bank(BankSources(t.bank_clients, t.bank_accounts, t.bank_cards))
    run.finish()
    before = fraud.flagged_cards(fraud.card_profile(t.card_history, t.account_history, t.client_history, EARLIER_RUN_TS),
                                 feeds.blacklist_entries(delivered(t.passport_feed)), EARLIER_RUN_TS)
    now = fraud.flagged_cards(fraud.card_profile(*(run.table(f"{name}_history") for name in ("card", "account", "client")), RUN_TS),
                              feeds.blacklist_entries(t.passport_feed), RUN_TS)
    changes = corrections.changed_verdicts(before, now, EARLIER_RUN_TS, RUN_TS)
    return corrections.corrections(feeds.transactions_fact(delivered(t.transaction_feed)), changes)


# ----- DuckDB reference queries ---------------------------------------------

def _base_sql(profile: str = PROFILE_AT_RUN_SQL, prefix: str = "") -> str:
    return "WITH " + prefix + TRANSACTION_FACT_SQL + "," + PASSPORT_CHECKS_SQL + "," + profile + _ENRICHED_SQL


_ENRICHED_SQL = r""",
enriched AS (
  SELECT t.trans_id, t.trans_date, t.card_num, p.account_num, p.account_valid_to, p.client_id,
         p.passport_num, p.passport_valid_to, p.fio, p.phone
  FROM tx_fact t LEFT JOIN profile p ON t.card_num = p.card_num)
"""
_BASE_SQL = _base_sql()

PROFILES_AT_RUN_SQL = "WITH " + PROFILE_AT_RUN_SQL + " SELECT * FROM profile"

ENRICHED_TRANSACTIONS_SQL = _BASE_SQL + "SELECT * FROM enriched"

UNKNOWN_CARD_TRANSACTIONS_SQL = _BASE_SQL + r"""
SELECT t.trans_id, t.trans_date, t.card_num, t.amt FROM tx_fact t
WHERE NOT EXISTS (SELECT 1 FROM profile p WHERE p.card_num = t.card_num)"""

BLACKLISTED_TRANSACTIONS_SQL = _BASE_SQL + r"""
SELECT e.trans_id, e.trans_date, e.passport_num, b.entry_dt FROM enriched e
JOIN blacklist b ON e.passport_num = b.passport_num"""

EXPIRED_PASSPORT_TRANSACTIONS_SQL = _BASE_SQL + r"""
SELECT trans_id, trans_date, passport_num, passport_valid_to FROM enriched
WHERE passport_valid_to < TIMESTAMP '2024-03-04 15:33:00'"""

EXPIRED_ACCOUNT_TRANSACTIONS_SQL = _BASE_SQL + r"""
SELECT trans_id, trans_date, account_num, account_valid_to FROM enriched e
WHERE account_valid_to < TIMESTAMP '2024-03-04 15:33:00'
  AND NOT coalesce(passport_valid_to < TIMESTAMP '2024-03-04 15:33:00', false)
  AND NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.passport_num = e.passport_num)"""


def report_sql(expired_passport: str, expired_account: str, where: str = "true",
               base: str | None = None, at: str = "2024-03-04 15:33:00", keep: str = "") -> str:
    """Reference SQL of the report at ``at`` with the given rule tests; ``keep`` names further columns."""
    return (base or _BASE_SQL) + f"""
SELECT {keep} event_dt, passport, fio, phone, event_type, TIMESTAMP '{at}' AS report_dt FROM (
  SELECT e.*, e.trans_date AS event_dt, e.passport_num AS passport,
    CAST(CASE WHEN {expired_passport} OR b.passport_num IS NOT NULL THEN 1
              WHEN {expired_account} THEN 2 END AS INTEGER) AS event_type
  FROM enriched e LEFT JOIN blacklist b ON e.passport_num = b.passport_num
  WHERE e.client_id IS NOT NULL AND {where}
) WHERE event_type IS NOT NULL"""


FRAUD_REPORT_SQL = report_sql("e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
                               "e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00'")

FRAUD_REPORT_NULL_NEVER_SQL = report_sql(
    "(e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00' AND e.passport_valid_to <> TIMESTAMP '1900-01-01')",
    "(e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00' AND e.account_valid_to <> TIMESTAMP '1900-01-01')")

FRAUD_REPORT_AFTER_MARK_SQL = report_sql(
    "e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
    "e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
    "e.trans_date > coalesce((SELECT max(max_update_dt) FROM load_marks WHERE schema_name = 'DWH' "
    "AND table_name = 'REPORT'), TIMESTAMP '1800-01-01')")

FRAUD_REPORT_AT_EVENT_SQL = "WITH " + TRANSACTION_FACT_SQL + "," + PASSPORT_CHECKS_SQL + r"""
SELECT t.trans_date AS event_dt, k.passport_num AS passport,
  coalesce(k.first_name, '') || ' ' || coalesce(k.last_name, '') || ' ' || coalesce(k.patronymic, '') AS fio,
  k.phone,
  CAST(CASE WHEN k.passport_valid_to < t.trans_date OR b.passport_num IS NOT NULL THEN 1
            WHEN a.valid_to < t.trans_date THEN 2 END AS INTEGER) AS event_type,
  TIMESTAMP '2024-03-04 15:33:00' AS report_dt
FROM tx_fact t
JOIN card_history c ON c.card_num = t.card_num AND c.deleted_flg = 'N'
  AND c.effective_from <= t.trans_date AND t.trans_date <= c.effective_to
JOIN account_history a ON a.account_num = c.account_num AND a.deleted_flg = 'N'
  AND a.effective_from <= t.trans_date AND t.trans_date <= a.effective_to
JOIN client_history k ON k.client_id = a.client AND k.deleted_flg = 'N'
  AND k.effective_from <= t.trans_date AND t.trans_date <= k.effective_to
LEFT JOIN blacklist b ON b.passport_num = k.passport_num AND b.entry_dt <= t.trans_date
WHERE k.passport_valid_to < t.trans_date OR b.passport_num IS NOT NULL OR a.valid_to < t.trans_date"""

FRAUD_CASES_SQL = "WITH flagged AS (" + report_sql(
    "e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00'", "e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00'",
    keep="client_id, card_num, trans_id,") + "), " + TRANSACTION_FACT_SQL + r"""
SELECT client_id, max(passport), max(fio), max(phone), count(*) FILTER (event_type = 1),
  count(*) FILTER (event_type = 2), count(DISTINCT f.card_num),
  CAST(coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS DECIMAL(28,2)), min(event_dt), max(event_dt)
FROM flagged f JOIN tx_fact t ON f.trans_id = t.trans_id GROUP BY client_id"""

CARD_HOLDER_PERIODS_SQL = r"""
SELECT * FROM (
  SELECT c.card_num, greatest(c.effective_from, a.effective_from, k.effective_from) AS held_from,
    least(c.effective_to, a.effective_to, k.effective_to) AS held_to,
    c.account_num, a.valid_to, k.client_id, k.passport_num, k.passport_valid_to, k.phone,
    coalesce(k.first_name, '') || ' ' || coalesce(k.last_name, '') || ' ' || coalesce(k.patronymic, '') AS fio
  FROM card_history c JOIN account_history a ON a.account_num = c.account_num AND a.deleted_flg = 'N'
  JOIN client_history k ON k.client_id = a.client AND k.deleted_flg = 'N'
  WHERE c.deleted_flg = 'N') WHERE held_from <= held_to"""

_ALL_FILES_SQL = "FROM (FROM transaction_feed UNION ALL BY NAME FROM run_day_feed) f"
_ALL_TRANSACTIONS_SQL = TRANSACTION_FACT_SQL.replace("FROM transaction_feed f", _ALL_FILES_SQL)

# Every pair of a card's transactions is compared directly.
SUSPICIOUS_TRANSACTIONS_SQL = _BASE_SQL.replace("FROM transaction_feed f", _ALL_FILES_SQL) + r""",
latest AS (""" + LATEST_TERMINAL_ROWS_SQL + r"""),
placed AS (SELECT t.*, l.terminal_city AS city FROM tx_fact t LEFT JOIN latest l ON l.terminal_id = t.terminal),
travelling AS (SELECT DISTINCT t.trans_id FROM placed t JOIN placed o ON o.card_num = t.card_num AND o.city <> t.city
  AND o.trans_date <= t.trans_date AND o.trans_date >= t.trans_date - INTERVAL 3600 SECOND),
series AS (SELECT *, lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3,
  lag(amt, 1) OVER w AS a1, lag(amt, 2) OVER w AS a2, lag(amt, 3) OVER w AS a3, lag(trans_date, 3) OVER w AS d3
  FROM tx_fact WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)),
probing AS (SELECT trans_id FROM series WHERE oper_result = 'SUCCESS' AND r1 = 'REJECT' AND r2 = 'REJECT' AND r3 = 'REJECT'
  AND a3 > a2 AND a2 > a1 AND a1 > amt AND d3 >= trans_date - INTERVAL 1200 SECOND)
SELECT e.trans_id, e.trans_date, e.passport_num, e.fio, e.phone,
  CAST(CASE WHEN v.trans_id IS NOT NULL THEN 3 ELSE 4 END AS INTEGER), TIMESTAMP '2024-03-04 15:33:00'
FROM enriched e LEFT JOIN travelling v ON v.trans_id = e.trans_id LEFT JOIN probing p ON p.trans_id = e.trans_id
WHERE (v.trans_id IS NOT NULL OR p.trans_id IS NOT NULL) AND e.client_id IS NOT NULL
  AND NOT coalesce(e.passport_valid_to < TIMESTAMP '2024-03-04 15:33:00', false)
  AND NOT coalesce(e.account_valid_to < TIMESTAMP '2024-03-04 15:33:00', false)
  AND NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.passport_num = e.passport_num)"""


# Every live client's number is compared with every listed one.
NEAR_BLACKLIST_SQL = "WITH " + PASSPORT_CHECKS_SQL + r"""
SELECT c.client_id, c.passport_num, b.passport_num AS listed_passport, b.entry_dt FROM client_history c
JOIN blacklist b ON damerau_levenshtein(c.passport_num, b.passport_num) = 1
WHERE c.deleted_flg = 'N' AND c.effective_to = TIMESTAMP '9999-12-31' AND trim(c.passport_num) <> ''"""

COMPROMISED_TERMINALS_SQL = "WITH events AS (" + SUSPICIOUS_TRANSACTIONS_SQL + "), " + _ALL_TRANSACTIONS_SQL + r""",
flagged AS (SELECT DISTINCT t.card_num FROM tx_fact t JOIN events e ON e.trans_id = t.trans_id WHERE CAST(t.trans_date AS DATE) = DATE '2024-03-04'),
used AS (SELECT DISTINCT terminal, card_num, card_num IN (FROM flagged) AS is_flagged FROM tx_fact
  WHERE terminal IS NOT NULL AND trans_date < TIMESTAMP '2024-03-04'),
overall AS (SELECT count(DISTINCT card_num) AS n, count(DISTINCT card_num) FILTER (is_flagged) AS k FROM used),
counted AS (SELECT terminal, count(*) AS n, count(*) FILTER (is_flagged) AS k FROM used GROUP BY terminal)
SELECT terminal, c.n, c.k, CASE WHEN o.k = 0 THEN NULL WHEN c.k = 0 THEN 0 ELSE
  (c.k / c.n + 3.8416 / (2 * c.n) - 1.96 * sqrt(c.k / c.n * (1 - c.k / c.n) / c.n + 3.8416 / (4.0 * c.n * c.n)))
  / (1 + 3.8416 / c.n) / (o.k / o.n) END FROM counted c, overall o"""

HOLDER_RINGS_SQL = r"""WITH RECURSIVE shared AS (
  SELECT client_id, 'phone' AS kind, phone AS value FROM client_history
  UNION SELECT client_id, 'passport', passport_num FROM client_history
  UNION SELECT client, 'account', account_num FROM account_history WHERE client IN (SELECT client_id FROM client_history)),
links AS (SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM shared a JOIN shared b ON a.kind = b.kind AND a.value = b.value
  WHERE a.client_id <> b.client_id AND trim(a.value) <> ''),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a, min(b), count(*) FROM reached GROUP BY a"""


def _use_sql(name: str, seconds: int) -> str:
    span = (f"OVER (PARTITION BY card_num ORDER BY trans_date RANGE BETWEEN INTERVAL {seconds} SECOND PRECEDING "
            "AND INTERVAL 1 SECOND PRECEDING)")
    return f"count(*) {span} AS ops_{name}, CAST(coalesce(sum(amt) {span}, 0) AS DECIMAL(28,2)) AS amt_{name}"


CARD_USE_SQL = "WITH " + _ALL_TRANSACTIONS_SQL + " SELECT trans_id, card_num, trans_date, " + ", ".join(
    _use_sql(name, seconds) for name, seconds in recent_use.SPANS.items()) + " FROM tx_fact"


def _verdicts_sql(passports: str, profile: str, at: str) -> str:
    """The report at ``at`` over the files delivered before the earlier run."""
    delivered = "(FROM {0} WHERE strptime(regexp_extract(file_name, '_([0-9]{{8}})_', 1), '%d%m%Y') <= DATE '2024-03-02') f".format
    base = "WITH " + TRANSACTION_FACT_SQL.replace("transaction_feed f", delivered("transaction_feed")) + "," \
        + PASSPORT_CHECKS_SQL.replace("passport_feed f", delivered("passport_feed") if passports == "delivered" else "passport_feed f") \
        + "," + profile + _ENRICHED_SQL
    return report_sql(f"e.passport_valid_to < TIMESTAMP '{at}'", f"e.account_valid_to < TIMESTAMP '{at}'", base=base, at=at, keep="trans_id,")


REPORT_CORRECTIONS_SQL = "WITH old AS (" + _verdicts_sql("delivered", profile_sql(at="2024-03-03 15:33:00"), "2024-03-03 15:33:00") \
    + "), new AS (" + _verdicts_sql("all", profile_sql(
        f"({CARD_HISTORY_AFTER_RUN_SQL})", f"({ACCOUNT_HISTORY_AFTER_RUN_SQL})", f"({CLIENT_HISTORY_AFTER_RUN_SQL})"), "2024-03-04 15:33:00") + r"""),
same AS (SELECT o.trans_id FROM old o JOIN new n ON n.trans_id = o.trans_id AND n.passport IS NOT DISTINCT FROM o.passport
  AND n.fio IS NOT DISTINCT FROM o.fio AND n.phone IS NOT DISTINCT FROM o.phone AND n.event_type = o.event_type)
SELECT trans_id, 'WITHDRAWN', event_dt, passport, fio, phone, event_type, report_dt FROM old WHERE trans_id NOT IN (FROM same)
UNION ALL SELECT trans_id, 'ADDED', event_dt, passport, fio, phone, event_type, report_dt FROM new WHERE trans_id NOT IN (FROM same)"""
