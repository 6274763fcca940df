"""Jobs over the operational bank tables and the type-2 histories."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.daily import BankSources, Changes, DailyRun
from ledgerline.operators import reconcile, scd2, staging
from ledgerline.operators.scd2 import ACCOUNT_SPEC, CARD_SPEC, CLIENT_SPEC, Scd2Spec
from ledgerline.plans.cleaning import STAGED_CLIENTS_SQL
from ledgerline.session import new_work_dir
from ledgerline.sources.tables import Tables

# The daily run these jobs describe.
RUN_TS = datetime(2024, 3, 4, 15, 33, 0)
# The instant at which scd2_as_of looks at account history.
AS_OF_TS = datetime(2024, 2, 15, 12, 0, 0)

_SOURCES = (
    # (source table, stage function, mark, key column of the extract)
    ("bank_clients", staging.stage_clients, staging.CLIENTS, "client_id"),
    ("bank_accounts", staging.stage_accounts, staging.ACCOUNTS, "account_num"),
    ("bank_cards", staging.stage_cards, staging.CARDS, "card_num"),
)


def _changed_rows(t: Tables, source: str, mark: datetime | None) -> DataFrame:
    """Source rows that may have changed after ``mark``; the filter reaches the scan."""
    raw = getattr(t, source)
    pushed = staging.pushable_change_filter(mark)
    return raw if pushed is None else raw.where(pushed)


def _delta(t: Tables, source: str, stage, mark_of: staging.SourceTable) -> DataFrame:
    """Staged rows changed after the table's mark."""
    mark = staging.read_mark(t.load_marks, mark_of.schema_name, mark_of.mark_table)
    return staging.changed_since(stage(_changed_rows(t, source, mark)), mark)


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the three bank tables changed after their load marks, with change_ts."""
    t = Tables(spark, tables_dir)
    parts = [
        _delta(t, source, stage, mark).select(F.lit(mark.table_name).alias("table_name"),
                                              F.col(key).alias("source_key"), "change_ts")
        for source, stage, mark, key in _SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


def watermark_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load marks after one extract of the three bank tables."""
    t = Tables(spark, tables_dir)
    updates = [staging.latest_change(_delta(t, source, stage, mark), mark.schema_name, mark.mark_table)
               for source, stage, mark, _ in _SOURCES]
    return staging.advance_marks(t.load_marks, reduce(DataFrame.unionByName, updates))


def _client_plan(t: Tables, full_snapshot: bool = True) -> DataFrame:
    mark = staging.read_mark(t.load_marks, "BANK", "CLIENTS")
    return scd2.plan_merge(t.client_history, staging.stage_clients(t.bank_clients), CLIENT_SPEC,
                           RUN_TS, since=mark, full_snapshot=full_snapshot)


def scd2_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the run does to each client: new, changed, returned or deleted."""
    return scd2.classify(_client_plan(Tables(spark, tables_dir)), CLIENT_SPEC)


def scd2_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions written for changed and returned clients: the closed one and the new one."""
    plan = _client_plan(Tables(spark, tables_dir))
    return scd2.written_versions(plan, CLIENT_SPEC, (scd2.CHANGED, scd2.RETURNED))


def scd2_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions written for clients gone from the source: the closed one and its tombstone."""
    plan = _client_plan(Tables(spark, tables_dir))
    return scd2.written_versions(plan, CLIENT_SPEC, (scd2.DELETED,))


def scd2_merge_delta_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client history after merging only the delta: nothing counts as deleted."""
    t = Tables(spark, tables_dir)
    mark = staging.read_mark(t.load_marks, "BANK", "CLIENTS")
    delta = _delta(t, "bank_clients", staging.stage_clients, staging.CLIENTS)
    return scd2.scd2_merge(t.client_history, delta, CLIENT_SPEC, RUN_TS, since=mark,
                           full_snapshot=False)


def scd2_initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of an empty client history: one open version per client."""
    staged = staging.stage_clients(Tables(spark, tables_dir).bank_clients)
    return scd2.scd2_merge(scd2.empty_history(staged, CLIENT_SPEC), staged, CLIENT_SPEC, RUN_TS)


def scd2_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live version of every client."""
    return scd2.current(Tables(spark, tables_dir).client_history).select(
        CLIENT_SPEC.key, *CLIENT_SPEC.columns)


def scd2_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account versions valid at 2024-02-15 12:00:00."""
    return scd2.as_of(Tables(spark, tables_dir).account_history, AS_OF_TS).select(
        "account_num", "valid_to", "client")


def scd2_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken version chain in the three stored histories."""
    t = Tables(spark, tables_dir)
    return reduce(DataFrame.unionByName, [
        scd2.validate(t.client_history, "client_id", "client_history"),
        scd2.validate(t.account_history, "account_num", "account_history"),
        scd2.validate(t.card_history, "card_num", "card_history"),
    ])


def _dimension_run(spark: SparkSession, tables_dir: str, bank: BankSources, table: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, t.initial_state())
    run.load_bank(bank)
    run.finish()
    return run.table(table)


def dim_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client history after one daily run, written as a new version; the mark follows it."""
    t = Tables(spark, tables_dir)
    return _dimension_run(spark, tables_dir, BankSources(clients=t.bank_clients), "client_history")


def dim_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account history after one daily run, written as a new version; the mark follows it."""
    t = Tables(spark, tables_dir)
    return _dimension_run(spark, tables_dir, BankSources(accounts=t.bank_accounts), "account_history")


def dim_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card history, keyed by the number without spaces, after one daily run."""
    t = Tables(spark, tables_dir)
    return _dimension_run(spark, tables_dir, BankSources(cards=t.bank_cards), "card_history")



def bank_changes_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the three histories from changed rows and key lists; return every resulting version.

    The scan of each bank table brings either the rows after its mark or its key column alone.
    """
    t = Tables(spark, tables_dir)
    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, t.initial_state())

    def changes(source: str, key: str, mark_of: staging.SourceTable) -> Changes:
        rows = _changed_rows(t, source, run.mark(mark_of.schema_name, mark_of.mark_table))
        return Changes(rows, live_keys=getattr(t, source).select(key))

    run.load_bank(BankSources(clients=changes("bank_clients", "client_id", staging.CLIENTS),
                              accounts=changes("bank_accounts", "account", staging.ACCOUNTS),
                              cards=changes("bank_cards", "card_num", staging.CARDS)))
    run.finish()
    return reduce(DataFrame.unionByName, [
        run.table(table).select(F.lit(name).alias("table_name"), F.col(key).alias("source_key"),
                                "effective_from", "effective_to", "deleted_flg")
        for name, table, key in (("CLIENTS", "client_history", "client_id"),
                                 ("ACCOUNTS", "account_history", "account_num"), ("CARDS", "card_history", "card_num"))])


def bank_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every difference between the histories after the daily run and the full bank tables."""
    t = Tables(spark, tables_dir)
    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, t.initial_state())
    run.load_bank(BankSources(t.bank_clients, t.bank_accounts, t.bank_cards))
    run.finish()
    return reduce(DataFrame.unionByName, [
        reconcile.differences(run.table(table), stage(getattr(t, source)), spec, mark.table_name)
        for (source, stage, mark, _), table, spec in zip(
            _SOURCES, ("client_history", "account_history", "card_history"), (CLIENT_SPEC, ACCOUNT_SPEC, CARD_SPEC), strict=True)])


# ----- DuckDB reference queries ---------------------------------------------

_OPEN_SQL = "TIMESTAMP '9999-12-31 00:00:00'"
_RUN_SQL = "TIMESTAMP '2024-03-04 15:33:00'"

STAGED_ACCOUNTS_SQL = r"""
SELECT account AS account_num,
  coalesce(date_trunc('second', valid_to), TIMESTAMP '1900-01-01') AS valid_to,
  CASE WHEN trim(client) <> '' THEN client END AS client,
  date_trunc('second', coalesce(update_dt, create_dt, TIMESTAMP '1900-01-01')) AS change_ts
FROM bank_accounts"""

STAGED_CARDS_SQL = r"""
SELECT CASE WHEN trim(replace(card_num, ' ', '')) <> '' THEN replace(card_num, ' ', '') END AS card_num,
  CASE WHEN trim(account) <> '' THEN account END AS account_num,
  date_trunc('second', coalesce(update_dt, create_dt, TIMESTAMP '1900-01-01')) AS change_ts
FROM bank_cards"""


def _mark_sql(table_name: str | None) -> str:
    if table_name is None:
        return "SELECT CAST(NULL AS TIMESTAMP) AS m"
    return (f"SELECT max(max_update_dt) AS m FROM load_marks "
            f"WHERE schema_name = 'BANK' AND table_name = '{table_name}'")


def _merge_sql(history: str, staged_sql: str, spec: scd2.Scd2Spec, mark_table: str | None,
               output: str, full_snapshot: bool = True, delta_is_source: bool = False) -> str:
    """Reference SQL of scd2_merge for one dimension; ``output`` picks the rows returned."""
    k, cols = spec.key, spec.columns
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in cols)
    o_cols = ", ".join(f"o.{c} AS o_{c}" for c in cols)
    d_cols = ", ".join(f"d.{c} AS d_{c}" for c in cols)
    differs = " OR ".join(f"o_{c} IS DISTINCT FROM d_{c}" for c in spec.tracked)
    deleted = "WHEN o_flag = 'N' AND l_key IS NULL THEN 'deleted'" if full_snapshot else ""
    source = "delta_all" if delta_is_source else "staged"
    old = ", ".join(f"o_{c} AS {c}" for c in cols)
    new = ", ".join(f"d_{c} AS {c}" for c in cols)
    body = f"""
WITH staged AS ({staged_sql}),
mark AS ({_mark_sql(mark_table)}),
delta_all AS (SELECT * FROM staged WHERE {k} IS NOT NULL
  AND change_ts > coalesce((SELECT m FROM mark), TIMESTAMP '1800-01-01')),
delta AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY change_ts DESC, {ties}) AS rn
  FROM delta_all) WHERE rn = 1),
live AS (SELECT DISTINCT {k} FROM {source} WHERE {k} IS NOT NULL),
opn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY effective_from DESC) AS rn
  FROM {history} WHERE effective_to = {_OPEN_SQL}) WHERE rn = 1),
j AS (SELECT coalesce(o.{k}, d.{k}) AS k, o.{k} AS o_key, o.effective_from AS o_from,
  o.deleted_flg AS o_flag, {o_cols}, d.{k} AS d_key, d.change_ts AS d_ts, {d_cols}, l.{k} AS l_key
  FROM opn o FULL JOIN delta d ON o.{k} = d.{k} LEFT JOIN live l ON l.{k} = coalesce(o.{k}, d.{k})),
a AS (SELECT *, CASE
  WHEN o_key IS NULL AND d_key IS NOT NULL THEN 'new'
  WHEN o_flag = 'N' AND d_key IS NOT NULL AND ({differs}) AND d_ts >= o_from THEN 'changed'
  WHEN o_flag = 'Y' AND d_key IS NOT NULL THEN 'returned'
  {deleted} END AS action FROM j),
s AS (SELECT *, CASE WHEN action = 'new' THEN d_ts
  WHEN action IN ('changed', 'returned') THEN greatest(d_ts, o_from + INTERVAL 1 SECOND)
  WHEN action = 'deleted' THEN greatest({_RUN_SQL}, o_from + INTERVAL 1 SECOND) END AS st FROM a)
"""
    closed_old = (f"SELECT k AS {k}, {old}, o_from AS effective_from, st - INTERVAL 1 SECOND AS effective_to, "
                  f"o_flag AS deleted_flg FROM s")
    new_rows = (f"SELECT k AS {k}, {new}, st AS effective_from, {_OPEN_SQL} AS effective_to, "
                f"'N' AS deleted_flg FROM s WHERE action IN ('new', 'changed', 'returned')")
    tombstones = (f"SELECT k AS {k}, {old}, st AS effective_from, {_OPEN_SQL} AS effective_to, "
                  f"'Y' AS deleted_flg FROM s WHERE action = 'deleted'")
    if output == "classify":
        return body + f"SELECT k AS {k}, action FROM s WHERE action IS NOT NULL"
    if output == "changes":
        return (body + closed_old + " WHERE action IN ('changed', 'returned') UNION ALL "
                + new_rows.replace("('new', 'changed', 'returned')", "('changed', 'returned')"))
    if output == "deletes":
        return body + closed_old + " WHERE action = 'deleted' UNION ALL " + tombstones
    all_cols = ", ".join(spec.history_columns)
    untouched = (f"SELECT {all_cols} FROM {history} "
                 f"WHERE effective_to IS DISTINCT FROM {_OPEN_SQL}")
    open_rows = (f"SELECT k AS {k}, {old}, o_from AS effective_from, CASE WHEN action IN "
                 f"('changed', 'returned', 'deleted') THEN st - INTERVAL 1 SECOND ELSE {_OPEN_SQL} END "
                 f"AS effective_to, o_flag AS deleted_flg FROM s WHERE o_key IS NOT NULL")
    return body + " UNION ALL ".join([untouched, open_rows, new_rows, tombstones])


CLIENT_ACTIONS_SQL = _merge_sql("client_history", STAGED_CLIENTS_SQL, CLIENT_SPEC, "CLIENTS", "classify")
CLIENT_CHANGED_VERSIONS_SQL = _merge_sql("client_history", STAGED_CLIENTS_SQL, CLIENT_SPEC, "CLIENTS",
                                         "changes")
CLIENT_DELETED_VERSIONS_SQL = _merge_sql("client_history", STAGED_CLIENTS_SQL, CLIENT_SPEC, "CLIENTS",
                                         "deletes")
CLIENT_HISTORY_AFTER_RUN_SQL = _merge_sql("client_history", STAGED_CLIENTS_SQL, CLIENT_SPEC, "CLIENTS",
                                          "history")
CLIENT_HISTORY_DELTA_ONLY_SQL = _merge_sql("client_history", STAGED_CLIENTS_SQL, CLIENT_SPEC, "CLIENTS",
                                           "history", full_snapshot=False, delta_is_source=True)
CLIENT_HISTORY_FIRST_LOAD_SQL = _merge_sql("(SELECT * FROM client_history WHERE false)",
                                           STAGED_CLIENTS_SQL, CLIENT_SPEC, None, "history")
ACCOUNT_HISTORY_AFTER_RUN_SQL = _merge_sql("account_history", STAGED_ACCOUNTS_SQL, ACCOUNT_SPEC, "ACCOUNTS",
                                           "history")
CARD_HISTORY_AFTER_RUN_SQL = _merge_sql("card_history", STAGED_CARDS_SQL, CARD_SPEC, "CARDS", "history")


def _extract_sql(table_name: str, staged_sql: str, key: str) -> str:
    return (f"SELECT '{table_name}' AS table_name, {key} AS source_key, change_ts FROM ({staged_sql}) "
            f"WHERE change_ts > coalesce(({_mark_sql(table_name)}), TIMESTAMP '1800-01-01')")


CHANGED_KEYS_SQL = " UNION ALL ".join([
    _extract_sql("CLIENTS", STAGED_CLIENTS_SQL, "client_id"),
    _extract_sql("ACCOUNTS", STAGED_ACCOUNTS_SQL, "account_num"),
    _extract_sql("CARDS", STAGED_CARDS_SQL, "card_num"),
])

ADVANCED_MARKS_SQL = f"""
WITH changed AS ({CHANGED_KEYS_SQL}),
upd AS (SELECT 'BANK' AS schema_name, table_name, max(change_ts) AS max_update_dt FROM changed GROUP BY table_name)
SELECT schema_name, table_name, max(max_update_dt) AS max_update_dt FROM (
  SELECT schema_name, table_name, max_update_dt FROM load_marks UNION ALL SELECT * FROM upd
) GROUP BY schema_name, table_name"""

LIVE_CLIENTS_SQL = f"""
SELECT {", ".join((CLIENT_SPEC.key, *CLIENT_SPEC.columns))} FROM client_history
WHERE effective_to = {_OPEN_SQL} AND deleted_flg = 'N'"""

ACCOUNTS_AS_OF_SQL = r"""
SELECT account_num, valid_to, client FROM account_history
WHERE deleted_flg = 'N' AND effective_from <= TIMESTAMP '2024-02-15 12:00:00'
  AND TIMESTAMP '2024-02-15 12:00:00' <= effective_to"""

HISTORY_FAULTS_SQL = f"""
WITH h AS (
  SELECT 'client_history' AS table_name, client_id AS key, effective_from, effective_to, deleted_flg FROM client_history
  UNION ALL SELECT 'account_history', account_num, effective_from, effective_to, deleted_flg FROM account_history
  UNION ALL SELECT 'card_history', card_num, effective_from, effective_to, deleted_flg FROM card_history),
w AS (SELECT *,
  max(effective_to) FILTER (WHERE effective_from <= effective_to) OVER (PARTITION BY table_name, key ORDER BY effective_from, effective_to
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
  lead(effective_from) OVER (PARTITION BY table_name, key ORDER BY effective_from, effective_to) AS next_from
  FROM h)
SELECT DISTINCT table_name, key, 'inverted' AS problem FROM w WHERE effective_from > effective_to
UNION SELECT DISTINCT table_name, key, 'overlap' FROM w WHERE prev_max >= effective_from AND effective_from <= effective_to
UNION SELECT DISTINCT table_name, key, 'gap' FROM w WHERE next_from <> effective_to + INTERVAL 1 SECOND
UNION SELECT table_name, key, 'open_count' FROM h GROUP BY table_name, key
  HAVING count(*) FILTER (WHERE effective_to = {_OPEN_SQL}) <> 1
UNION SELECT DISTINCT table_name, key, 'bad_flag' FROM h WHERE deleted_flg IS NULL OR deleted_flg NOT IN ('N', 'Y')"""

BANK_HISTORIES_AFTER_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}', {key}, effective_from, effective_to, deleted_flg FROM ({sql})"
    for name, key, sql in (("CLIENTS", "client_id", CLIENT_HISTORY_AFTER_RUN_SQL),
                           ("ACCOUNTS", "account_num", ACCOUNT_HISTORY_AFTER_RUN_SQL),
                           ("CARDS", "card_num", CARD_HISTORY_AFTER_RUN_SQL)))


def _differences_sql(name: str, history: str, staged: str, spec: Scd2Spec) -> str:
    """Rows of one table: keys on one side only, then each column of the keys on both sides."""
    key, text = spec.key, lambda side, c: f"CAST({side}.{c} AS VARCHAR)"
    live = f"(SELECT * FROM ({history}) WHERE deleted_flg = 'N' AND effective_to = {_OPEN_SQL})"
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("change_ts", *spec.columns))
    bank = (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM ({staged})) "
            f"WHERE rn = 1 AND {key} IS NOT NULL)")
    parts = [f"SELECT '{name}', coalesce(h.{key}, s.{key}), 'key', h.{key}, s.{key} FROM {live} h FULL JOIN {bank} s ON h.{key} = s.{key} "
             f"WHERE h.{key} IS NULL OR s.{key} IS NULL"]
    parts += [f"SELECT '{name}', h.{key}, '{c}', {text('h', c)}, {text('s', c)} FROM {live} h JOIN {bank} s ON h.{key} = s.{key} "
              f"WHERE h.{c} IS DISTINCT FROM s.{c}" for c in spec.columns]
    return " UNION ALL ".join(parts)


BANK_DIFFERENCES_SQL = " UNION ALL ".join([
    _differences_sql("CLIENTS", CLIENT_HISTORY_AFTER_RUN_SQL, STAGED_CLIENTS_SQL, CLIENT_SPEC),
    _differences_sql("ACCOUNTS", ACCOUNT_HISTORY_AFTER_RUN_SQL, STAGED_ACCOUNTS_SQL, ACCOUNT_SPEC),
    _differences_sql("CARDS", CARD_HISTORY_AFTER_RUN_SQL, STAGED_CARDS_SQL, CARD_SPEC)])
