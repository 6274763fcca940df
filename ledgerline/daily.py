"""The daily batch: land the feeds, update the histories and the blacklist,
append the fraud report and advance every load mark.

Steps run in this order and each writes its own output before the next reads
it; the new load marks and the run's commit record come last (see
``ledgerline.warehouse``). Every step is safe to replay, so a run that stopped
part way is simply started again with the same inputs and run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import file_day, ts_literal
from ledgerline.operators import feeds as feed_ops
from ledgerline.operators import fraud, scd2, snapshots, staging
from ledgerline.operators.scd2 import ACCOUNT_SPEC, CARD_SPEC, CLIENT_SPEC, TERMINAL_SPEC, Scd2Spec
from ledgerline.schemas import TERMINAL_COLUMNS, TRANSACTION_FACT_COLUMNS
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.warehouse import (
    BLACKLIST_SCHEMA, DEFAULT_ID_BUCKETS, INITIAL, REPORT_SCHEMA, TRANSACTIONS_SCHEMA, Warehouse, run_id,
)

__all__ = ["Warehouse", "DailyRun", "Feeds", "CheckedTransactions", "BankSources", "Changes", "InitialState", "RunStopped", "run_daily",
           "check_transactions", "append_new_transactions", "read_transactions", "land_snapshot", "write_report"]

STEPS = ("transactions", "blacklist", "terminals", "clients", "accounts", "cards", "report", "marks")

MARKS_SCHEMA = "schema_name string, table_name string, max_update_dt timestamp_ntz"


class RunStopped(RuntimeError):
    """Raised when a run is told to stop after a step (to rehearse a restart)."""


@dataclass
class Feeds:
    """Raw feed rows, all text, each with the ``file_name`` it came in.

    A missing feed is None: it is skipped and never means "all deleted".
    """
    transactions: DataFrame | None = None
    terminals: DataFrame | None = None
    passports: DataFrame | None = None


@dataclass
class CheckedTransactions:
    """What is stored of a transaction feed before the batch loads it, each row with its ``file_name``.

    ``new`` holds the valid rows that the fact lacks, one per trans_id.
    """
    rejects: DataFrame
    new: DataFrame


@dataclass
class Changes:
    """An extract that brings a bank table's changed rows and the keys of all its rows.

    Keys that ``live_keys`` lacks are deleted; None means that no key list came
    and deletes nothing. Only its key column is read.
    """
    rows: DataFrame
    live_keys: DataFrame | None = None


@dataclass
class BankSources:
    """Current content of the operational bank tables: each the full table, or its ``Changes``.

    None means that a table was not delivered and changes nothing; an empty
    table means that every row is gone.
    """
    clients: DataFrame | Changes | None = None
    accounts: DataFrame | Changes | None = None
    cards: DataFrame | Changes | None = None


@dataclass
class InitialState:
    """The warehouse state before its first committed run."""
    client_history: DataFrame
    account_history: DataFrame
    card_history: DataFrame
    load_marks: DataFrame
    terminal_history: DataFrame | None = None


def _empty_terminal_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
            "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")


def _mark_values(marks: DataFrame) -> dict[tuple[str, str], datetime]:
    # The marks table has one row per tracked table (a fixed handful).
    rows = marks.groupBy("schema_name", "table_name").agg(F.max("max_update_dt").alias("m")).collect()
    return {(r["schema_name"], r["table_name"]): r["m"] for r in rows}


def _mark_row(spark: SparkSession, schema_name: str, table_name: str, value: datetime | None) -> DataFrame:
    return spark.createDataFrame([(schema_name, table_name, value)], MARKS_SCHEMA)


class DailyRun:
    """One run of the batch at ``run_ts`` against the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_ts: datetime, initial: InitialState,
                 stop_after: str | None = None, id_buckets: int = DEFAULT_ID_BUCKETS):
        if stop_after is not None and stop_after not in STEPS:
            raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
        self.spark = spark
        self.wh = Warehouse(spark, root, id_buckets)
        self.run_ts = run_ts
        self.rid = run_id(run_ts)
        self.stop_after = stop_after
        self.manifest = self.wh.manifest_before(self.rid)
        self.initial = initial
        self.marks = self._state("load_marks")
        self.mark_values = _mark_values(self.marks)
        self.mark_updates: list[DataFrame] = []

    # ----- state ----------------------------------------------------------
    def _state(self, table: str) -> DataFrame:
        version = self.manifest[table]
        if version != INITIAL:
            return self.wh.read_version(table, version)
        if table == "terminal_history":
            return self.initial.terminal_history if self.initial.terminal_history is not None \
                else _empty_terminal_history(self.spark)
        return getattr(self.initial, table)

    def _new_version(self, table: str, df: DataFrame) -> DataFrame:
        out = self.wh.write_version(df, table, self.rid)
        self.manifest[table] = self.rid
        return out

    def _done(self, step: str) -> None:
        if self.stop_after == step:
            raise RunStopped(f"stopped after step {step!r} of run {self.rid}")

    def table(self, name: str) -> DataFrame:
        """The current version of a versioned table as this run sees it."""
        return self._state(name)

    def mark(self, schema_name: str, table_name: str) -> datetime | None:
        return self.mark_values.get((schema_name, table_name))

    # ----- steps ----------------------------------------------------------
    def load_transactions(self, feed: DataFrame | None, checked: CheckedTransactions | None = None) -> None:
        """Quarantine invalid rows and append rows with unseen trans_ids to the fact.

        A run that is started again does not repeat this for a feed that still holds the same rows.
        """
        if checked is not None:
            _write_transactions(self.wh, checked.new)
        elif feed is not None:
            content = feed_ops.transactions_content(feed)
            loaded = self.wh.find_version("loaded_feed", self.rid, content.schema)
            before, now = [] if loaded is None else loaded.collect(), content.collect()  # one row each
            if before != now:
                if before:
                    # Its rejects are about to be replaced, so the former feed no longer counts as loaded.
                    self.wh.write_version(self.spark.createDataFrame([], content.schema), "loaded_feed", self.rid)
                # Reading the feed twice costs less than keeping a copy of all its rows between the two writes.
                self.wh.write_version(feed_ops.transaction_rejects(feed), "transaction_rejects", self.rid)
                # Files may bring many rows again; those of stored transactions need no reading.
                _append_transactions(self.wh, feed_ops.transactions_fact(feed, self.wh.transaction_ids()))
                self.wh.write_version(self.spark.createDataFrame(now, content.schema), "loaded_feed", self.rid)
        self._done("transactions")

    def load_blacklist(self, feed: DataFrame | None) -> None:
        """Quarantine unreadable rows; append passports not yet listed."""
        if feed is not None:
            self.wh.write_version(feed_ops.passport_rejects(feed), "passport_rejects", self.rid)
            entries = feed_ops.blacklist_entries(feed)
            existing = self.wh.read_append_only("blacklist", BLACKLIST_SCHEMA)
            if existing is not None:
                entries = entries.join(existing.select("passport_num"), "passport_num", "left_anti")
            entries.write.mode("append").parquet(self.wh.path("blacklist"))
            latest = (self.wh.read_append_only("blacklist", BLACKLIST_SCHEMA)
                      .agg(F.max("entry_dt").alias("max_update_dt"))
                      .select(F.lit("DWH").alias("schema_name"), F.lit("BLACKLIST").alias("table_name"),
                              "max_update_dt"))
            self.mark_updates.append(latest)
        self._done("blacklist")

    def load_terminals(self, feed: DataFrame | None) -> None:
        """Apply every snapshot newer than the DWH/TERMINALS mark, oldest first."""
        if feed is not None:
            rows = snapshots.snapshot_rows(feed, TERMINAL_SPEC)
            done_until = self.mark("DWH", "TERMINALS")
            if done_until is not None:
                rows = rows.where(snapshots.batch_time(F.col("day")) > ts_literal(done_until))
            # One row per delivered day: a handful of dates.
            days = sorted(r["day"] for r in rows.select("day").distinct().collect())
            if days:
                history = self._state("terminal_history")
                if self.manifest["terminal_history"] == INITIAL and self.initial.terminal_history is None:
                    merged = snapshots.replay(rows, TERMINAL_SPEC)
                else:
                    merged = history
                    for i, day in enumerate(days):
                        if i:
                            # Cut the lineage between days in the shared checkpoint folder.
                            ensure_checkpoint_dir(self.spark)
                            merged = merged.checkpoint()
                        staged = snapshots.as_staged(rows.where(F.col("day") == F.lit(day)), TERMINAL_SPEC)
                        b = datetime.combine(day, snapshots.DEFAULT_BATCH_TIME)
                        merged = scd2.scd2_merge(merged, staged, TERMINAL_SPEC, b)
                self._new_version("terminal_history", merged)
                land_snapshot(self.wh, feed, days[-1])
                last = datetime.combine(days[-1], snapshots.DEFAULT_BATCH_TIME)
                self.mark_updates.append(_mark_row(self.spark, "DWH", "TERMINALS", last))
        self._done("terminals")

    def _load_dimension(self, step: str, table: str, extract: DataFrame | Changes | None, stage, stage_keys,
                        spec: Scd2Spec, source: staging.SourceTable) -> None:
        if extract is not None:
            rows = extract.rows if isinstance(extract, Changes) else extract
            keys = extract.live_keys if isinstance(extract, Changes) else None
            # The history and the mark must see the same source rows, and a
            # database may change between two reads: stage the extract once.
            staged = self.wh.write_version(stage(rows), f"staging_{table}", self.rid)
            since = self.mark(source.schema_name, source.mark_table)
            merged = scd2.scd2_merge(self._state(table), staged, spec, self.run_ts, since=since,
                                     full_snapshot=rows is extract or keys is not None,
                                     live_keys=None if keys is None else stage_keys(keys))
            self._new_version(table, merged)
            delta = staging.changed_since(staged.where(F.col(spec.key).isNotNull()), since)
            self.mark_updates.append(staging.latest_change(delta, source.schema_name, source.mark_table))
        self._done(step)

    def load_bank(self, bank: BankSources | None) -> None:
        bank = bank or BankSources()
        self._load_dimension("clients", "client_history", bank.clients, staging.stage_clients, staging.client_keys,
                             CLIENT_SPEC, staging.CLIENTS)
        self._load_dimension("accounts", "account_history", bank.accounts, staging.stage_accounts, staging.account_keys,
                             ACCOUNT_SPEC, staging.ACCOUNTS)
        self._load_dimension("cards", "card_history", bank.cards, staging.stage_cards, staging.card_keys,
                             CARD_SPEC, staging.CARDS)

    def report(self) -> None:
        """Judge stored transactions after the report mark; replace this run's report partition."""
        since = self.mark("DWH", "REPORT")
        tx = self.wh.read_append_only("transactions", TRANSACTIONS_SCHEMA)
        blacklist = self.wh.read_append_only("blacklist", BLACKLIST_SCHEMA)
        if blacklist is None:
            blacklist = self.spark.createDataFrame([], BLACKLIST_SCHEMA)
        if tx is not None:
            if since is not None:
                tx = tx.where(F.col("trans_day") >= F.lit(since.date()))
            rows = fraud.fraud_report(tx, self._state("card_history"), self._state("account_history"),
                                      self._state("client_history"), blacklist, self.run_ts, since=since)
            write_report(self.wh, rows, self.run_ts)
            latest = self.report_rows().agg(F.max("event_dt").alias("max_update_dt")).select(
                F.lit("DWH").alias("schema_name"), F.lit("REPORT").alias("table_name"), "max_update_dt")
            self.mark_updates.append(latest)
        self._done("report")

    def finish(self) -> None:
        """Write the advanced marks, then the commit record."""
        marks = self.marks
        if self.mark_updates:
            marks = staging.advance_marks(marks, reduce(DataFrame.unionByName, self.mark_updates))
        self._new_version("load_marks", marks.coalesce(1))
        self._done("marks")
        self.wh.commit(self.rid, self.manifest)

    def report_rows(self) -> DataFrame:
        """The report rows stamped with this run's time."""
        report = self.wh.read_append_only("fraud_report", REPORT_SCHEMA)
        if report is None:
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        return report.where(F.col("report_dt") == ts_literal(self.run_ts))


def append_new_transactions(wh: Warehouse, fact_rows: DataFrame) -> None:
    """Append fact rows whose trans_id the fact does not hold yet.

    The anti join reads the bucketed trans_id index, so only the day's rows
    are shuffled, never the fact.
    """
    _append_transactions(wh, fact_rows.join(wh.transaction_ids(), "trans_id", "left_anti"))


def check_transactions(wh: Warehouse, feed: DataFrame, rid: str) -> CheckedTransactions:
    """Store the invalid rows of run ``rid``'s feed, and those that are new to the fact, before anything is loaded."""
    return CheckedTransactions(
        rejects=wh.write_version(feed_ops.transaction_rejects(feed), "transaction_rejects", rid),
        new=wh.write_version(feed_ops.first_transactions(feed, wh.transaction_ids()), "staging_transactions", rid))


def _append_transactions(wh: Warehouse, new: DataFrame) -> None:
    """Append rows that the fact lacks, working them out once."""
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    _write_transactions(wh, new)
    new.unpersist()


def _write_transactions(wh: Warehouse, new: DataFrame) -> None:
    """Append stored rows that the fact lacks, then their ids to the index.

    Rows are written under their trans_date day, sorted by it within each task
    so a task keeps one file open at a time.
    """
    (new.select(*TRANSACTION_FACT_COLUMNS, F.to_date("trans_date").alias("trans_day"))
     .sortWithinPartitions("trans_day")
     .write.mode("append").partitionBy("trans_day").parquet(wh.path("transactions")))
    wh.add_transaction_ids(new)


def read_transactions(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(TRANSACTIONS_SCHEMA).parquet(wh.path("transactions")) \
        .select(*TRANSACTION_FACT_COLUMNS)


def land_snapshot(wh: Warehouse, feed: DataFrame, day) -> None:
    """Replace the landing table's content with one day's terminal rows, repeats kept."""
    (feed.where(file_day("file_name") == F.lit(day)).select(*TERMINAL_COLUMNS)
     .write.mode("overwrite").parquet(wh.path("terminal_landing")))


def write_report(wh: Warehouse, rows: DataFrame, run_ts: datetime) -> None:
    """Replace the report partition of the run at ``run_ts``, also when there is nothing to report."""
    partition = run_ts.strftime("report_dt=%Y-%m-%d %H%%3A%M%%3A%S")  # partition folders spell a colon as %3A
    (rows.select("event_dt", "passport", "fio", "phone", "event_type")
     .write.mode("overwrite").parquet(f"{wh.path('fraud_report')}/{partition}"))


def run_daily(spark: SparkSession, root: str, run_ts: datetime, feeds: Feeds,
              bank: BankSources | None, initial: InitialState,
              stop_after: str | None = None, id_buckets: int = DEFAULT_ID_BUCKETS,
              checked: CheckedTransactions | None = None) -> DataFrame:
    """Run the whole batch at ``run_ts`` and return the report rows it appended.

    ``checked`` is what ``check_transactions`` made of the transaction feed, if the
    fact has not changed since; the feed is then not read again.

    ``id_buckets`` fixes the trans_id index layout of a new warehouse; keep it
    the same for every run against one warehouse.
    """
    run = DailyRun(spark, root, run_ts, initial, stop_after, id_buckets)
    run.load_transactions(feeds.transactions, checked)
    run.load_blacklist(feeds.passports)
    run.load_terminals(feeds.terminals)
    run.load_bank(bank)
    run.report()
    run.finish()
    return run.report_rows()
