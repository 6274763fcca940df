"""The daily batch over a drop folder that keeps its files: each file is taken once.

A run first writes down the files it is going to read and what each brings, then
runs the batch. The files count as taken once the run has committed. A run that
stopped part way is started again with the same run time, and reads the same files.
Every row of a taken file is stored, or stands in a rejects table with the reason.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.daily import BankSources, CheckedTransactions, DailyRun, Feeds, InitialState, check_transactions, run_daily
from ledgerline.functions import ts_literal
from ledgerline.operators import feeds as feed_ops, snapshots
from ledgerline.operators.scd2 import TERMINAL_SPEC
from ledgerline.sources.drop_folder import read_drop_folder, routed_files
from ledgerline.warehouse import BLACKLIST_SCHEMA, DEFAULT_ID_BUCKETS, Warehouse, run_id

LOG_COLUMNS = ("run_dt", "feed", "file_name", "rows_read", "rows_rejected", "rows_added")


def taken_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file that a finished run took, with its row counts."""
    wh = Warehouse(spark, root)
    return wh.file_log().where(F.col("run_id").isin(wh.committed_runs())).select(*LOG_COLUMNS)


def _row_counts(rows: DataFrame, rejected: Column) -> DataFrame:
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"),
                                         F.count(F.when(rejected, 1)).alias("rows_rejected"))


def _added(valid: DataFrame, key: str, stored: DataFrame | None) -> DataFrame:
    """Per file the keys that are not stored yet; of several files with a key, the smallest name has it."""
    first = valid.groupBy(key).agg(F.min("file_name").alias("file_name"))
    if stored is not None:
        first = first.join(stored, key, "left_anti")
    return first.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_added"))


def _file_counts(wh: Warehouse, feeds: Feeds, transactions: CheckedTransactions | None,
                 terminal_rejects: DataFrame | None) -> DataFrame:
    """file_name, rows_read, rows_rejected and rows_added of every file that has rows."""
    counts = [wh.spark.createDataFrame([], "file_name string, rows_read long, rows_rejected long, rows_added long")]
    if transactions is not None:
        per_file = [rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(name)) for name, rows in (
            ("rows_read", feeds.transactions), ("rows_rejected", transactions.rejects), ("rows_added", transactions.new))]
        counts.append(reduce(lambda a, b: a.join(b, "file_name", "left"), per_file))
    if feeds.passports is not None:
        checked = feed_ops.check_passports(feeds.passports)
        listed = wh.read_append_only("blacklist", BLACKLIST_SCHEMA)
        added = _added(checked.where(F.col("reason").isNull()).select(F.col("passport").alias("passport_num"), "file_name"),
                       "passport_num", None if listed is None else listed.select("passport_num"))
        counts.append(_row_counts(checked, F.col("reason").isNotNull()).join(added, "file_name", "left"))
    if feeds.terminals is not None:
        rows = feeds.terminals.select("file_name", F.lit(False).alias("rejected"))
        rejects = terminal_rejects.select("file_name", F.lit(True).alias("rejected"))
        counts.append(rows.unionByName(rejects).groupBy("file_name").agg(
            F.count(F.when(~F.col("rejected"), 1)).alias("rows_read"), F.count(F.when(F.col("rejected"), 1)).alias("rows_rejected")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)


def run_drop_folder(spark: SparkSession, root: str, folder: str, run_ts: datetime, bank: BankSources | None,
                    initial: InitialState, id_buckets: int = DEFAULT_ID_BUCKETS) -> DataFrame:
    """Run the batch over the files of ``folder`` that no earlier run took; return the report rows it appended."""
    wh = Warehouse(spark, root, id_buckets)
    rid = run_id(run_ts)
    # One row per file: a listing, not data.
    logged = {r["file_name"]: r["feed"] for r in wh.file_log().where(F.col("run_id") == rid).collect()}
    files = logged
    if not logged:
        taken = {r["file_name"] for r in taken_files(spark, root).select("file_name").collect()}
        files = {name: feed for name, feed in routed_files(spark, folder).items() if name not in taken}
    feeds = read_drop_folder(spark, folder, files)
    # A workbook is read by one task, and the steps below ask for its rows many times.
    if feeds.terminals is not None:
        feeds.terminals = wh.write_version(feeds.terminals, "staging_terminals", rid)
    if feeds.passports is not None:
        feeds.passports = wh.write_version(feeds.passports, "staging_passports", rid)
    checked = None
    if files and not logged:
        listing = spark.createDataFrame(sorted(files.items()), "file_name string, feed string")
        has_keys = F.col("feed") != "terminals"
        rejects = None
        if feeds.terminals is not None:
            done_until = DailyRun(spark, root, run_ts, initial, id_buckets=id_buckets).mark("DWH", "TERMINALS")
            rejects = wh.write_version(snapshots.rejected_rows(feeds.terminals, TERMINAL_SPEC, done_until), "terminal_rejects", rid)
        if feeds.transactions is not None:
            checked = check_transactions(wh, feeds.transactions, rid)
        log = listing.join(_file_counts(wh, feeds, checked, rejects), "file_name", "left").select(
            ts_literal(run_ts).alias("run_dt"), "feed", "file_name",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_read", "rows_rejected")],
            F.when(has_keys, F.coalesce("rows_added", F.lit(0))).alias("rows_added"))
        wh.write_version(log.coalesce(1), "file_log", rid)
    return run_daily(spark, root, run_ts, feeds, bank, initial, id_buckets=id_buckets, checked=checked)
