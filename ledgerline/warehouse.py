"""On-disk layout of one warehouse and its commit record.

Plain Parquet has no row-level MERGE and a folder cannot be overwritten while
it is read, so each run writes new table versions into folders of its own:

  transactions/trans_day=D/       transaction fact, append-only, one row per trans_id
  transaction_ids_bN/             the fact's trans_ids, bucketed by trans_id into N buckets
  transaction_rejects/run_id=R/   invalid feed rows of run R
  loaded_feed/run_id=R/           checksum of the transaction feed that run R has loaded
  staging_transactions/run_id=R/  new transactions of drop-folder files that run R reads
  staging_terminals/run_id=R/     rows of the terminal workbooks that run R reads
  staging_passports/run_id=R/     rows of the passport workbooks that run R reads
  blacklist/                      passport blacklist, append-only, one row per passport
  passport_rejects/run_id=R/
  terminal_rejects/run_id=R/      terminal rows of drop-folder files that run R can't use
  staging_<dimension>_history/run_id=R/   run R's staged bank extract
  <dimension>_history/run_id=R/   complete history version written by run R
  load_marks/run_id=R/            complete marks table written by run R
  fraud_report/report_dt=T/       report rows of the run at T
  terminal_landing/               the last landed terminal snapshot only
  file_log/run_id=R/              drop-folder files that run R reads, with what each brings
  _runs/run_id=R/                 commit record: which version of each table is current

A run reads the state named by the latest commit record before it, writes its
outputs, and writes its own record last. A run stopped part way has no record,
so running it again starts from the same state, replaces its own versioned
folders, and the append-only facts skip what the first attempt already added:
the end state equals one uninterrupted run.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

INITIAL = "initial"

VERSIONED_TABLES = ("client_history", "account_history", "card_history", "terminal_history",
                    "load_marks")


RUNS_SCHEMA = "table_name string, version string, run_id string"
TRANSACTIONS_SCHEMA = ("trans_id string, trans_date timestamp_ntz, amt decimal(18,2), card_num string, "
                       "oper_type string, oper_result string, terminal string, trans_day date")
BLACKLIST_SCHEMA = "passport_num string, entry_dt timestamp_ntz"
REPORT_SCHEMA = ("event_dt timestamp_ntz, passport string, fio string, phone string, event_type int, "
                 "report_dt timestamp_ntz")
TRANSACTION_REJECTS_SCHEMA = ("transaction_id string, transaction_date string, amount string, "
                              "card_num string, file_name string, reason string, run_id string")
FILE_LOG_SCHEMA = ("run_dt timestamp_ntz, feed string, file_name string, rows_read long, rows_rejected long, "
                   "rows_added long, run_id string")
PASSPORT_REJECTS_SCHEMA = "entry_date string, passport string, file_name string, reason string, run_id string"


def run_id(run_ts: datetime) -> str:
    """Sortable folder-safe id of the run at ``run_ts``."""
    return run_ts.strftime("%Y%m%d%H%M%S")


# Buckets of the trans_id index. Set it at or above the shuffle partitions a
# day's load uses, so the daily anti join reads the index without a shuffle.
DEFAULT_ID_BUCKETS = 64


class Warehouse:
    """Paths and commit records of a warehouse rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str, id_buckets: int = DEFAULT_ID_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.id_buckets = id_buckets

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/run_id={version}"

    def _read(self, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # ----- commit records -------------------------------------------------
    def manifest_before(self, rid: str) -> dict[str, str]:
        """Current version of each table as committed by the last run before ``rid``.

        Tables never written by a committed run map to ``initial``.
        """
        runs = self._read(self.path("_runs"), RUNS_SCHEMA)
        manifest = {t: INITIAL for t in VERSIONED_TABLES}
        if runs is None:
            return manifest
        last = runs.where(F.col("run_id") < rid).agg(F.max("run_id").alias("r")).first()["r"]
        if last is None:
            return manifest
        # One row per versioned table: a handful of rows, whatever the data size.
        for row in runs.where(F.col("run_id") == last).select("table_name", "version").collect():
            manifest[row["table_name"]] = row["version"]
        return manifest

    def commit(self, rid: str, manifest: dict[str, str]) -> None:
        """Write run ``rid``'s commit record; the run is complete once it exists."""
        rows = [(t, v) for t, v in sorted(manifest.items())]
        (self.spark.createDataFrame(rows, "table_name string, version string")
         .coalesce(1).write.mode("overwrite").parquet(self.version_path("_runs", rid)))

    def committed_runs(self) -> list[str]:
        runs = self._read(self.path("_runs"), RUNS_SCHEMA)
        if runs is None:
            return []
        return sorted(r["run_id"] for r in runs.select("run_id").distinct().collect())

    def file_log(self) -> DataFrame:
        """Files of every run, finished or not; no rows before the first run over a drop folder."""
        log = self._read(self.path("file_log"), FILE_LOG_SCHEMA)
        return self.spark.createDataFrame([], FILE_LOG_SCHEMA) if log is None else log

    # ----- table access ---------------------------------------------------
    def read_version(self, table: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(table, version))

    def write_version(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Write a complete table version and return it read back from disk."""
        path = self.version_path(table, version)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def find_version(self, table: str, version: str, schema: T.StructType) -> DataFrame | None:
        """A table version that may not have been written."""
        return self._read(self.version_path(table, version), schema)

    def read_append_only(self, table: str, schema: str | None = None) -> DataFrame | None:
        return self._read(self.path(table), schema)

    # ----- trans_id index -------------------------------------------------
    def id_index_table(self) -> str:
        """Name of the session table over the bucketed trans_id index.

        The bucket layout lives in the files; declaring the table again in a
        new session (``IF NOT EXISTS``) reads the same buckets.
        """
        name = f"ledgerline_ids_{hashlib.sha1(self.root.encode()).hexdigest()[:16]}_{self.id_buckets}"
        location = f"{self.root}/transaction_ids_b{self.id_buckets}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (trans_id STRING) USING parquet "
                       f"CLUSTERED BY (trans_id) INTO {self.id_buckets} BUCKETS LOCATION '{location}'")
        return name

    def transaction_ids(self) -> DataFrame:
        """Every trans_id the fact holds, bucketed by trans_id.

        The index is written after the fact, so it never holds an id the fact
        lacks; when a run stopped between the two writes, the missing ids are
        added back from the fact here. Counts come from file footers.
        """
        name = self.id_index_table()
        index = self.spark.table(name)
        fact = self.read_append_only("transactions", TRANSACTIONS_SCHEMA)
        if fact is not None and fact.count() != index.count():
            missing = fact.select("trans_id").join(index, "trans_id", "left_anti")
            self.add_transaction_ids(missing)
            index = self.spark.table(name)
        return index

    def add_transaction_ids(self, ids: DataFrame) -> None:
        """Append ids to the index, one bucket file per task."""
        (ids.select("trans_id").repartition(self.id_buckets, "trans_id")
         .write.insertInto(self.id_index_table()))
