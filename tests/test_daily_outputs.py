"""What a daily run stores: sound histories, marks that only move forward, one fact row per id."""

from __future__ import annotations

import pytest

from ledgerline.daily import DailyRun, run_daily
from ledgerline.operators import scd2
from ledgerline.plans.daily_runs import _bank, _feeds
from ledgerline.plans.history import RUN_TS
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import TRANSACTIONS_SCHEMA
from tests.conftest import data_dir
from tests.histories import TERMINAL_HISTORY_DDL

KEYS = {"client_history": "client_id", "account_history": "account_num", "card_history": "card_num",
        "terminal_history": "terminal_id"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_run_outputs_are_sound(spark, tmp_path, folder):
    t = Tables(spark, data_dir(folder))
    root = str(tmp_path / "wh")
    run_daily(spark, root, RUN_TS, _feeds(t), _bank(t), t.initial_state())
    after = DailyRun(spark, root, RUN_TS.replace(hour=16), t.initial_state())
    for table, key in KEYS.items():
        faults = scd2.validate(after.table(table), key, table).collect()
        assert faults == [], f"{table}: {faults[:5]}"
    before = {(r.schema_name, r.table_name): r.max_update_dt for r in t.load_marks.collect()}
    for k, v in before.items():
        assert after.mark(*k) >= v
    for mark in (("DWH", "TERMINALS"), ("DWH", "BLACKLIST"), ("DWH", "REPORT")):
        assert after.mark(*mark) is not None
    fact = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(f"{root}/transactions")
    assert fact.count() == fact.select("trans_id").distinct().count()
    assert after.wh.transaction_ids().count() == fact.count()


def test_several_snapshot_days_onto_a_stored_history(spark):
    from datetime import date, datetime

    from pyspark.sql import functions as F

    from ledgerline.daily import InitialState
    from ledgerline.operators import snapshots
    from ledgerline.operators.scd2 import TERMINAL_SPEC
    from ledgerline.session import new_work_dir

    t = Tables(spark, data_dir("odd"))
    rows = snapshots.snapshot_rows(t.terminal_feed, TERMINAL_SPEC)
    first = spark.createDataFrame(snapshots.replay(rows.where(F.col("day") == date(2024, 3, 1)), TERMINAL_SPEC)
                                  .collect(), TERMINAL_HISTORY_DDL)
    marks = t.load_marks.unionByName(spark.createDataFrame(
        [("DWH", "TERMINALS", datetime(2024, 3, 1, 15, 33))], "schema_name string, table_name string, "
                                                               "max_update_dt timestamp_ntz"))
    initial = InitialState(t.client_history, t.account_history, t.card_history, marks, terminal_history=first)
    run = DailyRun(spark, new_work_dir(spark, "warehouse"), RUN_TS, initial)
    run.load_terminals(t.terminal_feed)
    run.finish()
    got = sorted(map(tuple, run.table("terminal_history").collect()), key=str)
    want = sorted(map(tuple, snapshots.replay(rows, TERMINAL_SPEC).collect()), key=str)
    assert got == want
