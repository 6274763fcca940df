"""A daily run stopped after any step and started again ends as one uninterrupted run."""

from __future__ import annotations

import pytest

from ledgerline import daily
from ledgerline.daily import Feeds, RunStopped, run_daily
from ledgerline.plans.daily_runs import _bank, _feeds
from ledgerline.plans.history import RUN_TS
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import  TRANSACTIONS_SCHEMA, Warehouse
from tests.conftest import data_dir

STOPS = ("transactions", "blacklist", "terminals", "clients", "cards", "report", "marks")


def test_a_restart_loads_the_transactions_again_only_if_the_feed_changed(spark, tmp_path, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    part, root, loads = t.transaction_feed.where("file_name LIKE '%0103%'"), str(tmp_path / "wh"), []
    append = daily._append_transactions
    monkeypatch.setattr(daily, "_append_transactions", lambda wh, new: (loads.append(1), append(wh, new)))
    for feed, loaded in ((part, 1), (part.repartition(3), 1), (t.transaction_feed, 2), (part, 3), (part, 3)):
        with pytest.raises(RunStopped):
            run_daily(spark, root, RUN_TS, Feeds(transactions=feed), None, t.initial_state(), stop_after="transactions", id_buckets=8)
        assert len(loads) == loaded
        rejects = spark.read.parquet(f"{root}/transaction_rejects")
        assert rejects.count() == daily.feed_ops.transaction_rejects(feed).count()
    fact = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(f"{root}/transactions")
    assert fact.count() == daily.feed_ops.transactions_fact(t.transaction_feed).count()


def test_second_run_with_same_inputs_appends_nothing_new(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    root = str(tmp_path / "wh")
    first = run_daily(spark, root, RUN_TS, _feeds(t), _bank(t), t.initial_state()).count()
    later = RUN_TS.replace(hour=16)
    second = run_daily(spark, root, later, _feeds(t), _bank(t), t.initial_state()).count()
    assert first > 0 and second == 0
    fact = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(f"{root}/transactions")
    assert fact.count() == fact.select("trans_id").distinct().count()


def test_index_catches_up_after_a_stop_between_fact_and_index(spark, tmp_path):
    from pyspark.sql import functions as F

    from ledgerline.daily import append_new_transactions
    from ledgerline.operators import feeds
    from ledgerline.schemas import TRANSACTION_FACT_COLUMNS

    t = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"), id_buckets=8)
    day1 = feeds.transactions_fact(t.transaction_feed.where("file_name LIKE '%0103%'"))
    append_new_transactions(wh, day1)
    # A stop after the fact write: day 2's new rows reach the fact but not the index.
    day2 = feeds.transactions_fact(t.transaction_feed.where("file_name LIKE '%0203%'"))
    orphan = day2.join(wh.spark.table(wh.id_index_table()), "trans_id", "left_anti")
    (orphan.select(*TRANSACTION_FACT_COLUMNS, F.to_date("trans_date").alias("trans_day"))
     .write.mode("append").partitionBy("trans_day").parquet(wh.path("transactions")))
    assert wh.transaction_ids().count() == spark.read.schema(TRANSACTIONS_SCHEMA).parquet(
        wh.path("transactions")).count()
    append_new_transactions(wh, feeds.transactions_fact(t.transaction_feed))
    fact = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(wh.path("transactions"))
    assert fact.count() == fact.select("trans_id").distinct().count()
    assert fact.count() == feeds.transactions_fact(t.transaction_feed).count()
