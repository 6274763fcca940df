"""Physical plan checks: filters reach the scan, columns are pruned, no cartesian
product, and no Python evaluation outside the workbook decoder."""

from __future__ import annotations

import contextlib
import io
from datetime import date

from pyspark.sql import functions as F

from ledgerline.daily import append_new_transactions
from ledgerline.operators import feeds
from ledgerline.plans import daily_runs, fraud, history
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import Warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_incremental_extract_pushes_the_mark_to_the_scan(spark):
    plan = plan_of(history.incremental_extract(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 3 and all("GreaterThan(update_dt,2024-03-03T15:00)" in p for p in pushed)
    reads = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert all("last_name" not in r and "valid_to" not in r for r in reads)


def test_report_plans_stay_on_the_jvm_without_pairs(spark):
    d = data_dir("sf0.001")
    for df in (fraud.fraud_report(spark, d), fraud.fraud_report_event_time(spark, d),
               fraud.enrich_transactions(spark, d), history.dim_clients(spark, d)):
        plan = plan_of(df)
        assert not any(n in plan for n in PYTHON_NODES + CARTESIAN_NODES)


def test_profile_reads_only_needed_client_columns(spark):
    plan = plan_of(fraud.card_profile(spark, data_dir("sf0.001")))
    client_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "client_id" in line
                   and "last_name" in line]
    assert client_scan and all("date_of_birth" not in s for s in client_scan)


def test_fact_append_does_not_shuffle_the_fact(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, str(tmp_path / "wh"), id_buckets=8)
    append_new_transactions(wh, feeds.transactions_fact(t.transaction_feed.where("file_name LIKE '%0103%'")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(feeds.transactions_fact(t.transaction_feed).join(wh.transaction_ids(), "trans_id", "left_anti"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tree = plan.split("\n\n")[0]
    # The only exchange is the dedup's own shuffle on trans_id; the index is read bucketed.
    assert "SortMergeJoin LeftAnti" in tree and "Scan parquet spark_catalog" in tree
    assert tree.count("Exchange") == 1
    assert "Bucketed: true" in plan


def test_feed_texts_are_parsed_once(spark):
    plan = plan_of(feeds.transactions_fact(Tables(spark, data_dir("sf0.001")).transaction_feed))
    assert plan.count("RLIKE(transaction_date") == 1


def test_rows_of_stored_transactions_are_left_out_before_parsing(spark):
    stored = spark.range(9).select(F.col("id").cast("string").alias("trans_id"))
    tree = feeds.transactions_fact(Tables(spark, data_dir("sf0.001")).transaction_feed, stored)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in tree[:tree.index("Join LeftAnti")] and "RLIKE" not in tree[tree.index("Join LeftAnti"):]


def test_the_day_of_a_file_is_not_read_again_for_each_row(spark):
    t = Tables(spark, data_dir("sf0.001"))
    delivered = daily_runs._delivered(daily_runs._feeds(t))(date(2024, 3, 2))
    assert delivered.transactions.count() == t.transaction_feed.where("file_name NOT LIKE '%03032024%'").count()
    for feed in (delivered.transactions, delivered.terminals, delivered.passports):
        assert "regexp_extract" not in plan_of(feed)


def test_missed_fraud_reads_the_day_of_each_file_once(spark):
    assert "regexp_extract" not in plan_of(daily_runs.fraud_report_missed(spark, data_dir("sf0.001")))


def test_feed_rows_are_sorted_only_after_their_shuffle(spark):
    tree = plan_of(feeds.transactions_fact(Tables(spark, data_dir("sf0.001")).transaction_feed)).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and "Sort" not in tree[tree.index("Exchange"):]


def test_history_jobs_shuffle_once_per_table(spark):
    d = data_dir("sf0.001")
    validate_tree = plan_of(history.scd2_validate(spark, d)).split("\n\n")[0]
    assert validate_tree.count("Exchange") == 3
    merge_tree = plan_of(history.scd2_merge_delta_only(spark, d)).split("\n\n")[0]
    assert merge_tree.count("Exchange") == 1
