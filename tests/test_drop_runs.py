"""The batch over a drop folder that keeps its files."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline import drop_runs
from ledgerline.daily import append_new_transactions
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import Warehouse

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n"
FIRST, SECOND = datetime(2024, 3, 2, 15, 33), datetime(2024, 3, 3, 15, 33)


def _drop(folder, day, *ids):
    # Made-up transactions for the test; "bad" stands for a row without a readable amount.
    rows = [f"{i};2024-03-01 10:00:00;{'x' if i == 'bad' else '1,00'};0000 0000;PAYMENT;SUCCESS;A1\n" for i in ids]
    (folder / f"transactions_{day}032024_00.txt").write_text(HEADER + "".join(rows), encoding="utf-8")


def test_every_file_is_taken_once_also_after_a_stop(spark, tmp_path, small, monkeypatch):
    drop, root = tmp_path / "drop", str(tmp_path / "wh")
    drop.mkdir()
    state = Tables(spark, small).initial_state()
    _drop(drop, "01", "1", "2", "2", "bad")

    def run(at):
        drop_runs.run_drop_folder(spark, root, str(drop), at, None, state, id_buckets=4)
        return [tuple(r)[2:] for r in drop_runs.taken_files(spark, root).orderBy("file_name").collect()]

    def stop_after_the_facts(spark, root, run_ts, feeds, *rest, **options):
        batch = drop_runs.feed_ops.transactions_fact(feeds.transactions)
        append_new_transactions(Warehouse(spark, root, 4), batch)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(drop_runs, "run_daily", stop_after_the_facts)
        with pytest.raises(InterruptedError):
            run(FIRST)
    assert drop_runs.taken_files(spark, root).count() == 0

    _drop(drop, "02", "2", "3")  # arrives before the first run is started again
    first = ("transactions_01032024_00.txt", 4, 1, 2)
    assert run(FIRST) == [first]
    assert run(SECOND) == [first, ("transactions_02032024_00.txt", 2, 0, 1)]


def test_rows_of_a_late_or_undated_terminal_file_are_quarantined(spark, tmp_path, small, monkeypatch):
    drop, root = tmp_path / "drop", str(tmp_path / "wh")
    drop.mkdir()
    state = Tables(spark, small).initial_state()
    columns = "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string"
    # Made-up terminals; the reader of workbooks is left out.
    rows = {"terminals_02032024_00.xlsx": ["A1", "A2"], "terminals_01032024_00.xlsx": ["A1", " "], "terminals_new.xlsx": ["A3"]}
    monkeypatch.setattr("ledgerline.sources.drop_folder.read_terminal_workbooks", lambda spark, paths: spark.createDataFrame(
        [(i, "ATM", "City", "Street", name) for name in (p.rsplit("/", 1)[1] for p in paths) for i in rows[name]], columns))
    for at, names in ((FIRST, list(rows)[:1]), (SECOND, list(rows)[1:])):
        for name in names:
            (drop / name).write_bytes(b"not read")
        drop_runs.run_drop_folder(spark, root, str(drop), at, None, state, id_buckets=4)
    log = {r.file_name: (r.rows_read, r.rows_rejected) for r in drop_runs.taken_files(spark, root).collect()}
    assert log == {"terminals_02032024_00.xlsx": (2, 0), "terminals_01032024_00.xlsx": (2, 2), "terminals_new.xlsx": (1, 1)}
    rejects = spark.read.parquet(f"{root}/terminal_rejects").select("terminal_id", "reason").collect()
    assert sorted(tuple(r) for r in rejects) == [(" ", "missing_id"), ("A1", "late_snapshot"), ("A3", "no_file_day")]


def test_workbooks_are_decoded_once_and_transactions_parsed_twice(spark, tmp_path, small, monkeypatch):
    drop = tmp_path / "drop"
    drop.mkdir()
    _drop(drop, "01", "1", "2", "2", "bad")
    (drop / "terminals_01032024_00.xlsx").write_bytes(b"not read")
    reads = {name: spark.sparkContext.accumulator(0) for name in ("transactions", "terminals")}

    def counted(rows, column, seen):
        def read(text):
            seen.add(1)
            return text
        return rows.withColumn(column, F.udf(read, "string").asNondeterministic()(column))

    source = "ledgerline.sources.drop_folder"
    plain = drop_runs.read_drop_folder.__globals__["read_delimited"]
    monkeypatch.setattr(f"{source}.read_delimited", lambda spark, paths: counted(
        plain(spark, paths), "transaction_date", reads["transactions"]))
    # Made-up terminals; the reader of workbooks is left out.
    monkeypatch.setattr(f"{source}.read_terminal_workbooks", lambda spark, paths: counted(spark.createDataFrame(
        [(i, "ATM", "City", "Street", "terminals_01032024_00.xlsx") for i in ("A1", "A2")],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string"),
        "terminal_id", reads["terminals"]))
    drop_runs.run_drop_folder(spark, str(tmp_path / "wh"), str(drop), FIRST, None, Tables(spark, small).initial_state(), id_buckets=4)
    # Once for the rejects and once for the fact.
    assert {name: seen.value for name, seen in reads.items()} == {"transactions": 2 * 4, "terminals": 2}
