"""The command line runs one daily batch over a drop folder."""

from __future__ import annotations

from ledgerline.__main__ import main
from tests.conftest import data_dir


def test_cli_runs_a_batch(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    # Made-up transaction file for the test; the bank tables and state come from the small tables.
    (drop / "transactions_03032024_00.txt").write_text(
        "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n"
        "900000000001;2024-03-03 10:00:00;1,00;0000 0000 0000 0000;PAYMENT;SUCCESS;T1\n", encoding="utf-8")
    args = ["--drop", str(drop), "--tables", data_dir("sf0.001"), "--warehouse", str(tmp_path / "wh"),
            "--run-ts", "2024-03-04 15:33:00", "--id-buckets", "8"]
    assert main(args) == 0
    assert (tmp_path / "wh" / "_runs").exists()
    assert (tmp_path / "wh" / "client_history").exists()
