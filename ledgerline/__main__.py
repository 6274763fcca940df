"""Run the daily batch from the command line, for a scheduler to call.

    python -m ledgerline --drop DIR --tables DIR --warehouse DIR --run-ts "2024-03-04 15:33:00"

``--drop`` holds the delivered files, of which a run reads those that no earlier run took; ``--tables`` holds the bank tables
(bank_clients, bank_accounts, bank_cards) and the starting histories and
load marks as ``<name>.parquet``; the warehouse is created on the first run.
Prints the number of report rows the run appended.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from ledgerline.daily import BankSources
from ledgerline.drop_runs import run_drop_folder
from ledgerline.session import build_session
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import DEFAULT_ID_BUCKETS


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="ledgerline", description="Run the daily warehouse batch.")
    p.add_argument("--drop", required=True, help="folder where the feed files are dropped")
    p.add_argument("--tables", required=True, help="folder with the bank tables and starting state")
    p.add_argument("--warehouse", required=True, help="warehouse folder")
    p.add_argument("--run-ts", required=True, help="run time, yyyy-MM-dd HH:mm:ss")
    p.add_argument("--no-bank", action="store_true", help="skip the bank tables this run")
    p.add_argument("--id-buckets", type=int, default=DEFAULT_ID_BUCKETS)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(app_name="ledgerline-daily")
    tables = Tables(spark, args.tables)
    bank = None if args.no_bank else BankSources(clients=tables.bank_clients, accounts=tables.bank_accounts,
                                                 cards=tables.bank_cards)
    run_ts = datetime.strptime(args.run_ts, "%Y-%m-%d %H:%M:%S")
    appended = run_drop_folder(spark, args.warehouse, args.drop, run_ts, bank, tables.initial_state(),
                               id_buckets=args.id_buckets).count()
    print(f"report rows appended: {appended}")
    return appended


if __name__ == "__main__":
    main()
