"""Sentinels, column lists and declared schemas of the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# An open version ends here.
OPEN = datetime(9999, 12, 31, 0, 0, 0)
# Stored in place of a missing expiry or a missing source date.
NO_DATE = datetime(1900, 1, 1, 0, 0, 0)
# Workbook day serials count days from this date.
WORKBOOK_EPOCH = datetime(1899, 12, 30)

# Raw transaction file layout: the seven text columns of a ';' file, in order.
TRANSACTION_FILE_COLUMNS = (
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
)
TRANSACTION_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TRANSACTION_FILE_COLUMNS])

# Workbook layouts: sheet name, header text, and the column each becomes.
TERMINAL_SHEET = "terminals"
TERMINAL_COLUMNS = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")
BLACKLIST_SHEET = "blacklist"
BLACKLIST_HEADER = ("date", "passport")

# Transaction fact.
TRANSACTION_FACT_COLUMNS = (
    "trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal",
)

# Fraud report.
REPORT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")

SCD_COLUMNS = ("effective_from", "effective_to", "deleted_flg")
