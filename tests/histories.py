"""Builders of small, hand-written warehouse tables for tests."""

from __future__ import annotations

from datetime import date, datetime

OPEN = datetime(9999, 12, 31)
NO_DATE = datetime(1900, 1, 1)

CLIENTS_DDL = ("client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
               "passport_num string, passport_valid_to timestamp_ntz, phone string, create_dt timestamp_ntz, "
               "update_dt timestamp_ntz")
CLIENT_HISTORY_DDL = ("client_id string, last_name string, first_name string, patronymic string, "
                      "date_of_birth date, passport_num string, passport_valid_to timestamp_ntz, phone string, "
                      "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
ACCOUNT_HISTORY_DDL = ("account_num string, valid_to timestamp_ntz, client string, effective_from timestamp_ntz, "
                       "effective_to timestamp_ntz, deleted_flg string")
CARD_HISTORY_DDL = ("card_num string, account_num string, effective_from timestamp_ntz, "
                    "effective_to timestamp_ntz, deleted_flg string")
TERMINAL_HISTORY_DDL = ("terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
                        "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
MARKS_DDL = "schema_name string, table_name string, max_update_dt timestamp_ntz"
TX_DDL = ("trans_id string, trans_date timestamp_ntz, amt decimal(18,2), card_num string, oper_type string, "
          "oper_result string, terminal string")


def client(cid, phone, created=datetime(2024, 1, 1), updated=None, born=date(1980, 1, 1),
           passport=None, valid_to=datetime(2030, 1, 1)):
    # Made-up people for the tests.
    return (cid, f"Last{cid}", f"First{cid}", None, born, passport or f"0000 {cid:0>6}", valid_to, phone,
            created, updated)


def empty(spark, ddl):
    return spark.createDataFrame([], ddl)
