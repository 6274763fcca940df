"""Column expressions used by every job: all built-in Spark functions, so they
run inside whole-stage code generation on the executors."""

from ledgerline.functions.text import blank_to_null, full_name, is_blank, normalize_card
from ledgerline.functions.numbers import is_amount, parse_amount
from ledgerline.functions.times import (
    change_ts, file_day, parse_feed_timestamp, parse_passport_date, second_grain, ts_literal,
)

__all__ = [
    "blank_to_null", "is_blank",
    "is_amount",
    "change_ts", "file_day", "parse_feed_timestamp", "parse_passport_date", "second_grain", "ts_literal",
]
