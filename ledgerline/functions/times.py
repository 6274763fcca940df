"""Date and time parsing at second grain, without any time-zone conversion."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions._col import as_col
from ledgerline.schemas import NO_DATE

# The one layout of transaction times: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Passport list layouts: yyyy-MM-dd, dd.MM.yyyy and a workbook day serial.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"
# It may carry any number of leading zeros; more than seven digits after them lie beyond the last valid day.
SERIAL_PATTERN = r"^0*([0-9]{1,7})\z"
# Day serials count from 1899-12-30; 2958465 is 9999-12-31, the last valid day.
SERIAL_EPOCH = date(1899, 12, 30)
MAX_SERIAL = 2958465
# Feed files carry their day as DDMMYYYY between underscores.
FILE_DAY_PATTERN = r"_([0-9]{2})([0-9]{2})([0-9]{4})(_|\.|$)"


def ts_literal(value: datetime | Column) -> Column:
    """A TIMESTAMP_NTZ literal for a Python datetime; a Column passes through.

    The literal is built from text: a Python datetime literal would pass
    through a zoned timestamp and shift by the session's zone offset.
    """
    if isinstance(value, Column):
        return value
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def second_grain(c: Column | str) -> Column:
    """Cut a TIMESTAMP_NTZ down to the whole second (never rounded up)."""
    c = as_col(c)
    seconds = F.date_part(F.lit("SECOND"), c)
    fraction = seconds - F.floor(seconds)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def change_ts(update_dt: Column | str, create_dt: Column | str) -> Column:
    """update_dt, else create_dt, else 1900-01-01, cut to the second."""
    return second_grain(F.coalesce(as_col(update_dt), as_col(create_dt),
                                   ts_literal(NO_DATE)))


def parse_feed_timestamp(c: Column | str) -> Column:
    """A real time in layout ``yyyy-MM-dd HH:mm:ss`` exactly, else NULL."""
    c = as_col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def _day_to_ntz(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def parse_passport_date(c: Column | str) -> Column:
    """The stolen-passport list's entry date, at midnight for date-only layouts.

    After trimming spaces the text may be ``yyyy-MM-dd``, ``yyyy-MM-dd
    HH:mm:ss``, ``dd.MM.yyyy`` or a whole number n, meaning 1899-12-30 plus n
    days (a workbook day serial). Anything else, or an impossible date, is NULL.
    """
    t = F.trim(as_col(c))
    dmy = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2),
                   F.lit("-"), F.substring(t, 1, 2))
    serial = F.regexp_extract(t, SERIAL_PATTERN, 1).try_cast("int")
    return (
        F.when(t.rlike(DATE_PATTERN), _day_to_ntz(t.try_cast("date")))
        .when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
        .when(t.rlike(DAY_MONTH_YEAR_PATTERN), _day_to_ntz(dmy.try_cast("date")))
        .when(t.rlike(SERIAL_PATTERN) & (serial <= F.lit(MAX_SERIAL)),
              _day_to_ntz(F.date_add(F.lit(SERIAL_EPOCH), serial)))
    )


def file_day(file_name: Column | str) -> Column:
    """The day a feed file covers, from ``name_DDMMYYYY_NN.ext``; NULL if absent."""
    f = as_col(file_name)
    text = F.concat(F.regexp_extract(f, FILE_DAY_PATTERN, 3), F.lit("-"),
                    F.regexp_extract(f, FILE_DAY_PATTERN, 2), F.lit("-"),
                    F.regexp_extract(f, FILE_DAY_PATTERN, 1))
    return text.try_cast("date")
