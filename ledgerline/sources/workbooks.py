"""The two workbook feeds: stolen passports (sheet ``blacklist``) and terminals (sheet ``terminals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import blank_to_null
from ledgerline.functions.times import DAY_MONTH_YEAR_PATTERN, TIMESTAMP_PATTERN
from ledgerline.schemas import BLACKLIST_SHEET, TERMINAL_COLUMNS, TERMINAL_SHEET
from ledgerline.sources import xlsx


def _text_date(text) -> F.Column:
    t = F.trim(text)
    dmy = F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 4, 2), F.lit("-"), F.substring(t, 1, 2))
    return (F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
            .when(t.rlike(DAY_MONTH_YEAR_PATTERN), dmy.try_cast("date").cast("timestamp_ntz")))


def read_blacklist_workbooks(spark: SparkSession, path: str | list[str], glob: str = "passport*.xlsx") -> DataFrame:
    """entry_dt, passport, file_name for every data row of the ``blacklist`` sheets.

    A date cell gives its day, a number n gives 1899-12-30 plus n days, a text
    cell is read as ``yyyy-MM-dd HH:mm:ss`` or ``dd.MM.yyyy``; anything else is NULL.
    """
    rows = xlsx.read_data_rows(spark, path, BLACKLIST_SHEET, glob)
    date_text, kind = xlsx.cell(0), xlsx.cell_kind(0)
    entry_dt = (F.when(kind == xlsx.DATE, xlsx.serial_to_timestamp(date_text, whole_day=True))
                .when(kind == xlsx.NUMBER, xlsx.serial_to_timestamp(date_text, whole_day=False))
                .when(kind == xlsx.TEXT, _text_date(date_text)))
    passport = F.when(xlsx.cell(1) != F.lit(""), xlsx.cell(1))
    return rows.select(entry_dt.alias("entry_dt"), passport.alias("passport"), "file_name")


def read_blacklist_feed(spark: SparkSession, path: str | list[str], glob: str = "passport*.xlsx") -> DataFrame:
    """entry_date as text, passport and file_name: the passport feed that the daily run loads.

    Text cells stay exactly as written, so an unreadable date can be quarantined
    with its text; date and number cells are spelled as a time.
    """
    rows = xlsx.read_data_rows(spark, path, BLACKLIST_SHEET, glob)
    value, kind = xlsx.cell(0), xlsx.cell_kind(0)
    time = F.when(kind == xlsx.DATE, xlsx.serial_to_timestamp(value, whole_day=True)) \
        .when(kind == xlsx.NUMBER, xlsx.serial_to_timestamp(value, whole_day=False))
    entry_date = F.coalesce(F.date_format(time, "yyyy-MM-dd HH:mm:ss"), value)
    passport = F.when(xlsx.cell(1) != F.lit(""), xlsx.cell(1))
    return rows.select(entry_date.alias("entry_date"), passport.alias("passport"), "file_name")


def read_terminal_workbooks(spark: SparkSession, path: str | list[str], glob: str = "terminal*.xlsx") -> DataFrame:
    """The four terminal columns (by position; blank cells NULL) and file_name."""
    rows = xlsx.read_data_rows(spark, path, TERMINAL_SHEET, glob)
    return rows.select(*[blank_to_null(xlsx.cell(i)).alias(c) for i, c in enumerate(TERMINAL_COLUMNS)],
                       "file_name")
