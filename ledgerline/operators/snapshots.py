"""Daily full snapshots (the terminal workbooks) as type-2 history and as diffs.

A snapshot is every feed row of one file day. Replaying snapshots oldest first
onto an empty history is computed in one pass: per key, ordered by snapshot
day, a version starts where the key appears, returns after a gap, or changes
its tracked values, and a tombstone starts on the first snapshot day the key
is missing. Two windows over the key partition do all of it, so a backfill of
many days costs one shuffle instead of one merge per day.
"""

from __future__ import annotations

from datetime import datetime, time
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import blank_to_null, file_day, is_blank, ts_literal
from ledgerline.operators.scd2 import CHANGED, DELETED, NEW, RETURNED, Scd2Spec, one_second
from ledgerline.schemas import OPEN

# The daily run starts at this time of day; a snapshot's versions start then.
DEFAULT_BATCH_TIME = time(15, 33, 0)


def batch_time(day: Column, at: time = DEFAULT_BATCH_TIME) -> Column:
    """The run time on ``day`` (a date column) as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.lit(at.hour), F.lit(at.minute), F.lit(at.second))


def rejected_rows(feed: DataFrame, spec: Scd2Spec, done_until: datetime | None) -> DataFrame:
    """Feed rows that no history takes, unchanged, with the reason: no key, no day in the file's name, or a snapshot that is too late.

    A snapshot is too late when one of its day or a newer one was already applied; ``done_until`` is that one's batch time.
    """
    day = file_day("file_name")
    late = F.lit(False) if done_until is None else batch_time(day) <= ts_literal(done_until)
    reason = F.when(is_blank(spec.key), "missing_id").when(day.isNull(), "no_file_day").when(late, "late_snapshot")
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def snapshot_rows(feed: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Feed rows as (day, key, attributes): blank text NULL, blank keys dropped,
    repeated keys of one day collapsed to the greatest attribute tuple (NULLs first).
    """
    cleaned = feed.select(
        file_day("file_name").alias("day"),
        blank_to_null(spec.key).alias(spec.key),
        *[blank_to_null(c).alias(c) for c in spec.columns],
    ).where(F.col(spec.key).isNotNull() & F.col("day").isNotNull())
    return (cleaned.groupBy("day", spec.key)
            .agg(F.max(F.struct(*spec.columns)).alias("a"))
            .select("day", spec.key, *[F.col(f"a.{c}").alias(c) for c in spec.columns]))


def snapshot_days(rows: DataFrame) -> DataFrame:
    """Distinct snapshot days with their rank (1 = oldest) and the last rank.

    One row per calendar day of feed, so the table is tiny and bounded by the
    number of delivered days; the window over it runs in one task by design.
    """
    days = rows.select("day").distinct()
    return days.select(
        "day",
        F.dense_rank().over(Window.orderBy("day")).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("last_rank"),
    )


def _presence(rows: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Each present (day, key) with the key's previous and next present ranks."""
    days = snapshot_days(rows)
    # Bounded by the number of feed days (see snapshot_days), so broadcasting is safe.
    ranked = rows.join(F.broadcast(days), "day")
    w = Window.partitionBy(spec.key).orderBy("rank")
    prev = {c: F.lag(c).over(w) for c in spec.columns}
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(prev[c]) for c in spec.columns])
    return ranked.select(
        "*",
        F.lag("rank").over(w).alias("prev_rank"),
        F.lead("rank").over(w).alias("next_rank"),
        differs.alias("differs"),
    )


def _absent_next(p: DataFrame) -> Column:
    """True when the key is missing from the snapshot right after this one."""
    return ((F.col("rank") < F.col("last_rank"))
            & (F.col("next_rank").isNull() | (F.col("next_rank") != F.col("rank") + 1)))


def replay(rows: DataFrame, spec: Scd2Spec, at: time = DEFAULT_BATCH_TIME) -> DataFrame:
    """History from applying every snapshot, oldest first, to an empty history."""
    p = _presence(rows, spec)
    days = snapshot_days(rows).select(F.col("rank").alias("gone_rank"),
                                      batch_time(F.col("day"), at).alias("gone_at"))
    starts = (F.col("prev_rank").isNull() | (F.col("prev_rank") != F.col("rank") - 1)
              | F.col("differs"))
    with_gone = p.join(F.broadcast(days), F.col("gone_rank") == F.col("rank") + 1, "left")
    attrs = [F.col(c).alias(c) for c in spec.columns]
    events = F.array(
        F.when(starts, F.struct(*attrs, batch_time(F.col("day"), at).alias("effective_from"),
                                F.lit("N").alias("deleted_flg"))),
        F.when(_absent_next(p), F.struct(*attrs, F.col("gone_at").alias("effective_from"),
                                         F.lit("Y").alias("deleted_flg"))),
    )
    versions = with_gone.select(spec.key, F.inline(F.filter(events, lambda e: e.isNotNull())))
    w = Window.partitionBy(spec.key).orderBy("effective_from")
    end = F.coalesce(F.lead("effective_from").over(w) - one_second(), ts_literal(OPEN))
    return versions.select(spec.key, *spec.columns, "effective_from",
                           end.alias("effective_to"), "deleted_flg")


def diff(rows: DataFrame, spec: Scd2Spec) -> DataFrame:
    """What each snapshot after the first changes against the one before it.

    new: first seen; changed: present both days with other values; deleted:
    present the day before, missing now; returned: missing the day before but
    seen on an earlier day.
    """
    p = _presence(rows, spec)
    here = (F.when(F.col("rank") == 1, None)
            .when(F.col("prev_rank").isNull(), NEW)
            .when(F.col("prev_rank") != F.col("rank") - 1, RETURNED)
            .when(F.col("differs"), CHANGED))
    days = snapshot_days(rows).select(F.col("rank").alias("gone_rank"), F.col("day").alias("gone_day"))
    with_gone = p.join(F.broadcast(days), F.col("gone_rank") == F.col("rank") + 1, "left")
    events = F.array(
        F.when(here.isNotNull(), F.struct(F.col("day").alias("day"), here.alias("action"))),
        F.when(_absent_next(p), F.struct(F.col("gone_day").alias("day"), F.lit(DELETED).alias("action"))),
    )
    return with_gone.select(F.inline(F.filter(events, lambda e: e.isNotNull())), spec.key) \
        .select("day", spec.key, "action")


def latest_per_key(rows: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Each key's row from the latest snapshot that lists it."""
    return (rows.groupBy(spec.key)
            .agg(F.max(F.struct("day", *spec.columns)).alias("a"))
            .select(spec.key, *[F.col(f"a.{c}").alias(c) for c in spec.columns],
                    F.col("a.day").alias("day")))


def as_staged(rows: DataFrame, spec: Scd2Spec, at: time = DEFAULT_BATCH_TIME) -> DataFrame:
    """One snapshot's rows as merge input: every row is a change at batch time."""
    return rows.select(spec.key, *spec.columns, batch_time(F.col("day"), at).alias("change_ts"))
