"""Invariants of the type-2 merge over random small histories, with hypothesis."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import scd2, snapshots
from ledgerline.operators.scd2 import Scd2Spec

SPEC = Scd2Spec("k", ("a", "b"), ("a",))
DDL = "k string, a string, b string, change_ts timestamp_ntz"
HIST_DDL = "k string, a string, b string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
DAY0 = datetime(2024, 3, 1, 15, 33)

keys = st.sampled_from(["k1", "k2", "k3", "k4"])
values = st.one_of(st.none(), st.sampled_from(["x", "y", "Ж"]))
# A delivered snapshot lists at least one row; a day without a file is never applied.
snapshot = st.dictionaries(keys, st.tuples(values, values), min_size=1, max_size=4)
settings_ = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, days):
    hist = spark.createDataFrame([], HIST_DDL)
    for i, snap in enumerate(days):
        run = DAY0 + timedelta(days=i)
        staged = spark.createDataFrame([(k, a, b, run - timedelta(hours=1)) for k, (a, b) in snap.items()], DDL)
        hist = scd2.scd2_merge(hist, staged, SPEC, run)
        hist = spark.createDataFrame(hist.collect(), HIST_DDL)
    return hist


@settings_
@given(days=st.lists(snapshot, min_size=1, max_size=3))
def test_history_is_sound_and_matches_source(spark, days):
    hist = _apply(spark, days)
    assert scd2.validate(hist, "k", "h").count() == 0
    live = {r.k: r.a for r in scd2.current(hist).collect()}
    assert live == {k: a for k, (a, _) in days[-1].items()}


@settings_
@given(days=st.lists(snapshot, min_size=1, max_size=3))
def test_replaying_a_batch_changes_nothing(spark, days):
    hist = _apply(spark, days)
    run = DAY0 + timedelta(days=len(days) - 1)
    staged = spark.createDataFrame([(k, a, b, run - timedelta(hours=1)) for k, (a, b) in days[-1].items()], DDL)
    again = scd2.scd2_merge(hist, staged, SPEC, run)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, hist.collect()), key=str)


def _snapshot_rows(spark, days):
    rows = [(date(2024, 3, 1) + timedelta(days=i), k, a, b) for i, snap in enumerate(days) for k, (a, b) in snap.items()]
    return spark.createDataFrame(rows, "day date, k string, a string, b string")


@settings_
@given(days=st.lists(snapshot, min_size=1, max_size=3))
def test_snapshot_replay_equals_merging_day_by_day(spark, days):
    spec = Scd2Spec("k", ("a", "b"), ("a", "b"))
    rows = _snapshot_rows(spark, days)
    replayed = snapshots.replay(rows, spec).collect()
    hist = spark.createDataFrame([], HIST_DDL)
    for i in range(len(days)):
        day = date(2024, 3, 1) + timedelta(days=i)
        staged = snapshots.as_staged(rows.where(F.col("day") == F.lit(day)), spec)
        hist = scd2.scd2_merge(hist, staged, spec, datetime.combine(day, snapshots.DEFAULT_BATCH_TIME))
        hist = spark.createDataFrame(hist.collect(), HIST_DDL)
    assert sorted(map(tuple, replayed), key=str) == sorted(map(tuple, hist.collect()), key=str)
