"""Type-2 history with soft deletes.

A history table holds, per key, disjoint versions ``[effective_from,
effective_to]`` (both ends inclusive, second grain) with ``deleted_flg`` N for
a live version and Y for a deletion tombstone; the current version ends at
OPEN. ``scd2_merge`` applies one batch of source rows to such a table.

Only a key's open version can change, so closed versions pass through
untouched. The open versions and the staged source rows are brought together
with a single shuffle on the key (a union and a per-key aggregate), and each
key then emits at most three rows with one ``inline``. Nothing is collected
and no key holds more than its own few rows, so the merge scales with the
number of keys and is free of hot-key skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ts_literal
from ledgerline.schemas import OPEN

def one_second() -> Column:
    return F.expr("INTERVAL 1 SECOND")

NEW, CHANGED, RETURNED, DELETED = "new", "changed", "returned", "deleted"


@dataclass(frozen=True)
class Scd2Spec:
    """Key, stored attribute columns (in table order) and the tracked subset.

    A change to an untracked column alone never opens a version; it is carried
    into the next version that a tracked change opens.
    """
    key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def history_columns(self) -> tuple[str, ...]:
        return (self.key, *self.columns, "effective_from", "effective_to", "deleted_flg")


CLIENT_SPEC = Scd2Spec(
    key="client_id",
    columns=("last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
             "passport_valid_to", "phone"),
    tracked=("last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"),
)
ACCOUNT_SPEC = Scd2Spec(key="account_num", columns=("valid_to", "client"), tracked=("valid_to", "client"))
CARD_SPEC = Scd2Spec(key="card_num", columns=("account_num",), tracked=("account_num",))
TERMINAL_SPEC = Scd2Spec(
    key="terminal_id",
    columns=("terminal_type", "terminal_city", "terminal_address"),
    tracked=("terminal_type", "terminal_city", "terminal_address"),
)


def _is_open(c: str = "effective_to") -> Column:
    return F.col(c).eqNullSafe(ts_literal(OPEN))


def current(history: DataFrame) -> DataFrame:
    """Live versions now: open and not a tombstone."""
    return history.where(_is_open() & (F.col("deleted_flg") == "N"))


def as_of(history: DataFrame, at: datetime | Column) -> DataFrame:
    """Versions valid at ``at`` (both ends inclusive) that are not tombstones."""
    t = ts_literal(at)
    return history.where((F.col("deleted_flg") == "N")
                         & (F.col("effective_from") <= t) & (t <= F.col("effective_to")))


def empty_history(staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """A history with no rows, typed like ``staged``'s attributes."""
    return staged.select(
        spec.key, *spec.columns,
        F.lit(None).cast("timestamp_ntz").alias("effective_from"),
        F.lit(None).cast("timestamp_ntz").alias("effective_to"),
        F.lit(None).cast("string").alias("deleted_flg"),
    ).where(F.lit(False))


def plan_merge(history: DataFrame, staged: DataFrame, spec: Scd2Spec, run_ts: datetime,
               since: datetime | None = None, full_snapshot: bool = True,
               live_keys: DataFrame | None = None) -> DataFrame:
    """Per key: its open version ``cur``, its latest change ``chg``, the ``action``
    the run takes and the ``start`` of the version it opens.

    ``staged`` has the key, the stored columns and ``change_ts``. Rows with
    ``change_ts`` after ``since`` (all rows when None) are changes. With
    ``full_snapshot`` the staged rows list every live key, so an open live
    version whose key is missing is deleted; without it nothing is deleted.
    ``live_keys`` lists the live keys when ``staged`` has changed rows only; a key
    that it lacks is deleted, and a change to such a key is ignored.
    Rows with a NULL key are ignored (the caller quarantines them).
    """
    key = spec.key
    cur = F.struct("effective_from", "deleted_flg", *spec.columns)
    chg = F.struct("change_ts", *spec.columns)
    open_rows = history.where(_is_open()).select(key, cur.alias("cur"))
    cur_type = open_rows.schema["cur"].dataType
    source = staged.where(F.col(key).isNotNull())
    is_change = F.lit(True) if since is None else (F.col("change_ts") > ts_literal(since))
    source_rows = source.select(
        key,
        F.lit(None).cast(cur_type).alias("cur"),
        F.when(is_change, chg).alias("chg"),
        F.lit(live_keys is None).alias("live"),
    )
    chg_type = source_rows.schema["chg"].dataType
    if live_keys is not None:
        source_rows = source_rows.unionByName(
            live_keys.where(F.col(key).isNotNull()).select(key, F.lit(True).alias("live")), allowMissingColumns=True)
    keyed = (open_rows.select(key, "cur", F.lit(None).cast(chg_type).alias("chg"),
                              F.lit(False).alias("live"))
             .unionByName(source_rows)
             .groupBy(key)
             .agg(F.sort_array(F.collect_list("cur"), asc=False).alias("opens"),
                  F.max("chg").alias("chg"), F.max("live").alias("live"))
             .withColumn("cur", F.get("opens", F.lit(0)))
             .withColumn("chg", F.when(F.col("live"), F.col("chg"))))

    c, d = F.col("cur"), F.col("chg")
    has_cur, has_chg = c.isNotNull(), d.isNotNull()
    differs = reduce(lambda a, b: a | b, [~c[a].eqNullSafe(d[a]) for a in spec.tracked])
    live_n, tomb = c["deleted_flg"] == "N", c["deleted_flg"] == "Y"
    action = (
        F.when(~has_cur & has_chg, NEW)
        .when(live_n & has_chg & differs & (d["change_ts"] >= c["effective_from"]), CHANGED)
        .when(tomb & has_chg, RETURNED)
    )
    if full_snapshot:
        action = action.when(live_n & ~F.col("live"), DELETED)
    after_cur = c["effective_from"] + one_second()
    start = (F.when(F.col("action") == NEW, d["change_ts"])
             .when(F.col("action").isin(CHANGED, RETURNED), F.greatest(d["change_ts"], after_cur))
             .when(F.col("action") == DELETED, F.greatest(ts_literal(run_ts), after_cur)))
    return keyed.withColumn("action", action).withColumn("start", start)


def _version(spec: Scd2Spec, src: Column, eff_from: Column, eff_to: Column, flag: Column) -> Column:
    return F.struct(
        F.col(spec.key).alias(spec.key),
        *[src[a].alias(a) for a in spec.columns],
        eff_from.alias("effective_from"),
        eff_to.alias("effective_to"),
        flag.alias("deleted_flg"),
    )


def _emit(plan: DataFrame, spec: Scd2Spec, actions: tuple[str, ...] | None) -> DataFrame:
    """Rows the plan writes. ``actions`` None means every key, unchanged ones too."""
    c, d, a, s = F.col("cur"), F.col("chg"), F.col("action"), F.col("start")
    closes = a.isin(CHANGED, RETURNED, DELETED)
    old = _version(spec, c, c["effective_from"],
                   F.when(closes, s - one_second()).otherwise(ts_literal(OPEN)), c["deleted_flg"])
    new = _version(spec, d, s, ts_literal(OPEN), F.lit("N"))
    tombstone = _version(spec, c, s, ts_literal(OPEN), F.lit("Y"))
    rows = F.array(
        F.when(c.isNotNull(), old),
        F.when(a.isin(NEW, CHANGED, RETURNED), new),
        F.when(a == DELETED, tombstone),
    )
    if actions is None:
        # A sound history has one open version per key. Others stay as they are, for validate() to find.
        others = F.slice("opens", 2, F.greatest(F.size("opens"), F.lit(1)))
        rows = F.concat(rows, F.transform(others, lambda o: _version(
            spec, o, o["effective_from"], ts_literal(OPEN), o["deleted_flg"])))
    selected = plan if actions is None else plan.where(a.isin(*actions))
    return selected.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))


def scd2_merge(history: DataFrame, staged: DataFrame, spec: Scd2Spec, run_ts: datetime,
               since: datetime | None = None, full_snapshot: bool = True,
               live_keys: DataFrame | None = None) -> DataFrame:
    """The whole history after applying ``staged`` at ``run_ts``.

    Per key and its open version: none and a change -> add [change_ts, OPEN] N;
    N and a change of tracked values not older than the version, or Y and any
    change -> close at s - 1 s and add [s, OPEN] N, s = greatest(change_ts,
    effective_from + 1 s); N and missing from a full snapshot -> close at
    r - 1 s and add a tombstone [r, OPEN] Y with the last values,
    r = greatest(run_ts, effective_from + 1 s); otherwise nothing.
    """
    plan = plan_merge(history, staged, spec, run_ts, since, full_snapshot, live_keys)
    closed = history.where(~_is_open()).select(*spec.history_columns)
    return closed.unionByName(_emit(plan, spec, None))


def classify(plan: DataFrame, spec: Scd2Spec) -> DataFrame:
    """What the run does per key: new, changed, returned or deleted."""
    return plan.where(F.col("action").isNotNull()).select(spec.key, "action")


def written_versions(plan: DataFrame, spec: Scd2Spec, actions: tuple[str, ...]) -> DataFrame:
    """The versions the run writes for keys with one of ``actions``."""
    return _emit(plan, spec, actions)


PROBLEMS = ("inverted", "overlap", "gap", "open_count", "bad_flag")


def validate(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Faults in a history's version chains, one row per (table, key, problem).

    One window pass per key, ordered by start: an earlier version ending at or
    after this one's start overlaps it; a next version must start exactly one
    second after this one ends; exactly one version per key must be open; and
    the flag must be N or Y.
    """
    w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Grouped by the key column itself (renamed only at the end) so the
    # aggregate reuses the window's partitioning instead of shuffling again.
    # An inverted version holds no instant, so it can share none with another.
    inverted = F.coalesce(F.col("effective_from") > F.col("effective_to"), F.lit(False))
    per_row = history.select(
        F.col(key),
        inverted.alias("inverted"),
        (~inverted & (F.max(F.when(~inverted, F.col("effective_to"))).over(before) >= F.col("effective_from"))).alias("overlap"),
        (F.lead("effective_from").over(w) != F.col("effective_to") + one_second()).alias("gap"),
        _is_open().alias("is_open"),
        (~F.coalesce(F.col("deleted_flg").isin("N", "Y"), F.lit(False))).alias("bad_flag"),
    )
    flags = per_row.groupBy(key).agg(
        F.max(F.coalesce("inverted", F.lit(False))).alias("inverted"),
        F.max(F.coalesce("overlap", F.lit(False))).alias("overlap"),
        F.max(F.coalesce("gap", F.lit(False))).alias("gap"),
        (F.sum(F.col("is_open").cast("int")) != 1).alias("open_count"),
        F.max("bad_flag").alias("bad_flag"),
    )
    found = F.array(*[F.when(F.col(p), F.lit(p)) for p in PROBLEMS])
    return flags.select(
        F.lit(table_name).alias("table_name"), F.col(key).alias("key"),
        F.explode(F.filter(found, lambda p: p.isNotNull())).alias("problem"))
