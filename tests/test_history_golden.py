"""Three client runs worked by hand: changes, a deletion, a return, an untracked change."""

from __future__ import annotations

from datetime import date, datetime

from ledgerline.daily import BankSources, DailyRun, InitialState
from ledgerline.operators import scd2
from tests.histories import (
    ACCOUNT_HISTORY_DDL, CARD_HISTORY_DDL, CLIENT_HISTORY_DDL, CLIENTS_DDL, MARKS_DDL, OPEN, client, empty,
)


def _runs(spark, tmp_path):
    day1 = [client("A", "111"), client("B", "222"), client("C", None), client("D", "444"), client("E", "555")]
    day2 = [client("A", "111"),
            client("B", "999", updated=datetime(2024, 3, 2, 10)),
            client("C", "333", updated=datetime(2024, 3, 2, 11)),
            client("E", "555", updated=datetime(2024, 3, 2, 12), born=date(1981, 2, 2)),
            client("F", "666", created=datetime(2024, 3, 2, 9))]
    day3 = day2 + [client("D", "444", updated=datetime(2024, 3, 3, 8))]
    initial = InitialState(client_history=empty(spark, CLIENT_HISTORY_DDL),
                           account_history=empty(spark, ACCOUNT_HISTORY_DDL),
                           card_history=empty(spark, CARD_HISTORY_DDL), load_marks=empty(spark, MARKS_DDL))
    root = str(tmp_path / "warehouse")
    marks = []
    run = None
    for day, rows in ((1, day1), (2, day2), (3, day3)):
        run = DailyRun(spark, root, datetime(2024, 3, day, 15, 33), initial)
        run.load_bank(BankSources(clients=spark.createDataFrame(rows, CLIENTS_DDL)))
        run.finish()
        after = DailyRun(spark, root, datetime(2024, 3, day, 15, 34), initial)
        marks.append(after.mark("BANK", "CLIENTS"))
    return run.table("client_history"), marks


def test_golden_client_history(spark, tmp_path):
    history, marks = _runs(spark, tmp_path)
    got = sorted(((r.client_id, r.phone, r.effective_from, r.effective_to, r.deleted_flg) for r in history.collect()),
                 key=lambda r: (r[0], r[2]))
    t = datetime
    want = sorted([
        ("A", "111", t(2024, 1, 1), OPEN, "N"),
        ("B", "222", t(2024, 1, 1), t(2024, 3, 2, 9, 59, 59), "N"),
        ("B", "999", t(2024, 3, 2, 10), OPEN, "N"),
        ("C", None, t(2024, 1, 1), t(2024, 3, 2, 10, 59, 59), "N"),
        ("C", "333", t(2024, 3, 2, 11), OPEN, "N"),
        ("D", "444", t(2024, 1, 1), t(2024, 3, 2, 15, 32, 59), "N"),
        ("D", "444", t(2024, 3, 2, 15, 33), t(2024, 3, 3, 7, 59, 59), "Y"),
        ("D", "444", t(2024, 3, 3, 8), OPEN, "N"),
        ("E", "555", t(2024, 1, 1), OPEN, "N"),
        ("F", "666", t(2024, 3, 2, 9), OPEN, "N"),
    ], key=lambda r: (r[0], r[2]))
    assert got == want
    assert marks == [t(2024, 1, 1), t(2024, 3, 2, 12), t(2024, 3, 3, 8)]
    assert scd2.validate(history, "client_id", "client_history").count() == 0


def test_stale_change_and_clamped_start(spark):
    hist = spark.createDataFrame([
        ("K", "x", datetime(2024, 3, 1, 10), OPEN, "N"),
        ("L", "y", datetime(2024, 3, 1, 10), OPEN, "Y"),
        ("M", "z", datetime(2024, 3, 1, 10), OPEN, "N"),
    ], "k string, a string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
    spec = scd2.Scd2Spec("k", ("a",), ("a",))
    staged = spark.createDataFrame([
        ("K", "new", datetime(2024, 2, 1)),         # older than the open version: ignored
        ("L", "back", datetime(2024, 2, 1)),        # returns; its start is clamped after the tombstone
        ("M", "z2", datetime(2024, 3, 1, 10)),      # same second as the open version: clamped by 1 s
    ], "k string, a string, change_ts timestamp_ntz")
    out = scd2.scd2_merge(hist, staged, spec, datetime(2024, 3, 4, 15, 33))
    got = sorted((r.k, r.a, r.effective_from, r.effective_to, r.deleted_flg) for r in out.collect())
    t = datetime
    assert got == sorted([
        ("K", "x", t(2024, 3, 1, 10), OPEN, "N"),
        ("L", "y", t(2024, 3, 1, 10), t(2024, 3, 1, 10), "Y"),
        ("L", "back", t(2024, 3, 1, 10, 0, 1), OPEN, "N"),
        ("M", "z", t(2024, 3, 1, 10), t(2024, 3, 1, 10), "N"),
        ("M", "z2", t(2024, 3, 1, 10, 0, 1), OPEN, "N"),
    ])
    assert scd2.validate(out, "k", "h").count() == 0


def test_card_keys_normalised_and_one_version_per_run(spark):
    from ledgerline.operators import staging
    cards = spark.createDataFrame([
        ("8600 0000 1234 5678", "ACC1", datetime(2024, 1, 1), datetime(2024, 3, 4, 9)),
        ("8600000012345678", "ACC2", datetime(2024, 1, 1), datetime(2024, 3, 4, 9)),
        ("8600 0000 0000 0001", "ACC3", datetime(2024, 1, 1), None),
    ], "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz")
    hist = spark.createDataFrame([
        ("8600000012345678", "ACC0", datetime(2023, 1, 1), OPEN, "N"),
        ("8600000099999999", "ACC9", datetime(2023, 1, 1), OPEN, "N"),
    ], CARD_HISTORY_DDL)
    out = scd2.scd2_merge(hist, staging.stage_cards(cards), scd2.CARD_SPEC, datetime(2024, 3, 4, 15, 33),
                          since=datetime(2024, 3, 3, 15))
    live = {r.card_num: r.account_num for r in scd2.current(out).collect()}
    # the later change wins a tie on change_ts by the greater account
    assert live == {"8600000012345678": "ACC2"}
    gone = [r for r in out.collect() if r.card_num == "8600000099999999" and r.deleted_flg == "Y"]
    assert len(gone) == 1 and gone[0].effective_from == datetime(2024, 3, 4, 15, 33)
