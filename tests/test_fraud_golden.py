"""Fraud cases worked by hand, one card per case, judged at the run time or the event time."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerline.operators import fraud
from tests.histories import ACCOUNT_HISTORY_DDL, CARD_HISTORY_DDL, CLIENT_HISTORY_DDL, NO_DATE, OPEN, TX_DDL

RUN = datetime(2024, 3, 2, 15, 33)
EVENT = datetime(2024, 3, 1, 12, 0)
START = datetime(2024, 1, 1)
LATER = datetime(2030, 1, 1)

# case: (passport_valid_to, account valid_to, blacklist dates, card deleted at)
CASES = {
    "clean": (LATER, LATER, [], None),
    "passport_expired": (datetime(2024, 2, 1), LATER, [], None),
    "passport_ends_before_run": (datetime(2024, 3, 2), LATER, [], None),
    "passport_ends_at_run": (RUN, LATER, [], None),
    "passport_no_expiry": (NO_DATE, LATER, [], None),
    "listed_after_event": (LATER, LATER, [datetime(2024, 3, 2)], None),
    "listed_twice": (LATER, LATER, [datetime(2024, 1, 5), datetime(2024, 1, 20)], None),
    "account_expired": (LATER, datetime(2024, 2, 1), [], None),
    "account_no_expiry": (LATER, NO_DATE, [], None),
    "both_expired": (datetime(2024, 2, 1), datetime(2024, 2, 1), [], None),
    "card_deleted_before_run": (datetime(2024, 2, 1), LATER, [], datetime(2024, 3, 2, 10)),
}
DECLINED = "account_expired"

EXPECTED = {
    "run": {"passport_expired": 1, "passport_ends_before_run": 1, "passport_no_expiry": 1,
            "listed_after_event": 1, "listed_twice": 1, "account_expired": 2, "account_no_expiry": 2,
            "both_expired": 1},
    "event": {"passport_expired": 1, "passport_no_expiry": 1, "listed_twice": 1, "account_expired": 2,
              "account_no_expiry": 2, "both_expired": 1, "card_deleted_before_run": 1},
    "never": {"passport_expired": 1, "passport_ends_before_run": 1, "listed_after_event": 1,
              "listed_twice": 1, "account_expired": 2, "both_expired": 1},
}


def _tables(spark):
    clients, accounts, cards, listed, tx = [], [], [], [], []
    for i, (name, (pvt, avt, bl, deleted)) in enumerate(CASES.items()):
        cid, acc, card, passport = f"C{i:02d}", f"A{i:02d}", f"40000000000000{i:02d}", f"1000 {i:06d}"
        # Made-up holders for the tests.
        clients.append((cid, "Lee", name, None, date(1980, 1, 1), passport, pvt, f"+7{i:03d}", START, OPEN, "N"))
        accounts.append((acc, avt, cid, START, OPEN, "N"))
        if deleted:
            cards.append((card, acc, START, deleted - (datetime(2024, 1, 1, 0, 0, 1) - START), "N"))
            cards.append((card, acc, deleted, OPEN, "Y"))
        else:
            cards.append((card, acc, START, OPEN, "N"))
        listed += [(passport, d) for d in bl]
        result = "REJECT" if name == DECLINED else "SUCCESS"
        tx.append((f"T{i:02d}", EVENT, Decimal("10.00"), card, "PAYMENT", result, "P1"))
    tx.append(("T99", EVENT, Decimal("1.00"), "9999999999999999", "PAYMENT", "SUCCESS", "P1"))
    return (spark.createDataFrame(clients, CLIENT_HISTORY_DDL), spark.createDataFrame(accounts, ACCOUNT_HISTORY_DDL),
            spark.createDataFrame(cards, CARD_HISTORY_DDL),
            spark.createDataFrame(listed, "passport_num string, entry_dt timestamp_ntz"),
            spark.createDataFrame(tx, TX_DDL))


@pytest.mark.parametrize("mode", ["run", "event", "never"])
def test_golden_fraud_cases(spark, mode):
    clients, accounts, cards, blacklist, tx = _tables(spark)
    kwargs = {"evaluate_at": "event"} if mode == "event" else {"null_expiry": "never"} if mode == "never" else {}
    out = fraud.fraud_report(tx, cards, accounts, clients, blacklist, RUN, **kwargs).collect()
    got = {}
    for r in out:
        case = r.fio.split(" ")[0]
        assert case not in got, f"{case} reported twice"
        got[case] = r.event_type
        assert r.report_dt == RUN and r.event_dt == EVENT
    assert got == EXPECTED[mode]


def test_mark_equal_to_event_time_judges_nothing(spark):
    clients, accounts, cards, blacklist, tx = _tables(spark)
    out = fraud.fraud_report(tx, cards, accounts, clients, blacklist, RUN, since=EVENT)
    assert out.count() == 0


def test_fio_keeps_spaces_and_unknown_cards_stay_in_enrichment(spark):
    clients, accounts, cards, blacklist, tx = _tables(spark)
    profile = fraud.card_profile(cards, accounts, clients, RUN)
    enriched = {r.trans_id: r for r in fraud.enrich(tx, profile).collect()}
    assert enriched["T00"].fio == "clean Lee "
    assert enriched["T99"].client_id is None
    assert tx.count() == len(enriched)
    assert {r.trans_id for r in fraud.unprofiled(tx, profile).collect()} == {"T99", "T10"}
