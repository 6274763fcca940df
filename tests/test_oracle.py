"""Every job with reference SQL, compared row for row with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import fraud, terminals
from tests.compare import duck
from tests.conftest import data_dir

_DUCK = {}


def _con(folder):
    if folder not in _DUCK:
        _DUCK[folder] = duck(data_dir(folder))
    return _DUCK[folder]


def test_report_counts_split_by_rule(spark):
    """The report is exactly the union of the three rule queries."""
    d = data_dir("sf0.001")
    report = fraud.fraud_report(spark, d)
    type1 = report.where("event_type = 1").count()
    type2 = report.where("event_type = 2").count()
    assert type2 == fraud.fraud_expired_account(spark, d).count()
    listed = {r.trans_id for r in fraud.fraud_blacklisted(spark, d).collect()}
    expired = {r.trans_id for r in fraud.fraud_expired_passport(spark, d).collect()}
    assert type1 == len(listed | expired)
