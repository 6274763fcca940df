"""The JDBC extract's SQL, evaluated by Spark SQL over a small table of keys."""

from __future__ import annotations

from datetime import datetime

from ledgerline.sources.jdbc import changed_since_sql, key_range_predicates


def test_key_ranges_cover_every_key_once(spark):
    keys = ["00000000001", "00000000099", "00000500000", "00000999999", "1", "O'Brien", None, ""]
    df = spark.createDataFrame([(k,) for k in keys], "client_id string")
    preds = key_range_predicates("client_id", ["00000500000", "00000000100", "00000500000", "O'"])
    hits = {}
    for p in preds:
        for r in df.where(p).collect():
            hits.setdefault(r.client_id, []).append(p)
    assert sorted(hits, key=str) == sorted(keys, key=str)
    assert all(len(v) == 1 for v in hits.values())


def test_changed_since_filter_matches_the_mark_rule(spark):
    rows = [("a", datetime(2024, 3, 3, 15, 0, 0, 1), None), ("b", datetime(2024, 3, 3, 15), None),
            ("c", None, datetime(2024, 3, 4)), ("d", None, None), ("e", datetime(2024, 1, 1), datetime(2024, 3, 4))]
    df = spark.createDataFrame(rows, "k string, update_dt timestamp_ntz, create_dt timestamp_ntz")
    got = sorted(r.k for r in df.where(changed_since_sql(datetime(2024, 3, 3, 15))).collect())
    assert got == ["a", "c"]
    assert df.where(changed_since_sql(None)).count() == len(rows)
