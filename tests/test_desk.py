"""Operators of the fraud desk on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.operators import card_reach, compromise, near_numbers, rings


def _one_slip(a, b):
    """Every text that one slip makes of ``a`` is written out; for a replacement, ``b`` gives the character."""
    lacking = {a[:i] + a[i + 1:] for i in range(len(a))}
    swapped = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    replaced = {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in set(b)}
    return a != b and (b in lacking | swapped | replaced or a in {b[:i] + b[i + 1:] for i in range(len(b))})


def test_numbers_one_slip_apart_are_all_found_and_no_others(spark):
    rng = random.Random(2)
    left = sorted({"".join(rng.choices("12 я", k=rng.randint(1, 6))) for _ in range(150)}) + ["", " ", None, "7", "12", "12"]
    right = sorted({"".join(rng.choices("12 яЯ", k=rng.randint(1, 6))) for _ in range(150)}) + ["  ", None]
    frames = [spark.createDataFrame([(text,) for text in texts], f"{name} string") for texts, name in ((left, "mine"), (right, "listed"))]
    found = [tuple(r) for r in near_numbers.near_numbers(*frames, "mine", "listed").collect()]
    usable = [{text for text in texts if text and text.strip(" ")} for texts in (left, right)]
    assert sorted(found) == sorted((a, b) for a in usable[0] for b in usable[1] if _one_slip(a, b))


def test_a_terminal_where_cards_were_copied_ranks_first(spark):
    rows = [("planted", f"c{i}") for i in range(40)] + [(f"t{i % 7}", f"c{i}") for i in range(700)] + [("rare", "c1"), (None, "c2")]
    used = spark.createDataFrame(rows + rows[:200], "terminal string, card_num string")
    flagged = spark.createDataFrame([(f"c{i}",) for i in range(30)], "card_num string")
    found = {r.terminal: r for r in compromise.compromised_terminals(used, flagged).collect()}
    assert max(found.values(), key=lambda r: r.score).terminal == "planted"
    assert (found["planted"].cards, found["planted"].flagged_cards) == (40, 30) and found["rare"].flagged_cards == 1
    assert all(r.score is None for r in compromise.compromised_terminals(used, flagged.limit(0)).collect())
    assert compromise.compromised_terminals(used.limit(0), flagged).count() == 0


def test_long_chains_and_widely_shared_values_make_one_ring_each(spark):
    chain = [(f"a{i:03}", f"+{i // 2}", f"p{(i + 1) // 2}") for i in range(90)]
    hub = [(f"b{i:03}", "+shared", None) for i in range(300)] + [("z1", " ", ""), ("z2", " ", ""), ("z3", None, "own")]
    clients = spark.createDataFrame(chain + hub + hub[:5], "client_id string, phone string, passport_num string")
    accounts = spark.createDataFrame([("1", "z3"), ("1", "b000"), ("2", "z1"), ("2", "gone"), (None, "z1"), (None, "z2")], "account_num string, client string")
    found = {r.client_id: (r.ring_id, r.ring_size) for r in rings.holder_rings(clients, accounts).collect()}
    assert found == {**{c: ("a000", 90) for c, *_ in chain}, **{c: ("b000", 301) for c, *_ in hub if c[0] == "b"}, "z3": ("b000", 301)}
    assert rings.holder_rings(clients.limit(0), accounts).count() == 0


def test_cards_in_a_span_are_counted_once_within_the_error(spark):
    first, rng = datetime(2024, 1, 1), random.Random(1)
    rows = [(rng.choice(["A", None]), first + timedelta(days=rng.choice([0, 1, 5, 9, 40])), f"c{rng.randint(1, 4000)}") for _ in range(20_000)]
    placed = spark.createDataFrame(rows, "terminal_city string, trans_date timestamp_ntz, card_num string")
    seen = defaultdict(set)
    for city, at, card in rows:
        seen[city, at.date()].add(card)
    found = card_reach.reach(card_reach.daily_summaries(placed)).collect()
    assert len(found) == 3 * len(seen)
    for r in found:
        exact = set().union(*(cards for (city, day), cards in seen.items()
                              if city == r.terminal_city and 0 <= (r.last_day - day).days < r.days))
        assert abs(r.cards - len(exact)) <= 0.05 * len(exact) + 1
    assert card_reach.reach(card_reach.daily_summaries(placed.where(F.lit(False)))).count() == 0
