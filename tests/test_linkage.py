"""People listed twice among made-up clients, with families that share a phone and a name."""

from __future__ import annotations

import random
from datetime import date, timedelta

from ledgerline.operators.linkage import same_people

SCHEMA = "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, phone string"


def test_planted_doubles_are_paired_and_relatives_are_not(spark):
    rng = random.Random(4)
    name = lambda: "".join(rng.choices("abdeiklmnorstuv", k=rng.randint(4, 9)))
    lasts, firsts = [name() for _ in range(120)], [name() for _ in range(40)]
    people = [(f"{i:04}", rng.choice(lasts), rng.choice(firsts), rng.choice([None, " ", name()]),
               date(1950, 1, 1) + timedelta(days=rng.randint(0, 20_000)), f"{rng.randint(10**9, 10**10 - 1)}", f"+{rng.randint(10**8, 10**9)}") for i in range(600)]
    relatives = [(f"r{p[0]}", p[1], rng.choice(firsts), None, date(1950, 1, 1) + timedelta(days=rng.randint(0, 20_000)),
                  f"{rng.randint(10**9, 10**10 - 1)}", p[6]) for p in people[:40]]
    doubles = []
    for i, (client, last, first, middle, born, passport, phone) in enumerate(people[100:160]):
        slip = last[:2] + last[3:]
        doubles.append([(f"x{client}", slip, first, middle, born, passport, None), (f"x{client}", last, first, None, born + timedelta(days=1), None, phone),
                        (f"x{client}", last, first, middle, born, passport[:-1] + "x", phone)][i % 3])
    odd = [(None, *people[0][1:]), people[0], ("none", None, None, None, None, None, None), ("none2", "", " ", None, None, None, None)]
    found = same_people(spark.createDataFrame(people + relatives + doubles + odd, SCHEMA)).collect()
    pairs = {(r.client_a, r.client_b) for r in found}
    planted = {(d[0][1:], d[0]) for d in doubles}
    assert len(pairs) == len(found) and all(0.5 <= r.score <= 1 for r in found)
    assert len(pairs & planted) >= 0.95 * len(planted) and len(pairs - planted) <= 0.05 * len(pairs)


def test_few_and_no_clients(spark):
    one = ("1", "a", "b", None, date(2000, 1, 1), "9", "+1")
    assert same_people(spark.createDataFrame([one], SCHEMA)).count() == 0
    assert same_people(spark.createDataFrame([], SCHEMA)).count() == 0
