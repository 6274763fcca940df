"""Fixed patterns against plain regular expressions, and the field on forms that the patterns miss. All data are made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d))
    return total % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    tests = (lambda m: True, lambda m: all(int(p) <= 255 for p in m.group().split(".")),
             lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15)
    return [(kind, *m.span()) for kind, (pattern, ok) in enumerate(zip((EMAIL, IP, CARD, PHONE), tests, strict=True))
            for m in re.finditer(pattern, text) if ok(m)]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111-1111", "+1 (212) 555-0199", "+", "1.2.3.4", "300.1.1.1", ".", "..", "@", "a.b@c", ".d", "é", " ", "-", "007", "5", "(", "x_%", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert personal_data.patterns(text) == _plain(text), text


def test_long_runs_take_no_longer_per_character():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "@a" * 150_000, "+1(" * 100_000):
        assert len(personal_data.patterns(text)) < 40_000


def _examples():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeiourstln", k=rng.randint(2, 8)))
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    windows = []
    for i in range(500):
        text = [f"{word()}.{number(2)}@mail{number(1)}.{word()}.com", ".".join(str(rng.randint(1, 255)) for _ in range(4)),
                next(n for n in iter(lambda: "4" + number(15), None) if _luhn(n)), f"+1 ({number(3)}) 555-{number(4)}",
                next(n for n in iter(lambda: number(16), None) if not _luhn(n))][i % 5]
        before = f"{word()} {word()} "
        windows.append((f"{before}{text} {word()} {word()}", [(i % 5, len(before), len(before) + len(text))] if i % 5 < 4 else []))
    return windows


@pytest.fixture(scope="module")
def weights():
    return personal_data.learn(_examples())


def test_forms_that_the_patterns_miss_are_added_and_plain_numbers_are_not(spark, weights):
    texts = ["ring (212) 555-0199 or 212-555-0143", "card 4111.1111.1111.1111 here", "ann.lee at mail dot example dot com", "order 1234567890123456 and 98079157628",
             "+1 (212) 555-0199 10.0.0.1", None, "", "é +1 (212) 555-0199"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", personal_data.personal_data(F.col("text"), weights).alias("found")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.base) for s in r.found] for r in rows}
    assert found[0] == [("phone", "(212) 555-0199", False), ("phone", "212-555-0143", False)]
    assert found[1] == [("card", "4111.1111.1111.1111", False)]
    assert found[2] == [("email", "ann.lee at mail dot example dot com", False)]
    assert ("ip", "10.0.0.1", True) in found[4] and ("phone", "+1 (212) 555-0199", False) in found[4]
    assert found[3] == found[5] == found[6] == [] and found[7] == [("phone", "+1 (212) 555-0199", True)]


def test_probabilities_and_the_best_cut_equal_a_sum_over_all_cuts():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(1 << personal_data.FEATURE_BITS, len(personal_data.KINDS)))
    lattice = personal_data.Lattice("a 123-456 b@c 78")
    scores = weights[lattice.features].sum(axis=1)
    total, expected, best = 0.0, np.zeros_like(scores), (0.0, ())
    for size in range(4):
        for chosen in combinations(range(len(lattice.spans)), size):
            spans = sorted(lattice.spans[n] for n in chosen)
            if any(a[1] > b[0] for a, b in zip(spans, spans[1:], strict=False)):
                continue
            weight = np.prod([np.exp(scores[n]).sum() for n in chosen])
            total += weight
            for n in chosen:
                expected[n] += weight * np.exp(scores[n]) / np.exp(scores[n]).sum()
            best = max(best, (float(sum(scores[n].max() for n in chosen)), tuple(sorted(chosen))))
    assert sorted(number for _, number, _ in lattice.best(weights)) == list(best[1])
    np.testing.assert_allclose(lattice.probabilities(weights), expected / total, rtol=0.02, atol=0.02)


def test_learning_from_documents_and_from_none(spark):
    texts = [text for text, _ in _examples()] + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert personal_data.fit_on(docs).any()
    assert personal_data.fit_on(docs.filter("doc_id > 499")) is None
    assert personal_data.fit_on(docs.limit(0)) is None
