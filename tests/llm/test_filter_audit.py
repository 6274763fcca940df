"""The term matrix against plain counting, and the filter audit against running every order. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from ledgerline.llm import filter_audit
from ledgerline.llm.term_matrix import row_sums, term_matrix


def test_the_matrix_holds_every_word_under_one_number(spark):
    texts = ["a b a\x85c", None, "", " \n", "b  B\tb a", "Ä a " * 40, "a b a\x85c"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string").repartition(3)
    matrix, dictionary = term_matrix(docs, shard_bytes=12, buckets=3)
    word = {r.term: r.word for r in dictionary.collect()}
    assert len(word) == len(set(word.values()))
    for r in matrix.collect():
        found = {word[term]: n for term, n in zip(r.terms, r.counts, strict=True)}
        assert found == Counter(re.findall(r"[^\x20\x09-\x0D]+", texts[r.row.doc_id] or ""))
    sums = {r.doc_id: (r.shard, r.n_words, r.n_distinct) for r in row_sums(matrix).collect()}
    assert sums == {0: ("x", 3, 3), 1: ("x", 0, 0), 2: ("x", 0, 0), 3: ("x", 0, 0), 4: ("x", 4, 3), 5: ("x", 80, 2), 6: ("x", 3, 3)}


def _failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             bool(re.search(r"[#$%&*|]", text)), text in earlier)
    return {letter for letter, failed in zip("ABCDE", tests, strict=True) if failed}


def test_every_order_of_the_filters_by_running_it(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = rng.choices([f"w{n}" for n in range(rng.choice([20, 900]))], k=rng.choice([0, 50, 199, 200, 260]))
        text = " ".join(words) + rng.choice(["", "", " $5", " " + "LOUD " * 9])
        rows.append((i, rng.choice([text, text, "copied " * 210, None]), rng.choice(["a", "b", None, ""])))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 60, 2)] + [(None, 1, 1), (900, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    rated = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counted = filter_audit.failed_filters(docs, rated)
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(counted).collect()}

    quality, toxic = {i: q for i, q, _ in labels}, {i: t for i, _, t in labels}
    seen, documents = set(), []
    for i, text, source in rows:
        documents.append((source or "", _failed(text or "", seen), quality.get(i) == 1, toxic.get(i) == 1))
        seen.add(text or "")
    expected, removed_ever = {}, Counter()
    for part in {d[0] for d in documents}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [d for d in documents if d[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[1]]
                redundant = sum(letter in d[1] for d in gone)
                left = [d for d in left if letter not in d[1]]
                gone += removed
                alone = sum(d[0] == part and d[1] == {letter} for d in documents)
                expected[part, order, step] = (len(left), len(removed), redundant, alone, sum(d[2] for d in removed), sum(d[3] for d in removed))
                removed_ever[part, letter] += len(removed)
    assert found == {(part, order, step): (*counts, removed_ever[part, order[step - 1]])
                     for (part, order, step), counts in expected.items()}


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string, source string, n long, part string, fails long"
    rows = [(None, "one", "s", 1, "p", 1), (3, "one", "s", 1, "p", 1), (3, "one", "s", 1, "p", 1), (None, None, "s", 1, "p", 1)]
    labels = spark.createDataFrame([(3, 0, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    counted = filter_audit.failed_filters(spark.createDataFrame(rows, schema), labels)
    copies = filter_audit.audit(counted).filter("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r.part, r.kept, r.removed, r.good_lost, r.toxic_lost) for r in copies] == [("s", 2, 2, 1, 1)]
    empty = filter_audit.failed_filters(spark.createDataFrame([], schema), labels)
    assert filter_audit.audit(empty).count() == 0
