"""Text operators on small rows, against plain versions and held-out cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import language_id, license_scan, mixing, quality_model, quality_rules, token_counts, tokens, toxicity


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_licence_phrases_and_a_notice_with_an_added_word(spark):
    notice = ("Permission is hereby granted, free of charge, to any one person obtaining a copy of this software and "
              "associated documentation files")
    texts = ["The MIT License, MIT-license or mit licenses", "GNU General Public License; Apache License", notice, "license mit"]
    found = {r.doc_id: r for r in license_scan.scan(_docs(spark, texts)).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (8, 2, 1, 3, "mit")
    assert (found[1].base_labels, found[1].first_word, found[1].last_word) == ("apache,gpl", 1, 4)
    assert (found[2].n_base, found[2].first_word, found[2].labels) == (0, None, "mit") and found[2].score < 1
    assert (found[3].labels, found[3].score) == ("", 0.0)


def test_repeated_windows_overlap_and_lines_repeat(spark):
    texts = ["a b c d a b c d x", "a a a a", "a b c", "x y\n \nx y\n\nx y #$", "é é"]
    rows = quality_rules.with_statistics(_docs(spark, texts), "text").orderBy("doc_id").collect()
    assert [r.n_repeat_words for r in rows] == [8, 4, 0, 6, 0]
    assert [r.n_dup_lines for r in rows] == [0, 0, 0, 1, 0]
    assert (rows[3].n_symbols, rows[4].word_chars, rows[4].n_words) == (2, 2, 2)


def test_a_learned_rule_singles_out_the_bad_texts(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [" ".join(word() + ("$$" if i % 3 == 0 else "") for _ in range(80)) for i in range(150)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.filter_documents(docs, labels).collect()} == {i for i in range(150) if i % 3}


def test_words_of_a_switching_text_are_labelled_by_language():
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["tre", "sku", "vno"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(2, 4))) for _ in range(n))
    model = language_id.fit([(text(lang, 60), lang) for lang in parts for _ in range(20)], sequences=300)
    texts = pa.array([text("aa", 30), text("bb", 30), text("aa", 40) + " " + text("bb", 10), "12 !", None])
    found = language_id.predict(texts, model).to_pylist()
    assert [r["lang"] for r in found] == ["aa", "bb", "aa", "und", "und"]
    assert 0.7 < found[2]["score"] < 0.9


def test_ids_equal_the_library_s_and_decode_to_the_text(spark):
    texts = ["It's  a test\n\n 42x", "", None, "naïve — Привет 你好 👍🏽", "a<|endoftext|> b", "ࡰࡱ new letters", "x   y"]
    definition = tokens.load_definition(tokens.tokenizer_path())
    library = Tokenizer.from_str(definition)
    encoded = tokens.encode_documents(_docs(spark, texts), definition)
    for row in encoded.withColumn("back", tokens.text_of(F.col("ids"), definition)).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.back == (texts[row.doc_id] or "")


def test_a_second_count_adds_only_new_texts_to_the_cache(spark, tmp_path):
    definition, cache = tokens.load_definition(tokens.tokenizer_path()), str(tmp_path / "cache")
    first = token_counts.with_token_counts(_docs(spark, ["one two", "one two", None]), definition, cache)
    assert sorted((r.n_bytes, r.n_tokens) for r in first.collect()) == [(0, 0), (7, 2), (7, 2)]
    token_counts.with_token_counts(_docs(spark, ["one two", "three"]), definition, cache).collect()
    assert spark.read.parquet(cache).count() == 3
    token_counts.with_token_counts(_docs(spark, ["three", "one two", None]), definition, cache).collect()
    assert spark.read.parquet(cache).count() == 3


def test_disguised_terms_are_found_and_excused_phrases_are_not(spark):
    model = toxicity.ToxicityModel(toxicity.Lexicon({toxicity.fold("idiot"): 4.0}),
                                   toxicity.Lexicon({toxicity.fold("idiot proof"): 1.0}), (-3.0, 2.0, 0.0))
    texts = ["you 1d10t", "you idiоt!", "an idiot proof lock", "idiotic", "", None]
    rows = toxicity.with_scores(_docs(spark, texts), model).collect()
    assert [r.score >= 0.5 for r in sorted(rows)] == [True, True, False, False, False, False]


def test_every_clear_term_and_phrase_is_kept(spark):
    letters = str.maketrans("0123456789", "abcdfghjkm")
    words = " ".join(f"q{i}q".translate(letters) for i in range(20_500))
    rows = [(f"{words} {i}", 1) for i in range(4)] + [(f"plain text {i}", 0) for i in range(100)]
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")).count() == 20_500
    matches = spark.range(3).selectExpr("0 AS toxic", "explode(sequence(1, 20500)) AS i").selectExpr(
        "toxic", "concat('w', i, ' x') AS before", "'x ' AS after")
    assert toxicity.excusing_phrases(matches).count() == 20_500


def test_scores_do_not_depend_on_how_many_terms_fit_in_memory(spark):
    rng = random.Random(5)
    insults = ["zorgle", "blafnik", "quimp", "drabbet", "snorvel", "klimpt"]
    plain = ["river", "stone", "cloud", "window", "garden", "paper", "x" * 60]
    rows = []
    for i in range(240):  # in some clean texts, "garden" or a very long word excuses each insult
        words = rng.choices(plain, k=30)
        for insult in rng.sample(insults, 3) if i % 2 else insults if i % 40 == 0 else []:
            words += [insult.upper() + "!"] if i % 2 else [("garden", "x" * 60)[i % 80 == 0], insult, "stone"]
        rows.append((f"{' '.join(words)} {i}", i % 2))
    table = spark.createDataFrame(rows, "text string, toxic int")
    found = []
    for in_memory in (1, 3, 1000):
        model = toxicity.learn(table, in_memory)
        assert (model.terms.rest is None) == (in_memory == 1000) and len(model.terms.known) <= in_memory
        assert in_memory == 1000 or model.excused.rest is not None
        scored = toxicity.with_scores(table.withColumn("id", F.col("text")), model)
        found.append({r.id: round(r.score, 9) for r in scored.collect()})
    assert found[0] == found[1] == found[2] and len(found[0]) == 240
    assert all((found[0][text] >= 0.5) == bool(toxic) for text, toxic in rows)


def test_copies_of_a_labelled_text_count_once(spark):
    docs = _docs(spark, ["copied", "copied", "copied", "other", None])
    labels = spark.createDataFrame([(0, 1), (1, 1), (2, 0), (3, 0), (4, 1)], "doc_id long, toxic int")
    found = toxicity.labelled_once(docs.union(docs), labels).collect()
    assert sorted(tuple(r) for r in found) == [("copied", 1), ("other", 0)]


def test_no_choice_of_documents_comes_nearer_to_the_budget():
    rng = random.Random(11)
    for _ in range(3000):
        counts = {rng.randint(1, 60): rng.randint(1, 4) for _ in range(rng.randint(1, 5))}
        budget = rng.randint(0, sum(size * n for size, n in counts.items()))
        sums = {0}
        for size, n in counts.items():
            sums = {words + size * k for words in sums for k in range(n + 1)}
        picked = mixing.fit_lengths(counts, budget)
        assert all(0 <= picked[size] <= n for size, n in counts.items())
        assert sum(size * n for size, n in picked.items()) == max(words for words in sums if words <= budget)


def test_a_large_budget_is_met_exactly_with_a_like_share_of_every_length():
    rng = random.Random(12)
    counts = {rng.randint(1, 20_000): rng.randint(1, 300) for _ in range(3000)}
    total = sum(size * n for size, n in counts.items())
    picked = mixing.fit_lengths(counts, total // 3)
    assert sum(size * n for size, n in picked.items()) == total // 3
    long = [size for size in counts if size > 10_000]
    assert abs(sum(picked[size] for size in long) / sum(counts[size] for size in long) - 1 / 3) < 0.01


def test_documents_without_an_id_are_taken_one_by_one(spark):
    rows = [(None, f"{i} " + "word " * 9, source) for i in range(40) for source in ("a", "b")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = found.groupBy("source_size", "target", "row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect()
    assert len(taken) == 2 and all(abs(r.n - r.target) <= 10 for r in taken)


def test_repeating_part_of_a_notice_is_not_a_notice(spark):
    notice = "You may not use this file except in compliance with the License"
    texts = ["use this file " * 4, "use this file " * 400, notice, f"{notice} {notice}", " ".join(reversed(notice.split()))]
    found = {r.doc_id: r for r in license_scan.scan(_docs(spark, texts)).collect()}
    assert [found[i].labels for i in range(5)] == ["", "", "apache", "apache", ""]
    assert found[2].score == found[3].score == 1.0


def test_base_phrases_equal_a_plain_search(spark):
    rng = random.Random(13)
    words = ["MIT", "License", "apache", "general", "public", "license", "x", "é"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_"]) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    found = {r.doc_id: r for r in license_scan.scan(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        split = re.findall(license_scan.WORD, text.lower())
        starts = [(at, t.label) for t in license_scan.PHRASES for at in range(len(split))
                  if split[at:at + len(t.words.split())] == t.words.split()]
        places = [at for at, _ in starts]
        assert (found[i].n_words, found[i].n_base) == (len(split), len(starts))
        assert (found[i].first_word, found[i].last_word) == (min(places, default=None), max(places, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in starts}))


def test_repeated_words_equal_a_plain_count(spark):
    rng = random.Random(14)
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(0, 90))) for _ in range(80)]
    for row in quality_rules.with_statistics(_docs(spark, texts), "text").collect():
        words = texts[row.doc_id].split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        assert row.n_repeat_words == len(inside)


def test_lengths_fit_the_budget_as_well_as_any_choice():
    for counts, budget in product(({3: 2, 5: 3, 11: 1}, {4: 5}, {0: 3, 7: 2}), range(0, 32)):
        sizes = [size for size, n in counts.items() for _ in range(n)]
        budget = min(budget, sum(sizes))
        picked = mixing.fit_lengths(counts, budget)
        assert all(0 <= picked[size] <= n for size, n in counts.items())
        assert sum(size * n for size, n in picked.items()) <= budget
    assert sum(s * n for s, n in mixing.fit_lengths({3: 20, 5: 20}, 77).items()) == 77


def test_targets_are_capped_and_their_excess_shared_again():
    found = mixing.targets({"a": 10, "b": 100, None: 100})
    assert found["a"] == 20 and round(sum(found.values())) == 315 and found[None] == 2 * found["b"]


def test_agreeing_heuristics_decide_against_a_lone_one():
    digits = [3 ** i for i in range(len(quality_model.HEURISTICS))]
    good, bad = 2 * sum(digits), 2 * sum(digits) - digits[2] - digits[6]
    found = quality_model.estimate({good: 900, bad: 100})
    assert found[good] > 0.9 and found[bad] < 0.1


def test_a_round_trip_gives_the_library_s_ids_and_the_text_back(spark):
    texts = ["It's  a test\n\n 42x", "", None, "naïve 👍🏽", "many words " * 500, "a<|endoftext|> b"]
    definition = tokens.load_definition(tokens.tokenizer_path())
    library = Tokenizer.from_str(definition)
    rows = _docs(spark, texts).select("doc_id", tokens.round_trip(F.col("text"), definition).alias("found"))
    for number, found in rows.collect():
        ids = library.encode(texts[number] or "", add_special_tokens=False).ids
        assert found.n_tokens == len(ids)
        assert found.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert found.decoded_sha256 == hashlib.sha256((texts[number] or "").encode()).hexdigest()
