"""Licence notices in texts, found by diagonal voting.

Every word k-gram of a text is joined to the places where licence templates have
it. A quoted notice puts its matches on one diagonal (text position minus template
position); a word added or left out moves the rest to a neighbouring diagonal.
Votes are counted per diagonal, neighbouring diagonals are merged, and a span is
reported once enough of its template stands in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import read, written

# Words are runs of digits, letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 2


@dataclass(frozen=True)
class Template:
    """Words of a licence notice. ``exact`` ones count only where all their words stand consecutively."""
    label: str
    words: str
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
)
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc-by-nc", "licensed under cc by nc", exact=True),
    Template("cc-by-sa", "licensed under cc by sa", exact=True),
)
#: Share of a notice's k-grams that a span must hold.
MIN_COVERAGE = 0.7
#: Words that may be added or left out between two merged diagonals.
MAX_SHIFT = 3
# The most template places that a run of diagonals (``parts``) matches in text order, each place once: going through the
# matches by text position, ``best`` keeps the longest such chain that ends at each place. Matches at one position
# come with the last place first, so they never follow each other.
IN_ORDER = """
    aggregate(
        array_sort(flatten(transform(parts, d -> transform(d.places, p -> struct(d.diagonal + p AS at, -p AS back))))),
        array_repeat(0, grams),
        (best, m) -> transform(best, (n, i) -> if(i = -m.back, greatest(n, 1 + array_max(concat(array(0), slice(best, 1, i)))), n)),
        best -> array_max(best))"""


def _template_grams(spark: SparkSession, templates: tuple[Template, ...], k: int) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        words = template.words.split()
        if len(words) < k:
            raise ValueError(f"a template needs {k} words: {template.words!r}")
        rows += [(number, at, words[at:at + k], len(words) - k + 1) for at in range(len(words) - k + 1)]
    grams = spark.createDataFrame(rows, "template int, place int, gram array<string>, grams int")
    parts = [F.col("gram")[i].alias(f"w{i}") for i in range(k)]
    return grams.select("template", "place", "grams", *parts).withColumn("hash", F.xxhash64(*(f"w{i}" for i in range(k))))


def _votes(docs: DataFrame, templates: tuple[Template, ...], id_col: str, text_col: str, k: int) -> DataFrame:
    """Votes by text, template and diagonal, and for each text one row without a template that has its last position."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text_col, F.lit(""))), F.lit(WORD), F.lit(0))
    split = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), words.alias("words"))
    following = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(k)]
    zipped = split.select("id", "row", F.arrays_zip(*following).alias("grams"))
    each = zipped.select("id", "row", F.posexplode_outer("grams").alias("at", "gram"))
    hashed = each.select("id", "row", "at", "gram.*") \
        .withColumn("hash", F.xxhash64(*(f"w{i}" for i in range(k))))
    # The templates are a fixed list of a few hundred k-grams, so broadcasting them is safe at any corpus size.
    # The words are joined beside their hash: a vote is a true match, not a collision.
    grams = F.broadcast(_template_grams(docs.sparkSession, templates, k))
    matched = hashed.join(grams, ["hash", *(f"w{i}" for i in range(k))], "left")
    return matched.groupBy("id", "row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("place").alias("votes"), F.collect_list("place").alias("places"), F.max("grams").alias("grams"),
        F.max("at").alias("last"))


def _spans(votes: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Verified spans: (id, row, template, start, coverage)."""
    exact = F.col("template").isin([i for i, t in enumerate(templates) if t.exact])
    by_text = Window.partitionBy("row", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(by_text)
    runs = (votes.filter(F.col("template").isNotNull())
            .withColumn("opens", F.when(exact | step.isNull() | (step > MAX_SHIFT), 1).otherwise(0))
            .withColumn("run", F.sum("opens").over(by_text.rowsBetween(Window.unboundedPreceding, 0))))
    merged = runs.groupBy("id", "row", "template", "run").agg(
        F.min("diagonal").alias("start"), F.sum("votes").alias("votes"), F.max("grams").alias("grams"),
        F.collect_list(F.when(~exact, F.struct("diagonal", "places"))).alias("parts"))
    # Only runs with enough votes are verified. An exact template has one diagonal, where votes can't repeat a place.
    matched = F.when(exact | (F.col("votes") < MIN_COVERAGE * F.col("grams")), F.col("votes")).otherwise(F.expr(IN_ORDER))
    coverage = matched / F.col("grams")
    needed = F.when(exact, 1.0).otherwise(MIN_COVERAGE)
    return merged.withColumn("coverage", coverage).filter(F.col("coverage") >= needed) \
        .select("id", "row", "template", F.greatest("start", F.lit(0)).cast("long").alias("start"), "coverage")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(labels)), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple[Template, ...] = PHRASES,
         notices: tuple[Template, ...] = NOTICES, k: int = GRAM_WORDS) -> DataFrame:
    """Licences of every row of ``docs``, one result per row, repeated rows included.

    n_base counts the places of the exact ``phrases``, first_word and last_word are
    their smallest and largest start (null without one), and base_labels their
    labels. labels adds those of the ``notices``; score is the largest share of a
    template that stands in the text. A null text is an empty one.
    """
    templates = (*phrases, *notices)
    votes = written(_votes(docs, templates, id_col, text_col, k), "licence-votes")
    label = F.element_at(F.array(*(F.lit(t.label) for t in templates)), F.col("template") + 1)
    base = F.col("template") < len(phrases)
    sizes = votes.select("id", "row", F.lit(None).cast("int").alias("template"), F.lit(None).cast("long").alias("start"),
                         F.lit(0.0).alias("coverage"), (F.col("last") + 1).cast("long").alias("n"))
    spans = _spans(votes, templates).withColumn("n", F.lit(0).cast("long"))
    found = sizes.unionByName(spans).groupBy("id", "row").agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        _joined(F.when(base, label)).alias("base_labels"), _joined(label).alias("labels"),
        F.max("coverage").alias("score"))
    return found.drop("row").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan(read(spark, tables_dir, "documents"))
