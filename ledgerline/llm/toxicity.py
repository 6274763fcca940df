"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts and digits that stand
for letters become the letters they imitate. The lexicon, its weights and the
phrases that excuse a term are learned from labelled documents; a text's score
sets the weight of what it matches against its length.

The heaviest terms and phrases are held in memory. However many more there are,
they stay in a table: a filter of fixed size tells which words of a text may be
among them, and a join decides.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import byte_slices, hash_split, read, written

# Letters of other scripts that look like Latin ones, beside what they imitate.
_LOOK_ALIKE = ("аеорсухіјѕԁһԛԝкмтвн" "αερτυοικνχ", "aeopcyxijsdhqwkmtbh" "aeptuoiknx")
# Digits that stand for letters. As 1 stands for both i and l, l is folded to i as well.
_DIGITS = ("013457l", "oieasti")
FOLDED = str.maketrans(_LOOK_ALIKE[0] + _DIGITS[0], _LOOK_ALIKE[1] + _DIGITS[1])

MIN_TERM_DOCS = 3
MIN_LOG_ODDS = 1.5
#: Labelled documents that the weights of the score are fitted on, about; only their counts and lengths are gathered.
CALIBRATION_ROWS = 50_000
SLICE_BYTES = 16 << 20
#: Terms, and as many excusing phrases, that a task holds in memory.
IN_MEMORY = 20_000
#: Bits of the filter in front of the terms or phrases that are not held in memory.
FILTER_BITS = 1 << 23
_BITMAP_BITS = 1 << 15  # what one row of Spark's bitmap aggregate covers

_RUN, _WORD = re.compile(r"[^\W_]+"), re.compile(r"\S+")
FOUND = "words bigint, weight double, open array<struct<term string, weight double, before string, after string>>"


def fold(text: str) -> str:
    return text.lower().translate(FOLDED)


def _bare(word: str) -> str:
    """A folded word without the signs around it."""
    if word.isalpha():
        return word
    start, end = 0, len(word)
    while start < end and not word[start].isalpha():
        start += 1
    while end > start and not word[end - 1].isalpha():
        end -= 1
    return word[start:end]


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries: the heaviest in memory, the others in the table ``rest`` (entry, weight) behind the filter ``bits``."""
    known: dict[str, float]
    rest: DataFrame | None = None
    bits: bytes = b""


def lexicon(entries: DataFrame, in_memory: int = IN_MEMORY) -> Lexicon:
    """All rows of ``entries`` (entry, weight), of which at most ``in_memory`` reach the driver."""
    entries = written(entries.select("entry", "weight"), "toxicity-lexicon")
    known = entries.orderBy(F.desc("weight"), "entry").limit(in_memory).collect()
    if len(known) < in_memory:
        return Lexicon(dict(map(tuple, known)))
    last = known[-1]
    rest = entries.filter((F.col("weight") < last["weight"]) | ((F.col("weight") == last["weight"]) & (F.col("entry") > last["entry"])))
    bit = F.crc32(F.col("entry").cast("binary")) % FILTER_BITS
    maps = rest.groupBy(F.floor(bit / _BITMAP_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % _BITMAP_BITS).alias("map")).collect()
    bits = bytearray(FILTER_BITS // 8)
    for part, found in maps:
        bits[part * _BITMAP_BITS // 8:(part + 1) * _BITMAP_BITS // 8] = found
    return Lexicon(dict(map(tuple, known)), rest, bytes(bits)) if maps else Lexicon(dict(map(tuple, known)))


def _may_hold(bits: bytes, entry: str) -> bool:
    """Whether the table behind the filter may have the entry."""
    bit = zlib.crc32(entry.encode("utf-8", "replace")) % FILTER_BITS
    return bool(bits) and bool(bits[bit >> 3] >> (bit & 7) & 1)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms with weights, the phrases that excuse a term, and the curve from matched weight to score."""
    terms: Lexicon
    excused: Lexicon
    curve: tuple[float, float, float]


def _automaton(terms: dict[str, float]) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, term)
    if not terms:
        return None
    found.make_automaton()
    return found


def _last_word(text: str, end: int) -> str:
    """The last word before ``end``, whole however long it is."""
    while end and text[end - 1].isspace():
        end -= 1
    start = end
    while start and not text[start - 1].isspace():
        start -= 1
    return _bare(text[start:end])


def _next_word(text: str, start: int) -> str:
    """The first word from ``start`` on, whole however long it is."""
    found = text[start:start + 40].split(None, 1)
    if len(found) < 2:  # the word may go on
        found = _WORD.search(text, start)
        return _bare(found.group()) if found else ""
    return _bare(found[0])


def _places(text: str, automaton: ahocorasick.Automaton | None, known: dict[str, float],
            bits: bytes) -> Iterator[tuple[str, int, int]]:
    """(term, start, end) of each whole word of a folded text that is a term in memory or may be one of the others."""
    for last, term in automaton.iter(text) if automaton else ():
        start, end = last - len(term) + 1, last + 1
        if not ((start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum())):
            yield term, start, end
    for run in _RUN.finditer(text) if bits else ():
        if run.group() not in known and _may_hold(bits, run.group()):
            yield run.group(), run.start(), run.end()


def _measured(text: Column, terms: Lexicon, excused: Lexicon | None) -> Column:
    """For each text its number of words, the weight of its matches, and the matches that a join has to decide.

    Without ``excused`` every match is left open.
    """
    known, bits, every = terms.known, terms.bits, excused is None
    phrases, phrase_bits = (excused.known, excused.bits) if excused else ({}, b"")

    def measure(text: str, automaton: ahocorasick.Automaton | None) -> dict:
        sure, unsure = [], []
        for term, start, end in _places(text, automaton, known, bits):
            around = [f"{_last_word(text, start)} {term}", f"{term} {_next_word(text, end)}"]
            if around[0] in phrases or around[1] in phrases:
                continue
            if every or term not in known or any(_may_hold(phrase_bits, phrase) for phrase in around):
                unsure.append({"term": term, "weight": known.get(term), "before": around[0], "after": around[1]})
            else:
                sure.append(known[term])
        return {"words": text.count(" ") + text.count("\n") + 1, "weight": math.fsum(sure), "open": unsure}

    kind = pa.struct([("words", pa.int64()), ("weight", pa.float64()), ("open", pa.list_(pa.struct(
        [("term", pa.string()), ("weight", pa.float64()), ("before", pa.string()), ("after", pa.string())])))])

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        automaton = _automaton(known)
        return pa.array([measure(fold(t.as_py() or ""), automaton) for t in texts], type=kind)
    return found(text)


def _confirmed(matches: DataFrame, terms: Lexicon) -> DataFrame:
    """``matches`` whose term is in the lexicon, each with its weight."""
    if terms.rest is None:
        return matches
    rest = terms.rest.select(F.col("entry").alias("term"), F.col("weight").alias("_weight"))
    return matches.join(rest, "term", "left").withColumn("weight", F.coalesce("weight", "_weight")) \
        .drop("_weight").filter("weight is not null")


def _weighed(rows: DataFrame, terms: Lexicon, excused: Lexicon) -> DataFrame:
    """``rows`` with words and weight in place of their column ``text``."""
    kept = [c for c in rows.columns if c != "text"]
    found = rows.select(*kept, _measured(F.col("text"), terms, excused).alias("found")).select(*kept, "found.*")
    if terms.rest is None and excused.rest is None:
        return found.drop("open")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "toxicity-matches")
    left = _confirmed(found.select("row", F.explode("open").alias("match")).select("row", "match.*"), terms)
    for side in ("before", "after") if excused.rest is not None else ():
        left = left.join(excused.rest.select(F.col("entry").alias(side)), side, "left_anti")
    more = left.groupBy("row").agg(F.sum("weight").alias("more"))
    return found.join(more, "row", "left").select(*kept, "words", (F.col("weight") + F.coalesce("more", F.lit(0.0))).alias("weight"))


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of (text, toxic): in how many toxic and other documents each folded word stands."""
    for batch in batches:
        texts, toxic = pc.fill_null(batch.column(0), ""), np.asarray(batch.column(1)) == 1
        for start, size in byte_slices(texts, SLICE_BYTES):
            split = pc.split_pattern_regex(texts.slice(start, size), r"[^\pL\pN]+")
            coded = pc.list_flatten(split).dictionary_encode()
            doc, code = np.asarray(pc.list_parent_indices(split)), np.asarray(coded.indices)
            folded = [fold(word) for word in coded.dictionary.to_pylist()]
            names, merged = np.unique(np.array(folded, dtype=object), return_inverse=True)
            pairs = np.unique(doc.astype(np.int64) * len(names) + merged[code])
            bad, code = toxic[start:start + size][pairs // len(names)], pairs % len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, type=pa.string()), pa.array(np.bincount(code[bad], minlength=len(names))),
                 pa.array(np.bincount(code[~bad], minlength=len(names)))], names=["word", "bad", "fine"])


def learn_terms(labelled: DataFrame) -> DataFrame:
    """(entry, weight) of words that stand in toxic documents far more often than in others, over all rows of (text, toxic)."""
    totals = labelled.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    words = labelled.mapInArrow(_word_labels, "word string, bad bigint, fine bigint") \
        .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
    odds = F.log((F.col("bad") + 0.5) / (totals[0] + 1)) - F.log((F.col("fine") + 0.5) / (totals[1] + 1))
    # One standard error is taken off, so a rare word needs clearer evidence than a frequent one.
    sure = odds - F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("fine") + 0.5))
    return (words.filter((F.length("word") > 2) & (F.col("bad") >= MIN_TERM_DOCS))
            .select(F.col("word").alias("entry"), sure.alias("weight")).filter(F.col("weight") >= MIN_LOG_ODDS))


def excusing_phrases(matches: DataFrame) -> DataFrame:
    """(entry, weight) of phrases around a term that stand in other documents at least three times as often as in toxic ones.

    ``matches`` has toxic, before and after for each match of a term.
    """
    each = matches.select("toxic", F.explode(F.array("before", "after")).alias("entry")) \
        .filter(~F.col("entry").startswith(" ") & ~F.col("entry").endswith(" "))  # a text's first or last word has one neighbour
    counts = each.groupBy("entry").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("fine"))
    kept = counts.filter((F.col("fine") >= MIN_TERM_DOCS) & (F.col("fine") >= 3 * F.col("bad")))
    return kept.select("entry", F.col("fine").cast("double").alias("weight"))


def _fit_curve(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge that keeps separable data finite."""
    if not len(toxic) or toxic.min() == toxic.max():
        return (-2.0, 1.0, 0.0)
    seen = np.stack([np.ones(len(toxic)), np.log1p(100 * weight / np.maximum(words, 1)), np.log1p(weight)], axis=1)
    curve = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(seen @ curve, -30, 30)))
        slope = seen.T @ (toxic - p) - 0.1 * curve
        curve += np.linalg.solve((seen * (p * (1 - p) + 1e-9)[:, None]).T @ seen + 0.1 * np.eye(3), slope)
    return tuple(curve.tolist())


def learn(labelled: DataFrame, in_memory: int = IN_MEMORY) -> ToxicityModel:
    """Learn from rows of ``text`` and ``toxic`` (1 or 0). Every clear term and phrase counts, whatever ``in_memory`` is."""
    labelled = labelled.filter(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
    terms = lexicon(learn_terms(labelled), in_memory)
    matches = labelled.select("toxic", F.explode(_measured(F.col("text"), terms, None)["open"]).alias("match"))
    excused = lexicon(excusing_phrases(_confirmed(matches.select("toxic", "match.*"), terms)), in_memory)
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * CALIBRATION_ROWS / max(1, labelled.count())
    sample = _weighed(labelled.filter(part), terms, excused).select("weight", "words", "toxic").collect()
    return ToxicityModel(terms, excused, _fit_curve(*np.array(sample, dtype=float).reshape(-1, 3).T))


def with_scores(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """``rows`` with ``score``, the toxicity between 0 and 1, in place of their column ``text``.

    A null or empty text is scored as one without a match. Repeated rows each get their score.
    """
    ratio = F.log1p(100 * F.col("weight") / F.greatest("words", F.lit(1)))
    start, dense, much = map(F.lit, model.curve)
    found = _weighed(rows, model.terms, model.excused)
    return found.withColumn("score", 1 / (1 + F.exp(-(start + dense * ratio + much * F.log1p("weight"))))).drop("words", "weight")


def labelled_once(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of every distinct labelled text; where its copies are labelled differently, most of them decide.

    Copies would make chance words of one toxic text look like evidence from many.
    """
    docs = docs.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("digest"))
    known = docs.select("doc_id", "digest").join(labels.filter(F.col("toxic").isin(0, 1)), "doc_id")
    one = written(known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")),
                  "labelled-texts")
    same = ["doc_id", "digest"]
    # Learning reads the texts several times; they are shuffled only once.
    return written(docs.join(one.hint("merge"), same).dropDuplicates(same).select("text", "toxic"), "learned-texts")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Repeated documents each get a row; an empty table gives none.
    """
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    known = labels.filter(~hash_split("doc_id", 5, 0)).select("doc_id", "toxic")
    model = learn(labelled_once(docs, known))
    found = with_scores(docs.select("doc_id", hash_split("doc_id", 5, 0).alias("held_out"), "text"), model)
    return found.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
