"""A quality classifier trained without hand-made labels.

Several heuristics each call a document good, bad or nothing. Expectation
maximisation estimates from their agreements how far each can be trusted, and so how
likely a document is good. These probabilities then train a linear scorer over
hashed word features, which also judges texts that no heuristic has an opinion on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import byte_slices, read, string_bytes

BUCKETS = 1 << 16
SLICE_BYTES = 8 << 20
#: Documents that the linear scorer is trained on; the votes behind its labels come from all documents.
TRAINING_DOCS = 3000

# Each heuristic looks at one measure: (name, bad from, good up to). Values between have no vote.
HEURISTICS = (
    ("symbol_share", 0.05, 0.01),
    ("capital_share", 0.5, 0.2),
    ("repeat_share", 0.25, 0.05),
    ("loose_sign_share", 0.15, 0.02),
    ("repeated_line_share", 0.3, 0.0),
    ("marked_word_share", 0.5, 0.3),
    ("monotony", 0.3, 0.15),  # the root of the number of words, divided by the distinct ones; texts under 20 words have no vote
)
ABSTAINS, BAD, GOOD = 0, 1, 2
_DIGITS = 3 ** np.arange(len(HEURISTICS))

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>{}[]=_~^\\@", np.uint8))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTERS = _CAPITALS | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


_SIGNS = (np.arange(256) < 128) & ~_LETTERS & ~((np.arange(256) >= 48) & (np.arange(256) <= 57))
_LOWER = np.where(_CAPITALS, np.arange(256) + 32, np.arange(256)).astype(np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Words:
    """Words of several texts: the text each belongs to, its code, and the distinct words."""
    doc: np.ndarray
    code: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray

    def repeats(self) -> np.ndarray:
        """Whether each word equals the one before it in its text."""
        same = (self.code[1:] == self.code[:-1]) & (self.doc[1:] == self.doc[:-1])
        return np.r_[False, same][:len(self.code)]


def _words(texts: pa.Array) -> _Words:
    split = pc.utf8_split_whitespace(texts)
    coded = pc.list_flatten(split).dictionary_encode()
    code, doc = np.asarray(coded.indices), np.asarray(pc.list_parent_indices(split))
    real = np.asarray(pc.binary_length(coded.dictionary))[code] > 0
    return _Words(doc[real], code[real], coded.dictionary, np.bincount(doc[real], minlength=len(texts)))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the consecutive runs of ``values`` that ``ends`` bounds; an empty run has 0."""
    total = np.zeros(len(ends) - 1, dtype=values.dtype if values.dtype == np.uint64 else np.int64)
    filled = np.flatnonzero(ends[1:] > ends[:-1])
    if len(filled):
        total[filled] = np.add.reduceat(values, ends[:-1][filled], dtype=total.dtype)
    return total


def _byte_share(texts: pa.Array, wanted: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
    """Share of each text's bytes (or of those in ``among``) that are ``wanted``."""
    data, ends = string_bytes(texts)
    return _sums(wanted[data], ends) / np.maximum(np.diff(ends) if among is None else _sums(among[data], ends), 1)


def _repeated_lines(text: str) -> float:
    lines = [line for line in text.split("\n") if line.strip()]
    return 1 - len(set(lines)) / len(lines) if len(lines) > 1 else 0.0


def _ending_signs(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word, whether it consists of signs alone, and whether it ends in two of them."""
    data, ends = string_bytes(distinct)
    sign = _SIGNS[data]
    last = np.r_[False, False, sign]
    return _sums(sign, ends) == np.diff(ends), last[ends[1:] + 1] & last[ends[1:]] & (np.diff(ends) > 2)


def _measures(texts: pa.Array, words: _Words) -> np.ndarray:
    count, width = np.maximum(words.lengths, 1), len(words.distinct) + 1
    pairs = np.sort(words.doc.astype(np.int64) * width + words.code)
    distinct = np.bincount(pairs[np.r_[True, pairs[1:] != pairs[:-1]][:len(pairs)]] // width, minlength=len(texts))
    monotony = np.where(words.lengths < 20, 0.2, np.sqrt(count) / np.maximum(distinct, 1))
    bare, marked = _ending_signs(words.distinct)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc, kind, len(texts)) / count
    lines = np.array([_repeated_lines(t) for t in texts.to_pylist()])
    return np.stack([_byte_share(texts, _SYMBOLS), _byte_share(texts, _CAPITALS, _LETTERS), share(words.repeats()),
                     share(bare[words.code]), lines, share(marked[words.code]), monotony], axis=1)


def _votes(measures: np.ndarray) -> np.ndarray:
    bad, good = (np.array([h[i] for h in HEURISTICS]) for i in (1, 2))
    return np.where(measures >= bad, BAD, np.where(measures <= good, GOOD, ABSTAINS))


def pattern_of(text: Column) -> Column:
    """The votes of all heuristics on a text as one number, a base-3 digit for each."""
    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        found = [_votes(_measures(part, _words(part))) @ _DIGITS
                 for start, size in byte_slices(texts, SLICE_BYTES) for part in [texts.slice(start, size)]]
        return pa.array(np.concatenate(found) if found else np.zeros(0), type=pa.int32())
    return pattern(text)


def estimate(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability that a document with each vote pattern is good, given how many documents have it.

    Expectation maximisation for two hidden classes: every heuristic has its own
    chance of each vote in each class. It starts from the majority of the votes.
    """
    if not patterns:
        return {}
    codes, counts = np.array(list(patterns)), np.array(list(patterns.values()), dtype=float)
    votes = codes[:, None] // _DIGITS % 3
    against = (votes == BAD).sum(axis=1)
    good = np.where(against == 0, 0.95, np.where(against == 1, 0.3, 0.05))
    kinds = np.eye(3)[votes]
    for _ in range(rounds):
        belief = np.stack([1 - good, good]) * counts
        chance = (np.einsum("cp,phv->chv", belief, kinds) + 0.1) / (belief.sum(axis=1)[:, None, None] + 0.3)
        log = np.einsum("phv,chv->cp", kinds, np.log(chance)) + np.log(belief.sum(axis=1) / counts.sum() + 1e-9)[:, None]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return dict(zip(codes.tolist(), good.tolist(), strict=True))


def _features(words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of each feature: the word, its shape, and whether it repeats the word before."""
    data, ends = string_bytes(words.distinct)
    length = np.diff(ends)
    place = np.arange(len(data)) - np.repeat(ends[:-1], length)
    mixed = (_LOWER[data] + place.astype(np.uint64) * np.uint64(0x1F123BB5)) * _MIX
    word = (_sums(mixed ^ (mixed >> np.uint64(31)), ends) * _MIX) % np.uint64(BUCKETS // 2)
    padded = np.r_[np.zeros(2, np.uint8), data]
    edges = [_CAPITALS[padded[np.minimum(ends[:-1] + 2, len(padded) - 1)]], _CAPITALS[padded[ends[1:]]]]
    signs = [np.where(_SIGNS[padded[ends[1:] + k]], padded[ends[1:] + k], 0).astype(np.int64) for k in (0, 1)]
    shape = (((edges[0] * 2 + edges[1]) * 128 + signs[0]) * 128 + signs[1]) * 17 + np.minimum(length, 16)
    shape = (shape.astype(np.uint64) * _MIX >> np.uint64(20)) % np.uint64(BUCKETS // 4)
    same = np.flatnonzero(words.repeats())
    return (np.r_[words.doc, words.doc, words.doc[same]],
            np.r_[word.astype(np.int64)[words.code], shape.astype(np.int64)[words.code] + BUCKETS // 2,
                  np.full(len(same), BUCKETS - 1)])


def _size_feature(lengths: np.ndarray) -> np.ndarray:
    return BUCKETS - 2 - np.minimum(np.log2(lengths + 1).astype(np.int64), 20)


def _raw_scores(weights: np.ndarray, doc: np.ndarray, bucket: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.bincount(doc, weights[bucket], len(lengths)) / np.maximum(lengths, 1) + weights[_size_feature(lengths)]


def train(texts: list[str], good: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights of the hashed features, by gradient ascent on the likelihood of the probabilities ``good``."""
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    if not texts:
        return weights
    words = _words(pa.array(texts, type=pa.string()))
    doc, bucket = _features(words)
    count, size = np.maximum(words.lengths, 1), _size_feature(words.lengths)
    # Good and bad documents weigh the same in total.
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    for _ in range(steps):
        error = weight * (good - 1 / (1 + np.exp(-_raw_scores(weights, doc, bucket, words.lengths))))
        slope = np.bincount(bucket, (error / count)[doc], BUCKETS) + np.bincount(size, error, BUCKETS) - 1e-6 * weights
        squares += slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
    return weights


def rating(text: Column, weights: np.ndarray) -> Column:
    """Struct (votes, score) of a text column: the vote pattern and a quality between 0 and 1. A null text is an empty one."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("votes int, score double")
    def rate_texts(texts: pa.Array) -> pa.Array:
        texts, votes, scores = pc.fill_null(texts, ""), [np.zeros(0, np.int32)], [np.zeros(0)]
        for start, size in byte_slices(texts, SLICE_BYTES):
            part = texts.slice(start, size)
            words = _words(part)
            votes.append(_votes(_measures(part, words)) @ _DIGITS)
            scores.append(_raw_scores(weights, *_features(words), words.lengths))
        score = 1 / (1 + np.exp(-np.concatenate(scores)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(votes), type=pa.int32()), pa.array(score)],
                                          names=["votes", "score"])
    return rate_texts(text)


def rate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """(id, votes, posterior, score, kept) for every row of ``docs``, repeated rows included.

    posterior is what the heuristics say together, score what the trained scorer
    says; a document is kept if its score is at least one half.
    """
    voted = docs.select(pattern_of(F.col(text_col)).alias("votes")).groupBy("votes").count()
    counts = {r["votes"]: r["count"] for r in voted.collect()}  # at most 3 ** 7 patterns
    posterior = estimate(counts)
    likely_bad = {v for v, p in posterior.items() if p < 0.5}
    bad = sum(counts[v] for v in likely_bad)
    share = {True: min(1.0, training_docs / 2 / max(bad, 1)),
             False: min(1.0, training_docs / 2 / max(sum(counts.values()) - bad, 1))}
    text = docs.select(F.col(text_col).alias("text"), pattern_of(F.col(text_col)).alias("votes"),
                       F.xxhash64(id_col).alias("hash"))
    place = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    drawn = text.filter(place < max(share.values())).filter(
        place < F.when(F.col("votes").isin(list(likely_bad)), share[True]).otherwise(share[False]))
    sample = drawn.select("text", "votes").limit(2 * training_docs).collect()
    weights = train([r["text"] or "" for r in sample], np.array([posterior[r["votes"]] for r in sample]))
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame(list(posterior.items()), "votes int, posterior double"))
    scored = docs.select(F.col(id_col), rating(F.col(text_col), weights).alias("rated")).select(id_col, "rated.*")
    return scored.join(known, "votes").select(id_col, "votes", "posterior", "score", (F.col("score") >= 0.5).alias("kept"))


def document_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document without using any label."""
    return rate(read(spark, tables_dir, "documents"))
