"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from its letter n-grams (those that touch a
word's edge are its affixes) and from a lexicon of frequent words. Learned
transition weights tie neighbouring words together, and the forward-backward
algorithm turns both into a probability of each language for each word. A text
that switches language is therefore labelled word by word; its own language is
the one that most of its words belong to.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import hash_split, read, sample_per_label, size_slices

UNKNOWN = "und"
BUCKETS = 1 << 17
MAX_NGRAM = 4
LEXICON_MIN_COUNT = 3
#: Bytes of text whose words are held as arrays at once.
SLICE_BYTES = 2 << 20
#: Labelled documents per language that the model is fitted on.
TRAINING_DOCS = 300
PREDICTION = "lang string, score double"

_EDGE = 10  # the line feed that separates words; no word holds one
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of a fitted field: ``weights`` by hashed feature and language, ``transitions`` by language pair."""
    labels: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words' letters with an edge mark around each word, and the word each one belongs to."""
    text = "\n" + "\n".join(words) + "\n"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    edge = points == _EDGE
    word = np.cumsum(edge) - 1
    keep = edge | _is_letter()[points]
    return points[keep].astype(np.uint64), word[keep]


def _features(words: list[str], lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of each feature: letter n-grams, affixes, and the word itself where the lexicon has it."""
    points, word = _letters(words)
    edge = points == _EDGE
    owners, buckets = [], []
    rolled = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, MAX_NGRAM + 1):
        count = len(points) - n + 1
        if count <= 0:
            break
        rolled = rolled[:count] * np.uint64(0x100000001B3) + points[n - 1:]
        inner = np.ones(count, dtype=bool)
        for k in range(1, n - 1):
            inner &= ~edge[k:k + count]
        first, last = edge[:count], edge[n - 1:]
        good = inner & ~(first & last) if n > 1 else ~first
        at = np.flatnonzero(good)
        owners.append(np.where(first[at], word[np.minimum(at + 1, len(word) - 1)], word[at]))
        buckets.append(((rolled[at] + np.uint64(n)) * _MIX) >> np.uint64(47))
    whole = word_hashes(words)
    known = np.flatnonzero(np.isin(whole, lexicon))
    owners.append(known)
    buckets.append((whole[known] * _MIX) >> np.uint64(47))
    return np.concatenate(owners).astype(np.int64), np.concatenate(buckets).astype(np.int64)


def word_hashes(words: list[str]) -> np.ndarray:
    """A hash of each word's letters; 0 for a word without any."""
    points, word = _letters(words)
    place = np.arange(len(points), dtype=np.uint64) - np.searchsorted(word, word).astype(np.uint64)
    mixed = (points + place * np.uint64(0x1F123BB5)) * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed[points == _EDGE] = 0
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    sums[word[starts]] = np.add.reduceat(mixed * _MIX, starts)
    return sums[:len(words)]


def _emissions(words: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Score of each word for each language, and whether the word has a letter."""
    owner, bucket = _features(words, model.lexicon)
    picked = model.weights[bucket]
    scores = np.stack([np.bincount(owner, picked[:, k], len(words)) for k in range(len(model.labels))], axis=1)
    return scores.astype(np.float32), np.bincount(owner, minlength=len(words)) > 0


def _local(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def _messages(local: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward and backward messages over consecutive sequences, longest first.

    Step t handles the t-th word of every sequence that has one.
    """
    total = np.ones_like(step)  # a product with it sums each row
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # sequences longer than t
    forward, backward = np.empty_like(local), np.ones_like(local)
    last = None
    for t in range(longest):
        at = starts[:active[t]] + t
        now = local[at] if last is None else local[at] * (last[:active[t]] @ step)
        now /= now @ total
        forward[at] = last = now
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        now = (backward[at + 1] * local[at + 1]) @ step.T
        now /= now @ total
        backward[at] = now
    return forward, backward


def _expected(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities and the expected count of each transition."""
    local, step = _local(scores), np.exp(transitions)
    forward, backward = _messages(local, lengths, step)
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    ends = np.zeros(len(local), dtype=bool)
    ends[starts + lengths - 1] = True
    left = np.flatnonzero(~ends)
    right = backward[left + 1] * local[left + 1]
    norm = np.einsum("ni,ij,nj->n", forward[left], step, right, optimize=True)
    pairs = step * ((forward[left] / norm[:, None]).T @ right)
    return both, pairs


def _spliced(docs: list[np.ndarray], langs: np.ndarray, rng: np.random.Generator, count: int,
             length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word codes and labels of ``count`` sequences, each spliced from passages of randomly drawn documents."""
    codes, labels = np.zeros((count, length), np.int64), np.zeros((count, length), np.int64)
    by_lang = [np.flatnonzero(langs == k) for k in range(langs.max() + 1)]
    for row in range(count):
        at = 0
        while at < length:
            doc = rng.choice(by_lang[rng.integers(len(by_lang))])
            words, span = docs[doc], int(rng.integers(8, 2 * length))
            begin = int(rng.integers(0, max(1, len(words) - span + 1)))
            part = words[begin:begin + span][:length - at]
            codes[row, at:at + len(part)], labels[row, at:at + len(part)] = part, langs[doc]
            at += len(part)
    return codes.ravel(), labels.ravel()


def fit(samples: list[tuple[str, str]], sequences: int = 3000, length: int = 40, steps: int = 20,
        seed: int = 11) -> LanguageModel:
    """Fit the field on (text, language) pairs by gradient ascent on the likelihood of spliced sequences.

    Splicing passages of several documents into one sequence is what teaches the
    transitions how often a text changes its language.
    """
    labels = tuple(sorted({lang for _, lang in samples}))
    empty = LanguageModel(labels, np.zeros((BUCKETS, max(1, len(labels))), np.float32),
                          np.zeros((len(labels), len(labels))), np.zeros(0, np.uint64))
    tokens = [text.lower().split() for text, _ in samples]
    vocabulary = sorted({w for doc in tokens for w in doc})
    if not vocabulary:
        return empty
    hashes = word_hashes(vocabulary)
    code = {w: i for i, w in enumerate(vocabulary)}
    docs = [np.array([c for c in map(code.__getitem__, doc) if hashes[c]], dtype=np.int64) for doc in tokens]
    used = [i for i, doc in enumerate(docs) if len(doc)]
    if not used:
        return empty
    docs, langs = [docs[i] for i in used], np.array([labels.index(samples[i][1]) for i in used])
    seen, counts = np.unique(hashes[np.concatenate(docs)], return_counts=True)
    model = replace(empty, lexicon=seen[counts >= LEXICON_MIN_COUNT])
    present = np.unique(langs)
    rng = np.random.default_rng(seed)
    langs_dense = np.searchsorted(present, langs)
    codes, truth = _spliced(docs, langs_dense, rng, sequences, length)
    truth = present[truth]
    drawn, codes = np.unique(codes, return_inverse=True)
    vocabulary = [vocabulary[i] for i in drawn]
    owner, bucket = _features(vocabulary, model.lexicon)
    touched, bucket = np.unique(bucket, return_inverse=True)
    lengths = np.full(sequences, length)
    weights, transitions = np.zeros((len(touched), len(labels))), np.zeros((len(labels), len(labels)))
    squares, squares_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    pair_truth = np.zeros_like(transitions)
    inside = np.arange(len(codes)) % length != length - 1
    np.add.at(pair_truth, (truth[inside], truth[np.flatnonzero(inside) + 1]), 1)
    target = np.eye(len(labels))[truth]
    for _ in range(steps):
        word_scores = np.stack([np.bincount(owner, weights[bucket, k], len(vocabulary))
                                for k in range(len(labels))], axis=1)
        posterior, pairs = _expected(word_scores[codes], lengths, transitions)
        error = target - posterior
        by_word = np.stack([np.bincount(codes, error[:, k], len(vocabulary)) for k in range(len(labels))], axis=1)
        slope = np.stack([np.bincount(bucket, by_word[owner, k], len(touched))
                          for k in range(len(labels))], axis=1) / len(codes) - 1e-6 * weights
        slope_t = (pair_truth - pairs) / len(codes)
        squares += slope ** 2
        squares_t += slope_t ** 2
        weights += 0.3 * slope / np.sqrt(squares)
        transitions += 0.3 * slope_t / np.sqrt(squares_t)
    model.weights[touched] = weights
    return replace(model, transitions=transitions)


def predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Language and score of each text, in the order given."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    sizes = np.asarray(pc.binary_length(texts))
    order = np.argsort(sizes, kind="stable")[::-1]
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    for start, size in size_slices(sizes[order], SLICE_BYTES):
        split = pc.utf8_split_whitespace(pc.utf8_lower(texts.take(pa.array(order[start:start + size]))))
        doc = np.asarray(pc.list_parent_indices(split))
        coded = pc.list_flatten(split).dictionary_encode()
        if not len(coded) or not model.labels:
            continue
        scores, lettered = _emissions(coded.dictionary.to_pylist(), model)
        codes, local = np.asarray(coded.indices), _local(scores)
        keep = lettered[codes]
        codes, doc = codes[keep], doc[keep]
        if not len(codes):
            continue
        counts = np.bincount(doc, minlength=size)
        by_length = np.argsort(-counts, kind="stable")
        rank = np.empty(size, np.int64)
        rank[by_length] = np.arange(size)
        words = np.argsort(rank[doc].astype(np.min_scalar_type(size)), kind="stable")
        lengths = counts[by_length][counts[by_length] > 0]
        forward, posterior = _messages(local[codes[words]], lengths, np.exp(model.transitions).astype(np.float32))
        posterior *= forward
        posterior /= posterior @ np.ones((len(model.labels), len(model.labels)), np.float32)
        share = np.add.reduceat(posterior, np.r_[0, np.cumsum(lengths)[:-1]], axis=0, dtype=np.float64)
        share /= lengths[:, None]
        rows = order[start + by_length[:len(lengths)]]
        best[rows], score[rows] = share.argmax(axis=1), np.clip(share.max(axis=1), 0, 1)
    pa.default_memory_pool().release_unused()  # a worker goes on to other work and would keep the memory
    names = pa.array([*model.labels, UNKNOWN])
    lang = names.take(pa.array(np.where(best < 0, len(model.labels), best)))
    return pa.StructArray.from_arrays([lang, pa.array(score)], names=["lang", "score"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a text column. Null texts and texts without a letter are ``und`` with score 0."""
    @F.arrow_udf(PREDICTION)
    def label(texts: pa.Array) -> pa.Array:
        return predict(texts, model)
    return label(text)


def fit_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
           per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Fit on about ``per_language`` whole documents of each language; rows without text or language are left out."""
    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t"), F.col(lang_col).alias("l"))
    labelled = rows.filter(F.col("l").isNotNull() & F.col("t").isNotNull())
    return fit([(r["t"], r["l"]) for r in sample_per_label(labelled, "i", "l", per_language).select("t", "l").collect()])


def training_part(docs: DataFrame) -> DataFrame:
    """The three quarters of ``docs`` that may be learned from."""
    return docs.filter(~hash_split("doc_id", 4, 2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Repeated rows each get their own result; an empty table gives an empty one.
    """
    docs = read(spark, tables_dir, "documents")
    model = fit_on(training_part(docs))
    found = docs.select("doc_id", hash_split("doc_id", 4, 2).alias("held_out"),
                        language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
