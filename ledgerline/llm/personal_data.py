"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail and network addresses, payment cards and phone numbers in
their usual form. The field scores whole candidate spans by what they look like and
what stands around them, and a dynamic programme over spans of bounded length picks
boundaries and kinds together. It learns from the patterns' own finds in a sample of the
documents, some of them rewritten in ways that people use to write such data down, and so
also finds a phone number without its plus sign or a spelled-out e-mail address.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import byte_slices, read, written

KINDS = ("email", "ip", "card", "phone")
#: Documents whose finds the field is learned from, and windows taken from them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_WINDOWS = 800
EPOCHS = 8
FEATURE_BITS = 14
#: Longest span in tokens: words, numbers and single signs.
MOST_TOKENS = 17
#: Characters read on both sides of a candidate.
CONTEXT = 30
#: Least probability of a span that the field adds.
MIN_PROBABILITY = 0.8
SLICE_BYTES = 8 << 20

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# All that the three patterns for numbers can match lies in one such stretch.
_NUMBERS = re.compile(r"[0-9+][\x20().0-9+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|[^\s]")
_SPELLED_OUT = re.compile(r"(?i)[\s(\[]at[\s)\]][^\n]{0,60}?[\s(\[]dot[\s)\]]")
_ADDRESS = re.compile(r"[\w.%+-]+[\s(\[]*(?:@|(?<!\w)at(?!\w))[\s)\]]*[\w-]+(?:[\s(\[]*(?:\.|(?<!\w)dot(?!\w))[\s)\]]*[\w-]+)+")
#: Digits from which a number that no pattern takes is looked at.
_CANDIDATE_DIGITS = 9


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _small_parts(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the next address may start
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all fixed patterns in code points, by kind and then start. Long texts cost no more per character."""
    found = [(0, start, end) for start, end in _emails(text)] if "@" in text else []
    for stretch in _NUMBERS.finditer(text):
        start, part = stretch.start(), stretch.group()
        if part.count(".") >= 3:
            found += [(1, start + m.start(), start + m.end()) for m in _IP.finditer(part) if _small_parts(m.group())]
        for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
            for m in pattern.finditer(part):
                digits = _NO_DIGIT.sub("", m.group())
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    found.append((kind, start + m.start(), start + m.end()))
    return sorted(found)


def _candidates(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches in which the field may find more: numbers, addresses and spelled-out addresses that no pattern took."""
    taken = sorted((start, end) for _, start, end in found)
    stretches = [m.span() for m in _NUMBERS.finditer(text) if len(_NO_DIGIT.sub("", m.group())) >= _CANDIDATE_DIGITS]
    if "dot" in text or "DOT" in text:
        stretches += [m.span() for m in _SPELLED_OUT.finditer(text)]
    place = 0
    for start, end in sorted(stretches):
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        left = text[start:end]
        for a, b in taken[place:]:
            if a >= end:
                break
            left = left[:max(a - start, 0)] + " " * (min(b, end) - max(a, start)) + left[max(b - start, 0):]
        if sum(map(str.isdigit, left)) >= _CANDIDATE_DIGITS or "dot" in left.lower():
            yield start, end


def _features(tokens: list[str], start: int, end: int) -> list[str]:
    """What a whole span looks like, and what stands around it."""
    span, lower = tokens[start:end], "".join(tokens[start:end]).lower()
    groups = [len(token) for token in span if token.isdigit()]
    digits = "".join(token for token in span if token.isdigit())
    words = sum(token.isalpha() for token in span)
    signs = "".join(sorted({token for token in span if not token.isalnum() and not token.isspace()}))
    after = next((token.lower() for token in tokens[end:] if not token.isspace()), "")
    return [
        f"address {bool(_ADDRESS.fullmatch(lower))}", f"after {after in ('dot', '.', '@') if words else ''}",
        *((f"digits {min(len(digits), 20)}", f"groups {groups[:6]}", f"signs {signs}") if not words else (f"signs {signs} with words", "words", "words")),
        f"first {span[0] if not span[0].isalnum() else span[0].isdigit()}", f"last {span[-1].isdigit()} {span[-1].isalpha()}",
        f"card {13 <= len(digits) <= 19 and not words and _luhn(digits)}",
        f"ip {len(groups) == 4 and lower.count('.') == 3 and max(groups) <= 3}",
        f"at {'@' in span or 'at' in span} {'.' in span or 'dot' in span}", f"spaces {-1 if words else min(sum(map(str.isspace, span)), 5)}",
        f"joined {start > 0 and not tokens[start - 1].isspace()} {end < len(tokens) and tokens[end].isalnum()}", "any"]


class Lattice:
    """The tokens of a window, its candidate spans and their features."""

    def __init__(self, text: str):
        self.tokens = _TOKEN.findall(text)
        self.starts = np.cumsum([0, *map(len, self.tokens)]).tolist()
        # A span starts and ends with no white space and holds a long number or a sign of an address.
        hint = np.cumsum([0, *(3 if t in ("@", "at", "AT") else len(t) if t.isdigit() else 0 for t in self.tokens)])
        free = [i for i, token in enumerate(self.tokens) if not token.isspace()]
        self.spans = [(i, j + 1) for i in free for j in free if i <= j < i + MOST_TOKENS and hint[j + 1] - hint[i] >= 3]
        names = [_features(self.tokens, i, j) for i, j in self.spans]
        self.features = np.array([[crc32(name.encode()) % (1 << FEATURE_BITS) for name in one] for one in names], np.int64).reshape(len(names), -1)

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """The probability of every span and kind, summed over all ways to cut the window into spans and single tokens."""
        scores = weights[self.features].sum(axis=1) if self.spans else np.zeros((0, len(KINDS)))
        total = np.logaddexp.reduce(scores, axis=1).tolist()
        n = len(self.tokens)
        ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for (i, j), score in zip(self.spans, total, strict=True):
            ending[j].append((i, score))
            starting[i].append((j, score))
        forward, backward = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            forward[j] = _log_sum([forward[j - 1], *(forward[i] + score for i, score in ending[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = _log_sum([backward[i + 1], *(backward[j] + score for j, score in starting[i])])
        outside = np.array([forward[i] + backward[j] - forward[n] for i, j in self.spans]).reshape(-1, 1)
        return np.exp(scores + outside)

    def best(self, weights: np.ndarray) -> list[tuple[int, int, int]]:
        """(kind, span, token after it) of the best way to cut the window, in order."""
        scores = weights[self.features].sum(axis=1) if self.spans else np.zeros((0, len(KINDS)))
        at = [[] for _ in range(len(self.tokens) + 1)]
        for number, ((i, j), kind) in enumerate(zip(self.spans, scores.argmax(axis=1).tolist(), strict=True)):
            at[j].append((i, scores[number, kind], kind, number))
        value, chosen = [0.0], [None]
        for j in range(1, len(self.tokens) + 1):
            options = [(value[j - 1], None), *((value[i] + score, (kind, number, i)) for i, score, kind, number in at[j])]
            top = max(options, key=lambda option: option[0])
            value.append(top[0])
            chosen.append(top[1])
        found, j = [], len(self.tokens)
        while j:
            if chosen[j]:
                kind, number, i = chosen[j]
                found.append((kind, number, j))
                j = i
            else:
                j -= 1
        return found[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(value - top) for value in values))


def _rewritten(kind: str, text: str, rng: random.Random) -> str:
    """The same data in another form that people use, or unchanged."""
    if kind == "phone" and "(" in text:
        return rng.choice([text, text[text.index("("):], re.sub(r"^[^(]*\((\d+)\) ?", r"\1-", text), re.sub(r"^[^(]*\((\d+)\) ?", r"\1 ", text).replace("-", " ")])
    if kind == "email":
        at, dot = rng.choice([("@", "."), (" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" (at) ", "."), (" at ", " dot ")])
        name, domain = re.sub(r"\.?[0-9]+", "", text).split("@") if rng.random() < 0.5 else text.split("@")
        return name + at + domain.replace(".", dot)
    if kind == "card" and text.isdigit():
        return rng.choice([text, *(sign.join(text[i:i + 4] for i in range(0, len(text), 4)) for sign in (" ", "-", ".", "/"))])
    return text


def learn(windows: list[tuple[str, list[tuple[int, int, int]]]], epochs: int = EPOCHS, seed: int = 5) -> np.ndarray:
    """Weights by feature and kind, from windows of text and the (kind, start, end) of their personal data."""
    rng = random.Random(seed)
    examples = []
    for text, found in windows:
        parts, truth, place, length = [], [], 0, 0
        for kind, start, end in sorted(found, key=lambda span: span[1]):
            if start < place:
                continue
            parts += [text[place:start], _rewritten(KINDS[kind], text[start:end], rng)]
            length += len(parts[-2])
            truth.append((length, length + len(parts[-1]), kind))
            length += len(parts[-1])
            place = end
        lattice = Lattice("".join([*parts, text[place:]]))
        number = {(lattice.starts[i], lattice.starts[j]): n for n, (i, j) in enumerate(lattice.spans)}
        target = np.zeros((len(lattice.spans), len(KINDS)))
        for start, end, kind in truth:
            if (start, end) in number:
                target[number[start, end], kind] = 1
        if lattice.spans:
            examples.append((lattice, target))
    weights, squares = np.zeros((1 << FEATURE_BITS, len(KINDS))), np.full((1 << FEATURE_BITS, len(KINDS)), 1e-6)
    for _ in range(epochs):
        rng.shuffle(examples)
        for lattice, target in examples:
            change = np.zeros_like(target)
            change += target - lattice.probabilities(weights)
            rows = np.flatnonzero(np.abs(change).max(axis=1) > 1e-4)
            used, place = np.unique(lattice.features[rows], return_inverse=True)
            slope = np.zeros((len(used), len(KINDS)))
            np.add.at(slope, place.reshape(len(rows), -1), change[rows][:, None, :])
            squares[used] += slope ** 2
            weights[used] += 0.5 * slope / np.sqrt(squares[used]) - 1e-3 * weights[used]
    return weights


def _windows(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches around the candidates, merged where they meet."""
    current = None
    for start, end in _candidates(text, found):
        start, end = max(start - CONTEXT, 0), min(end + CONTEXT, len(text))
        if current and start <= current[1]:
            current = (current[0], max(end, current[1]))
            continue
        if current:
            yield current
        current = (start, end)
    if current:
        yield current


#: Longest window that is looked at in one piece; longer ones are cut, with an overlap of a whole span.
_WINDOW, _OVERLAP = 400, 100


def find(text: str, weights: np.ndarray | None) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, by a pattern) of all personal data in a text, by kind and then start."""
    base = patterns(text)
    added: list[tuple[int, int, int, bool]] = []
    for first, last in _windows(text, base) if weights is not None else ():
        for start in range(first, max(last - _OVERLAP, first + 1), _WINDOW - _OVERLAP):
            lattice = Lattice(text[start:min(start + _WINDOW, last)])
            chosen = lattice.best(weights)
            if not chosen:
                continue
            sure = lattice.probabilities(weights)
            for kind, number, _ in chosen:
                i, j = lattice.spans[number]
                span = (start + lattice.starts[i], start + lattice.starts[j])
                if sure[number, kind] >= MIN_PROBABILITY and not any(a < span[1] and span[0] < b for _, a, b, *_ in [*base, *added]):
                    added.append((kind, *span, False))
    return sorted([(*one, True) for one in base] + added)


def personal_data(text: Column, weights: np.ndarray | None) -> Column:
    """Personal data of a text column as an array of (kind, start, end, base), by kind and then start; null texts have none.

    Places are code points, the end exclusive. ``base`` marks finds of the fixed patterns.
    """
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        parts = [pa.array([[{"kind": KINDS[k], "start": a, "end": b, "base": base} for k, a, b, base in find(one.as_py() or "", weights)]
                           for one in texts.slice(*part)], kind) for part in byte_slices(texts, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)
    # A deterministic function may be copied into every expression that uses its result.
    return spans.asNondeterministic()(text)


def fit_on(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS, windows: int = SAMPLE_WINDOWS) -> np.ndarray | None:
    """Learn the field from the patterns' finds in about ``documents`` texts; None where they hold no personal data.

    Texts are chosen by a hash, and at most ``windows`` short stretches of them reach the driver.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                found = patterns(text)
                for kind, start, end in found:
                    a, b = max(start - CONTEXT, 0), end + CONTEXT
                    inside = [(k, s - a, e - a) for k, s, e in found if a <= s and e <= b]
                    rows.append((kind, text[a:b], [x for one in inside for x in one]))
                    if end - start > 100 or len(rows) > 1000:
                        rows.pop()
                for a, b in _windows(text, found) if not found else ():
                    if b - a <= _WINDOW:
                        rows.append((len(KINDS), text[a:b], []))
            yield pa.record_batch({"kind": pa.array([r[0] for r in rows], pa.int32()), "stretch": pa.array([r[1] for r in rows], pa.string()),
                                   "found": pa.array([r[2] for r in rows], pa.list_(pa.int32()))})

    share = min(1.0, documents / max(docs.count(), 1))
    order = F.xxhash64(text_col)
    chosen = docs.filter(F.col(text_col).isNotNull() & (F.pmod(order, F.lit(1_000_000)) < share * 1_000_000)).select(F.col(text_col).alias("text"))
    rows = chosen.mapInArrow(stretches, "kind int, stretch string, found array<int>").distinct()
    rows = written(rows.withColumn("order", F.xxhash64("stretch")), "personal-data-sample")
    each = windows // (len(KINDS) + 1)
    taken = [row for kind in range(len(KINDS) + 1) for row in rows.filter(F.col("kind") == kind).orderBy("order").limit(each).collect()]
    if not any(row.found for row in taken):
        return None
    return learn([(row.stretch, list(zip(row.found[::3], row.found[1::3], row.found[2::3], strict=True))) for row in taken])


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the fixed patterns, a digest of them, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), fit_on(docs)).alias("found"))
    base = F.filter("found", lambda span: span["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(F.filter(base, _is(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
