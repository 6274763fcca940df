"""Tokens of two tokenizers lined up, against a plain walk over the bytes. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import tokens
from ledgerline.llm.tokenizer_alignment import PIECE_BPE, align_tokenizers


def _cut(pieces):
    """(start, end) of each token's bytes."""
    ends = [0]
    for piece in pieces:
        ends.append(ends[-1] + len(piece))
    return list(zip(ends, ends[1:], strict=False))


def _expected(texts, definition, model):
    library, pieces = Tokenizer.from_str(definition), tokens.pieces_of(definition).to_pylist()
    library.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_proto=model)
    spell = lambda i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode()
    links, rows = {}, {}
    for number, text in texts.items():
        a = library.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        whole = f" {text}".encode()
        if not text or b"".join(pieces[i] for i in a) != whole or b"".join(map(spell, b)) != whole:
            links[number], rows[number] = [], (0, 0, 0, 0, "")
            continue
        a_at, b_at = _cut(pieces[i] for i in a), _cut(map(spell, b))
        links[number] = [(x, y) for x, (s, e) in zip(a, a_at, strict=True) for y, (t, f) in zip(b, b_at, strict=True) if s < f and t < e]
        groups, common = [], sorted({e for _, e in a_at} & {e for _, e in b_at})
        for start, end in zip([0, *common], common, strict=False):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end)
                                   for ids, at in ((a, a_at), (b, b_at))))
        rows[number] = (len(a), len(b), len(groups), len(links[number]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    return {i: (*rows[i], sum(counts[p] == most[p[0]] for p in links[i]), sum(counts[p] for p in links[i])) for i in texts}


@pytest.mark.parametrize("run_bytes, parts", [(200, 3), (1 << 24, 256)])
def test_lined_up_tokens_equal_a_walk_over_the_bytes(spark, run_bytes, parts):
    definition = tokens.load_definition(tokens.tokenizer_path())
    with open(tokens.tokenizer_path(name=PIECE_BPE), "rb") as file:
        model = file.read()
    rng = random.Random(8)
    signs = ["the", "Tokens", "naïve", "你好", "👍🏽", "\n", "\n\n", " ", "  ", "\t", "x_1", "'s", "2024", "—", "<s>", "<0x41>", "<|endoftext|>", "\x85", " ", "▁", "\x00"]
    texts = [None, "", " ", "\n", "a ", " a", "the the the", "\t \n x", "a\n  b", "word " * 400]
    texts += ["".join(rng.choice(signs) + rng.choice([" ", " ", "", "  "]) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    found = align_tokenizers(docs, definition, model, run_bytes=run_bytes, parts=parts)
    names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")
    assert {r.doc_id: tuple(r[name] for name in names) for r in found.collect()} == _expected(dict(enumerate(texts)), definition, model)
    assert align_tokenizers(docs.limit(0), definition, model).count() == 0
