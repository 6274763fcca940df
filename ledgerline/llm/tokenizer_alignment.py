"""How the tokens of two tokenizers line up in a corpus.

Both tokenizers cut the same bytes, so their tokens fall into groups between the places
where both cut, and every stretch between two neighbouring cuts of either links one token
of the one to one of the other. How many documents link a pair of tokens is counted over
the whole corpus by an external merge: every run of documents stores its pairs in sorted,
compressed blocks, one per part of the first vocabulary. One task at a time merges the
blocks of a part from all runs in the order of the first tokenizer's ids, so a token's best
partner is known as soon as its pairs have passed, and count and verdict go straight back
to the blocks they came from. A run sends each of its pairs once, with the number of
documents, so a pair that stands in every document is no burden.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from itertools import chain, count, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tokens
from ledgerline.llm.corpus import byte_slices, read, written

PIECE_BPE = "piece_bpe_32k.model"
#: Bytes of text in one run; a longer text is a run of its own.
RUN_BYTES = 4 << 20
#: Parts of the first vocabulary. A task holds the compressed blocks of one part, so raise this for very large corpora.
PARTS = 256
#: Bits of a pair's key that each token id takes.
ID_BITS = 24
_PAIR = np.dtype([("key", "<i8"), ("docs", "<i4")])

# Neither tokenizer ever joins what stands on both sides of a single space between other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_BLANKS = re.compile(r"\s\s")
#: How byte-level BPE splits a text.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _chunks(text: str, run: int = 1 << 22) -> Iterator[list[str]]:
    """A text cut at single spaces, which are left out, in lists of about ``run`` characters."""
    start = 0
    while True:
        cut = _CUT.search(text, start + run) if len(text) > start + run else None
        part = text[start:cut.start() if cut else len(text)]
        yield _CUT.split(part) if _BLANKS.search(f" {part}") else part.split(" ")
        if not cut:
            return
        start = cut.end()


@lru_cache(maxsize=2)
def _byte_level(definition: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level tokenizer without special tokens, and the bytes of each id."""
    pieces = tokens.pieces_of(definition).to_pylist()
    special = {token["id"] for token in json.loads(definition).get("added_tokens", [])}
    ranks = {piece: i for i, piece in enumerate(pieces) if i not in special}
    return tiktoken.Encoding("byte level", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={}), pieces


@lru_cache(maxsize=2)
def _piece_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The piece tokenizer, and the bytes of each id."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError("this tokenizer has pieces with an inner space and can't be encoded in parts")
    return library, [bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace("▁", " ").encode()
                     for i, name in enumerate(names)]


@dataclass
class _Aligned:
    """Distinct chunks of text, each with its share of every count; ``links`` holds their pair keys, chunk after chunk."""

    valid: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray
    groups: list[str]


def _spelled(ids: list[list[int]], pieces: list[bytes], chunks: list[bytes]) -> np.ndarray:
    """Which chunks the ids spell out exactly."""
    return np.fromiter((b"".join(map(pieces.__getitem__, one)) == chunk for one, chunk in zip(ids, chunks, strict=True)), bool, len(ids))


def _grouped(ids: np.ndarray, ends: np.ndarray, common: np.ndarray) -> pa.Array:
    """The ids of each group, comma-joined."""
    bounds = np.r_[0, np.searchsorted(ends, common, side="right")]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids).cast(pa.string())), ",")


def _align(chunks: list[str], definition: str, model: bytes) -> _Aligned:
    """Encode every chunk, with a space before it, by both tokenizers and line the tokens up."""
    (first, a_pieces), (second, b_pieces) = _byte_level(definition), _piece_model(model)
    texts = [f" {chunk}".encode() for chunk in chunks]
    a = [first.encode_ordinary(f" {chunk}") for chunk in chunks]
    b = second.encode(chunks, num_threads=1)  # adds the space itself, but not to an empty text
    b = [ids if chunk else [second.piece_to_id("▁")] for ids, chunk in zip(b, chunks, strict=True)]
    valid = _spelled(a, a_pieces, texts) & _spelled(b, b_pieces, texts)
    if not valid.all():
        a, b = ([ids if ok else [] for ids, ok in zip(side, valid.tolist(), strict=True)] for side in (a, b))
    sides = []
    for ids, pieces in ((a, a_pieces), (b, b_pieces)):
        flat = np.fromiter(chain.from_iterable(ids), np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        sides.append((flat, np.cumsum(sizes[flat]), np.fromiter(map(len, ids), np.int64, len(ids))))
    (a_ids, a_ends, n_a), (b_ids, b_ends, n_b) = sides
    chunk_ends = np.cumsum(np.where(valid, np.fromiter(map(len, texts), np.int64, len(texts)), 0))
    cuts = np.union1d(a_ends, b_ends)
    linked_a, linked_b = a_ids[np.searchsorted(a_ends, cuts)], b_ids[np.searchsorted(b_ends, cuts)]
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)

    def per_chunk(places: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.searchsorted(places, chunk_ends, side="right")])

    n_groups = per_chunk(common)
    groups = pc.binary_join_element_wise(_grouped(a_ids, a_ends, common), _grouped(b_ids, b_ends, common), "|")
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_groups)], pa.int32()), groups), ";")
    return _Aligned(valid, n_a, n_b, n_groups, per_chunk(cuts), (linked_a << ID_BITS) | linked_b, groups.to_pylist())


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every stretch of the given size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _digest(groups: list[str], codes: np.ndarray) -> str:
    digest = hashlib.sha256()
    for start in range(0, len(codes), 1 << 20):
        digest.update((";" if start else "").encode() + ";".join(map(groups.__getitem__, codes[start:start + (1 << 20)].tolist())).encode())
    return digest.hexdigest()


def _align_run(run: int, ids: pa.Array, texts: pa.Array, definition: str, model: bytes, parts: int) -> Iterator[pa.RecordBatch]:
    """The documents of one run, each with its pairs as places in the run's pairs, then the blocks of these pairs."""
    seen: defaultdict = defaultdict(count().__next__)
    documents = []
    for text in texts:
        lists = [np.fromiter(map(seen.__getitem__, chunks), np.int64, len(chunks)) for chunks in _chunks(text.as_py())] if text.as_py() else []
        documents.append(np.concatenate([np.zeros(0, np.int64), *lists]))
    found = _align(list(seen), definition, model)
    documents = [codes if found.valid[codes].all() else codes[:0] for codes in documents]
    ends = np.r_[0, np.cumsum([len(codes) for codes in documents])]
    codes = np.concatenate([np.zeros(0, np.int64), *documents])
    totals = {name: np.diff(np.r_[0, np.cumsum(getattr(found, name)[codes])][ends]) for name in ("n_a", "n_b", "n_groups", "n_links")}

    # Pairs in the order of their part, then of the first tokenizer's ids.
    part = (found.links >> ID_BITS) % parts
    keys, places = np.unique((part << 2 * ID_BITS) | found.links, return_inverse=True)
    times, width = np.zeros(0, np.int64), max(len(seen), 1)
    used, times = np.unique(np.repeat(np.arange(len(documents)), np.diff(ends)) * width + codes, return_counts=True)
    size, start = found.n_links[used % width], (np.cumsum(found.n_links) - found.n_links)[used % width]
    links = np.repeat(used // width, size) * max(len(keys), 1) + places[_gather(start, size)]
    pairs, inverse = np.unique(links, return_inverse=True)
    times = np.bincount(inverse, np.repeat(times, size), len(pairs)).astype(np.int64)
    pair_ends = np.searchsorted(pairs, np.arange(len(documents) + 1) * max(len(keys), 1))
    pairs %= max(len(keys), 1)
    records = np.empty(len(keys), _PAIR)
    records["key"], records["docs"] = keys & ((1 << 2 * ID_BITS) - 1), np.bincount(pairs, minlength=len(keys))
    used_parts, starts = np.unique(keys >> 2 * ID_BITS, return_index=True)
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = [pack(records[a:b].tobytes()) for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()), pa.array(values, pa.int32()))

    digests = pa.array([_digest(found.groups, one) if len(one) else "" for one in documents], pa.string())
    rows = {"id": ids} | {name: pa.array(values) for name, values in totals.items()} | {"groups_sha256": digests, "pairs": lists(pairs), "times": lists(times)}
    for batch in (rows | {"part": pa.nulls(len(ids), pa.int32()), "block": pa.nulls(len(ids), pa.binary())},
                  {name: pa.nulls(len(blocks), column.type) for name, column in rows.items()}
                  | {"part": pa.array(used_parts, pa.int32()), "block": pa.array(blocks, pa.binary())}):
        yield pa.record_batch({"run": pa.array(np.full(len(batch["id"]), run))} | batch)


def _records(block: bytes, number: int) -> Iterator[tuple[int, int, int]]:
    """(key, number, docs) of a block's pairs, unpacked a little at a time."""
    with zstandard.ZstdDecompressor().stream_reader(block) as stream:
        while data := stream.read(_PAIR.itemsize << 12):
            records = np.frombuffer(data, _PAIR)
            yield from zip(records["key"].tolist(), repeat(number), records["docs"].tolist())


def merge_blocks(blocks: list[bytes]) -> tuple[list[array], list[array]]:
    """For every pair of every block: in how many documents all blocks hold it, and whether no pair of its first id has more."""
    totals, best = [array("q") for _ in blocks], [array("b") for _ in blocks]
    merged = merge(*(_records(block, number) for number, block in enumerate(blocks)))
    for _, pairs in groupby(merged, lambda record: record[0] >> ID_BITS):
        counted = []
        for _, records in groupby(pairs, itemgetter(0)):
            where = list(records)
            counted.append((sum(docs for _, _, docs in where), where))
        most = max(total for total, _ in counted)
        for total, where in counted:
            for _, number, _ in where:
                totals[number].append(total)
                best[number].append(total == most)
    return totals, best


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the blocks of each part, which arrive together, and answer every run."""
    rows = (row for batch in batches for row in zip(*(batch.column(name) for name in ("part", "run", "block")), strict=True))
    for part, group in groupby(rows, lambda row: row[0].as_py()):
        runs, blocks = zip(*((run.as_py(), block.as_py()) for _, run, block in group), strict=True)
        for run, total, best in zip(runs, *merge_blocks(blocks), strict=True):
            yield pa.record_batch({"run": pa.array([run]), "part": pa.array([part], pa.int32()),
                                   "docs": pa.array([np.frombuffer(total, np.int64)]), "best": pa.array([np.frombuffer(best, np.int8)])})


def _sum_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Every document of a run with the sums over its links."""
    in_order = sorted(zip(answers["part"].to_pylist(), answers["docs"], answers["best"], strict=True), key=itemgetter(0))
    docs, best = (np.concatenate([np.zeros(0, np.int64), *(np.asarray(row[i].values) for row in in_order)]) for i in (1, 2))
    pairs, times = (rows[name].combine_chunks() for name in ("pairs", "times"))
    ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(pairs)))]
    pairs, times = np.asarray(pairs.flatten()), np.asarray(times.flatten()).astype(np.int64)

    def total(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.r_[0, np.cumsum(times * values[pairs])][ends]).astype(np.int64))

    return rows.drop_columns(["run", "pairs", "times"]).append_column("n_best", total(best)).append_column("count_sum", total(docs))


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     run_bytes: int = RUN_BYTES, parts: int = PARTS) -> DataFrame:
    """How the tokens of every row of ``docs`` line up between a byte-level tokenizer (A) and a piece tokenizer (B).

    Both encode the text with a space before it. ``n_groups`` counts the groups between common cuts,
    ``n_links`` the pairs of overlapping tokens, ``count_sum`` adds up in how many rows of ``docs`` each
    linked pair stands linked, and ``n_best`` counts links to a partner that A's token has most often, ties
    included. ``groups_sha256`` is a digest of the groups, as ``a1,a2|b1;a3|b2``. A text that is null, empty or
    not spelled out exactly by both tokenizers has no tokens. Repeated rows count as rows of their own.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = batch.column("text")
            for start, length in byte_slices(texts, run_bytes):
                yield from _align_run(next(numbers), batch.column("id").slice(start, length), texts.slice(start, length), definition, model, parts)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    runs = written(rows.mapInArrow(build, f"run bigint, id {id_type}, {counts}, pairs array<int>, times array<int>, part int, block binary"),
                   "aligned-runs")
    blocks = runs.filter("part IS NOT NULL").select("part", "run", "block").repartition("part").sortWithinPartitions("part", "run")
    answers = blocks.mapInArrow(_merge_parts, "run bigint, part int, docs array<bigint>, best array<tinyint>")
    aligned = runs.filter("part IS NULL").drop("part", "block").groupBy("run").cogroup(answers.groupBy("run"))
    return aligned.applyInArrow(_sum_up, f"id {id_type}, {counts}, n_best bigint, count_sum bigint").withColumnRenamed("id", id_col)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document."""
    definition = tokens.load_definition(tokens.tokenizer_path())
    with open(tokens.tokenizer_path(name=PIECE_BPE), "rb") as file:
        model = file.read()
    return align_tokenizers(read(spark, tables_dir, "documents"), definition, model).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
