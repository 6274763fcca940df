"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks.

A fingerprint holds, bit by bit, what most of a text's shingle hashes agree on.
Two fingerprints that differ in at most d bits, cut into k blocks, agree in at
least k - d blocks, so joining on every choice of k - d blocks finds all close
pairs; the Hamming distance then decides. Where very many different fingerprints
share a block key, comparing each with each would grow with the square of their
number. Those are linked through the patterns half way between them instead:
two fingerprints differ in at most d bits exactly if some pattern lies within
d / 2 bits of both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.corpus import read, word_runs, written

SHINGLE_WORDS = 4
MAX_BITS = 4
BLOCKS = 6
SEED = 42
#: Fingerprints sharing one block key beyond which they are linked through patterns between them.
CROWD = 64
#: Bytes of a text whose shingles are hashed at a time.
RUN_BYTES = 1 << 20


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text in UTF-8; 0 for a text without a word."""
    ones, shingles, words = np.zeros(64, np.int64), 0, []
    for run in word_runs(text.lower(), RUN_BYTES):  # on bytes, lower() follows ASCII alone
        words += run
        if len(words) >= shingle_words:
            ones, shingles = ones + _ones(words, shingle_words), shingles + len(words) - shingle_words + 1
            words = words[len(words) - shingle_words + 1:]  # the next run's first shingles start with these
    if words and not shingles:
        ones, shingles = _ones(words, len(words)), 1
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def _ones(words: list[bytes], shingle_words: int) -> np.ndarray:
    """How many hashes of the shingles of ``words`` have each bit set."""
    ends = np.cumsum([len(word) + 1 for word in words])
    joined = b" ".join(words)
    last = ends[shingle_words - 1:] - 1
    first = np.r_[0, ends[:len(last) - 1]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)], dtype="<u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long; that of a null text is 0."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                 for t in texts.cast(pa.large_binary())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))
    return prints(text)


def _block_keys(bits: Column, max_bits: int, blocks: int) -> Column:
    """One key for each choice of ``blocks - max_bits`` blocks: the choice's number and the bits it covers."""
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (b - a)) - 1) << a for a, b in chosen)
             for chosen in combinations(list(zip(bounds[:-1], bounds[1:], strict=True)), blocks - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*(F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(mask)).alias("part"))
                     for i, mask in enumerate(signed)))


def _within(bits: Column, radius: int) -> Column:
    """All patterns that differ from ``bits`` in at most ``radius`` bits."""
    flips = [0]
    for size in range(1, radius + 1):
        flips += [sum(1 << i for i in chosen) for chosen in combinations(range(64), size)]
    masks = F.lit(np.array(flips, dtype=np.uint64).view(np.int64).tolist()).cast("array<bigint>")
    return F.transform(masks, lambda mask: bits.bitwiseXOR(mask))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between the nodes of distinct fingerprints (node, bits).

    Nodes whose fingerprints differ in at most ``max_bits`` bits are joined by a link or by a path of
    such links; no link joins others. ``max_bits`` must be even and less than ``blocks``.
    """
    if max_bits % 2 or not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be even and less than blocks")
    keyed = prints.select("node", "bits", F.explode(_block_keys(F.col("bits"), max_bits, blocks)).alias("key"))
    keyed = keyed.select("node", "bits", "key.*")
    # Aggregates are written before they are joined, so that the join can split a key that very many rows share.
    sizes = written(keyed.groupBy("choice", "part").agg(F.count("*").alias("n")).filter("n > 1"), "block-sizes")
    shared = written(keyed.join(sizes.hint("merge"), ["choice", "part"]), "blocks")
    few = shared.filter(F.col("n") <= crowd).drop("n")
    other = few.select("choice", "part", F.col("node").alias("b"), F.col("bits").alias("other_bits"))
    pairs = (few.join(other.hint("merge"), ["choice", "part"]).filter(F.col("node") < F.col("b"))
             .filter(F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits)
             .select(F.col("node").alias("a"), "b"))
    many = shared.filter(F.col("n") > crowd).select("node", "bits").distinct()
    between = many.select("node", "bits", F.explode(_within(F.col("bits"), max_bits // 2)).alias("pattern"))
    centre = written(between.groupBy("pattern").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1"), "centres")
    through = between.join(centre.hint("merge"), "pattern").filter("a <> node").select("a", F.col("node").alias("b"))
    return pairs.unionByName(through).distinct()


def _classes(rows: DataFrame, key: Column, max_bits: int) -> DataFrame:
    """(bits, least, class) of every fingerprint in ``rows``: the least ``key`` of its rows, and the class it is in.

    The fingerprints themselves are linked, so rows with a missing or repeated id group like any others.
    """
    distinct = rows.groupBy("bits").agg(F.min(key).alias("least"))
    found = connected_components(close_pairs(distinct.select(F.col("bits").alias("node"), "bits"), max_bits))
    return distinct.join(found.hint("merge"), F.col("bits") == F.col("node"), "left") \
        .select("bits", "least", F.coalesce("component", "bits").alias("class"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits, component_id) of every row: the smallest id reachable through close fingerprints.

    Texts without a word, null ones included, share the fingerprint 0. Repeated rows each get their result.
    """
    rows = written(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("bits")),
                   "fingerprints")
    classes = written(_classes(rows, F.col("id"), max_bits), "fingerprint-classes")
    # Written first, so that the join can split a class of very many fingerprints.
    smallest = written(classes.groupBy("class").agg(F.min("least").alias("component_id")), "smallest-ids")
    found = classes.select("bits", "class").join(smallest.hint("merge"), "class")
    return rows.join(found.hint("merge"), "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def first_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate class, columns unchanged: the one with the smallest id, missing ids last.

    Among different texts with that id, a hash of the text decides; of equal ones, one stays.
    Only ids and hashes are shuffled to find the classes; the rows themselves move once.
    """
    digest = F.coalesce(F.md5(F.col(text_col).cast("binary")), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), digest.alias("digest"))
    prints = written(docs.select(key.alias("key"), fingerprint(F.col(text_col), shingle_words).alias("bits")), "fingerprints")
    firsts = _classes(prints, F.col("key"), max_bits).groupBy("class").agg(F.min("least").alias("first")) \
        .select(F.col("first.id").alias("first"), F.col("first.digest").alias("first_digest")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), digest.alias("digest"))
    same = F.col("id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("first_digest"))
    return rows.join(firsts.hint("merge"), same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
