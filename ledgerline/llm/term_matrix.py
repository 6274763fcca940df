"""A sparse document-term matrix over one dictionary of all words.

The matrix comes in shards of compressed sparse rows: a list column of an Arrow batch
is just that, the entries of all rows in one array and where each row ends. A task
numbers the words of a shard by itself and packs its distinct words into buckets by
hash. Each bucket numbers its words for the whole corpus, which moves a word once per
shard and not once per document, and the numbers are then put back into the shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import byte_slices, word_runs, written

#: Bytes of text in one shard; a longer text has a shard of its own.
SHARD_BYTES = 8 << 20
#: Parts of the dictionary. One task holds the distinct words of one part at a time.
BUCKETS = 64


def _lists(ends: list[int], values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _local_shard(shard: int, rows: pa.Array, texts: pa.Array, buckets: int) -> Iterator[pa.RecordBatch]:
    """The rows of some documents, then their distinct words by bucket. A row's codes are places in all these words."""
    codes: defaultdict = defaultdict(count().__next__)
    ends, terms, counts = [0], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for text in texts:
        runs = [np.fromiter(map(codes.__getitem__, words), np.int32, len(words)) for words in word_runs(text.as_py() or b"")]
        found, times = np.unique(np.concatenate([terms[0], *runs]), return_counts=True)
        terms.append(found)
        counts.append(times.astype(np.int32))
        ends.append(ends[-1] + len(found))
    bucket = np.fromiter(map(crc32, codes), np.uint32, len(codes)) % buckets
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(codes), np.int32)
    place[order] = np.arange(len(codes), dtype=np.int32)
    used, starts = np.unique(bucket[order], return_index=True)
    words = pa.array(list(codes), pa.binary()).take(pa.array(order))
    pieces = pa.ListArray.from_arrays(pa.array([*starts, len(codes)], pa.int32()), words)
    for batch in ({"row": rows, "codes": _lists(ends, place[np.concatenate(terms)]), "counts": _lists(ends, np.concatenate(counts)),
                   "bucket": pa.nulls(len(rows), pa.int32()), "words": pa.nulls(len(rows), pieces.type)},
                  {"row": pa.nulls(len(used), rows.type), "codes": pa.nulls(len(used), pa.list_(pa.int32())),
                   "counts": pa.nulls(len(used), pa.list_(pa.int32())), "bucket": pa.array(used, pa.int32()), "words": pieces}):
        yield pa.record_batch({"shard": pa.array(np.full(len(batch["row"]), shard))} | batch)


def _local_shards(docs: DataFrame, text_col: str, shard_bytes: int, buckets: int) -> DataFrame:
    """Rows (shard, row, codes, counts) of all documents, and rows (shard, bucket, words) of the shards' own dictionaries."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts, rows = batch.column("text").cast(pa.large_binary()), batch.column("row")
            for start, length in byte_slices(texts, shard_bytes):
                yield from _local_shard(next(numbers), rows.slice(start, length), texts.slice(start, length), buckets)

    rows = docs.select(F.struct(*(name for name in docs.columns if name != text_col)).alias("row"), F.col(text_col).alias("text"))
    row = rows.schema["row"].dataType.simpleString()
    return written(rows.mapInArrow(build, f"shard bigint, row {row}, codes array<int>, counts array<int>, bucket int, "
                                          "words array<binary>"), "local-shards")


def _number_words(pieces: DataFrame, buckets: int) -> DataFrame:
    """(shard, bucket, terms) of each piece, and (bucket, terms, words) with the whole dictionary of each bucket.

    Pieces stream past in a fixed order, so a task run again gives the same numbers; only one bucket's words are held.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, defaultdict(count().__next__)

        def numbered(shard: int | None, terms: np.ndarray, words: list | None) -> pa.RecordBatch:
            return pa.record_batch({
                "shard": pa.array([shard], pa.int64()), "bucket": pa.array([current], pa.int32()),
                "terms": _lists([0, len(terms)], current + buckets * terms), "words": pa.array([words], pa.list_(pa.binary()))})

        for batch in batches:
            for shard, bucket, words in zip(*(batch.column(name) for name in ("shard", "bucket", "words")), strict=True):
                if bucket.as_py() != current:
                    if seen:
                        yield numbered(None, np.arange(len(seen)), list(seen))
                    current, seen = bucket.as_py(), defaultdict(count().__next__)
                words = words.as_py()
                yield numbered(shard.as_py(), np.fromiter(map(seen.__getitem__, words), np.int64, len(words)), None)
        if seen:
            yield numbered(None, np.arange(len(seen)), list(seen))

    dealt = pieces.repartition("bucket").sortWithinPartitions("bucket", "shard")
    return written(dealt.mapInArrow(number, "shard bigint, bucket int, terms array<bigint>, words array<binary>"), "terms")


def _put_back(shard: pa.Table, pieces: pa.Table) -> pa.Table:
    """The rows of one shard with the corpus's numbers in place of the shard's own."""
    shard = shard.combine_chunks()
    terms = pa.chunked_array([piece.values for _, piece in sorted(
        (bucket.as_py(), terms) for bucket, terms in zip(pieces["bucket"], pieces["terms"], strict=True))], pa.int64())
    codes = shard["codes"].chunk(0)
    ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(codes)))]
    found = terms.take(codes.flatten()).combine_chunks()
    return pa.table({"shard": shard["shard"], "row": shard["row"], "terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found),
                     "counts": shard["counts"]})


def term_matrix(docs: DataFrame, text_col: str = "text", shard_bytes: int = SHARD_BYTES,
                buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``docs`` and its dictionary (term, word).

    The matrix has one row per document: its shard, the document's other columns as ``row``, the numbers of
    its distinct words as ``terms`` and how often each occurs as ``counts``. Words are what ASCII white space
    separates, compared exactly. A null text has no entries; repeated rows are rows of their own.
    """
    local = _local_shards(docs, text_col, shard_bytes, buckets)
    numbered = _number_words(local.filter("bucket IS NOT NULL").select("shard", "bucket", "words"), buckets)
    dictionary = numbered.filter("shard IS NULL").select(F.inline(F.arrays_zip("terms", "words"))) \
        .select(F.col("terms").alias("term"), F.col("words").cast("string").alias("word"))
    rows = local.filter("bucket IS NULL").select("shard", "row", "codes", "counts")
    pieces = numbered.filter("shard IS NOT NULL").select("shard", "bucket", "terms")
    schema = f"shard bigint, row {rows.schema['row'].dataType.simpleString()}, terms array<bigint>, counts array<int>"
    return rows.groupBy("shard").cogroup(pieces.groupBy("shard")).applyInArrow(_put_back, schema), dictionary


def row_sums(matrix: DataFrame) -> DataFrame:
    """The documents of a matrix with ``n_words``, their row's sum, and ``n_distinct``, its number of entries."""
    return matrix.select("row.*", F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_words"),
                         F.size("terms").cast("long").alias("n_distinct"))
