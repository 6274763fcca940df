"""Small helpers that the corpus operators share: reading tables, hash splits, samples, written steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir

# ASCII white space as a regular expression class, and the words between it.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the cluster's shared storage and read back.

    This cuts the lineage: later steps reread the files, so a lost executor
    never repeats the work before them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_split(id_col: str, parts: int, held: int) -> Column:
    """True for rows whose crc32 of the id as text leaves ``held`` modulo ``parts``; null ids are not held out."""
    text = F.col(id_col).cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % parts == held, F.lit(False))


def sample_per_label(rows: DataFrame, id_col: str, label_col: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label, and never more than twice that many per label on average.

    Rows are chosen by a hash of their id, so the sample is the same on every run
    and needs no sort. Only the two narrow columns are read to count the labels.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for label, n in counts.items():
        keep = keep | ((F.col(label_col) == F.lit(label)) & (share < min(1.0, per_label / n)))
    return rows.filter(keep).limit(2 * per_label * len(counts))


def byte_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of ``texts`` of at most ``most_bytes``, or of a single longer text."""
    yield from size_slices(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64), most_bytes)


def size_slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive runs of ``sizes`` that add up to at most ``most``, or of a single larger one."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > most:
            yield start, i - start
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes) - start


def word_runs(text: bytes, run_bytes: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in UTF-8, in runs of about ``run_bytes``, so that a very long text is never held as one list."""
    start = 0
    while start < len(text):
        end = start + run_bytes
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[start:end].split()  # on bytes, ASCII white space alone
        start = end


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings of an array without nulls, and where each starts and ends among them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]
