"""Token counts through a cache keyed by content and tokenizer.

Each text is reduced to a digest and joined to the counts that earlier runs
stored for the same tokenizer. Only distinct texts without a stored count are
encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import tokens
from ledgerline.llm.corpus import read, written
from ledgerline.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
TOKEN_LIMIT = 512


def content(text: Column) -> Column:
    """What a count depends on: the text itself, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(content(text), 256))


def count_tokens(text: Column, definition: str) -> Column:
    """Number of tokens of a text column, encoding each distinct word of a batch once."""
    @F.arrow_udf("bigint")
    def count(words: pa.Array) -> pa.Array:
        return pc.list_value_length(tokens.encode(words, definition)).cast(pa.int64())
    return count(tokens.words_of(text, definition))


def stored_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) stored for ``tokenizer``; a cache that does not exist yet is created empty.

    Two runs at the same time may have stored the same text twice.
    """
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == tokenizer).select("digest", "n_tokens")


def with_token_counts(docs: DataFrame, definition: str, cache: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of ``docs``, filling the cache at the path ``cache``.

    A null text counts as an empty one. Repeated rows each get their count.
    """
    spark = docs.sparkSession
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    texts = docs.select(content(F.col(text_col)).alias("text"), digest(F.col(text_col)).alias("digest"))
    # Copies go before the join, which then has one row per text on its left.
    misses = texts.dropDuplicates(["digest"]).join(stored_counts(spark, cache, tokenizer), "digest", "left_anti")
    misses.select(F.lit(tokenizer).alias("tokenizer"), "digest",
                  count_tokens(F.col("text"), definition).alias("n_tokens")).write.mode("append").parquet(cache)
    rows = docs.select(F.col(id_col), F.octet_length(content(F.col(text_col))).cast("long").alias("n_bytes"),
                       digest(F.col(text_col)).alias("digest"))
    # One count per text, written first, so that the join can split a text with very many copies.
    counts = written(stored_counts(spark, cache, tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    return rows.join(counts, "digest").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit.

    ``cache`` is the folder of counts that runs share; without one, this run starts its own.
    """
    definition = tokens.load_definition(tokens.tokenizer_path())
    counts = with_token_counts(read(spark, tables_dir, "documents"), definition,
                               cache or new_work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
