"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes
every stage's result to the cluster's shared folder and reads it again as the next
stage's input, so a lost executor repeats at most one stage. ``tables_dir`` holds
the tables ``documents`` and ``labels``; the language model and the quality rules are learned from
those of its documents that have a language or a rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language_id, mixing, quality_rules, simhash, tokens
from ledgerline.llm.corpus import read, written

#: Least share of a text's words that must agree on its language.
MIN_LANGUAGE_SHARE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose words speak a known language; those without a letter or a clear language go."""
    model = language_id.fit_on(language_id.training_part(read(spark, tables_dir, "documents")))
    found = docs.select(F.struct("*").alias("row"), language_id.language_of(F.col("text"), model).alias("found"))
    return found.filter((F.col("found.lang") != language_id.UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SHARE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the learned quality rules."""
    return quality_rules.filter_documents(docs, read(spark, tables_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return simhash.first_of_each(docs)


def target_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks; a document taken twice stands there twice."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, ready for training."""
    definition = tokens.load_definition(tokens.tokenizer_path())
    return tokens.encode_documents(docs, definition).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("mixing sources to target weights", target_mix),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
