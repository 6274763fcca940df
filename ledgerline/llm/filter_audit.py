"""How document filters interact: what each removes, in every order they could run in.

Every document is reduced to the set of filters it fails. Documents are then counted
per part and set, and all orders are worked out from these counts, so the texts are
read once however many orders there are. The word counts come from a document-term
matrix, whose row sums and numbers of entries are a text's words and distinct words.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.corpus import read, written
from ledgerline.llm.term_matrix import row_sums, term_matrix

MIN_WORDS = 200
#: Least percentage of a text's words that differ from each other.
MIN_DISTINCT = 50
#: Largest percentage of capital letters A to Z among a text's characters.
MAX_CAPITALS = 2
SYMBOLS = "[#$%&*|]"
#: Short, repetitive, shouting, marked-up, copied: one letter each, in this order.
FILTERS = "ABCDE"
#: Orders grow with the factorial of the filters: 7 filters have 5040.
MOST_FILTERS = 7


def _steps(filters: str) -> Column:
    """Every filter after every set of earlier ones, with the number of orders in which that happens."""
    n = len(filters)
    found = [(sum(1 << i for i in chosen), 1 << step, factorial(size) * factorial(n - 1 - size))
             for step in range(n) for size in range(n)
             for chosen in combinations([i for i in range(n) if i != step], size)]
    return F.from_json(F.lit(str([list(x) for x in found])), "array<array<int>>")


def _orders(spark: SparkSession, filters: str) -> DataFrame:
    """(filter_order, step, before, filter) of every step of every order."""
    rows = [("".join(order), step + 1, sum(1 << filters.index(x) for x in order[:step]), 1 << filters.index(letter))
            for order in permutations(filters) for step, letter in enumerate(order)]
    return spark.createDataFrame(rows, "filter_order string, step int, before int, filter int")


def audit(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from documents counted by the filters they fail.

    ``counted`` has ``part``, ``fails`` (bit i stands for the i-th filter), ``docs``, ``good`` and ``toxic``.
    Counts of the same part and bits are added up, so copies may also be taken off again by negative counts.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters")
    counted = counted.groupBy("part", "fails").agg(*(F.sum(name).alias(name) for name in ("docs", "good", "toxic")))
    each = counted.withColumn("at", F.explode(_steps(filters))) \
        .withColumns({"before": F.col("at")[0], "filter": F.col("at")[1], "orders": F.col("at")[2]})
    fails, earlier = F.col("fails").bitwiseAND(F.col("filter")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0

    def total(what: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(what)).otherwise(0)).cast("long")

    steps = each.groupBy("part", "before", "filter", "orders").agg(
        total("docs", ~fails & ~earlier).alias("kept"), total("docs", fails & ~earlier).alias("removed"),
        total("docs", fails & earlier).alias("redundant"), total("docs", F.col("fails") == F.col("filter")).alias("unique_fails"),
        total("good", fails & ~earlier).alias("good_lost"), total("toxic", fails & ~earlier).alias("toxic_lost"))
    steps = steps.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    # The orders are a fixed table of at most a few thousand rows.
    return steps.join(F.broadcast(_orders(counted.sparkSession, filters)), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _bits(*tests: Column) -> Column:
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by source and failed filters, as ``audit`` takes them.

    A null text is an empty one and a null source the part ''. Of equal texts, the row with the smallest
    doc_id passes the filter for copies; a repeated row is a copy too, and missing ids come last. Only
    documents with a label count as good or toxic; of repeated labels, the largest counts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS * F.length(text)).alias("shouts"),
        text.rlike(SYMBOLS).alias("marked"), text.alias("text"))
    sums = row_sums(term_matrix(rows)[0])
    fails = _bits(F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"), F.col("shouts"), F.col("marked"))
    rated = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = sums.select("doc_id", "part", "digest", fails.alias("fails")).join(rated, "doc_id", "left")
    marks = [F.coalesce((F.col(name) == 1).cast("int"), F.lit(0)).alias(to) for name, to in (("quality", "good"), ("toxic", "toxic"))]
    rows = written(rows.select("doc_id", "part", "digest", "fails", *marks), "failed-filters")
    # All rows are counted as copies, and the first of each text is then moved to those that are none. Both
    # counts are made inside each task before any shuffle, so a text with very many copies is no burden.
    copied = 1 << FILTERS.index("E")
    every = rows.groupBy("part", "fails", "good", "toxic").agg(F.count("*").alias("n"))
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", "good", "toxic")).alias("first")) \
        .groupBy("first.part", "first.fails", "first.good", "first.toxic").agg(F.count("*").alias("n"))
    counts = every.select("*", F.lit(copied).alias("more")).unionByName(first.select("*", F.lit(0).alias("more"))) \
        .unionByName(first.withColumns({"n": -F.col("n"), "more": F.lit(copied)}))
    return counts.select("part", (F.col("fails") + F.col("more")).alias("fails"), F.col("n").alias("docs"),
                         (F.col("n") * F.col("good")).alias("good"), (F.col("n") * F.col("toxic")).alias("toxic"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source of the documents, in every order."""
    return audit(failed_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")))
