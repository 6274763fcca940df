"""Mixing sources to target weights by fitting each source's word budget.

Documents are counted by source and exact length. From these counts alone a plan
says how many documents of each length a source gives: the same share of every
length first, then a bounded-knapsack fit of what is left of the budget. The
documents themselves are picked by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import WORD, read, written

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2
SEED = 17
#: Words of a source's budget that the fit may choose anew in search of a better sum.
FITTED_WORDS = 1 << 20
#: Bits of a document's hash that split a class of equally long documents while the last pick is located.
_SPLIT_BITS = 10

PLAN_SCHEMA = "source string, size bigint, repeats int, picked bigint"


def size_of(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
            most: float = MAX_REPEAT) -> dict[str | None, float]:
    """Words each source should give: a share by weight, at most ``most`` times its size, the excess shared again.

    ``weights`` go round the sources in code point order, null last.
    """
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    budget, found, free = total_share * sum(sizes.values()), {}, list(order)
    while free:
        unit = budget / sum(weight[s] for s in free)
        above = [s for s in free if unit * weight[s] > most * sizes[s]]
        if not above:
            return found | {s: unit * weight[s] for s in free}
        for source in above:
            found[source] = float(most * sizes[source])
            budget -= found[source]
        free = [s for s in free if s not in found]
    return found


def _fill(spare: dict[int, int], room: int, goal: int) -> dict[int, int]:
    """Documents of each length in ``spare`` whose lengths sum to ``goal``, or else as near below ``room`` as can be."""
    # Bit b of ``reached`` says that some choice of the bundles so far has b words.
    steps, reached, cap = [], 1, (1 << (room + 1)) - 1
    for size in sorted(spare):
        left, bundle = spare[size], 1
        while left and bundle * size <= room and not reached >> goal & 1:
            bundle = min(bundle, left)
            more = reached | reached << size * bundle & cap
            if more == reached:  # further documents of this length reach nothing new either
                break
            steps.append((size, bundle, reached))
            reached, left, bundle = more, left - bundle, 2 * bundle
    at, chosen = reached.bit_length() - 1, dict.fromkeys(spare, 0)
    for size, bundle, before in reversed(steps):
        if not before >> at & 1:
            chosen[size] += bundle
            at -= size * bundle
    return chosen


def fit_lengths(counts: dict[int, int], budget: int, widest: int = FITTED_WORDS) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum to ``budget``, or as near below it as can be.

    ``counts`` has the documents of each length. Every length first gives its share of the budget, where what a long
    length can't give in whole documents passes to the next shorter one. Then some documents are given back and a
    knapsack fit chooses anew, with more of them as long as a better sum may exist. For budgets up to ``widest`` the
    result is the best there is; above, the fit stops once that many words were chosen anew.
    """
    total, picked, upto, given = sum(size * n for size, n in counts.items()), dict.fromkeys(counts, 0), 0, 0
    for size in sorted((size for size in counts if size), reverse=True):
        upto += size * counts[size]
        picked[size] = min(counts[size], (upto * budget // total - given) // size)
        given += size * picked[size]
    short = sorted(size for size in counts if 0 < size <= budget)
    step, room = math.gcd(*short), 256
    while short:
        free, kept = budget - given, dict(picked)
        for size in short:
            back = min(picked[size], max(0, room - free) // size)
            kept[size] -= back
            free += back * size
        goal = free - free % step  # no choice comes nearer, as all sums are multiples of ``step``
        chosen = _fill({size: counts[size] - kept[size] for size in short}, free, goal)
        if sum(size * n for size, n in chosen.items()) == goal or room >= min(widest, budget):
            return kept | {size: kept[size] + n for size, n in chosen.items()}
        room *= 4
    return picked


def _plan(classes: DataFrame, wanted: dict[str | None, float], sizes: dict[str | None, int]) -> DataFrame:
    """Repeats of every document and further picks, by source and length. A group has a row per length, not per document."""
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(group["source"].iloc[0]) else group["source"].iloc[0]
        repeats = int(wanted[source] // sizes[source]) if sizes[source] else 0
        budget = round(wanted[source] - repeats * sizes[source])
        counts = dict(zip(group["size"].tolist(), group["n"].tolist(), strict=True))
        picked = fit_lengths(counts, budget)
        return pd.DataFrame({"source": group["source"], "size": group["size"], "repeats": repeats,
                             "picked": group["size"].map(picked)})
    return classes.groupBy("source").applyInPandas(fit, PLAN_SCHEMA)


def _last_picks(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """For each class with picks, the largest hash that is still picked.

    Hashes are counted by their leading bits first; only the part in which the
    last pick falls is ranked, so a length that very many documents share is never sorted in one task.
    """
    same = ["source", "size"]
    parts = rows.groupBy(*same, "part").agg(F.count("*").alias("n"))
    running = Window.partitionBy(*same).orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    plan = classes.filter("picked > 0")
    last = (_on_class(parts.withColumn("upto", F.sum("n").over(running)), plan, "inner")
            .filter("upto >= picked and upto - n < picked")
            .select(*same, "part", (F.col("picked") - F.col("upto") + F.col("n")).alias("rank")))
    other = last.select(*(F.col(c).alias(f"_{c}") for c in last.columns))
    ranked = rows.join(other, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
                       & (F.col("part") == F.col("_part")))
    place = F.row_number().over(Window.partitionBy(*same, "part").orderBy("hash"))
    return ranked.withColumn("place", place).filter("place = _rank").select(*same, F.col("hash").alias("last"))


def _on_class(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on source and size, with null as a source of its own."""
    right = right.withColumnsRenamed({"source": "_source", "size": "_size"})
    on = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    return left.join(right, on, how).drop("_source", "_size")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, seed: int = SEED,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with size, source_size, target and copies (how often the mix takes it).

    One row per source reaches the driver. Rows that repeat an id share its hash
    and are taken together. Where the id is missing, the text stands in for it.
    """
    number = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col), F.lit(seed))).otherwise(F.xxhash64(F.col(id_col), F.lit(seed)))
    keyed = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size_of(F.col(text_col)).alias("size"),
                        number.alias("hash"))
    narrow = written(keyed.select("source", "size", "hash",
                                  F.shiftright("hash", 64 - _SPLIT_BITS).alias("part")), "document-sizes")
    classes = narrow.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = {r["source"]: r["total"] for r in
             classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()}
    wanted = targets(sizes, weights, total_share)
    plan = written(_plan(classes, wanted, sizes), "mixing-plan")
    plan = written(_on_class(plan, _last_picks(narrow, plan), "left"), "mixing-picks")
    spark = docs.sparkSession
    per_source = spark.createDataFrame([(s, sizes[s], wanted[s]) for s in sizes],
                                       "_source string, source_size bigint, target double")
    plan = plan.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    copies = F.col("repeats") + F.when(F.col("hash") <= F.col("last"), 1).otherwise(0)
    return _on_class(keyed, plan, "inner").select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, columns unchanged."""
    return mix(docs).select(F.explode(F.expr("array_repeat(row, copies)")).alias("row")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    found = mix(read(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
