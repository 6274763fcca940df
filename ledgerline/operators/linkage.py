"""Clients that are probably one person, in spite of slips and missing values.

Only clients that share two facts about a person are compared. Each comparison gives a
level per field: equal, close, different or unknown. How much a level tells is learned
without known pairs: how often strangers agree follows from the values' frequencies and
from pairs drawn by chance, and how often the same person's records agree from an
expectation-maximisation over the counts of all level combinations.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import blank_to_null
from ledgerline.operators.near_numbers import one_slip_apart
from ledgerline.session import stored

FIELDS = ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "phone")
UNKNOWN, DIFFERENT, CLOSE, EQUAL = 0, 1, 2, 3
#: Facts of which two must agree for a comparison; one of them must be rare.
RARE, COMMON = ("passport_num", "phone", "date_of_birth"), ("first_name", "last_name")
#: Pairs drawn by chance per client, to learn how strangers compare.
DRAWS = 8
ROUNDS = 50


def _cleaned(clients: DataFrame) -> DataFrame:
    texts = [blank_to_null(name).alias(name) for name in FIELDS if name != "date_of_birth"]
    return clients.where(F.col("client_id").isNotNull()).select("client_id", "date_of_birth", *texts).dropDuplicates(["client_id"])


def _level(name: str) -> Column:
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    close = F.abs(F.date_diff(a, b)) <= 1 if name == "date_of_birth" else one_slip_apart(a, b)
    return F.when(a.isNull() | b.isNull(), UNKNOWN).when(a == b, EQUAL).when(close, CLOSE).otherwise(DIFFERENT)


def _compared(clients: DataFrame, keys: list[Column]) -> DataFrame:
    """Each pair of clients with a key in common, once, with its level in every field."""
    row = F.struct("client_id", *FIELDS)
    keyed = clients.select(row.alias("row"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
    pairs = keyed.withColumnRenamed("row", "a").join(keyed.withColumnRenamed("row", "b"), "key").where("a.client_id < b.client_id")
    return pairs.select(F.col("a.client_id").alias("client_a"), F.col("b.client_id").alias("client_b"),
                        *(_level(name).alias(name) for name in FIELDS)).distinct()


def _shared_facts() -> list[Column]:
    """One key for every two facts; NULL where one of them is missing. Last names count by their start."""
    facts = {name: F.col(name).cast("string") for name in (*RARE, *COMMON)} | {"last_name": F.substring("last_name", 1, 3)}
    chosen = [(x, y) for x, y in combinations(facts, 2) if x in RARE and (x, y) != ("date_of_birth", "last_name")]
    return [F.when(facts[x].isNotNull() & facts[y].isNotNull(), F.concat_ws("\x1f", F.lit(f"{x} {y}"), facts[x], facts[y])) for x, y in chosen]


def _strangers(clients: DataFrame, total: int) -> dict[str, dict[int, float]]:
    """How often two strangers have each level, where both values are known."""
    chance = [F.concat_ws(" ", F.lit(i), F.pmod(F.xxhash64("client_id", F.lit(i)), F.lit(max(total, 1)))) for i in range(DRAWS)]
    drawn = _compared(clients, chance).agg(*(F.count(F.when(F.col(name) == level, 1)).alias(f"{name} {level}")
                                             for name in FIELDS for level in (DIFFERENT, CLOSE))).first()
    found = {}
    for name in FIELDS:
        # Equal values are too rare to meet by chance, but their share follows from how often each value occurs.
        known, squares = clients.where(F.col(name).isNotNull()).groupBy(name).count().agg(
            F.sum("count"), F.sum(F.col("count").cast("double") * (F.col("count") - 1))).first()
        equal = max((squares or 0) / max((known or 0) * ((known or 0) - 1), 1), 0.5 / max(total, 1) ** 2)
        unequal = drawn[f"{name} {CLOSE}"] + drawn[f"{name} {DIFFERENT}"] + 1
        close = (1 - equal) * (drawn[f"{name} {CLOSE}"] + 0.5) / unequal
        found[name] = {EQUAL: equal, CLOSE: close, DIFFERENT: max(1 - equal - close, 1e-9)}
    return found


def estimate(counts: Mapping[tuple[int, ...], int], strangers: Mapping[str, Mapping[int, float]],
             total: int) -> tuple[float, dict[str, dict[int, float]]]:
    """Log odds that two of ``total`` clients are one person, and what each level of each field adds to them.

    ``counts`` has the number of compared pairs by their levels. All pairs that were not compared are taken for strangers.
    """
    everyone = max(total * (total - 1) / 2, 1)
    same = {name: {EQUAL: 0.9, CLOSE: 0.05, DIFFERENT: 0.05} for name in FIELDS}
    share = min(0.1 * max(total, 1) / everyone, 0.5)
    for _ in range(ROUNDS):
        weights = {name: {level: log(same[name][level] / strangers[name][level]) for level in same[name]} | {UNKNOWN: 0.0} for name in FIELDS}
        prior = log(share / (1 - share))
        matches, agreed = 0.5, {name: {EQUAL: 0.9, CLOSE: 0.05, DIFFERENT: 0.05} for name in FIELDS}
        for levels, n in counts.items():
            odds = prior + sum(weights[name][level] for name, level in zip(FIELDS, levels, strict=True))
            expected = n / (1 + exp(-max(min(odds, 500), -500)))
            matches += expected
            for name, level in zip(FIELDS, levels, strict=True):
                if level != UNKNOWN:
                    agreed[name][level] += expected
        same = {name: {level: n / sum(found.values()) for level, n in found.items()} for name, found in agreed.items()}
        share = min(matches / everyone, 0.5)
    return prior, weights


def same_people(clients: DataFrame) -> DataFrame:
    """Pairs (client_a, client_b) that are probably one person, with the probability ``score`` of 0.5 to 1.

    ``clients`` has ``client_id`` and the FIELDS. Blank values are unknown; of repeated ids, one row counts.
    """
    clients = stored(_cleaned(clients), "people")
    total = clients.count()
    pairs = stored(_compared(clients, _shared_facts()), "compared-people")
    counts = {tuple(row[name] for name in FIELDS): row["n"] for row in pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).collect()}
    prior, weights = estimate(counts, _strangers(clients, total), total)
    odds = F.lit(prior)
    for name in FIELDS:
        for level, weight in weights[name].items():
            odds = odds + F.when(F.col(name) == level, weight).otherwise(0.0)
    return pairs.select("client_a", "client_b", (1 / (1 + F.exp(-odds))).alias("score")).where("score >= 0.5")
