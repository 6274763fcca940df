"""Quality rules learned as a decision list over plain text statistics.

Sequential covering learns one rule at a time: it grows a conjunction of
thresholds that singles out bad documents, prunes it on rows it has not seen, and
removes what the rule covers before it looks for the next. The result is an ordered
list of readable conditions, applied as one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import SPACE, WORD, read, written

MIN_WORDS = 50
#: Largest percentage of a text's words that may stand in repeated three-word windows.
MAX_REPEATED = 50
#: Thresholds tried for each measure. With six measures this bounds the table of counts to 6 ** 6 * 4 rows.
CUTS = 5
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_CONDITIONS = 3
MAX_RULES = 12

# What the rules may ask about, in terms of the statistics.
MEASURES: dict[str, str] = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "n_words": "n_words",
}
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def with_statistics(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with the columns of STATISTICS added for the column ``text``; a null text has no words.

    n_repeat_words counts the words inside three-word windows that occur twice or
    more in the text. Window hashes are sorted together with their positions, so
    equal windows become neighbours and a long text costs no more per word.
    """
    kept = rows.columns
    rows = rows.withColumn("_text", F.coalesce(text, F.lit("")))
    rows = rows.select(
        *kept, F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"(?!{SPACE})[\\s\\S]")).alias("_lines"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    windows = "transform(slice(_words, 1, greatest(size(_words) - 2, 0)), " \
              "(w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"
    rows = rows.select(
        *kept, "n_symbols", "n_capitals", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(windows).alias("_windows"))
    rows = rows.withColumn("_sorted", F.expr(
        "if(size(array_distinct(_windows)) = size(_windows), array(), "
        "sort_array(transform(_windows, (h, i) -> struct(h as hash, i as place))))"))
    rows = rows.withColumn("_repeated", F.expr(
        "sort_array(filter(transform(_sorted, (x, j) -> if("
        "x.hash <=> get(_sorted, j - 1).hash or x.hash <=> get(_sorted, j + 1).hash, x.place, null)), p -> p is not null))"))
    # A window covers three words, or fewer where the next repeated one starts earlier.
    rows = rows.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(_repeated, (p, j) -> cast(least(coalesce(get(_repeated, j + 1) - p, 3), 3) as bigint)), 0L, (a, b) -> a + b)"))
    return rows.select(*kept, *STATISTICS)


def base_failed() -> Column:
    """The fixed floor: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that marks a document as bad."""
    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def verdict(rules: list[Rule]) -> Column:
    """The first rule that a row meets, as text, or null: an ordered conditional expression."""
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        met = F.lit(True)
        for condition in rule.conditions:
            met = met & condition.column()
        chain = chain.when(met, F.lit(str(rule)))
    return chain


def _counts(labelled: DataFrame, cuts: dict[str, list[float]]) -> list[dict]:
    """Good and bad rows by the interval each measure falls into; a bounded table however many rows there are."""
    level = {m: sum((F.expr(MEASURES[m]) > cut).cast("int") for cut in found) if found else F.lit(0)
             for m, found in cuts.items()}
    part = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(3)) == 0
    rows = labelled.groupBy(*(column.alias(m) for m, column in level.items()), part.alias("prune"))
    return [r.asDict() for r in rows.agg(F.sum((F.col("good") == 0).cast("long")).alias("bad"),
                                         F.sum((F.col("good") == 1).cast("long")).alias("fine")).collect()]


def _covered(cells: list[dict], tests: list[tuple[str, bool, int]]) -> list[dict]:
    return [c for c in cells if all((c[m] > cut) == above for m, above, cut in tests)]


def _precision(cells: list[dict]) -> tuple[float, int]:
    bad, fine = sum(c["bad"] for c in cells), sum(c["fine"] for c in cells)
    return (bad + 0.5) / (bad + fine + 1), bad


def learn(labelled: DataFrame) -> list[Rule]:
    """Learn the ordered rules from rows with ``id``, ``good`` (1 or 0) and the STATISTICS.

    Rows that fail the fixed floor need no rule and are left out. Without bad rows there are no rules.
    """
    labelled = labelled.filter(F.col("good").isin(0, 1) & ~base_failed())
    bad = labelled.filter("good = 0")
    points = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    spread = bad.agg(*(F.percentile_approx(F.expr(sql).cast("double"), points, 1000).alias(m) for m, sql in MEASURES.items()),
                     ).first().asDict()
    usual = labelled.filter("good = 1").agg(*(F.percentile_approx(F.expr(sql).cast("double"), [0.01, 0.99], 1000).alias(m)
                                              for m, sql in MEASURES.items())).first().asDict()
    # Thresholds: where the good documents end on either side, and the quantiles of the bad ones.
    cuts = {m: sorted({*(usual[m] or []), *(spread[m] or [])[1:CUTS - 1]}) for m in MEASURES}
    cells, rules = _counts(labelled, cuts), []
    while len(rules) < MAX_RULES:
        grow, prune = [c for c in cells if not c["prune"]], [c for c in cells if c["prune"]]
        tests: list[tuple[str, bool, int]] = []
        while len(tests) < MAX_CONDITIONS and _precision(_covered(grow, tests))[0] < 1 - 1e-3:
            now = _covered(grow, tests)
            best = max(((_gain(now, t), t) for m in MEASURES for cut in range(len(cuts[m])) for above in (True, False)
                        for t in [(m, above, cut)]), default=(0, None))
            if best[0] <= 0:
                break
            tests.append(best[1])
        while len(tests) > 1 and _precision(_covered(prune, tests[:-1]))[0] >= _precision(_covered(prune, tests))[0]:
            tests.pop()
        both, held = _precision(_covered(cells, tests)), _precision(_covered(prune, tests))
        if not tests or both[1] < MIN_COVERED or both[0] < MIN_PRECISION or (held[1] and held[0] < MIN_PRECISION - 0.1):
            break
        rules.append(Rule(tuple(Condition(m, above, cuts[m][cut]) for m, above, cut in tests)))
        cells = [c for c in cells if c not in _covered(cells, tests)]
    return rules


def _gain(cells: list[dict], test: tuple[str, bool, int]) -> float:
    """How much a further condition sharpens the rule, weighted by the bad rows that it keeps."""
    before, after = _precision(cells), _precision(_covered(cells, [test]))
    return after[1] * (after[0] - before[0])


def judged(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rows`` with their statistics, plus base_failed, the rule met (null: none) and kept."""
    rows = rows.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    rows = written(with_statistics(docs, "text").drop("text"), "text-statistics")
    labels = read(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return judged(rows, learn(rows.join(labels, "doc_id").withColumnRenamed("doc_id", "id")))


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass rules learned from those of them that ``labels`` rates; columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"))
    rows = written(with_statistics(rows, "row.text"), "text-statistics")
    rated = rows.select(F.col("row.doc_id").alias("id"), *STATISTICS).join(
        labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("good")), "id")
    return judged(rows, learn(rated)).filter("kept").select("row.*")
