"""Operational tables over JDBC: parallel changed-row extracts and batched writes.

The extract sends the load-mark filter to the database inside the query and
splits the key space into ranges, one task and one connection per range, so
neither the filter nor the split needs the whole table in Spark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def timestamp_literal(ts: datetime) -> str:
    """An ANSI SQL timestamp literal, to the microsecond."""
    return f"TIMESTAMP '{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def changed_since_sql(mark: datetime | None, update_col: str = "update_dt",
                      create_col: str = "create_dt") -> str:
    """Rows whose update time, or creation time when never updated, is after ``mark``.

    Rows with neither date are not extracted once a mark exists.
    """
    if mark is None:
        return "1 = 1"
    m = timestamp_literal(mark)
    return f"({update_col} > {m} OR ({update_col} IS NULL AND {create_col} > {m}))"


def key_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """Predicates splitting a text key into ``len(boundaries) + 1`` disjoint ranges.

    Each key falls in exactly one range: below the first boundary, between two
    neighbours (lower bound included), or at or above the last. NULL keys form
    one more range of their own.
    """
    bounds = sorted(set(boundaries))
    q = [b.replace("'", "''") for b in bounds]
    if not q:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < '{q[0]}'"]
    preds += [f"{column} >= '{lo}' AND {column} < '{hi}'" for lo, hi in zip(q, q[1:])]
    preds += [f"{column} >= '{q[-1]}'", f"{column} IS NULL"]
    return preds


# Timestamps without a zone, as everywhere else in the warehouse.
READ_OPTIONS = {"preferTimestampNTZ": "true"}


def read_changed_rows(spark: SparkSession, url: str, table: str, mark: datetime | None,
                      key_column: str, boundaries: list[str], properties: dict[str, str] | None = None,
                      fetch_size: int = 10_000) -> DataFrame:
    """Rows of ``table`` changed after ``mark``, read in parallel key ranges.

    Every range's query carries the mark filter, so the database returns only
    changed rows and each task reads one range over its own connection.
    """
    changed = changed_since_sql(mark)
    predicates = [f"({p}) AND {changed}" for p in key_range_predicates(key_column, boundaries)]
    props = {**READ_OPTIONS, "fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def read_changed_rows_numeric(spark: SparkSession, url: str, table: str, mark: datetime | None,
                              numeric_key: str, lower: int, upper: int, partitions: int,
                              properties: dict[str, str] | None = None) -> DataFrame:
    """Rows changed after ``mark``, split into equal ranges of a numeric key expression.

    ``numeric_key`` is an expression the database evaluates (for example a
    cast of a digit-string id); the filtered query is sent as a subquery.
    """
    query = (f"(SELECT t.*, {numeric_key} AS ledgerline_split FROM {table} t "
             f"WHERE {changed_since_sql(mark)}) q")
    df = spark.read.jdbc(url, query, column="ledgerline_split", lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties={**READ_OPTIONS, **(properties or {})})
    return df.drop("ledgerline_split")


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
                properties: dict[str, str] | None = None, truncate: bool = True) -> None:
    """Write ``df`` in batched inserts; ``overwrite`` truncates instead of dropping the table."""
    props = {"batchsize": str(batch_size), "truncate": str(truncate).lower(), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
