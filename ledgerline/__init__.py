"""ledgerline: a Spark-native daily warehouse load and fraud report for card transactions.

The package turns raw bank feeds (transaction CSV files, terminal and
stolen-passport workbooks) and operational bank tables into typed facts,
type-2 dimension history with soft deletes, a passport blacklist and an
incremental fraud report. Every step is a DataFrame -> DataFrame function, so
Catalyst plans the whole job and the work is spread across executors.

Layout:
  functions/  column expressions: cleaning, parsing, second-grain time
  operators/  reusable DataFrame operators: feed validation, staging,
              load marks, type-2 history, fraud rules
  sources/    readers: delimited files, workbooks, JDBC, file routing
  plans/      the named jobs, each taking (spark, tables_dir)
  streaming/  file-stream ingestion and streaming fraud judgement
  warehouse   on-disk layout of one warehouse and the daily run
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
