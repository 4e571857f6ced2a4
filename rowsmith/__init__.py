"""rowsmith: Spark jobs for landed text records, cell-store lookups and keyed event streams.

The library is a set of functions from DataFrames to DataFrames (and Columns to
Columns). Raw comma-separated lines are split and typed with built-in Spark
expressions, so every step stays inside whole-stage code generation and Catalyst
can push filters and prune columns down to the scan.

Sub-packages:

* ``functions``  – column expressions: field splitting, number and date parsing,
  text tokens, masking, JSON message encoding, SQL-callable functions.
* ``sources``    – readers for the landed tables, text files and CSV, and the
  JSON / Parquet writers.
* ``operators``  – reusable table operators: top-k, survivor deduplication,
  skew-aware joins, size-checked broadcast, header stripping, counters, layout.
* ``plans``      – the queries, one function ``(spark, tables_dir) -> DataFrame``
  per query, grouped by domain.
* ``streaming``  – Structured Streaming jobs over arriving files and message topics.

Also: ``schemas`` (landed and typed-record schemas), ``settings`` (session
settings sized from the input), ``workspace`` (output folders under the shared
checkpoint folder) and ``python -m rowsmith`` (run one query from the shell).
"""

__version__ = "0.1.0"
