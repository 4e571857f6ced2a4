"""Queries, one function ``(spark, tables_dir) -> DataFrame`` each, grouped by domain.

``tables_dir`` is a folder holding one Parquet dataset per landed table.
"""
