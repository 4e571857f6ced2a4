"""Run one query and write or show its result.

    python -m rowsmith plans.incidents:topk_districts /data/landed --show 5
    spark-submit --py-files rowsmith.zip -m rowsmith plans.transactions:state_amount_totals \\
        /data/landed --output /data/reports/state_totals --format parquet

The query is named as ``module:function`` under the ``rowsmith`` package; the
function takes ``(spark, tables_dir)`` and returns a DataFrame. Writing refuses
to replace an existing output unless ``--mode overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def resolve(name: str):
    """The query function named ``module:function`` inside the package."""
    module, _, function = name.partition(":")
    if not module or not function:
        raise ValueError(f"expected module:function, got {name!r}")
    return getattr(importlib.import_module(f"rowsmith.{module}"), function)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowsmith", description=__doc__.split("\n")[0])
    parser.add_argument("query", help="module:function, e.g. plans.incidents:topk_districts")
    parser.add_argument("tables_dir", help="folder holding one Parquet dataset per landed table")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rowsmith {args.query}").getOrCreate()
    result = resolve(args.query)(spark, args.tables_dir)
    if args.output:
        writer = result.write.mode(args.mode)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
