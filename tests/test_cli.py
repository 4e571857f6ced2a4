"""The command-line runner resolves a query and writes its result."""

import pytest

from rowsmith.__main__ import main, resolve
from rowsmith.plans import incidents


def test_resolve_names_module_and_function():
    assert resolve("plans.incidents:topk_districts") is incidents.topk_districts
    with pytest.raises(ValueError):
        resolve("plans.incidents")


def test_cli_writes_a_result_once(spark, data_root, scratch):
    out = f"{scratch}/topk"
    assert main(["plans.incidents:topk_districts", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(Exception, match="already exists"):
        main(["plans.incidents:topk_districts", f"{data_root}/sf0.001", "--output", out])
