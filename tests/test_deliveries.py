"""Loading in steps, again, and after a load that broke off equals one full load."""

import os

import pytest

from rowsmith.plans import deliveries
from rowsmith.plans.deliveries import delivered, load_new_files

LINE = "file string, line_no bigint, line string"


def sale(number, date, amount="1.50"):
    return f'{number},{date},7,{amount},Toys,"Kite, red",Reno,Nevada,cash'


# Made up for the test: repeated ids within and between files, leading zeros, invalid lines.
FILES = {
    "a": [sale(1, "01-02-2023"), sale("01", "02-02-2023"), sale(2, "2023-01-05"), "short,line"],
    "b": [sale(1, "05-05-2023"), sale(3, "13-45-2023"), sale(3, "02-01-2023"), sale(4, "2023-02-01", "x")],
    "c": [sale(4, "2023-03-01"), sale(9, "2023-03-02"), "", sale(2, "2023-01-05")],
    "d": ["nothing valid"],
}
WANTED = [("a", "2023-01-01", 2), ("b", "2023-02-01", 1), ("c", "2023-03-01", 2)]
INVALID = [("a", 4), ("b", 2), ("b", 4), ("c", 3), ("d", 1)]


def lines(spark, names):
    return spark.createDataFrame([(f, i, x) for f in names for i, x in enumerate(FILES[f], 1)], LINE)


def outcome(spark, store):
    found = sorted((r.file, str(r.month), r.n_new) for r in delivered(spark, store).collect())
    return found, sorted((r.file, r.line_no) for r in spark.read.parquet(f"{store}/quarantine").collect())


@pytest.mark.parametrize("steps", [["abcd"], ["a", "b", "c", "d"], ["ab", "ab", "abc", "cd", "abcd"], ["a", "abcd", "abcd"]])
def test_any_steps_give_one_full_load(spark, scratch, steps):
    for names in steps:
        load_new_files(lines(spark, names), scratch)
    assert outcome(spark, scratch) == (WANTED, INVALID)


def test_untouched_months_keep_their_files(spark, scratch):
    load_new_files(lines(spark, "a"), scratch)
    before = sorted(os.listdir(f"{scratch}/table/month=2023-01"))
    load_new_files(lines(spark, "abc"), scratch)
    assert sorted(os.listdir(f"{scratch}/table/month=2023-01")) == before
    assert {"month=2023-02", "month=2023-03"} <= set(os.listdir(f"{scratch}/table"))


def test_a_load_that_broke_off_is_completed(spark, scratch, monkeypatch):
    load_new_files(lines(spark, "a"), scratch)

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(deliveries, "write_by_month", fail)
        with pytest.raises(OSError):
            load_new_files(lines(spark, "abc"), scratch)
    load_new_files(lines(spark, "abcd"), scratch)
    assert outcome(spark, scratch) == (WANTED, INVALID)
