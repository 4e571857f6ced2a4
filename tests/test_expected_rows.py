"""Queries over small tables made up for the test, against rows written by hand."""

import datetime
import os

import pytest

from rowsmith.plans import cells as cells_plans
from rowsmith.plans import customers, incidents, insurance, transactions
from rowsmith.sources.csv import read_csv_inferred, read_csv_with_header

LINE = "file string, line_no bigint, line string"


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def rows(df):
    return [tuple(r) for r in df.collect()]


TXNS = [
    "1,01-02-2023,7,040.33,Toys,Kite,Reno,Nevada,credit",
    "1,01-02-2023,7,040.33,Toys,Kite,Reno,Nevada,credit",
    "2,01-03-2023,8,80.66,Toys,\"Kite, red\",Reno,Nevada,cash",
    "3,2023-01-04,9,n/a,Toys,Kite,Waco,Texas,",
    "2,01-03-2023,8,1.00,Toys,Kite,Waco,Texas,cash",
    "",
    "cut,short",
]


@pytest.fixture
def txns(spark, scratch):
    table(spark, scratch, "txn_lines", [("t.csv", i + 1, line) for i, line in enumerate(TXNS)], LINE)
    return scratch


def test_top_customers_break_ties_by_id(spark, txns):
    got = [(r.rank, r.custid, r.n, float(r.total)) for r in transactions.top_customers_by_spend(spark, txns).collect()]
    assert got == [(1, "8", 2, 81.66), (2, "7", 2, 80.66)]


def test_states_descend_with_shifted_and_short_lines(spark, txns):
    # The quoted comma shifts the state; an empty last field is dropped but leaves eight.
    assert rows(transactions.state_counts_by_name_desc(spark, txns)) == [("Texas", 2), ("Reno", 1), ("Nevada", 2)]


def test_repeated_ids_count_lines_and_texts(spark, txns):
    assert sorted(rows(transactions.duplicate_txn_ids(spark, txns))) == [("1", 2, 1), ("2", 2, 2)]


def test_repeated_customers_stay_and_sort_by_name(spark, scratch):
    people = [("1", "Bo", "Ax", "41", "Teacher"), ("2", "Al", "Zu", "40.5", "Teacher"), ("1", "Bo", "Ax", "41", "Teacher"),
              ("3", None, "Y", "50", "Teacher"), ("4", "Cy", "B", "40", "Teacher"), ("5", "Di", "C", "x", "Teacher"), ("6", "Ed", "D", "60", "teacher")]
    table(spark, scratch, "custs", people, "custid string, custfname string, custlname string, custage string, custprofession string")
    got = [(r.custfname, r.custlname) for r in customers.teachers_over_40_sorted(spark, scratch).collect()]
    assert got == [(None, "Y"), ("Al", "Zu"), ("Bo", "Ax"), ("Bo", "Ax")]
    quoted = customers.teachers_over_40_of(spark.read.parquet(f"{scratch}/custs.parquet"), "sql", profession="O'Hara")
    assert quoted.count() == 0


def test_insurance_records_need_ten_fields(spark, scratch):
    header = "id1,id2,yr,stcde,srcnme,nwnme,url,rownum,market,dental"
    good, open_end, quoted = "1,1,2015,ca,s,Net,u,5,m,Yes", "1,1,2015,ca,s,Net,u,6,m,", '1,1,2015,ca,s,"N, t",u,7,m,No'
    lines = [("feed_a_0.csv", i + 1, x) for i, x in enumerate([header, good, open_end, quoted, good])]
    lines += [("feed_b_0.csv", i + 1, x) for i, x in enumerate([header, good, header])]
    table(spark, scratch, "insurance_lines", lines, LINE)
    assert sorted(r.line for r in insurance.insurance_distinct_lines(spark, scratch).collect()) == sorted([good, open_end, quoted])
    assert rows(insurance.insurance_records_per_state(spark, scratch)) == [("CA", 1, 1, 1)]
    plan = insurance.insurance_distinct_lines(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # the lines and their headers
    assert insurance.insurance_export_five_parts(spark, scratch).rdd.getNumPartitions() == 5
    single = insurance.insurance_single_part(spark, scratch)
    assert single.rdd.getNumPartitions() == 1 and sorted(r.line for r in single.collect()) == sorted([good, open_end, quoted])
    assert "Aggregate" not in single._jdf.queryExecution().executedPlan().toString()  # the one task only copies


def test_strict_load_refuses_files_with_a_bad_line(spark, scratch):
    good = "1,WARRANTS,d,Monday,3/24/14,19:41,NORTH,NONE,addr,-122.5,37.8,P1"
    bad, worse = good.replace("37.8", "x"), "cut,short"
    lines = [("a", 1, incidents.INCIDENT_HEADER), ("a", 2, good), ("b", 1, good), ("b", 2, bad), ("b", 3, worse), ("c", 1, incidents.INCIDENT_HEADER)]
    table(spark, scratch, "incident_lines", lines, LINE)
    assert sorted(rows(incidents.incident_strict_load(spark, scratch))) == [("a", 1, True, None, None), ("b", 3, False, 2, bad), ("c", 0, True, None, None)]
    source = spark.read.parquet(f"{scratch}/incident_lines.parquet")
    incidents.load_incidents_strictly(source, f"{scratch}/loaded")
    assert [r.file for r in spark.read.parquet(f"{scratch}/loaded").collect()] == ["a"]
    with pytest.raises(ValueError, match="b, line 2"):
        incidents.load_incidents_strictly(source, f"{scratch}/never", fail=True)


def test_csv_with_header_keeps_quotes_and_line_breaks(spark, scratch):
    kept = [('12" disc, red', 2012, 1.5), ("two\nlines", 2013, None), ("back\\slash", 2014, 2.0), ("2024-01-02", None, 3.0)]
    spark.createDataFrame(kept, "`product name` string, sale_year int, revenue double").write.csv(f"{scratch}/s", header=True, escape='"')
    df = read_csv_with_header(spark, f"{scratch}/s")
    assert df.dtypes == [("product name", "string"), ("sale_year", "int"), ("revenue", "double")]
    assert sorted(rows(df)) == sorted(kept)


def test_inferred_csv_types_are_int_double_or_text(spark, scratch):
    with open(f"{scratch}/x.csv", "w") as f:
        f.write("1,3000000000,2024-01-02,1.5,true\n2,7,2024-01-03,,false\n")
    df = read_csv_inferred(spark, f"{scratch}/x.csv", ["a", "b", "c", "d", "e"])
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string"), ("d", "double"), ("e", "string")]
    assert rows(df) == [(1, 3e9, "2024-01-02", 1.5, "true"), (2, 7.0, "2024-01-03", None, "false")]
    assert datetime.date(2024, 1, 2).isoformat() == df.first().c


def test_clean_load_takes_the_first_valid_line_of_an_id(spark, txns, scratch):
    lines = spark.read.parquet(f"{txns}/txn_lines.parquet")
    got = transactions.load_clean_txns(lines, f"{scratch}/clean", f"{scratch}/bad")
    found = sorted((r.txnid, r.txndate.isoformat(), str(r.amount), r["product"], r.state, r.spendby) for r in got.collect())
    assert found == [(1, "2023-01-02", "40.33", "Kite", "NEVADA", "CREDIT"), (2, "2023-01-03", "80.66", "Kite, red", "NEVADA", "CASH")]
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/bad").collect()) == [4, 6, 7]
    assert "month=2023-01" in os.listdir(f"{scratch}/clean")


CELLS = "rowkey string, family string, qualifier string, value binary, version timestamp"


def moment(day):
    return datetime.datetime(2024, 1, day)


def test_store_and_lines_are_reconciled(spark, txns):
    cells = []
    for rowkey, date, custid, amount in (("1 0001", "2023-01-02", "7", "40.330"), ("2", "2023-01-03", "8", "80.67"), ("4", "2023-01-03", "8", "1")):
        cells += [(rowkey, "cf", q, bytearray(v, "utf8"), moment(1)) for q, v in (("txndate", date), ("custid", custid), ("amount", amount))]
    table(spark, txns, "txn_cells", cells, CELLS)
    want = [("1", 2, 1, "match"), ("2", 2, 1, "differs"), ("3", 1, 0, "not_stored"), ("4", 0, 1, "no_line")]
    assert sorted(rows(transactions.txn_store_reconciliation(spark, txns))) == want


def test_lookups_see_the_store_of_their_time(spark, scratch):
    cells = [("5", "cf", "city", b"Old", moment(1)), ("5", "cf", "city", b"New", moment(3)), ("5", "cf", "amount", b"1.5", moment(1)), ("5", "cf", "amount", b"x", moment(3)), ("5", "zz", "city", b"No", moment(1))]
    table(spark, scratch, "txn_cells", [(a, b, c, bytearray(v), t) for a, b, c, v, t in cells], CELLS)
    asked = [(0, 0, "5", datetime.datetime(2023, 1, 1)), (0, 1, "5", moment(1)), (0, 2, "5", moment(9)), (0, 3, " 5", moment(9)), (0, 4, None, moment(9))]
    table(spark, scratch, "txn_key_messages", asked, "kpartition int, koffset long, value string, ts timestamp")
    got = {r.koffset: (r.found, r.city, r.amount) for r in cells_plans.txn_lookup_as_of(spark, scratch).collect()}
    assert got == {0: (False, None, None), 1: (True, "Old", 1.5), 2: (True, "New", None), 3: (False, None, None), 4: (False, None, None)}


def test_feeds_are_compared_record_by_record(spark, scratch):
    def line(number, name="Net"):
        return f'1,1,2015,ca,s,"{name}, x",u,{number},m,'

    a = [",".join(insurance.RECORD_COLUMNS), line(1), line(1), line(2), line(3), "short,line"]
    b = [line(1), line(2, "Other"), line(4), line("")]
    table(spark, scratch, "insurance_lines", [(f, i, x) for f, own in (("feed_a_0", a), ("feed_b_0", b)) for i, x in enumerate(own)], LINE)
    want = [("1", 2, 1, "unchanged"), ("2", 1, 1, "changed"), ("3", 1, 0, "removed"), ("4", 0, 1, "added")]
    assert sorted(rows(insurance.insurance_feed_changes(spark, scratch))) == want


def test_monthly_trend_has_no_gaps(spark, scratch):
    dates = [("1/5/14", "North "), ("01/31/2014", "NORTH"), ("3/1/14", "NORTH"), ("1/1/15", "SOUTH"), ("2/30/14", "NORTH"), ("", "NORTH"), ("1/1/14", " ")]
    lines = [("r", i, f"1,C,d,Mon,{d},1:00,{p},R,a,-1.0,2.0,P") for i, (d, p) in enumerate(dates)]
    table(spark, scratch, "incident_lines", lines, LINE)
    got = {(r.pddistrict, r.month.strftime("%y%m")): (r.n, r.change, r.year_change) for r in incidents.district_monthly_trend(spark, scratch).collect()}
    assert len(got) == 26 and got["NORTH", "1401"] == (2, None, None)
    assert got["NORTH", "1402"] == (0, -2, None) and got["NORTH", "1403"] == (1, 1, None)
    assert got["NORTH", "1501"] == (0, 0, -2) and got["SOUTH", "1501"] == (1, 1, 1)
