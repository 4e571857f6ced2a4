"""Hand-computed cases on small rows built here."""

from pyspark.sql import functions as F

from rowsmith.operators.dedup import first_row_per_key
from rowsmith.plans import customers
from rowsmith.sources.csv import read_csv_with_header


def custs_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in customers.CUSTOMER_COLUMNS))


def test_age_extremes_as_text_and_as_numbers(spark, tmp_path):
    df = custs_rows(spark, [("1", "a", "b", "9", "x"), ("2", "a", "b", "40", "x"), ("3", "a", "b", "100", "x"), ("4", "a", "b", None, "x")])
    df.write.parquet(str(tmp_path / "custs.parquet"))
    row = customers.age_range_global(spark, str(tmp_path)).first()
    assert (row.minage, row.maxage, row.minage_text, row.maxage_text) == (9, 100, "100", "9")


def test_fill_zero_touches_numbers_only(spark):
    df = custs_rows(spark, [("7", None, "b", None, None), (" 8 ", "a", None, "40.5", "Pilot")])
    got = [tuple(r) for r in customers.conform(df).na.fill(0).collect()]
    assert got == [(7, None, "b", 0, None), (8, "a", None, 0, "Pilot")]


def test_spaced_column_names(spark, tmp_path):
    # Made-up sales rows with header names containing spaces.
    path = tmp_path / "sales.csv"
    path.write_text("Product,Product line,Product type,Revenue\nLamp,Home,Safety,10.5\nLamp,Home,Safety,3.0\nRope,Trail,Gear,7.25\n")
    df = read_csv_with_header(spark, str(path))
    assert df.columns == ["Product", "Product line", "Product type", "Revenue"]
    picked = df.select("Product line", "Revenue").where(F.col("Product type") == "Safety")
    assert picked.count() == 2
    joined = df.join(df.select("Product line").distinct(), "Product line")
    assert joined.count() == 3
    survivors = first_row_per_key(df, ["Product type", "Product line"], ["Revenue"])
    assert sorted((r["Product"], r["Revenue"]) for r in survivors.collect()) == [("Lamp", 3.0), ("Rope", 7.25)]
