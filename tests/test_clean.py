"""Column cleansing rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starwright.functions import clean as C


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def mapped(spark, fn, values):
    df = one_col(spark, values)
    return dict((r["v"], r["out"]) for r in df.select("v", fn("v").alias("out")).collect())


def test_marital_and_gender_codes(spark):
    got = mapped(spark, C.marital_status_label, ["S", " m ", "M ", "s", "Single", "D", "", None, "\tS"])
    assert got == {"S": "Single", " m ": "Married", "M ": "Married", "s": "Single", "Single": "N/A",
                   "D": "N/A", "": "N/A", None: "N/A", "\tS": "N/A"}
    got = mapped(spark, C.customer_gender_label, ["M", "f ", " F", "U", "", None])
    assert got == {"M": "Male", "f ": "Female", " F": "Female", "U": "N/A", "": "N/A", None: "N/A"}


def test_product_line_codes(spark):
    got = mapped(spark, C.product_line_label, ["M ", "R ", "S ", "T ", "r", "", None, "X"])
    assert got == {"M ": "Mountain", "R ": "Road", "S ": "Other sales", "T ": "Touring", "r": "Road",
                   "": "N/A", None: "N/A", "X": "N/A"}


def test_erp_gender_order_of_steps(spark):
    got = mapped(spark, C.erp_gender_label,
                 ["M", "F", "Male", "Female", "MALE", "F\r", "Male\r", " female\r", "F \r", "\r", "", None])
    assert got["F \r"] == "N/A"  # the blank is not at the end until the CR is gone
    assert got[" female\r"] == "Female"
    assert got["Male\r"] == "Male" and got["F\r"] == "Female" and got["MALE"] == "Male"
    assert got["\r"] == "N/A" and got[""] == "N/A" and got[None] == "N/A"


def test_country_names(spark):
    got = mapped(spark, C.country_label,
                 ["DE", "de", "US", "USA", "Germany", "US\r", " DE\r", "Australia\r\n", " ", "", None, "\r\n"])
    assert got == {"DE": "Germany", "de": "de", "US": "United States", "USA": "United States",
                   "Germany": "Germany", "US\r": "United States", " DE\r": "Germany",
                   "Australia\r\n": "Australia", " ": "N/A", "": "N/A", None: "N/A", "\r\n": "N/A"}


def test_maintenance_passes_unknown_values_raw(spark):
    got = mapped(spark, C.maintenance_label, ["Yes\r", "No\r", "YES\r\n", "no\r\n", "maybe", " yes ", None, "Yes"])
    assert got == {"Yes\r": "Yes", "No\r": "No", "YES\r\n": "Yes", "no\r\n": "No", "maybe": "maybe",
                   " yes ": "Yes", None: None, "Yes": "Yes"}


def test_strip_line_breaks_keeps_tabs_and_case(spark):
    got = mapped(spark, C.strip_line_breaks, ["a\r", " b \r\n", "\tc\r", "\r\n \r", "x\ry", None])
    assert got == {"a\r": "a", " b \r\n": "b", "\tc\r": "\tc", "\r\n \r": "", "x\ry": "xy", None: None}


def test_parse_int_date(spark):
    values = [20200229, 20210229, 20201301, 20200100, 20200431, 0, 2020011, -2020010, 19000101,
              99991231, 10000101, None, 20501232, 123456789]
    df = one_col(spark, values, "int")
    got = dict((r["v"], r["d"]) for r in df.select("v", C.parse_int_date("v").alias("d")).collect())
    assert got[20200229] == dt.date(2020, 2, 29)
    assert got[19000101] == dt.date(1900, 1, 1)
    assert got[99991231] == dt.date(9999, 12, 31)
    assert got[10000101] == dt.date(1000, 1, 1)
    for bad in (20210229, 20201301, 20200100, 20200431, 0, 2020011, -2020010, None, 20501232, 123456789):
        assert got[bad] is None, bad


def test_parse_int_date_matches_text_parsing(spark):
    """Brute force: every value 2019-12-25 .. 2020-03-05 as yyyymmdd digits,
    and every impossible day of those months, parses as the text parser does."""
    df = spark.range(20191200, 20200340).select(F.col("id").cast("int").alias("v"))
    text = F.try_to_date(F.col("v").cast("string"), "yyyyMMdd")
    diff = df.filter(~F.equal_null(C.parse_int_date("v"), text)).count()
    assert diff == 0


def test_repair_examples(spark):
    rows = [(13, 2, -5), (10, 2, 0), (7, 2, None), (10, 0, None), (None, 3, 4), (-4, 2, 2), (6, 2, 3),
            (None, None, None), (5, None, 2), (0, 1, 0)]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    got = {(r.s, r.q, r.p): (r.sales, r.price) for r in df.select(
        "s", "q", "p", C.repair_sales("s", "q", "p").alias("sales"), C.repair_price("s", "q", "p").alias("price")
    ).collect()}
    assert got[(13, 2, -5)] == (10, 6)
    assert got[(10, 2, 0)] == (0, 5)
    assert got[(7, 2, None)] == (7, 3)
    assert got[(10, 0, None)] == (10, None)
    assert got[(None, 3, 4)] == (12, 4)
    assert got[(-4, 2, 2)] == (4, 2)
    assert got[(6, 2, 3)] == (6, 3)
    assert got[(None, None, None)] == (None, None)
    assert got[(5, None, 2)] == (5, 2)
    assert got[(0, 1, 0)] == (0, 0)


def test_truncating_divide_rounds_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (1, 0), (None, 3)], "a int, b int")
    got = [r.q for r in df.select(C.truncating_divide("a", "b").alias("q")).collect()]
    assert got == [3, -3, -3, None, None]


def test_key_split_and_normalisation(spark):
    df = spark.createDataFrame([("CY-HL-SR-00001-1L",), ("AB-CD",), ("AB-CD-E",), ("",), (None,), ("ÄB-CDXé",)], "k string")
    got = {r.k: (r.cat, r.num) for r in df.select(
        "k", C.category_id("k").alias("cat"), C.product_number("k").alias("num")).collect()}
    assert got["CY-HL-SR-00001-1L"] == ("CY_HL", "SR-00001-1L")
    assert got["AB-CD"] == ("AB_CD", "")
    assert got["AB-CD-E"] == ("AB_CD", "E")
    assert got[""] == ("", "")
    assert got[None] == (None, None)
    assert got["ÄB-CDXé"] == ("ÄB_CD", "é")  # characters, not bytes
    ids = spark.createDataFrame([("NASCK001",), ("CK001",), ("nasCK1",), ("CK-001",), (None,)], "c string")
    got = {r.c: (r.a, r.b) for r in ids.select(
        "c", C.strip_prefix("c", "NAS").alias("a"), C.remove_char("c", "-").alias("b")).collect()}
    assert got["NASCK001"][0] == "CK001" and got["nasCK1"][0] == "nasCK1" and got["CK-001"][1] == "CK001"
    assert got[None] == (None, None)


def test_null_outside_keeps_bounds(spark):
    lo, hi = dt.date(1924, 1, 1), dt.date(2026, 1, 1)
    days = [dt.date(1923, 12, 31), lo, dt.date(1990, 5, 5), hi, dt.date(2026, 1, 2), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.o for r in df.select(C.null_outside("d", lo, hi).alias("o")).collect()]
    assert got == [None, lo, dt.date(1990, 5, 5), hi, None, None]


def test_prefer(spark):
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None), (None, "Male"), ("Female", None)],
                               "a string, b string")
    got = [r.g for r in df.select(C.prefer("a", "b").alias("g")).collect()]
    assert got == ["Male", "Female", "N/A", "Male", "Female"]
