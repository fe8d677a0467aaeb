"""Column expressions on edge values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar import functions as fn
from tillstar.functions import rules


def _apply(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_int_truncates_and_nulls_junk(spark):
    values = ["12.0", "12.7", "-3.9", "", " ", "abc", "TX-5", "January", "2147483648",
              " 35 ", None, "123.0"]
    assert _apply(spark, values, fn.parse_int) == [
        12, 12, -3, None, None, None, None, None, None, 35, None, 123]


def test_clean_amount(spark):
    values = ["1,200.50", "-5", "abc", None, "0", " 4.27 ", "1,234.5", "-0.00001"]
    assert _apply(spark, values, fn.clean_amount) == [
        Decimal("1200.5000"), None, None, None, Decimal("0.0000"), Decimal("4.2700"),
        Decimal("1234.5000"), None]


def test_round_total_amount_keeps_commas_as_junk(spark):
    values = ["1,200.50", "21.355", "-21.355", "105.5", None, "x"]
    assert _apply(spark, values, fn.round_total_amount) == [
        None, Decimal("21.3600"), Decimal("-21.3600"), Decimal("105.5000"), None, None]


def test_phone_and_zip_digits(spark):
    phones = ["(555) 123", "+91-9876543210", "5551234567.0", "n/a", None, "555.0123.0"]
    assert _apply(spark, phones, fn.normalize_phone) == [
        "0000555123", "9198765432", "5551234567", "0000000000", None, "0005550123"]
    zips = ["77985", "77985.0", "12345-6789", "Z-12345", None]
    assert _apply(spark, zips, fn.normalize_zipcode) == [
        "077985", "077985", "123456", "012345", None]


def test_defaults_and_maps(spark):
    assert _apply(spark, [None, " ", "", "  x "], fn.default_product) == [
        "Unknown_Product", "Unknown_Product", "Unknown_Product", "  x "]
    assert _apply(spark, [None, "", " ", "beauty"], fn.default_category) == [
        "Misc", "Misc", " ", "beauty"]
    assert _apply(spark, [None, "U", "male", "X", "Female"], fn.map_gender) == [
        "Unknown", "Unknown", "male", "X", "Female"]
    assert _apply(spark, ["Med", "medium", None, "High"], fn.map_income) == [
        "Medium", "medium", None, "High"]
    assert _apply(spark, ["GPay", "credit card", None], fn.map_payment) == [
        "Other", "credit card", None]
    assert _apply(spark, ["a, b;c", None, " é "], fn.strip_name_delimiters) == [
        "a bc", None, " é "]


def test_customer_ratings_age(spark):
    assert _apply(spark, [123, None], fn.customer_id_text, "int") == ["123", "Unknown_Customer"]
    assert _apply(spark, [4, 0, 6, None, 1, 5], fn.clean_ratings, "int") == [4, 0, 0, 0, 1, 5]
    assert _apply(spark, [35, 9, 101, None, 10, 100], fn.clean_age, "int") == [
        35, None, None, None, 10, 100]


def test_multi_format_dates(spark):
    values = ["03/04/2023", "12/25/2023", "9/18/2023", "18-SEP-2023", "Sep-18-2023",
              "2023/09/18", "2023-09-18 10:01:02", " 2023-9-8\t", "2023-02-30", "18-09-2023",
              "September-18-2023", "2023-09-18 extra", "n/a", "", None]
    got = _apply(spark, values, fn.parse_multi_format_date)
    d = dt.datetime
    assert got == [d(2023, 4, 3), d(2023, 12, 25), d(2023, 9, 18), d(2023, 9, 18),
                   d(2023, 9, 18), d(2023, 9, 18), d(2023, 9, 18, 10, 1, 2), d(2023, 9, 8),
                   None, None, None, None, None, None, None]
    ids = _apply(spark, ["2023-09-18", None], lambda c: fn.date_id(fn.parse_multi_format_date(c)))
    assert ids == [20230918, None]


def test_rules_pass_nulls(spark):
    emails = ["a.b@x.com", "A.B@X.COM", "a@b", "a.b@x.com ", "a.b@x.com\n", "ab.com", None,
              "é@x.com"]
    assert _apply(spark, emails, rules.invalid_email) == [
        False, False, True, True, True, True, False, True]
    assert _apply(spark, [9, 10, 100, 101, None], rules.invalid_age, "int") == [
        True, False, False, True, False]
    assert _apply(spark, ["male", "Male", "Unknown", None], rules.invalid_gender) == [
        True, False, False, False]
    assert _apply(spark, ["HIGH", "Medium", None], rules.invalid_income) == [True, False, False]
    assert _apply(spark, ["Barter", "Other", None], rules.invalid_payment) == [
        True, False, False]


def test_the_month_column_settles_day_and_month(spark):
    rows = [("03/04/2023", "3"), ("03/04/2023", "March "), ("03/04/2023", "4"), ("03/04/2023", "x"), ("03/04/2023", None),
            ("25/04/2023", "4"), ("04/25/2023", "4"), ("5/5/2023", "5"), ("2023-03-04", "4"), (" 12/1/2023", "12.0"), (None, "3")]
    frame = spark.createDataFrame(rows, "d string, m string")
    got = [r[0] for r in frame.select(fn.date_id(fn.parse_multi_format_date(fn.settle_day_and_month("d", "m")))).collect()]
    assert got == [20230304, 20230304, 20230403, 20230403, 20230403, 20230425, 20230425, 20230505, 20230304, 20231201, None]


def test_the_month_is_read_only_for_dates_that_have_two_readings(spark):
    frame = spark.createDataFrame([("2023-03-04 10:00:00",), ("29-DEC-2020",), ("3/4/23",), (None,)], "d string")
    month = F.raise_error(F.concat(F.lit("month read for "), F.coalesce("d", F.lit("null")))).cast("string")
    got = [r[0] for r in frame.select(fn.settle_day_and_month("d", month)).collect()]
    assert got == ["2023-03-04 10:00:00", "29-DEC-2020", "3/4/23", None]
