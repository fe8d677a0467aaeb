"""Parsing and cleansing expressions for the raw retail columns.

All parsing uses ``try_`` casts, so junk becomes null under ANSI mode
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts tried in order; the first one matching the whole text wins,
# so an ambiguous day/month value is read day-first.
DATE_LAYOUTS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "d/M/yyyy",
    "M/d/yyyy",
    "MMM-d-yyyy",
    "d-MMM-yyyy",
    "yyyy/M/d",
)

# The text shape each layout can accept. A layout is only tried on text of
# its shape, which spares the parser (and its exceptions) on most rows.
_LAYOUT_SHAPES = {
    "yyyy-M-d H:m:s": r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$",
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "MMM-d-yyyy": r"^[A-Za-z]{3}-\d{1,2}-\d{4}$",
    "d-MMM-yyyy": r"^\d{1,2}-[A-Za-z]{3}-\d{4}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
}

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
          "december")

UNKNOWN_CUSTOMER = "Unknown_Customer"
UNKNOWN_PRODUCT = "Unknown_Product"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """Text to int: trimmed, read as a decimal number, truncated toward zero.

    Blank text, non-numbers and values outside the 32-bit range give null.
    """
    return F.trim(_col(text)).try_cast("decimal(38,18)").try_cast("int")


def parse_decimal(text: Column | str, strip_commas: bool = False) -> Column:
    """Text to ``decimal(18,4)``; unparseable text gives null."""
    c = _col(text)
    if strip_commas:
        c = F.regexp_replace(c, ",", "")
    return F.trim(c).try_cast("decimal(18,4)")


def signed_amount(text: Column | str) -> Column:
    """Unit price with enough places to tell the sign of tiny values."""
    return F.trim(F.regexp_replace(_col(text), ",", "")).try_cast("decimal(38,18)")


def clean_amount(text: Column | str) -> Column:
    """Unit price: commas dropped, parsed; negative or junk becomes null."""
    return F.when(signed_amount(text) >= 0, parse_decimal(text, strip_commas=True))


def round_total_amount(text: Column | str) -> Column:
    """Line total: parsed as is (commas are not removed) and rounded half
    away from zero to two places."""
    value = F.trim(_col(text)).try_cast("decimal(38,10)")
    return F.round(value, 2).try_cast("decimal(18,4)")


def _digits(text: Column | str, width: int) -> Column:
    # A float-style '.0' tail is dropped first so that 77985.0 keeps its digits.
    no_tail = F.regexp_replace(_col(text), r"\.0\z", "")
    return F.lpad(F.regexp_replace(no_tail, "[^0-9]", ""), width, "0")


def normalize_phone(text: Column | str) -> Column:
    """Digits only, left-padded with zeros and cut to ten characters."""
    return _digits(text, 10)


def normalize_zipcode(text: Column | str) -> Column:
    """Digits only, left-padded with zeros and cut to six characters."""
    return _digits(text, 6)


def default_product(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit(UNKNOWN_PRODUCT)).otherwise(c)


def default_category(text: Column | str) -> Column:
    c = _col(text)
    return F.when(c.isNull() | (c == ""), F.lit("Misc")).otherwise(c)


def customer_id_text(customer_id: Column | str) -> Column:
    """Integer customer id as text; a missing id becomes ``Unknown_Customer``."""
    return F.coalesce(_col(customer_id).cast("string"), F.lit(UNKNOWN_CUSTOMER))


def clean_ratings(ratings: Column | str) -> Column:
    """Ratings 1..5 are kept; missing or out-of-range ratings become 0."""
    r = _col(ratings)
    return F.when(r.between(1, 5), r).otherwise(F.lit(0))


def clean_age(age: Column | str) -> Column:
    """Ages 10..100 are kept; any other value becomes null."""
    a = _col(age)
    return F.when(a.between(10, 100), a)


def map_gender(text: Column | str) -> Column:
    g = _col(text)
    return F.when(g.isNull() | (g == "U"), F.lit("Unknown")).otherwise(g)


def map_income(text: Column | str) -> Column:
    i = _col(text)
    return F.when(i == "Med", F.lit("Medium")).otherwise(i)


def map_payment(text: Column | str) -> Column:
    p = _col(text)
    return F.when(p == "GPay", F.lit("Other")).otherwise(p)


def strip_name_delimiters(text: Column | str) -> Column:
    """Removes commas and semicolons; every other character is kept."""
    return F.regexp_replace(_col(text), "[,;]", "")


def parse_multi_format_date(text: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """First layout that parses the whole trimmed text; null when none does.

    Times are read in the session time zone, which jobs pin to UTC.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    attempts = []
    for layout in layouts:
        parsed = F.try_to_timestamp(trimmed, F.lit(layout))
        shape = _LAYOUT_SHAPES.get(layout)
        attempts.append(F.when(trimmed.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def settle_day_and_month(date: Column | str, month: Column | str) -> Column:
    """Date text with its day and month in the order that the row's own month
    tells. Only a text like 3/4/2023 can be read both ways; it becomes
    2023-3-4 if ``month`` (a number or an English name) is its first number and
    not its second, and stays as it is otherwise."""
    text = F.regexp_replace(_col(date), r"^\s+|\s+$", "")
    first, second, year = (F.regexp_extract(text, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", k) for k in (1, 2, 3))
    name = F.lower(F.regexp_replace(_col(month), r"^\s+|\s+$", ""))
    number = F.coalesce(parse_int(month), F.nullif(F.array_position(F.array(*map(F.lit, MONTHS)), name), F.lit(0)).cast("int"))
    a, b = (x.try_cast("int") for x in (first, second))
    # Texts in other layouts, which are most, are told apart by one search.
    either_way = _col(date).rlike(r"^\s*\d{1,2}/\d{1,2}/\d{4}\s*\z")
    swapped = a.between(1, 12) & b.between(1, 12) & (number == a) & (number != b)
    settled = F.when(swapped, F.concat_ws("-", year, first, second)).otherwise(_col(date))
    return F.when(either_way, settled).otherwise(_col(date))


def date_id(ts: Column | str) -> Column:
    """Calendar day of a timestamp as the integer yyyyMMdd."""
    return F.date_format(_col(ts), "yyyyMMdd").cast("int")
