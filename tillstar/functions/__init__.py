"""Column expressions: each takes and returns a ``Column`` and stays inside
whole-stage code generation (no Python UDFs)."""

from tillstar.functions.cleansing import (
    clean_age,
    clean_amount,
    clean_ratings,
    customer_id_text,
    date_id,
    default_category,
    default_product,
    map_gender,
    map_income,
    map_payment,
    normalize_phone,
    normalize_zipcode,
    parse_decimal,
    parse_int,
    parse_multi_format_date,
    round_total_amount,
    settle_day_and_month,
    signed_amount,
    strip_name_delimiters,
)
from tillstar.functions.rules import RULES, rule_failed
