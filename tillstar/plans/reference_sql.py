"""Reference SQL (DuckDB dialect) stating what each deterministic plan of
``tillstar.plans.retail`` returns, over views named as the tables
(``retail_rows``, ``landing_files``, ``ingest_ledger``, ``prior_customers``).

The SQL restates the rules independently of the Spark code: a row-number
window for deduplication, a CASE chain for the rules, integer arithmetic
for rounded means and percentages. Plans whose output holds a clock value
(run or processing time) or an arbitrary choice have no entry.
"""

from __future__ import annotations

# Text to int: trimmed, read as a decimal number, truncated toward zero.
def _int(c: str) -> str:
    return f"TRY_CAST(TRUNC(TRY_CAST(trim({c}) AS DECIMAL(38,18))) AS INTEGER)"


def _digits(c: str, width: int) -> str:
    return (f"lpad(regexp_replace(regexp_replace({c}, '\\.0$', ''), '[^0-9]', '', 'g'), "
            f"{width}, '0')")


_AMOUNT = "TRY_CAST(trim(replace(amount, ',', '')) AS DECIMAL(18,4))"
# Enough places to tell the sign of tiny values.
_SIGNED_AMOUNT = "TRY_CAST(trim(replace(amount, ',', '')) AS DECIMAL(38,18))"
_CLEAN_AMOUNT = f"CASE WHEN {_SIGNED_AMOUNT} >= 0 THEN {_AMOUNT} END"
_TOTAL = "TRY_CAST(ROUND(TRY_CAST(trim(total_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(18,4))"
_PRODUCT = ("CASE WHEN products IS NULL OR regexp_full_match(products, '\\s*') "
            "THEN 'Unknown_Product' ELSE products END")
_CATEGORY = ("CASE WHEN product_category IS NULL OR product_category = '' THEN 'Misc' "
             "ELSE product_category END")
_CUSTOMER = f"COALESCE(CAST({_int('customer_id')} AS VARCHAR), 'Unknown_Customer')"
_RATINGS = (f"CASE WHEN {_int('ratings')} BETWEEN 1 AND 5 THEN {_int('ratings')} "
            "ELSE 0 END")
_AGE = f"CASE WHEN {_int('age')} BETWEEN 10 AND 100 THEN {_int('age')} END"
_GENDER = "CASE WHEN gender IS NULL OR gender = 'U' THEN 'Unknown' ELSE gender END"
_INCOME = "CASE WHEN income = 'Med' THEN 'Medium' ELSE income END"
_PAYMENT = "CASE WHEN payment_method = 'GPay' THEN 'Other' ELSE payment_method END"

# (shape of the whole text, strptime layout), tried in order.
_DATE_LAYOUTS = (
    ("\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    ("\\d{4}-\\d{1,2}-\\d{1,2}", "%Y-%m-%d"),
    ("\\d{1,2}/\\d{1,2}/\\d{4}", "%d/%m/%Y"),
    ("\\d{1,2}/\\d{1,2}/\\d{4}", "%m/%d/%Y"),
    ("[A-Za-z]{3}-\\d{1,2}-\\d{4}", "%b-%d-%Y"),
    ("\\d{1,2}-[A-Za-z]{3}-\\d{4}", "%d-%b-%Y"),
    ("\\d{4}/\\d{1,2}/\\d{1,2}", "%Y/%m/%d"),
)
_DATE_TEXT = "regexp_replace(date, '^\\s+|\\s+$', '', 'g')"
_TS = "COALESCE(" + ", ".join(
    f"CASE WHEN regexp_full_match({_DATE_TEXT}, '{shape}') "
    f"THEN try_strptime({_DATE_TEXT}, '{layout}') END"
    for shape, layout in _DATE_LAYOUTS) + ")"
_EMAIL = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}"


def _per_row(expr_aliases: str) -> str:
    return f"SELECT source_file, line_no, {expr_aliases} FROM retail_rows"


# The Silver pipeline as common table expressions over retail_rows.
PIPELINE_CTES = f"""
WITH bronze AS (
  SELECT source_file, line_no, {_int('transaction_id')} AS transaction_id,
         customer_id, regexp_replace(name, '[,;]', '', 'g') AS name, email, phone, address,
         city, state, zipcode, country, age, gender, income, customer_segment, date,
         total_purchases, amount, total_amount, product_category, product_brand,
         product_type, feedback, shipping_method, payment_method, order_status, ratings,
         products
  FROM retail_rows
), clean AS (
  SELECT source_file, line_no, transaction_id, {_CUSTOMER} AS customer_id, name, email,
         {_digits('phone', 10)} AS phone, address, city, state,
         {_digits('zipcode', 6)} AS zipcode, country, {_AGE} AS age,
         {_GENDER} AS gender, {_INCOME} AS income,
         COALESCE(customer_segment, 'Unknown') AS customer_segment,
         {_int('total_purchases')} AS total_purchases, {_CLEAN_AMOUNT} AS amount,
         {_CATEGORY} AS product_category,
         COALESCE(product_brand, 'Unknown Brand') AS product_brand, product_type,
         COALESCE(feedback, 'No Feedback') AS feedback, shipping_method,
         {_PAYMENT} AS payment_method, order_status, {_RATINGS} AS ratings,
         {_PRODUCT} AS products, total_amount, {_TS} AS transaction_ts
  FROM bronze
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY transaction_ts DESC NULLS LAST, source_file DESC, line_no DESC) AS version_rank
  FROM clean
), tagged AS (
  SELECT *, CASE
      WHEN version_rank > 1 THEN 'duplicate_transaction'
      WHEN transaction_id IS NULL OR customer_id IS NULL THEN 'mandatory_null'
      WHEN age IS NOT NULL AND age NOT BETWEEN 10 AND 100 THEN 'invalid_age'
      WHEN amount < 0 THEN 'negative_amounts'
      WHEN ratings IS NOT NULL AND ratings NOT BETWEEN 1 AND 5 THEN 'invalid_ratings'
      WHEN email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL}') THEN 'invalid_email'
      WHEN gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Unknown')
        THEN 'invalid_gender'
      WHEN income IS NOT NULL AND income NOT IN ('Low', 'Medium', 'High')
        THEN 'invalid_income'
      WHEN payment_method IS NOT NULL AND payment_method NOT IN
        ('Credit Card', 'Debit Card', 'Cash', 'PayPal', 'Other') THEN 'invalid_payment'
    END AS error_reason
  FROM ranked
), survivors AS (
  SELECT * REPLACE ({_TOTAL} AS total_amount) FROM tagged WHERE error_reason IS NULL
), category_stats AS (
  SELECT product_category, CAST(SUM(amount) * 10000 AS HUGEINT) AS units,
         COUNT(amount) AS n
  FROM survivors GROUP BY product_category
), overall_stats AS (
  SELECT CAST(SUM(units) AS HUGEINT) AS units, CAST(SUM(n) AS HUGEINT) AS n
  FROM category_stats
), means AS (
  SELECT product_category,
    CAST(CAST(units // n + CASE WHEN 2 * (units % n) >= n THEN 1 ELSE 0 END
         AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) AS mean
  FROM category_stats WHERE n > 0
), overall AS (
  SELECT CASE WHEN n > 0 THEN
    CAST(CAST(units // n + CASE WHEN 2 * (units % n) >= n THEN 1 ELSE 0 END
         AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(18,4)) END AS mean
  FROM overall_stats
), silver AS (
  SELECT s.transaction_id, s.customer_id, s.name, s.email, s.phone, s.address, s.city,
         s.state, s.zipcode, s.country, s.age, s.gender, s.income, s.customer_segment,
         s.total_purchases,
         COALESCE(s.amount, m.mean, (SELECT mean FROM overall)) AS amount,
         s.total_amount, s.product_category, s.product_brand, s.product_type, s.feedback,
         s.shipping_method, s.payment_method, s.order_status, s.ratings, s.products,
         s.transaction_ts AS transaction_date
  FROM survivors s LEFT JOIN means m USING (product_category)
), customer_latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC) AS pick
  FROM silver
), dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id,
         COALESCE(name, 'unknown') AS name, COALESCE(email, 'unknown') AS email,
         COALESCE(address, 'unknown') AS address, COALESCE(phone, 'unknown') AS phone,
         COALESCE(city, 'unknown') AS city, COALESCE(state, 'unknown') AS state,
         COALESCE(zipcode, 'unknown') AS zipcode, COALESCE(country, 'unknown') AS country,
         COALESCE(age, 0) AS age, COALESCE(gender, 'unknown') AS gender,
         COALESCE(income, 'unknown') AS income,
         COALESCE(customer_segment, 'unknown') AS customer_segment
  FROM customer_latest WHERE pick = 1
), product_keys AS (
  SELECT DISTINCT products, product_category, product_brand,
         COALESCE(product_type, 'unknown') AS product_type
  FROM silver
), dim_product AS (
  SELECT row_number() OVER (ORDER BY products, product_category, product_brand,
         product_type) AS product_key, products, product_category, product_brand,
         product_type
  FROM product_keys
), payment_keys AS (
  SELECT DISTINCT payment_method, COALESCE(order_status, 'unknown') AS order_status
  FROM silver WHERE payment_method IS NOT NULL
), dim_payment AS (
  SELECT row_number() OVER (ORDER BY payment_method, order_status) AS payment_id,
         payment_method, order_status
  FROM payment_keys
), dim_shipping AS (
  SELECT row_number() OVER (ORDER BY shipping_method) AS shipping_id, shipping_method
  FROM (SELECT DISTINCT shipping_method FROM silver WHERE shipping_method IS NOT NULL)
), day_bounds AS (
  SELECT MIN(CAST(transaction_date AS DATE)) AS lo, MAX(CAST(transaction_date AS DATE)) AS hi
  FROM silver
), days AS (
  SELECT CAST(d AS DATE) AS date
  FROM day_bounds, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                          INTERVAL 1 DAY)) AS t(d)
  WHERE lo IS NOT NULL
), dim_date AS (
  SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week
  FROM days
), fact AS (
  SELECT s.transaction_id, CAST(s.transaction_date AS DATE) AS transaction_date,
         d.date_key AS date_id, c.customer_key, p.product_key, y.payment_id, h.shipping_id,
         s.amount, s.total_amount, s.total_purchases, s.order_status, s.ratings, s.feedback
  FROM silver s
  LEFT JOIN dim_date d ON d.date = CAST(s.transaction_date AS DATE)
  LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
  LEFT JOIN dim_product p ON p.products = s.products
       AND p.product_category = s.product_category AND p.product_brand = s.product_brand
       AND p.product_type = COALESCE(s.product_type, 'unknown')
  LEFT JOIN dim_payment y ON y.payment_method = s.payment_method
       AND y.order_status = COALESCE(s.order_status, 'unknown')
  LEFT JOIN dim_shipping h ON h.shipping_method = s.shipping_method
)
"""

_MONEY = "CAST(SUM({c}) AS DOUBLE)"


def _pct(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} > 0 THEN CAST(({part} * 20000 + {whole}) // ({whole} * 2) "
            f"AS DOUBLE) / 100 END")


_AGE_BAND = ("CASE WHEN age BETWEEN 10 AND 20 THEN 'Teen' "
             "WHEN age BETWEEN 21 AND 35 THEN 'Young Adult' "
             "WHEN age BETWEEN 36 AND 50 THEN 'Adult' ELSE 'Senior' END")

CLEAN_AMOUNT_SQL = _per_row(f"{_CLEAN_AMOUNT} AS amount")
NORMALIZE_PHONE_SQL = _per_row(f"{_digits('phone', 10)} AS phone")
NORMALIZE_ZIPCODE_SQL = _per_row(f"{_digits('zipcode', 6)} AS zipcode")
DEFAULT_PRODUCT_SQL = _per_row(f"{_PRODUCT} AS products")
DEFAULT_CATEGORY_SQL = _per_row(f"{_CATEGORY} AS product_category")
DEFAULT_CUSTOMER_ID_SQL = _per_row(f"{_CUSTOMER} AS customer_id")
CLEAN_RATINGS_SQL = _per_row(f"{_RATINGS} AS ratings")
CLEAN_AGE_SQL = _per_row(f"{_AGE} AS age")
MAP_GENDER_SQL = _per_row(f"{_GENDER} AS gender")
MAP_INCOME_SQL = _per_row(f"{_INCOME} AS income")
MAP_PAYMENT_SQL = _per_row(f"{_PAYMENT} AS payment_method")
PARSE_MULTI_FORMAT_DATE_SQL = _per_row(f"{_TS} AS transaction_ts")
DERIVE_DATE_ID_SQL = _per_row(f"CAST(strftime({_TS}, '%Y%m%d') AS INTEGER) AS date_id")
FILL_DEFAULTS_SQL = _per_row(
    "COALESCE(feedback, 'No Feedback') AS feedback, "
    "COALESCE(product_brand, 'Unknown Brand') AS product_brand, "
    "COALESCE(customer_segment, 'Unknown') AS customer_segment")
DERIVE_TOTAL_AMOUNT_SQL = _per_row(f"{_TOTAL} AS total_amount")
CAST_INT_COLUMNS_SQL = _per_row(", ".join(
    f"{_int(c)} AS {c}" for c in ("transaction_id", "customer_id", "age", "year", "month",
                                  "total_purchases", "ratings")))
STRIP_NAME_DELIMITERS_SQL = _per_row("regexp_replace(name, '[,;]', '', 'g') AS name")
RULE_INVALID_AGE_SQL = _per_row(
    f"COALESCE({_int('age')} NOT BETWEEN 10 AND 100, false) AS failed")
RULE_NEGATIVE_AMOUNTS_SQL = _per_row(f"COALESCE({_SIGNED_AMOUNT} < 0, false) AS failed")
RULE_INVALID_RATINGS_SQL = _per_row(f"({_RATINGS}) NOT BETWEEN 1 AND 5 AS failed")
RULE_INVALID_EMAIL_SQL = _per_row(
    f"COALESCE(NOT regexp_full_match(email, '{_EMAIL}'), false) AS failed")
RULE_INVALID_GENDER_SQL = _per_row(
    f"({_GENDER}) NOT IN ('Male', 'Female', 'Unknown') AS failed")
RULE_INVALID_INCOME_SQL = _per_row(
    f"COALESCE(({_INCOME}) NOT IN ('Low', 'Medium', 'High'), false) AS failed")
RULE_INVALID_PAYMENT_SQL = _per_row(
    f"COALESCE(({_PAYMENT}) NOT IN ('Credit Card', 'Debit Card', 'Cash', 'PayPal', 'Other'), "
    "false) AS failed")
ALIGN_COLUMNS_SQL = ("SELECT source_file, line_no, transaction_id, customer_id, name, email, "
                     "phone, address, city, state, zipcode, country, age, gender, income, "
                     "customer_segment, date, year, month, time, total_purchases, amount, "
                     "total_amount, product_category, product_brand, product_type, feedback, "
                     "shipping_method, payment_method, order_status, ratings, products "
                     "FROM retail_rows")

CLEAN_TRANSFORM_SQL = PIPELINE_CTES + """
SELECT source_file, line_no, transaction_id, customer_id, name, email, phone, address, city,
       state, zipcode, country, age, gender, income, customer_segment, total_purchases, amount,
       product_category, product_brand, product_type, feedback, shipping_method,
       payment_method, order_status, ratings, products,
       CAST(strftime(transaction_ts, '%Y%m%d') AS INTEGER) AS date_id, total_amount,
       transaction_ts
FROM clean"""
DEDUP_KEEP_LATEST_SQL = PIPELINE_CTES + """
SELECT source_file, line_no, transaction_id, transaction_ts FROM ranked WHERE version_rank = 1"""
DUPLICATE_REJECTS_SQL = PIPELINE_CTES + """
SELECT source_file, line_no, transaction_id, error_reason FROM tagged
WHERE error_reason = 'duplicate_transaction'"""
REJECT_MANDATORY_NULLS_SQL = PIPELINE_CTES + """
SELECT source_file, line_no, error_reason FROM tagged WHERE error_reason = 'mandatory_null'"""
BUSINESS_RULE_CASCADE_SQL = PIPELINE_CTES + """
SELECT error_reason, COUNT(*) AS rejected FROM tagged
WHERE error_reason NOT IN ('duplicate_transaction', 'mandatory_null') GROUP BY error_reason"""
BATCH_RECONCILIATION_SQL = PIPELINE_CTES + """
SELECT COALESCE(error_reason, 'accepted') AS outcome, COUNT(*) AS row_count FROM tagged
GROUP BY 1"""
REJECTS_BY_FILE_SQL = PIPELINE_CTES + """
SELECT source_file, COALESCE(error_reason, 'accepted') AS outcome, COUNT(*) AS row_count
FROM tagged GROUP BY 1, 2"""
IMPUTE_AMOUNT_SQL = PIPELINE_CTES + "SELECT transaction_id, amount FROM silver"
FILL_NATURAL_KEYS_SQL = PIPELINE_CTES + """
SELECT transaction_id, COALESCE(product_type, 'unknown') AS product_type,
       COALESCE(order_status, 'unknown') AS order_status, COALESCE(age, 0) AS age
FROM silver"""
DQ_METRICS_SQL = PIPELINE_CTES + """
, deduped AS (SELECT * FROM tagged WHERE version_rank = 1)
SELECT 'rows_total' AS metric_name, COUNT(*) AS metric_value FROM deduped
UNION ALL SELECT 'invalid_ratings_count', COUNT(*) FILTER (WHERE ratings NOT BETWEEN 1 AND 5)
  FROM deduped
UNION ALL SELECT 'invalid_age_count', COUNT(*) FILTER (WHERE age NOT BETWEEN 10 AND 100)
  FROM deduped
UNION ALL SELECT 'negative_amount_count', COUNT(*) FILTER (WHERE amount < 0) FROM deduped
UNION ALL SELECT 'mapped_gender_count', COUNT(*) FILTER (WHERE gender = 'Unknown') FROM deduped
UNION ALL SELECT 'mapped_income_count', COUNT(*) FILTER (WHERE income = 'Medium') FROM deduped
UNION ALL SELECT 'mapped_payment_count', COUNT(*) FILTER (WHERE payment_method = 'Other')
  FROM deduped
UNION ALL SELECT 'rows_final', COUNT(*) FROM silver
UNION ALL SELECT 'null_customer_count', COUNT(*) FILTER (WHERE customer_id = 'Unknown_Customer')
  FROM silver
UNION ALL SELECT 'null_amount_count', COUNT(*) FILTER (WHERE amount IS NULL) FROM silver"""
CUSTOMER_ATTRIBUTE_VERSIONS_SQL = PIPELINE_CTES + """
, versions AS (
  SELECT customer_id, COUNT(*) AS n FROM silver
  GROUP BY customer_id, name, email, address, phone, city, state, zipcode, country, age,
           gender, income, customer_segment
)
SELECT customer_id, COUNT(*) AS versions, SUM(n) AS rows FROM versions
GROUP BY customer_id HAVING COUNT(*) > 1"""
DIM_CUSTOMER_SQL = PIPELINE_CTES + "SELECT * FROM dim_customer"
DIM_INITIAL_LOAD_SQL = PIPELINE_CTES + "SELECT customer_id, customer_key FROM dim_customer"
DIM_PRODUCT_SQL = PIPELINE_CTES + "SELECT * FROM dim_product"
DIM_PAYMENT_SQL = PIPELINE_CTES + "SELECT * FROM dim_payment"
DIM_SHIPPING_SQL = PIPELINE_CTES + "SELECT * FROM dim_shipping"
DIM_DATE_SQL = PIPELINE_CTES + "SELECT * FROM dim_date"
DIM_INCREMENTAL_UPSERT_SQL = PIPELINE_CTES + """
, fresh AS (
  SELECT * FROM dim_customer WHERE customer_id NOT IN (SELECT customer_id FROM prior_customers)
)
SELECT customer_key, customer_id, name, email, address, phone, city, state, zipcode, country,
       age, gender, income, customer_segment FROM prior_customers
UNION ALL
SELECT (SELECT COALESCE(MAX(customer_key), 0) FROM prior_customers)
         + row_number() OVER (ORDER BY customer_id) AS customer_key,
       customer_id, name, email, address, phone, city, state, zipcode, country, age, gender,
       income, customer_segment
FROM fresh"""
LOOKUP_CUSTOMER_KEY_SQL = PIPELINE_CTES + "SELECT transaction_id, customer_key FROM fact"
LOOKUP_PRODUCT_KEY_SQL = PIPELINE_CTES + "SELECT transaction_id, product_key FROM fact"
LOOKUP_PAYMENT_KEY_SQL = PIPELINE_CTES + "SELECT transaction_id, payment_id FROM fact"
LOOKUP_SHIPPING_KEY_SQL = PIPELINE_CTES + "SELECT transaction_id, shipping_id FROM fact"
LOOKUP_DATE_KEY_SQL = PIPELINE_CTES + (
    "SELECT transaction_id, transaction_date, date_id FROM fact")
MONTHLY_SALES_FROM_RAW_SQL = PIPELINE_CTES + f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       {_MONEY.format(c='total_amount')} AS total_sales
FROM silver WHERE transaction_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

_DATED = "FROM fact f JOIN dim_date d ON f.date_id = d.date_key"
SALES_DAILY_SQL = PIPELINE_CTES + f"""
SELECT d.date, {_MONEY.format(c='f.total_amount')} AS total_sales {_DATED}
GROUP BY d.date ORDER BY d.date"""
SALES_MONTHLY_SQL = PIPELINE_CTES + f"""
SELECT d.year, d.month, {_MONEY.format(c='f.total_amount')} AS total_sales {_DATED}
GROUP BY d.year, d.month ORDER BY d.year, d.month"""
SALES_YEARLY_SQL = PIPELINE_CTES + f"""
SELECT d.year, {_MONEY.format(c='f.total_amount')} AS total_sales {_DATED}
GROUP BY d.year ORDER BY d.year"""
SALES_BY_MONTH_COUNTRY_SQL = PIPELINE_CTES + f"""
SELECT d.year, d.month, c.country, {_MONEY.format(c='f.total_amount')} AS total_sales
{_DATED} JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY d.year, d.month, c.country ORDER BY d.year, d.month, SUM(f.total_amount) DESC"""
CUSTOMERS_BY_AGE_GROUP_SQL = PIPELINE_CTES + f"""
SELECT {_AGE_BAND} AS age_group, COUNT(DISTINCT customer_id) AS customer_count
FROM dim_customer WHERE customer_key IN (SELECT customer_key FROM fact) GROUP BY 1"""
CUSTOMERS_BY_GENDER_SQL = PIPELINE_CTES + (
    "SELECT gender, COUNT(*) AS customers FROM dim_customer GROUP BY gender")
CUSTOMERS_BY_INCOME_SQL = PIPELINE_CTES + (
    "SELECT income, COUNT(*) AS customers FROM dim_customer GROUP BY income")
CUSTOMERS_BY_SEGMENT_SQL = PIPELINE_CTES + (
    "SELECT customer_segment, COUNT(*) AS customers FROM dim_customer GROUP BY customer_segment")
_PRODUCTS = "FROM fact f JOIN dim_product p ON f.product_key = p.product_key"
BRAND_PERFORMANCE_SQL = PIPELINE_CTES + f"""
SELECT p.product_category, p.product_brand, COUNT(f.order_status) AS total_orders,
       COUNT(*) FILTER (WHERE f.order_status = 'Delivered') AS delivered_orders,
       {_MONEY.format(c='f.amount')} AS total_sales,
       AVG(CAST(f.ratings AS DOUBLE)) AS avg_rating
{_PRODUCTS} GROUP BY 1, 2 ORDER BY SUM(f.amount) DESC"""
TOP_PRODUCTS_BY_SALES_SQL = PIPELINE_CTES + f"""
SELECT p.products, p.product_category, p.product_brand,
       {_MONEY.format(c='f.total_amount')} AS total_sales
{_PRODUCTS} GROUP BY 1, 2, 3
ORDER BY SUM(f.total_amount) DESC NULLS LAST, 1, 2, 3 LIMIT 5"""
BOTTOM_BRANDS_BY_SALES_SQL = PIPELINE_CTES + f"""
SELECT p.product_category, p.product_brand, {_MONEY.format(c='f.amount')} AS total_sales
{_PRODUCTS} GROUP BY 1, 2 ORDER BY SUM(f.amount) ASC NULLS FIRST, 1, 2 LIMIT 5"""
SHIPPING_STATUS_COUNTS_SQL = PIPELINE_CTES + """
SELECT h.shipping_method, f.order_status, COUNT(*) AS order_count
FROM fact f JOIN dim_shipping h ON f.shipping_id = h.shipping_id
GROUP BY 1, 2 ORDER BY 1, 3 DESC"""
DELIVERY_SUCCESS_SHARE_SQL = PIPELINE_CTES + f"""
, counts AS (
  SELECT CASE WHEN order_status = 'Delivered' THEN 'Success' ELSE 'Failure' END
           AS delivery_result, COUNT(*) AS order_count
  FROM fact GROUP BY 1
)
SELECT delivery_result, order_count,
       {_pct('order_count', '(SELECT SUM(order_count) FROM counts)')} AS percentage
FROM counts"""
PAYMENT_RELIABILITY_SQL = PIPELINE_CTES + f"""
, per_method AS (
  SELECT y.payment_method,
         COUNT(*) FILTER (WHERE f.order_status = 'Delivered') AS successful_orders,
         COUNT(*) FILTER (WHERE f.order_status IS NOT NULL AND f.order_status <> 'Delivered')
           AS failed_orders,
         COUNT(*) AS all_orders
  FROM fact f JOIN dim_payment y ON f.payment_id = y.payment_id GROUP BY 1
)
SELECT payment_method, successful_orders, failed_orders,
       {_pct('successful_orders', 'all_orders')} AS reliability_percent
FROM per_method ORDER BY reliability_percent DESC"""
_CUSTOMERS = "FROM fact f JOIN dim_customer c ON f.customer_key = c.customer_key"
LOYALTY_BY_FREQUENCY_SQL = PIPELINE_CTES + f"""
SELECT c.customer_id, COUNT(*) AS total_orders, {_MONEY.format(c='f.amount')} AS total_spend,
       MAX(f.transaction_date) AS last_purchase,
       CASE WHEN COUNT(*) >= 10 AND SUM(f.amount) > 10000 THEN 'VIP'
            WHEN COUNT(*) >= 3 THEN 'Regular' ELSE 'At Risk' END AS loyalty_segment
{_CUSTOMERS} GROUP BY c.customer_id"""
LOYALTY_BY_SPEND_SQL = PIPELINE_CTES + f"""
SELECT c.customer_id, c.name, COUNT(f.order_status) AS total_purchases,
       {_MONEY.format(c='f.amount')} AS total_spent,
       MAX(f.transaction_date) AS last_purchase_date,
       CASE WHEN SUM(f.amount) >= 5000 THEN 'VIP'
            WHEN SUM(f.amount) BETWEEN 1000 AND 4999 THEN 'Regular'
            ELSE 'At Risk' END AS loyalty_segment
{_CUSTOMERS} GROUP BY c.customer_id, c.name ORDER BY SUM(f.amount) DESC"""
TOP_PRODUCTS_BY_REVENUE_SQL = PIPELINE_CTES + f"""
SELECT p.products, p.product_category, {_MONEY.format(c='f.amount')} AS revenue
{_PRODUCTS} GROUP BY p.product_key, p.products, p.product_category
ORDER BY SUM(f.amount) DESC NULLS LAST, p.product_key LIMIT 5"""
BOTTOM_PRODUCTS_BY_REVENUE_SQL = PIPELINE_CTES + f"""
SELECT p.products, p.product_category, {_MONEY.format(c='f.amount')} AS revenue
{_PRODUCTS} GROUP BY p.product_key, p.products, p.product_category
ORDER BY SUM(f.amount) ASC NULLS FIRST, p.product_key LIMIT 5"""

_CONTRACT_LIST = ", ".join(f"'{c}'" for c in (
    "transaction_id", "customer_id", "name", "email", "phone", "address", "city", "state",
    "zipcode", "country", "age", "gender", "income", "customer_segment", "date", "year",
    "month", "time", "total_purchases", "amount", "total_amount", "product_category",
    "product_brand", "product_type", "feedback", "shipping_method", "payment_method",
    "order_status", "ratings", "products"))
_HEADER_NAMES = ("list_transform(string_split(header, ','), "
                 "lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')))")
_VALID_NAME = "COALESCE(regexp_full_match(file_name, 'retail_[0-9]{8}_[0-9]{6}\\.csv'), false)"
_IN_LANDING = "regexp_full_match(file_path, 'landing/[^/]+')"

FILENAME_GATE_SQL = f"SELECT file_path, {_VALID_NAME} AS valid FROM landing_files"
NORMALIZE_HEADERS_SQL = (f"SELECT file_path, {_HEADER_NAMES} AS columns FROM landing_files "
                         "WHERE header IS NOT NULL")
SCHEMA_DRIFT_CHECK_SQL = f"""
WITH named AS (
  SELECT file_path, {_HEADER_NAMES} AS cols FROM landing_files WHERE header IS NOT NULL
), drift AS (
  SELECT file_path,
    list_sort(list_distinct(list_filter([{_CONTRACT_LIST}], lambda c: NOT list_contains(cols, c))))
      AS missing,
    list_sort(list_distinct(list_filter(cols, lambda c: NOT list_contains([{_CONTRACT_LIST}], c))))
      AS extra
  FROM named
)
SELECT file_path, missing, extra,
       CAST(CASE WHEN len(missing) > 0 OR len(extra) > 0 THEN 1 ELSE 0 END AS INTEGER) AS errors
FROM drift"""
INCREMENTAL_FILES_SQL = f"""
SELECT f.file_path, f.file_name, f.modified_at FROM landing_files f
WHERE {_IN_LANDING.replace('file_path', 'f.file_path')} AND f.file_name LIKE '%.csv'
  AND NOT EXISTS (SELECT 1 FROM ingest_ledger l
                  WHERE l.file_path = f.file_path AND l.modified_at = f.modified_at)"""
SKIP_EMPTY_FILES_SQL = f"""
SELECT file_path FROM landing_files
WHERE {_IN_LANDING} AND file_name LIKE '%.csv' AND header IS NOT NULL
  AND file_path NOT IN (SELECT DISTINCT source_file FROM retail_rows)"""
ADD_MISSING_COLUMNS_SQL = f"""
WITH lacking AS (
  SELECT file_path, {_HEADER_NAMES} AS cols FROM landing_files
  WHERE {_IN_LANDING} AND {_VALID_NAME} AND header IS NOT NULL
), padded AS (
  SELECT r.source_file, r.line_no, l.cols, r.* EXCLUDE (source_file, line_no)
  FROM retail_rows r JOIN lacking l ON r.source_file = l.file_path
  WHERE len(list_filter([{_CONTRACT_LIST}], lambda c: NOT list_contains(l.cols, c))) > 0
)
SELECT source_file, line_no, """ + ", ".join(
    (f"CASE WHEN list_contains(cols, '{c}') THEN {_int(c)} END AS {c}"
     if c in ("transaction_id", "customer_id", "age", "year", "month", "total_purchases",
              "ratings")
     else f"CASE WHEN list_contains(cols, '{c}') THEN {c} END AS {c}")
    for c in ("transaction_id", "customer_id", "name", "email", "phone", "address", "city",
              "state", "zipcode", "country", "age", "gender", "income", "customer_segment",
              "date", "year", "month", "time", "total_purchases", "amount", "total_amount",
              "product_category", "product_brand", "product_type", "feedback",
              "shipping_method", "payment_method", "order_status", "ratings",
              "products")) + " FROM padded"

SALES_CUBE_SQL = PIPELINE_CTES + """
SELECT GROUPING(date_trunc('month', f.transaction_date)) = 0 AS by_month,
       GROUPING(c.country) = 0 AS by_country, GROUPING(p.product_category) = 0 AS by_category,
       CAST(year(date_trunc('month', f.transaction_date)) AS INTEGER) AS year,
       CAST(month(date_trunc('month', f.transaction_date)) AS INTEGER) AS month,
       c.country, p.product_category, COUNT(*) AS sales, COUNT(DISTINCT c.customer_id) AS customers,
       CAST(SUM(f.total_amount) AS DOUBLE) AS total_sales
FROM fact f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
GROUP BY CUBE (date_trunc('month', f.transaction_date), c.country, p.product_category)"""
CUSTOMER_HISTORY_SQL = PIPELINE_CTES + """
, filled AS (
  SELECT customer_id, transaction_id, transaction_date AS sold_at, (
           COALESCE(name, 'unknown'), COALESCE(email, 'unknown'), COALESCE(address, 'unknown'),
           COALESCE(phone, 'unknown'), COALESCE(city, 'unknown'), COALESCE(state, 'unknown'),
           COALESCE(zipcode, 'unknown'), COALESCE(country, 'unknown'), COALESCE(age, 0),
           COALESCE(gender, 'unknown'), COALESCE(income, 'unknown'),
           COALESCE(customer_segment, 'unknown')) AS v,
         max(transaction_date) OVER (PARTITION BY customer_id) AS latest
  FROM silver
), compared AS (
  SELECT *, (lag(v) OVER sale) IS DISTINCT FROM v AS starts FROM filled WHERE sold_at IS NOT NULL
  WINDOW sale AS (PARTITION BY customer_id ORDER BY sold_at, transaction_id)
), versions AS (
  SELECT customer_id, v, sold_at AS valid_from, row_number() OVER sale AS version, lead(sold_at) OVER sale AS valid_to
  FROM compared WHERE starts WINDOW sale AS (PARTITION BY customer_id ORDER BY sold_at, transaction_id)
  UNION ALL
  SELECT customer_id, arg_max(v, transaction_id), NULL, 1, NULL FROM filled WHERE latest IS NULL GROUP BY customer_id
)
SELECT h.customer_id, h.version, d.customer_key, h.v[1], h.v[2], h.v[3], h.v[4], h.v[5], h.v[6], h.v[7], h.v[8],
       h.v[9], h.v[10], h.v[11], h.v[12], h.valid_from, h.valid_to, h.valid_to IS NULL AS is_current
FROM versions h JOIN dim_customer d USING (customer_id)"""
PRODUCTS_BOUGHT_TOGETHER_SQL = PIPELINE_CTES + """
, bought AS (
  SELECT DISTINCT customer_id, p.products AS product
  FROM fact JOIN dim_customer USING (customer_key) JOIN dim_product p USING (product_key)
  WHERE customer_id <> 'Unknown_Customer' AND p.products <> 'Unknown_Product'
), buyers AS (SELECT product, COUNT(*) AS n FROM bought GROUP BY product)
SELECT a.product, b.product, COUNT(*) AS customers_both, x.n, y.n,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT customer_id) FROM bought) / (x.n * y.n) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product
     JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product
GROUP BY a.product, b.product, x.n, y.n"""
# The pipeline over rows whose month column settles what is day and what is month.
_MONTH = (f"COALESCE({_int('month')}, CASE WHEN regexp_full_match(trim(month), '[A-Za-z]+') "
          "THEN month(try_strptime('1 ' || trim(month) || ' 2000', '%d %B %Y')) END)")
_SETTLED_CTES = PIPELINE_CTES.replace("WITH bronze AS (", f"""
WITH parts AS (
  SELECT *, regexp_extract({_DATE_TEXT}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})$', ['a', 'b', 'y']) AS p, {_TS} AS booked,
         {_MONTH} AS month_number
  FROM retail_rows
), settled AS (
  SELECT * REPLACE (CASE WHEN TRY_CAST(p.a AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(p.b AS INTEGER) BETWEEN 1 AND 12
                          AND month_number = TRY_CAST(p.a AS INTEGER) AND month_number <> TRY_CAST(p.b AS INTEGER)
                         THEN p.y || '-' || p.a || '-' || p.b ELSE date END AS date)
  FROM parts
), bronze AS (""", 1).replace("FROM retail_rows\n), clean", "FROM settled\n), clean", 1)
REDATED_SALES_SQL = _SETTLED_CTES + """
SELECT s.transaction_id, CAST(s.transaction_ts AS DATE), CAST(r.booked AS DATE)
FROM survivors s JOIN settled r USING (source_file, line_no)"""
DELIVERY_TIMES_SQL = _SETTLED_CTES + """
, orders AS (
  SELECT transaction_id, MIN(transaction_ts) FILTER (WHERE order_status <> 'Delivered') AS opened,
         MIN(transaction_ts) FILTER (WHERE order_status = 'Delivered') AS arrived
  FROM clean WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND order_status IS NOT NULL
  GROUP BY transaction_id
), delivered AS (
  SELECT o.transaction_id, date_diff('day', CAST(opened AS DATE), CAST(arrived AS DATE)) AS days, MIN(c.shipping_method) AS shipping_method
  FROM orders o JOIN clean c ON c.transaction_id = o.transaction_id AND c.transaction_ts = o.arrived AND c.order_status = 'Delivered'
  WHERE arrived >= opened GROUP BY ALL
)
SELECT shipping_method, COUNT(*), CAST(quantile_cont(days, 0.5) AS DOUBLE), CAST(quantile_disc(days, 0.9) AS INTEGER)
FROM delivered GROUP BY shipping_method"""
# Exact counts, which the estimates of the daily sketches come close to.
EXACT_ACTIVE_CUSTOMERS_SQL = PIPELINE_CTES + f"""
, bought AS (
  SELECT DISTINCT date_trunc('month', f.transaction_date) AS m, customer_id, {_AGE_BAND} AS age_group
  FROM fact f JOIN dim_customer USING (customer_key) WHERE f.transaction_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS month_start FROM bought
)
SELECT CAST(year(month_start) AS INTEGER), CAST(month(month_start) AS INTEGER), age_group, COUNT(DISTINCT customer_id)
FROM months JOIN bought ON m <= month_start AND m > month_start - INTERVAL 12 MONTH GROUP BY month_start, age_group"""

# Plan name -> reference SQL.
REFERENCE_SQL = {
    "clean_amount": CLEAN_AMOUNT_SQL,
    "normalize_phone": NORMALIZE_PHONE_SQL,
    "normalize_zipcode": NORMALIZE_ZIPCODE_SQL,
    "default_product": DEFAULT_PRODUCT_SQL,
    "default_category": DEFAULT_CATEGORY_SQL,
    "default_customer_id": DEFAULT_CUSTOMER_ID_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "clean_age": CLEAN_AGE_SQL,
    "map_gender": MAP_GENDER_SQL,
    "map_income": MAP_INCOME_SQL,
    "map_payment": MAP_PAYMENT_SQL,
    "parse_multi_format_date": PARSE_MULTI_FORMAT_DATE_SQL,
    "derive_date_id": DERIVE_DATE_ID_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "derive_total_amount": DERIVE_TOTAL_AMOUNT_SQL,
    "cast_int_columns": CAST_INT_COLUMNS_SQL,
    "strip_name_delimiters": STRIP_NAME_DELIMITERS_SQL,
    "align_columns": ALIGN_COLUMNS_SQL,
    "rule_invalid_age": RULE_INVALID_AGE_SQL,
    "rule_negative_amounts": RULE_NEGATIVE_AMOUNTS_SQL,
    "rule_invalid_ratings": RULE_INVALID_RATINGS_SQL,
    "rule_invalid_email": RULE_INVALID_EMAIL_SQL,
    "rule_invalid_gender": RULE_INVALID_GENDER_SQL,
    "rule_invalid_income": RULE_INVALID_INCOME_SQL,
    "rule_invalid_payment": RULE_INVALID_PAYMENT_SQL,
    "clean_transform": CLEAN_TRANSFORM_SQL,
    "dedup_keep_latest": DEDUP_KEEP_LATEST_SQL,
    "duplicate_rejects": DUPLICATE_REJECTS_SQL,
    "reject_mandatory_nulls": REJECT_MANDATORY_NULLS_SQL,
    "business_rule_cascade": BUSINESS_RULE_CASCADE_SQL,
    "batch_reconciliation": BATCH_RECONCILIATION_SQL,
    "rejects_by_file": REJECTS_BY_FILE_SQL,
    "impute_amount": IMPUTE_AMOUNT_SQL,
    "fill_natural_keys": FILL_NATURAL_KEYS_SQL,
    "dq_metrics": DQ_METRICS_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "customer_attribute_versions": CUSTOMER_ATTRIBUTE_VERSIONS_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "redated_sales": REDATED_SALES_SQL,
    "delivery_times": DELIVERY_TIMES_SQL,
    "dim_initial_load": DIM_INITIAL_LOAD_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_payment": DIM_PAYMENT_SQL,
    "dim_shipping": DIM_SHIPPING_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_incremental_upsert": DIM_INCREMENTAL_UPSERT_SQL,
    "lookup_customer_key": LOOKUP_CUSTOMER_KEY_SQL,
    "lookup_product_key": LOOKUP_PRODUCT_KEY_SQL,
    "lookup_payment_key": LOOKUP_PAYMENT_KEY_SQL,
    "lookup_shipping_key": LOOKUP_SHIPPING_KEY_SQL,
    "lookup_date_key": LOOKUP_DATE_KEY_SQL,
    "monthly_sales_from_raw": MONTHLY_SALES_FROM_RAW_SQL,
    "sales_daily": SALES_DAILY_SQL,
    "sales_monthly": SALES_MONTHLY_SQL,
    "sales_yearly": SALES_YEARLY_SQL,
    "sales_by_month_country": SALES_BY_MONTH_COUNTRY_SQL,
    "customers_by_age_group": CUSTOMERS_BY_AGE_GROUP_SQL,
    "customers_by_gender": CUSTOMERS_BY_GENDER_SQL,
    "customers_by_income": CUSTOMERS_BY_INCOME_SQL,
    "customers_by_segment": CUSTOMERS_BY_SEGMENT_SQL,
    "brand_performance": BRAND_PERFORMANCE_SQL,
    "top_products_by_sales": TOP_PRODUCTS_BY_SALES_SQL,
    "bottom_brands_by_sales": BOTTOM_BRANDS_BY_SALES_SQL,
    "shipping_status_counts": SHIPPING_STATUS_COUNTS_SQL,
    "delivery_success_share": DELIVERY_SUCCESS_SHARE_SQL,
    "payment_reliability": PAYMENT_RELIABILITY_SQL,
    "loyalty_by_frequency": LOYALTY_BY_FREQUENCY_SQL,
    "loyalty_by_spend": LOYALTY_BY_SPEND_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "bottom_products_by_revenue": BOTTOM_PRODUCTS_BY_REVENUE_SQL,
    "filename_gate": FILENAME_GATE_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "schema_drift_check": SCHEMA_DRIFT_CHECK_SQL,
    "incremental_files": INCREMENTAL_FILES_SQL,
    "skip_empty_files": SKIP_EMPTY_FILES_SQL,
    "add_missing_columns": ADD_MISSING_COLUMNS_SQL,
}
