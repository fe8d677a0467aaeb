"""Column contracts of the retail feed, the Silver rows and the star."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirty columns of a landing file, in declared order.
CONTRACT_COLUMNS = (
    "transaction_id", "customer_id", "name", "email", "phone", "address",
    "city", "state", "zipcode", "country", "age", "gender", "income",
    "customer_segment", "date", "year", "month", "time", "total_purchases",
    "amount", "total_amount", "product_category", "product_brand",
    "product_type", "feedback", "shipping_method", "payment_method",
    "order_status", "ratings", "products",
)

# Contract columns declared as 32-bit integers; all others are text.
INT_COLUMNS = (
    "transaction_id", "customer_id", "age", "year", "month",
    "total_purchases", "ratings",
)

# Bronze: the contract columns (integers cast) plus lineage.
BRONZE_COLUMNS = CONTRACT_COLUMNS + ("source_file", "ingestion_time")


def contract_type(name: str) -> T.DataType:
    """Declared type of a contract column (int for the seven integer columns)."""
    return T.IntegerType() if name in INT_COLUMNS else T.StringType()


def bronze_schema() -> T.StructType:
    fields = [T.StructField(c, contract_type(c)) for c in CONTRACT_COLUMNS]
    fields += [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
    return T.StructType(fields)


# Cleaned row columns (lineage first), in output order.
CLEAN_COLUMNS = (
    "transaction_id", "customer_id", "name", "email", "phone", "address",
    "city", "state", "zipcode", "country", "age", "gender", "income",
    "customer_segment", "total_purchases", "amount", "product_category",
    "product_brand", "product_type", "feedback", "shipping_method",
    "payment_method", "order_status", "ratings", "products", "date_id",
    "total_amount", "transaction_ts",
)

# The 29 Silver columns, in output order.
SILVER_COLUMNS = (
    "transaction_id", "customer_id", "name", "email", "phone", "address",
    "city", "state", "zipcode", "country", "age", "gender", "income",
    "customer_segment", "total_purchases", "amount", "total_amount",
    "product_category", "product_brand", "product_type", "feedback",
    "shipping_method", "payment_method", "order_status", "ratings",
    "products", "transaction_date", "date_id", "processing_timestamp",
)

# Customer attributes carried by the customer dimension.
CUSTOMER_ATTRIBUTES = (
    "name", "email", "address", "phone", "city", "state", "zipcode",
    "country", "age", "gender", "income", "customer_segment",
)
CUSTOMER_COLUMNS = ("customer_key", "customer_id") + CUSTOMER_ATTRIBUTES
PRODUCT_NATURAL_KEY = ("products", "product_category", "product_brand", "product_type")
PRODUCT_COLUMNS = ("product_key",) + PRODUCT_NATURAL_KEY
PAYMENT_COLUMNS = ("payment_id", "payment_method", "order_status")
SHIPPING_COLUMNS = ("shipping_id", "shipping_method")
DATE_COLUMNS = ("date_key", "date", "year", "month", "day", "day_of_week")

# The 14 sales fact columns, in output order.
FACT_COLUMNS = (
    "transaction_id", "transaction_date", "date_id", "customer_key",
    "product_key", "payment_id", "shipping_id", "amount", "total_amount",
    "total_purchases", "order_status", "ratings", "feedback",
    "processing_timestamp",
)

MONEY = T.DecimalType(18, 4)
