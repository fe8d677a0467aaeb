"""Builds small raw retail rows for tests. Every value is made up."""

from pyspark.sql import types as T

from tillstar.schema import CONTRACT_COLUMNS

BASE = {
    "transaction_id": "1", "customer_id": "100", "name": "Ada Lark",
    "email": "ada.lark@example.test", "phone": "5551234567", "address": "1 Main St",
    "city": "Springfield", "state": "ST", "zipcode": "12345", "country": "USA", "age": "30",
    "gender": "Female", "income": "High", "customer_segment": "Regular",
    "date": "2023-01-05 10:00:00", "year": "2023", "month": "1", "time": "10:00:00",
    "total_purchases": "2", "amount": "10.00", "total_amount": "20.00",
    "product_category": "Books", "product_brand": "Acme", "product_type": "Novel",
    "feedback": "Good", "shipping_method": "Standard", "payment_method": "Cash",
    "order_status": "Delivered", "ratings": "4", "products": "Acme Novel 1",
}

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CONTRACT_COLUMNS]
                          + [T.StructField("source_file", T.StringType()),
                             T.StructField("line_no", T.LongType())])


def raw_frame(spark, rows):
    """rows: dicts overriding BASE; each needs source_file and line_no."""
    data = []
    for r in rows:
        merged = {**BASE, **r}
        data.append(tuple(merged.get(c) for c in CONTRACT_COLUMNS)
                    + (merged["source_file"], merged["line_no"]))
    return spark.createDataFrame(data, RAW_SCHEMA)
