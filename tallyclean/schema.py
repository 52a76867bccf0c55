"""Column names, schemas and text patterns shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 line-item columns, in file order, as snake-case names.
RAW_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country_region", "city", "state_province", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name", "sales",
    "quantity", "discount", "profit",
]

# Header names of the exported CSV files, in the same order as RAW_COLUMNS.
CSV_HEADER = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country/Region", "City", "State/Province", "Postal Code",
    "Region", "Product ID", "Category", "Sub-Category", "Product Name", "Sales",
    "Quantity", "Discount", "Profit",
]

TEXT_COLUMNS = RAW_COLUMNS[1:]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
)

MONEY = T.DecimalType(14, 4)
FRACTION = T.DecimalType(6, 4)

_CLEAN_TYPES = {
    "row_id": T.LongType(),
    "order_date": T.DateType(),
    "ship_date": T.DateType(),
    "sales": MONEY,
    "quantity": T.IntegerType(),
    "discount": FRACTION,
    "profit": MONEY,
}

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _CLEAN_TYPES.get(c, T.StringType()), True) for c in RAW_COLUMNS]
)

# Columns the clean table requires to be present.
REQUIRED_COLUMNS = [
    "order_id", "order_date", "ship_date", "customer_id", "sales", "quantity", "discount", "profit",
]

# Label columns that are trimmed and title-cased.
LABEL_COLUMNS = ["ship_mode", "segment", "region", "category"]
# Identifier columns that are trimmed and uppercased.
ID_COLUMNS = ["order_id", "customer_id", "product_id"]
# Free-text columns that are only trimmed.
FREE_TEXT_COLUMNS = [
    "customer_name", "country_region", "city", "state_province", "sub_category", "product_name",
]

# Text patterns. Each must match the whole value, so they end in \z (the very end) rather
# than $, which in Java regex also matches before a final line break.
UNSIGNED_NUMBER = r"^[0-9]+\.?[0-9]*\z"
SIGNED_NUMBER = r"^-?[0-9]+\.?[0-9]*\z"
SIGNED_INTEGER = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MDY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
YMD_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
ORDER_ID = r"^[A-Z]{2}-[0-9]{4}-[0-9]+\z"
CUSTOMER_ID = r"^[A-Z]{2}-[0-9]+\z"
PRODUCT_ID = r"(?s)^.{2,}-.{2}-[0-9]+\z"

# Lowercased, trimmed values that mean "missing" in free-text fields.
NULL_MARKERS = ["", "null", "n/a", "na", "none"]
