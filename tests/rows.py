"""Small raw tables built by tests: a valid base line and named variations of it.

All names, places and codes here are made up for the tests.
"""

from __future__ import annotations

from tallyclean.schema import RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "row_id": 9000000000, "order_id": "US-2024-100001", "order_date": "2024-03-01", "ship_date": "2024-03-05",
    "ship_mode": "Second Class", "customer_id": "AB-10001", "customer_name": "Test Buyer", "segment": "Retail",
    "country_region": "Testland", "city": "Alpha", "state_province": "North", "postal_code": "01234",
    "region": "West", "product_id": "FUR-TA-1001", "category": "Furniture", "sub_category": "Tables",
    "product_name": 'Desk, 48" wide', "sales": "100.50", "quantity": "2", "discount": "0.2", "profit": "-10.25",
}


def line(i: int = 0, **changes) -> dict:
    row = dict(BASE)
    row["row_id"] = BASE["row_id"] + i
    row.update(changes)
    return row


def raw_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
