"""Column builders: every function takes and returns a Column and runs inside a projection."""

from tallyclean.functions.text import (
    is_null_marker,
    normalize_id,
    normalize_label,
    normalize_postal,
    strip_spaces,
    title_case,
)
from tallyclean.functions.numbers import (
    is_signed_number,
    money_digits,
    parse_discount,
    parse_money,
    parse_quantity,
    plain_double_text,
)
from tallyclean.functions.dates import parse_order_date, parse_ship_date

__all__ = [
    "is_null_marker", "normalize_id", "normalize_label", "normalize_postal", "strip_spaces",
    "title_case", "is_signed_number", "money_digits", "parse_discount", "parse_money",
    "parse_quantity", "plain_double_text", "parse_order_date", "parse_ship_date",
]
