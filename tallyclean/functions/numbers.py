"""Number parsing and rendering. Casts run only behind a shape guard, so a value that
has the right shape but does not fit its type fails the job instead of turning null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyclean.schema import FRACTION, MONEY, SIGNED_INTEGER, SIGNED_NUMBER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_digits(c: Column | str) -> Column:
    """The amount with every '$' and ',' removed, then trimmed."""
    return F.trim(F.translate(_col(c), "$,", ""))


def is_signed_number(c: Column | str) -> Column:
    """Optional '-', digits, optional point and more digits; nothing else."""
    return _col(c).rlike(SIGNED_NUMBER)


def _fitting(text: Column, kind, what: str, strict: bool) -> Column:
    """A well-shaped ``text`` as ``kind``. If it does not fit, the job fails, whether or not the
    session casts in ANSI mode; without ``strict`` the value is null."""
    value = text.try_cast(kind)
    return F.coalesce(value, F.raise_error(F.concat(F.lit(f"{what} out of range: "), text))) if strict else value


def parse_money(c: Column | str, absolute: bool, strict: bool = True) -> Column:
    """Currency text to decimal(14,4), half away from zero; null when it has no number shape."""
    digits = money_digits(c)
    value = _fitting(digits, MONEY, "amount", strict)
    if absolute:
        value = F.abs(value)
    return F.when(is_signed_number(digits), value)


def parse_quantity(c: Column | str, strict: bool = True) -> Column:
    """Whole-number text to its absolute value as int; null when it has no integer shape."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_INTEGER), F.abs(_fitting(t, "int", "quantity", strict)))


def parse_discount(c: Column | str, strict: bool = True) -> Column:
    """Fraction text to its absolute value as decimal(6,4); values above 1 are kept."""
    t = F.trim(_col(c))
    return F.when(is_signed_number(t), F.abs(_fitting(t, FRACTION, "discount", strict)))


def plain_double_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back as the same double, in plain
    notation with at least one digit after the point ('124.5', '0.0', '0.0001').

    Java prints very small and very large doubles in scientific notation; their digits are
    moved to their places as text, so none is lost. Trailing zeros after the first fraction
    digit are dropped.
    """
    x = _col(c)
    s = x.cast("string")
    part = lambda i: F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]*?)0*E(-?[0-9]+)\z", i)
    digits, exponent = F.concat(part(2), part(3)), part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    whole = F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0"))
    large = F.concat(whole, F.lit("."), F.substring(digits, exponent + 2, F.length(digits)))
    plain = F.when(exponent.isNull(), s).otherwise(F.concat(part(1), F.when(exponent < 0, small).otherwise(large)))
    plain = F.regexp_replace(plain, r"(\.[0-9]*?)0+\z", "$1")
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(plain, r"\.\z", ".0")
    )
