"""Date parsing by shape. Each column accepts ISO dates and exactly one alternative.

Every accepted shape is rearranged into ISO text and cast to a date, which is much
cheaper than a pattern-based parser; the shape guard makes the cast exact, and with
ANSI casts a well-shaped value that is no calendar date ('2024-02-30') fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyclean.schema import ISO_DATE, MDY_DATE, YMD_DATE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso(t: Column) -> Column:
    return t


def _month_first(t: Column) -> Column:
    """MM/dd/yyyy as yyyy-MM-dd."""
    return F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2))


def _slashes(t: Column) -> Column:
    """yyyy/MM/dd as yyyy-MM-dd."""
    return F.translate(t, "/", "-")


ORDER_DATES = [(ISO_DATE, _iso), (MDY_DATE, _month_first)]
SHIP_DATES = [(ISO_DATE, _iso), (YMD_DATE, _slashes)]


def parse_by_shape(c: Column | str, shapes, strict: bool = True) -> Column:
    """Trim, then read with the rearrangement of the first matching shape; other text is
    null. A well-shaped value that is no calendar date fails the job, whether or not the
    session casts in ANSI mode; without ``strict`` it is null."""
    t = F.trim(_col(c))
    out = None
    for pattern, to_iso in shapes:
        parsed = to_iso(t).try_cast("date")
        if strict:
            parsed = F.coalesce(parsed, F.raise_error(F.concat(F.lit("not a calendar date: "), t)))
        out = F.when(t.rlike(pattern), parsed) if out is None else out.when(t.rlike(pattern), parsed)
    return out


def impossible_date(c: Column | str, shapes) -> Column:
    """True for text that has the shape of a date but is none."""
    shaped = F.trim(_col(c)).rlike("|".join(f"(?:{pattern})" for pattern, _ in shapes))
    return shaped & parse_by_shape(c, shapes, strict=False).isNull()


def parse_order_date(c: Column | str, strict: bool = True) -> Column:
    """Order dates: yyyy-MM-dd or MM/dd/yyyy."""
    return parse_by_shape(c, ORDER_DATES, strict)


def parse_ship_date(c: Column | str, strict: bool = True) -> Column:
    """Ship dates: yyyy-MM-dd or yyyy/MM/dd."""
    return parse_by_shape(c, SHIP_DATES, strict)
