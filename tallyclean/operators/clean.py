"""Cleaning: parse guards, repairs, the date filter and deduplication by row key.

The steps are separate operators (``keep_parseable``, ``repair``, ``keep_ordered_dates``,
``dedup``) for jobs that need one of them. ``clean`` runs them all: rows that fail a test are
left out, then each key keeps the passing row whose raw text has the smallest hash. Every
operator uses that hash, so all agree on the kept row. The only shuffle is the one on
row_id; map tasks send one row per key, and only its columns that the query goes on to use.

Every cast sits inside a ``when`` with its shape guard, so Catalyst reordering
predicates cannot make a bad value reach a cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclean.functions.dates import ORDER_DATES, SHIP_DATES, impossible_date, parse_order_date, parse_ship_date
from tallyclean.functions.numbers import (
    is_signed_number,
    money_digits,
    parse_discount,
    parse_money,
    parse_quantity,
)
from tallyclean.functions.text import normalize_id, normalize_label, normalize_postal, strip_spaces
from tallyclean.schema import (
    FREE_TEXT_COLUMNS,
    ID_COLUMNS,
    LABEL_COLUMNS,
    RAW_COLUMNS,
    SIGNED_INTEGER,
    TEXT_COLUMNS,
)
from tallyclean.sources.tables import short_scans


def parseable() -> Column:
    """Row key present and non-negative; sales, profit, quantity and discount well shaped."""
    return (
        F.col("row_id").isNotNull()
        & (F.col("row_id") >= 0)
        & is_signed_number(money_digits("sales"))
        & is_signed_number(money_digits("profit"))
        & F.trim(F.col("quantity")).rlike(SIGNED_INTEGER)
        & is_signed_number(F.trim(F.col("discount")))
    )


def keep_parseable(raw: DataFrame) -> DataFrame:
    """Raw rows whose key and four measures parse; all raw columns unchanged."""
    return raw.where(parseable())


def parsed_dates(raw: DataFrame) -> DataFrame:
    """row_id with both dates parsed by shape; other text gives null."""
    return raw.select(
        "row_id",
        parse_order_date("order_date").alias("order_date"),
        parse_ship_date("ship_date").alias("ship_date"),
    )


def dates_in_order(order_date: Column, ship_date: Column) -> Column:
    """Both dates present and shipping not before ordering (same day is fine)."""
    return order_date.isNotNull() & ship_date.isNotNull() & (ship_date >= order_date)


def keep_valid_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose two dates parse and ship on or after the order date."""
    order_date, ship_date = parse_order_date("order_date"), parse_ship_date("ship_date")
    both = F.forall(F.array(order_date, ship_date), lambda d: d.isNotNull())  # parses both: neither hides an impossible date
    return raw.where(both & dates_in_order(order_date, ship_date))


def repaired_columns(strict: bool = True) -> list[Column]:
    """The 21 clean columns computed from raw text, in clean-table order. Well-shaped values that
    no column can hold fail the job, or are null without ``strict``."""
    out: dict[str, Column] = {"row_id": F.col("row_id")}
    for c in ID_COLUMNS:
        out[c] = normalize_id(c)
    for c in LABEL_COLUMNS:
        out[c] = normalize_label(c)
    for c in FREE_TEXT_COLUMNS:
        out[c] = strip_spaces(c)
    out["postal_code"] = normalize_postal("postal_code")
    out["order_date"] = parse_order_date("order_date", strict=strict)
    out["ship_date"] = parse_ship_date("ship_date", strict=strict)
    out["sales"] = parse_money("sales", absolute=True, strict=strict)
    out["profit"] = parse_money("profit", absolute=False, strict=strict)
    out["quantity"] = parse_quantity("quantity", strict=strict)
    out["discount"] = parse_discount("discount", strict=strict)
    return [out[c].alias(c) for c in RAW_COLUMNS]


def repair(raw: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Type and normalise every column of rows that passed ``keep_parseable``; columns
    named in ``keep`` are carried along unchanged."""
    return raw.select(*repaired_columns(strict), *keep)


def keep_ordered_dates(df: DataFrame, start: str = "order_date", end: str = "ship_date") -> DataFrame:
    """Typed rows with both dates present and ``end`` not before ``start``."""
    return df.where(dates_in_order(F.col(start), F.col(end)))


def text_hash() -> Column:
    """64 bits that stand for a raw row's whole text, null and empty text apart. Of the rows of
    one key, the one with the smallest is preferred."""
    text = F.concat_ws("\x1f", *[F.coalesce(c, F.lit("\x01")) for c in TEXT_COLUMNS])
    return F.unhex(F.substring(F.md5(text), 1, 16))


def dedup(df: DataFrame, order: Column | str, key: str = "row_id") -> DataFrame:
    """One row per key: the one with the smallest ``order``. A null key is a key like any other.

    Spark keeps one row per key inside each map task, so a key held by millions of rows sends
    one row per task, and only the columns that the query goes on to use. Map tasks sort their rows
    for that, so they read short pieces of the files.
    """
    short_scans(df.sparkSession)
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")


def clean_rows(raw: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Every passing raw row, repaired and typed, before deduplication."""
    return keep_ordered_dates(repair(keep_parseable(raw), keep, strict))


def impossible() -> Column:
    """True for a raw row on which cleaning fails: it would pass but holds a well-shaped date or
    number that does not exist or fit."""
    dates = parse_order_date("order_date", strict=False), parse_ship_date("ship_date", strict=False)
    no_date = impossible_date("order_date", ORDER_DATES) | impossible_date("ship_date", SHIP_DATES)
    numbers = [parse_money("sales", True, False), parse_money("profit", False, False), parse_quantity("quantity", False), parse_discount("discount", False)]
    no_number = dates_in_order(*dates) & F.exists(F.array(*[n.isNull() for n in numbers]), lambda x: x)
    return F.coalesce(parseable() & (F.coalesce(no_date, F.lit(False)) | no_number), F.lit(False))


def clean(raw: DataFrame) -> DataFrame:
    """The clean table: parse guards, repairs, date filter, then one row per row_id.

    Rows that fail a test are left out before the shuffle. Constraints are not enforced
    here; ``validate.enforce`` does that before publishing.
    """
    return dedup(clean_rows(raw.withColumn("_text", text_hash()), keep=("_text",)), "_text").select(*RAW_COLUMNS)


def reject_reason() -> Column:
    """Why a raw row alone cannot reach the clean table: 'unparseable', else 'bad_dates', else
    null. Dates of unparseable rows are not read."""
    dated = F.when(parseable(), dates_in_order(parse_order_date("order_date"), parse_ship_date("ship_date")))
    return F.when(dated, F.lit(None)).when(parseable(), F.lit("bad_dates")).otherwise(F.lit("unparseable"))


def rejects(raw: DataFrame, identity: list[str] | None = None) -> DataFrame:
    """Every raw row that does not reach the clean table, with one reason.

    'unparseable' (fails the parse guards), else 'bad_dates', else 'duplicate' (passes
    both but another row with its row_id is the one ``clean`` keeps). The clean row count
    plus the reject count is the raw row count.

    Rows that fail a test need no other row. Of the rest, one aggregate finds the row_ids held
    by several rows and the row kept of each; only those few keys are joined back, so no task
    ranks or gathers a key's rows.

    ``identity`` names columns of ``raw`` that identify each row stably, such as a file
    scan's ``_metadata.file_path`` and ``_metadata.row_index``; without it the row number
    is Spark's monotonically increasing id, stable only when ``raw`` is a plain scan.
    """
    place = F.struct(text_hash(), *(identity or [F.monotonically_increasing_id()]))
    staged = raw.select(*RAW_COLUMNS, place.alias("_place"), reject_reason().alias("_reason"))
    passing = F.when(F.col("_reason").isNull(), F.col("row_id"))
    repeated = (
        staged.where(F.col("_reason").isNull()).groupBy(F.col("row_id").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_kept")).where("_rows > 1").drop("_rows")
    )
    reason = F.coalesce(F.col("_reason"), F.when(F.col("_place") != F.col("_kept"), F.lit("duplicate")))
    return (
        staged.join(repeated, passing == F.col("_key"), "left")
        .select(*RAW_COLUMNS, reason.alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )


def reject_summary(rejects_df: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Rows left out of the clean table per reason, with their share of all raw rows
    (percent, two places): (reject_reason, rows, share_pct)."""
    total = raw_rows.agg(F.count(F.lit(1)).alias("_all"))
    counts = rejects_df.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    share = F.round(F.try_divide(F.col("rows") * 100, F.col("_all").cast("decimal(20,0)")), 2)
    return counts.crossJoin(F.broadcast(total)).select(
        "reject_reason", F.col("rows").cast("bigint").alias("rows"), share.cast("decimal(38,2)").alias("share_pct")
    ).orderBy(F.col("rows").desc(), "reject_reason")
