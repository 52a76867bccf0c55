"""Repeatable defect injection into a typed source table, for testing cleaning jobs.

Every draw is decided by hashing (seed, defect kind, row key), so the picks do not depend
on partitioning, row order or which other defects are drawn. An exact-count draw takes the
n eligible rows with the smallest hash. Only the last of them is looked up, one (hash, key)
per kind; every row then knows by itself whether it is picked, so applying the defects is
one projection without a join or shuffle, however many rows are drawn.

``corrupt_by_rate`` draws each eligible cell independently with probability p instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclean.functions.numbers import plain_double_text
from tallyclean.schema import RAW_COLUMNS

SEED = 42


@dataclass(frozen=True)
class Defect:
    """One defect kind: the manifest key, the column it damages, how, and how many rows."""

    kind: str
    column: str | None
    action: str
    count: int


# The sixteen defect kinds with their manifest keys and counts, in the order they apply.
DEFAULT_PLAN: tuple[Defect, ...] = (
    Defect("negative_sales", "sales", "negate", 60),
    Defect("negative_quantity", "quantity", "negate", 45),
    Defect("negative_discount", "discount", "negate", 30),
    Defect("currency_formatted_sales", "sales", "currency", 50),
    Defect("null_markers_customer_name", "customer_name", "marker", 30),
    Defect("null_markers_postal_code", "postal_code", "marker", 30),
    Defect("null_markers_state/province", "state_province", "marker", 25),
    Defect("mixed_order_date_formats", "order_date", "month_first", 50),
    Defect("mixed_ship_date_formats", "ship_date", "slashes", 50),
    Defect("whitespace_and_case_ship mode", "ship_mode", "label", 50),
    Defect("whitespace_and_case_category", "category", "label", 50),
    Defect("whitespace_and_case_region", "region", "label", 50),
    Defect("malformed_order_id", "order_id", "id", 40),
    Defect("malformed_customer_id", "customer_id", "id", 40),
    Defect("malformed_product_id", "product_id", "id", 40),
    Defect("duplicate_rows", None, "duplicate", 60),
)

# Null markers written by the marker defect; None is a real null.
MARKERS = ["NULL", "N/A", None]

KEY = "row_id"

# Leading bits of a hash that rows are counted by when a draw's last pick is looked up.
BUCKET_BITS = 14


def plan_of(*kinds: str) -> tuple[Defect, ...]:
    """The default plan restricted to the given kinds (in plan order)."""
    return tuple(d for d in DEFAULT_PLAN if d.kind in kinds)


def render_canonical_text(source: DataFrame) -> DataFrame:
    """The typed source sheet as all-text raw rows: ISO dates, plain integers, numbers as
    the shortest decimal that reads back as the same double, other text unchanged."""
    rendered = {
        "order_date": F.date_format("order_date", "yyyy-MM-dd"),
        "ship_date": F.date_format("ship_date", "yyyy-MM-dd"),
        "quantity": F.col("quantity").cast("bigint").cast("string"),
        "sales": plain_double_text("sales"),
        "discount": plain_double_text("discount"),
        "profit": plain_double_text("profit"),
        "postal_code": plain_double_text("postal_code"),
    }
    return source.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *[rendered.get(c, F.col(c).cast("string")).alias(c) for c in RAW_COLUMNS[1:]],
    )


def draw_hash(seed: int, salt: str, key: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), key)


def _entries(rows: DataFrame, eligible: dict[str, Column], seed: int, key: str) -> DataFrame:
    """(key, kind, h) for every row and kind it is eligible for."""
    each = [F.when(cond, F.struct(F.lit(kind).alias("kind"), draw_hash(seed, kind, F.col(key)).alias("h"))) for kind, cond in eligible.items()]
    return rows.select(F.col(key).alias("key"), F.explode(F.array_compact(F.array(*each))).alias("e")).select("key", "e.kind", "e.h")


def _per_kind(values: dict[str, int]) -> Column:
    return F.create_map(*[F.lit(x) for item in values.items() for x in item])[F.col("kind")]


def _exact(rows: DataFrame, counts: dict[str, int], eligible: dict[str, Column], seed: int, key: str) -> dict[str, Column]:
    """Per kind, the condition that holds for its ``counts[kind]`` eligible rows of smallest hash.

    Rows are first counted by the leading bits of their hash, which tells the bucket of the
    last pick and its place there; only that bucket's rows are then put in order. One row
    per kind reaches the Spark driver. Too few eligible rows raise ``ValueError``.
    """
    counts = {kind: n for kind, n in counts.items() if n > 0}
    eligible = {kind: F.coalesce(cond, F.lit(False)) & F.col(key).isNotNull() for kind, cond in eligible.items()}
    result = {kind: F.lit(False) for kind in eligible}
    if not counts:
        return result
    bucket = F.shiftright("h", 64 - BUCKET_BITS)
    sizes = _entries(rows, {kind: eligible[kind] for kind in counts}, seed, key).groupBy("kind", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("kind").orderBy("bucket")) - F.col("n")
    place = sizes.withColumn("place", _per_kind(counts) - before).where("place between 1 and n")
    ends = {r.kind: r for r in place.collect()}
    if short := sorted(counts.keys() - ends.keys()):
        raise ValueError(f"fewer eligible rows than requested for {', '.join(f'{kind!r} ({counts[kind]})' for kind in short)}")
    inside = {kind: eligible[kind] & (F.shiftright(draw_hash(seed, kind, F.col(key)), 64 - BUCKET_BITS) == end.bucket) for kind, end in ends.items()}
    ordered = _entries(rows, inside, seed, key).withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy("h", "key")))
    for last in ordered.where(F.col("place") == _per_kind({kind: end.place for kind, end in ends.items()})).collect():
        h = draw_hash(seed, last.kind, F.col(key))
        result[last.kind] = eligible[last.kind] & ((h < last.h) | ((h == last.h) & (F.col(key) <= last.key)))
    return result


def pick(df: DataFrame, key: str, n: int, seed: int = SEED, salt: str = "", where: Column | None = None) -> DataFrame:
    """The keys of exactly ``n`` eligible rows, without replacement, repeatably. Keys are
    unique; rows without a key are never picked. Too few eligible rows raise ``ValueError``."""
    picked = _exact(df, {salt: n}, {salt: F.lit(True) if where is None else where}, seed, key)
    return df.where(picked[salt]).select(key)


def _positive(c: str) -> Column:
    return F.col(c).try_cast("double") > 0


def _eligible(d: Defect) -> Column | None:
    """Negation and currency text only apply to values above zero; other kinds to any row."""
    return _positive(d.column) if d.action in ("negate", "currency") else None


def exact_draws(canonical: DataFrame, plan: tuple[Defect, ...] = DEFAULT_PLAN, seed: int = SEED) -> dict[str, Column]:
    """Per kind of the plan, the condition on rows of ``canonical`` that picks exactly its
    count. Currency text is drawn last, among the rows whose value was not negated."""
    negated = {d.column: d.kind for d in plan if d.action == "negate"}
    last = [d for d in plan if d.action == "currency" and d.column in negated]
    hit: dict[str, Column] = {}
    for draws in ([d for d in plan if d not in last], last):
        eligible = {d.kind: F.lit(True) if _eligible(d) is None else _eligible(d) for d in draws}
        for d in draws if draws is last else []:
            eligible[d.kind] = eligible[d.kind] & ~hit[negated[d.column]]
        hit |= _exact(canonical, {d.kind: d.count for d in draws}, eligible, seed, KEY)
    return hit


def draw_picks(canonical: DataFrame, plan: tuple[Defect, ...] = DEFAULT_PLAN, seed: int = SEED) -> DataFrame:
    """(row_id, kind) for every pick of the plan."""
    kinds = [F.when(cond, F.lit(kind)) for kind, cond in exact_draws(canonical, plan, seed).items()]
    return canonical.select(KEY, F.explode(F.array_compact(F.array(*kinds))).alias("kind"))


def _marker(seed: int, kind: str) -> Column:
    options = F.array(*[F.lit(m).cast("string") for m in MARKERS])
    return F.element_at(options, (F.pmod(draw_hash(seed, f"marker/{kind}", F.col(KEY)), F.lit(len(MARKERS))) + 1).cast("int"))


def _apply(action: str, c: Column, seed: int, kind: str) -> Column:
    if action == "negate":
        return F.concat(F.lit("-"), c)
    if action == "currency":
        cents = F.round(c.cast("decimal(38,20)"), 2)
        return F.concat(F.lit("$"), F.format_number(cents, 2))
    if action == "marker":
        return _marker(seed, kind)
    if action == "month_first":
        return F.regexp_replace(c, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$2/$3/$1")
    if action == "slashes":
        return F.translate(c, "-", "/")
    if action == "label":
        return F.concat(F.lit("  "), F.lower(c), F.lit("  "))
    if action == "id":
        return F.concat(F.lit(" "), F.lower(c), F.lit(" "))
    raise ValueError(f"unknown defect action {action!r}")


def _damage(canonical: DataFrame, hit: dict[str, Column], plan: tuple[Defect, ...], seed: int) -> DataFrame:
    """Apply every defect whose ``hit[kind]`` is true, then emit copies for duplicates."""
    cols = {c: F.col(c) for c in RAW_COLUMNS}
    for d in plan:
        if d.action == "duplicate":
            continue
        cols[d.column] = F.when(hit[d.kind], _apply(d.action, cols[d.column], seed, d.kind)).otherwise(cols[d.column])
    dup = [d for d in plan if d.action == "duplicate"]
    out = canonical.select(*[cols[c].alias(c) for c in RAW_COLUMNS], *[hit[d.kind].alias(f"_dup{i}") for i, d in enumerate(dup)])
    if dup:
        copies = F.lit(1)
        for i in range(len(dup)):
            copies = copies + F.when(F.col(f"_dup{i}"), 1).otherwise(0)
        out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy")
        out = out.drop(*[f"_dup{i}" for i in range(len(dup))])
    return out


def corrupt(canonical: DataFrame, plan: tuple[Defect, ...] = DEFAULT_PLAN, seed: int = SEED) -> DataFrame:
    """The dirty table: canonical text rows with the plan's exact-count defects applied."""
    return _damage(canonical, exact_draws(canonical, plan, seed), plan, seed).select(*RAW_COLUMNS)


def manifest(source: DataFrame, plan: tuple[Defect, ...] = DEFAULT_PLAN, seed: int = SEED) -> DataFrame:
    """One row: seed, source and dirty row counts, number of kinds and of instances, and
    the requested count per kind (the draws themselves check that every count is met)."""
    dup = sum(d.count for d in plan if d.action == "duplicate")
    by_type = F.create_map(*[x for d in plan for x in (F.lit(d.kind), F.lit(d.count).cast("bigint"))])
    return source.agg(F.count(F.lit(1)).alias("source_rows")).select(
        F.lit(seed).cast("bigint").alias("seed"),
        F.col("source_rows").cast("bigint").alias("source_rows"),
        (F.col("source_rows") + F.lit(dup)).cast("bigint").alias("dirty_rows"),
        F.lit(len(plan)).cast("bigint").alias("defect_types"),
        F.lit(sum(d.count for d in plan)).cast("bigint").alias("defect_instances"),
        by_type.alias("defects_by_type"),
    )


def make_dirty(source: DataFrame, plan: tuple[Defect, ...] = DEFAULT_PLAN, seed: int = SEED
               ) -> tuple[DataFrame, DataFrame]:
    """The dirty table and its manifest from the typed source; fails when any kind has too
    few eligible rows."""
    return corrupt(render_canonical_text(source), plan, seed), manifest(source, plan, seed)


def _uniform(seed: int, kind: str) -> Column:
    """A uniform number in [0, 1) decided by seed, kind and row key alone."""
    return F.pmod(draw_hash(seed, f"rate/{kind}", F.col(KEY)), F.lit(1 << 53)) / float(1 << 53)


def corrupt_by_rate(canonical: DataFrame, p: float, plan: tuple[Defect, ...] = DEFAULT_PLAN,
                    seed: int = SEED) -> DataFrame:
    """The plan's defect kinds, each hitting every eligible row independently with
    probability ``p``. One projection and no shuffle, for tables of any size."""
    hit: dict[str, Column] = {}
    negated = {d.column: d.kind for d in plan if d.action == "negate"}
    for d in plan:
        drawn = _uniform(seed, d.kind) < F.lit(p)
        cond = _eligible(d)
        h = drawn if cond is None else (drawn & F.coalesce(cond, F.lit(False)))
        if d.action == "currency" and d.column in negated:
            h = h & ~hit[negated[d.column]]
        hit[d.kind] = h
    return _damage(canonical, hit, plan, seed).select(*RAW_COLUMNS)


# Which manifest kinds feed each quality check of the profile.
CHECK_SOURCES = {
    "negative_sales": ["negative_sales"],
    "currency_formatted_sales": ["currency_formatted_sales"],
    "null_customer_name": ["null_markers_customer_name"],
    "null_postal_code": ["null_markers_postal_code"],
    "mixed_date_formats": ["mixed_order_date_formats", "mixed_ship_date_formats"],
    "whitespace_case_labels": ["whitespace_and_case_ship mode", "whitespace_and_case_category",
                               "whitespace_and_case_region"],
    "malformed_order_id": ["malformed_order_id"],
    "malformed_customer_id": ["malformed_customer_id"],
    "malformed_product_id": ["malformed_product_id"],
    "duplicate_rows": ["duplicate_rows"],
}


def detected_vs_injected(profile: DataFrame, plan: tuple[Defect, ...] = DEFAULT_PLAN) -> DataFrame:
    """Per profile check: the plan's injected count that feeds it and the rows found."""
    counts = {d.kind: d.count for d in plan}
    injected = [(check, sum(counts.get(k, 0) for k in kinds)) for check, kinds in CHECK_SOURCES.items()]
    wanted = profile.sparkSession.createDataFrame(injected, "defect_type string, injected bigint")
    return wanted.join(F.broadcast(profile.select("defect_type", F.col("issue_count").alias("detected"))),
                       "defect_type", "left").select(
        "defect_type", "injected", F.coalesce(F.col("detected"), F.lit(0)).cast("bigint").alias("detected"))


def round_trip(undamaged: DataFrame, damaged: DataFrame, key: str = KEY) -> DataFrame:
    """Compare two cleanings of the same source by row key: per column, the keys whose
    values differ (null equals null), plus keys only in ``undamaged`` ('missing_rows')
    and only in ``damaged`` ('extra_rows'). One join shuffle on the key."""
    cols = [c for c in undamaged.columns if c != key]
    a = undamaged.select(F.col(key), *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_a"))
    b = damaged.select(F.col(key), *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    both = a.join(b, key, "full_outer")
    present = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    wide = both.agg(
        *[F.count_if(present & ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(c) for c in cols],
        F.count_if(F.col("_b").isNull()).alias("missing_rows"),
        F.count_if(F.col("_a").isNull()).alias("extra_rows"),
    )
    return wide.unpivot([], cols + ["missing_rows", "extra_rows"], "column_name", "mismatches").select(
        "column_name", F.col("mismatches").cast("bigint").alias("mismatches"))
