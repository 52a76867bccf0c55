"""Document fingerprints by a homomorphic multiset hash.

A fingerprint is a vector of sums over a text's parts, so the order of paragraphs does not
matter, and a paragraph can be added to or taken from a fingerprint without the text:

- four sums, modulo 2^61, of 61-bit hashes of the paragraphs: equal paragraphs, equal sums;
- the number of sentences, and small sums of hashed bits of the sentences. Two texts' small
  sums differ by about the square root of the number of sentences that only one of them
  has, which gives a likeness between 0 and 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDE = 4
WIDE_MODULUS = 1 << 61
#: Longs of small sums; each long holds three sums of 20 bits.
SKETCH = 16
_BITS = 1 | 1 << 20 | 1 << 40
_LANE = (1 << 20) - 1
SKETCH_MODULUS = 1 << 60


def _sum(parts: Column, value, modulus: int) -> Column:
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, x: (acc + value(x)) % F.lit(modulus))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the column ``name``: the fingerprint of column ``text`` as an array of longs.

    Null counts as the empty text; empty paragraphs count like others, so an empty text is
    one empty paragraph.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    paragraphs = F.split(content, "\n", -1)
    sentences = F.transform(F.filter(F.split(content, r"(?<=[.!?])\s+|\n"), lambda x: x != ""), lambda x: F.xxhash64(x))
    df = df.withColumn("_paragraphs", paragraphs).withColumn("_sentences", sentences)
    wide = [_sum(F.col("_paragraphs"), lambda x, i=i: F.xxhash64(F.lit(i), x).bitwiseAND(F.lit(WIDE_MODULUS - 1)), WIDE_MODULUS) for i in range(WIDE)]
    small = [_sum(F.col("_sentences"), lambda x, i=i: F.xxhash64(F.lit(i), x).bitwiseAND(F.lit(_BITS)), SKETCH_MODULUS) for i in range(SKETCH)]
    return df.withColumn(name, F.array(*wide, F.size("_sentences").cast("bigint"), *small)).drop("_paragraphs", "_sentences")


def _modulus(i: Column) -> Column:
    return F.when(i < WIDE, F.lit(WIDE_MODULUS)).otherwise(F.lit(SKETCH_MODULUS))


def insert(fingerprint: Column, part: Column) -> Column:
    """Fingerprint of a text after the paragraphs that ``part`` stands for were added."""
    return F.transform(F.arrays_zip(fingerprint.alias("a"), part.alias("b")), lambda x, i: (x["a"] + x["b"]) % _modulus(i))


def delete(fingerprint: Column, part: Column) -> Column:
    """Fingerprint of a text after the paragraphs that ``part`` stands for were removed."""
    return F.transform(F.arrays_zip(fingerprint.alias("a"), part.alias("b")), lambda x, i: F.pmod(x["a"] - x["b"], _modulus(i)))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as one string of hexadecimal numbers."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two fingerprinted texts have in common, 0 to 1.

    Each small sum, doubled and less the number of sentences, is a sum of random signs, so
    its squared difference averages to the number of sentences found in one text only.
    Equal fingerprints give 1, and so do two texts without sentences.
    """
    count_a, count_b = F.element_at(a, WIDE + 1), F.element_at(b, WIDE + 1)
    lanes = F.arrays_zip(F.slice(a, WIDE + 2, SKETCH).alias("a"), F.slice(b, WIDE + 2, SKETCH).alias("b"))

    def squares(x: Column) -> Column:
        total = F.lit(0.0)
        for shift in (0, 20, 40):
            gap = F.shiftright(x["a"], shift).bitwiseAND(F.lit(_LANE)) - F.shiftright(x["b"], shift).bitwiseAND(F.lit(_LANE))
            total = total + F.pow(2.0 * gap - (count_a - count_b), F.lit(2.0))
        return total

    apart = F.aggregate(lanes, F.lit(0.0), lambda acc, x: acc + squares(x)) / (3.0 * SKETCH)
    total = count_a + count_b
    return F.when(a == b, 1.0).when(total == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - apart / total)))


def with_next(df: DataFrame, key: str, columns: list[str], buckets: int = 256) -> DataFrame:
    """``df`` with ``next_<column>`` of the row that follows in ascending ``key`` order (after
    the last row: the first).

    Rows are split at quantiles of the key into ``buckets`` ranges, ordered inside each; the
    first row of each range is also sent to the range before it, so no task sees more than
    its own range. Rows with equal keys follow each other in the order of their columns.
    """
    cuts = df.agg(F.percentile_approx(key, F.array(*[F.lit(i / buckets) for i in range(1, buckets)]), F.lit(10 * buckets))).first()[0] or []
    cuts = sorted(set(cuts))
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col(key))) if cuts else F.lit(0)
    firsts = df.groupBy(bucket.alias("b")).agg(F.min(key).alias("k")).orderBy("b").collect()
    if not firsts:
        return df.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = {r["k"]: firsts[i - 1]["b"] for i, r in enumerate(firsts)}
    starts = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("guard"))
    guard = F.struct(starts[F.col(key)].alias("bucket"), F.lit(True).alias("guard"))
    order = [F.col("_place.guard"), F.col(key), *[F.col(c) for c in columns]]
    window = Window.partitionBy(F.col("_place.bucket")).orderBy(*order)
    following = df.withColumn("_place", F.explode(F.when(starts[F.col(key)].isNotNull(), F.array(own, guard)).otherwise(F.array(own))))
    following = following.withColumn("_next", F.lead(F.struct(*columns)).over(window)).where(~F.col("_place.guard"))
    return following.select(*df.columns, *[F.col("_next")[c].alias(f"next_{c}") for c in columns])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of an edited copy of it.

    In the edited copy, the last half of the code points is replaced by as many (or all) of
    the next document's first ones, in ascending doc_id order; after the last comes the
    first. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the fingerprint to the edited text's and to the next document's. Null texts
    count as empty. Rows with a null doc_id are left out, as they have no place in the order.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(rows, "text", "print"), "doc_id", ["text", "print"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = with_fingerprint(rows, "edited", "edited_print")
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"), likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
