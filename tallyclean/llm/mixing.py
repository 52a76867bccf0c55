"""Mixing sources to target weights by pivotal dependent rounding.

Every row of a source should be copied ``target / source_size`` times. The whole part of
that number is given to every row; the fractional part is a probability, rounded to 0 or 1
by pivotal rounding: two rows exchange word mass at random until one of them is whole, the
other carries what is left to the next row. Groups of rows are reduced to one carried row
each, those are grouped again, and so on up a tree, so no group or task ever holds a whole
source, and each source's taken words come within a short row of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyclean.sources.workspace import checkpoint_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """Target size of every source from ``sizes`` (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the total
    size. A target stops at ``most_copies`` times its source's size; what is cut off goes
    to the others by weight until no target is above its stop. That fixed point has a
    closed form: with sources ordered by stop / weight, a source is stopped exactly when
    its stop / weight is at most the share per weight left after the sources before it.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank - 1) % len(weights) + 1)
    stop = (F.col("source_size") * most_copies).cast("double")
    rows = sizes.withColumn("_weight", weight).withColumn("_stop", stop)
    before = Window.orderBy(F.col("_stop") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (
        rows.withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_stop").over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_share", F.col("_left") / F.col("_weights"))
        .withColumn("_stopped", F.col("_stop") <= F.col("_share") * F.col("_weight"))
    )
    share = F.min(F.when(~F.col("_stopped"), F.struct(F.col("_stop") / F.col("_weight"), F.col("_share")))).over(everything)["_share"]
    return rows.withColumn("target", F.when(F.col("_stopped"), F.col("_stop")).otherwise(share * F.col("_weight"))).select("source", "source_size", "target")


def _settle(carried: Column, row: Column) -> Column:
    """One pivotal step. ``carried`` holds the fractional row so far (row, size, p) and the
    rows already whole (done); word mass moves between it and ``row`` until one is whole.
    Either direction is drawn with the odds that keep both expected copies unchanged."""
    a, b = carried, row
    fill, give = (1 - a.p) * a.size, b.p * b.size
    drain, room = a.p * a.size, (1 - b.p) * b.size
    gain, loss = F.least(fill, give), F.least(drain, room)
    up = b.draw * (gain + loss) < loss
    whole = F.when(up, fill <= give).otherwise(drain <= room)
    p_a = F.when(up, a.p + gain / a.size).otherwise(a.p - loss / a.size)
    p_b = F.when(up, b.p - gain / b.size).otherwise(b.p + loss / b.size)
    keep = F.when(whole, F.struct(b.row.alias("row"), b.size.alias("size"), p_b.alias("p"))).otherwise(F.struct(a.row.alias("row"), a.size.alias("size"), p_a.alias("p")))
    done = F.struct(F.when(whole, a.row).otherwise(b.row).alias("row"), F.when(whole, up).otherwise(~up).alias("extra"))
    return F.struct(keep.row.alias("row"), keep.size.alias("size"), keep.p.alias("p"), F.array_append(a.done, done).alias("done"))


def _draw(seed: int, level: int, *of: str) -> Column:
    """A uniform number in [0, 1) that depends on the row's own values, not on its place."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(level), *of), F.lit(1 << 52)) / float(1 << 52)


def round_copies(rows: DataFrame, largest: int, seed: int = 0, fan: int = 48) -> DataFrame:
    """Decide the fractional copies of ``rows`` (source, row, tag, size, p; 0 < p < 1, size > 0).

    Returns (row, extra): whether the row gets one more copy. ``largest`` is the number of
    rows of the largest source; it sets how many levels the reduction tree has. ``tag`` is a
    value of the row that stays the same from run to run and seeds its draws.

    Rows exchange mass with rows of about their own length, so a source ends with one carried
    row for each power of two. Those few are settled together, longest first, so that the
    words they owe are met as nearly as their lengths allow.
    """
    rows, decided, level, left = rows.withColumn("class", F.floor(F.log2("size"))), None, 0, largest
    while left > 1 or level == 0:
        left = -(-left // fan)
        item = F.struct(_draw(seed, level, "tag").alias("draw"), "tag", "size", "p", "row")
        groups = (
            rows.groupBy("source", "class", F.pmod(F.xxhash64(F.lit(seed), F.lit(-1 - level), "tag"), F.lit(left)).alias("_group"))
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
        )
        first = F.col("items")[0]
        nothing = F.expr("cast(array() as array<struct<row:bigint,extra:boolean>>)")
        start = F.struct(first.row.alias("row"), first["size"].alias("size"), first.p.alias("p"), nothing.alias("done"))
        folded = groups.select("source", "class", F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, _settle).alias("r"))
        folded = folded.checkpoint()
        whole = folded.select(F.explode("r.done").alias("d")).select("d.row", "d.extra")
        decided = whole if decided is None else decided.unionByName(whole)
        carried = folded.select("source", "class", F.col("r.row").alias("row"), F.col("r.size").alias("size"), F.col("r.p").alias("p"), F.size("r.done").alias("n"))
        rows = carried.select("source", "class", "row", F.xxhash64("size", "p", "n").alias("tag"), "size", "p")
        level += 1
    last = rows.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("size", "tag", "row", "p")), asc=False).alias("items"))
    owed = F.aggregate("items", F.lit(0.0), lambda acc, x: acc + x["size"] * x["p"])

    def meet(acc: Column, x: Column) -> Column:
        take = acc["owed"] >= x["size"] / 2
        return F.struct(
            F.when(take, acc["owed"] - x["size"]).otherwise(acc["owed"]).alias("owed"),
            F.array_append(acc["done"], F.struct(x["row"].alias("row"), take.alias("extra"))).alias("done"),
        )

    nothing = F.expr("cast(array() as array<struct<row:bigint,extra:boolean>>)")
    settled = last.select(F.explode(F.aggregate("items", F.struct(owed.alias("owed"), nothing.alias("done")), meet)["done"]).alias("d"))
    return decided.unionByName(settled.select("d.row", "d.extra"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 0) -> DataFrame:
    """How many copies of every row of ``docs`` (doc_id, text, source) the mix takes.

    Returns doc_id, source, size (words), source_size, target (its source's), copies and
    taken (size * copies). Null texts and texts without words have size 0 and no copies.
    A null source is a source of its own. Repeated rows and repeated ids are rows like any
    others. An empty table gives an empty result. Reruns with one seed agree.
    """
    checkpoint_root(docs.sparkSession)
    sized = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows")).checkpoint()
    largest = totals.agg(F.max("_rows")).first()[0] or 0
    targets = source_targets(totals.select("source", "source_size"), weights, most_copies).withColumnRenamed("source", "_source")
    rows = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_each", F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(0.0))
        .withColumn("_whole", F.floor("_each"))
    )
    open_rows = rows.where(F.col("_each") > F.col("_whole")).select(
        "source", F.col("_row").alias("row"), F.xxhash64("doc_id", "size").alias("tag"), F.col("size").cast("double").alias("size"), (F.col("_each") - F.col("_whole")).alias("p")
    )
    extra = round_copies(open_rows, largest, seed).withColumnRenamed("row", "_row")
    copies = F.col("_whole") + F.coalesce(F.col("extra"), F.lit(False)).cast("bigint")
    return (
        rows.join(extra, "_row", "left").withColumn("copies", copies)
        .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix_sources`` takes it, same columns.

    Rows without words are left out, as the mix takes no words from them. Where an id is
    repeated in ``docs``, its rows are told apart by their text.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    counts = mix_sources(keyed.select(F.struct("doc_id", "_text").alias("doc_id"), "text", "source"), **options)
    counts = counts.where("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("_copies"))
    counts = counts.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id._text").alias("_hash"), F.col("source").alias("_source"), "_copies")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")) & F.col("source").eqNullSafe(F.col("_source"))
    return keyed.join(counts, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
