"""Mixing the sources of a corpus to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies.  Of all rates
under which each source reaches its target number of words, the mix takes
those closest to the prior rates in relative entropy over words.  The convex
dual has one unknown per source, and a document's rate is its prior times the
exponential of it, up to a limit.  Newton steps on the dual need only sums
over documents, which combine before the shuffle.

Rates become whole copies.  The fraction is the chance of one more copy,
drawn from a hash of the id and cut off where the source reaches its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mailspark.sources import fs

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
# Slots of the hashed order in which a source's documents get one more copy.
SLOTS = 4096


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, limit: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target``: words each source should give.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  No target exceeds ``limit`` times its source;
    what is over goes to the others by weight.  That is one common level of
    words per weight, found by filling the sources that are full first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(order, F.lit(len(weights))) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("full", limit * F.col("source_size"))
    by_fill = W.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    everything = W.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(by_fill.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_fill.rowsBetween(0, W.unboundedFollowing))
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct("place", "level"))).over(everything)
    common = F.coalesce(first["level"], F.lit(float("inf")))
    return rows.withColumn("level", level).withColumn("place", F.row_number().over(by_fill)).select("source", "source_size", "weight", "full", common.alias("common")).select(
        "source", "source_size", F.least("full", F.col("weight") * F.col("common")).alias("target")
    )


def balance(cells: DataFrame, targets: DataFrame, limit: float = MAX_COPIES, tolerance: float = 1e-9, steps: int = 60) -> DataFrame:
    """The dual solution: ``source, tilt`` such that the rates reach the targets.

    ``cells`` has ``source, prior, size``, the words of each source by prior
    rate.  Newton steps are taken on the logarithm of the words reached, which
    is exact at once where no document is at its limit.
    """
    tilts = fs.written(targets.where("target > 0").select("source", "target", F.lit(0.0).alias("tilt")), "tilts")
    for _ in range(steps):
        raw = F.col("prior") * F.exp("tilt")
        reached = (
            cells.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .groupBy("source", "target", "tilt")
            .agg(F.sum(F.col("size") * F.least(raw, F.lit(float(limit)))).alias("words"), F.sum(F.when(raw < limit, F.col("size") * raw).otherwise(0.0)).alias("slope"))
        )
        gap = F.log(F.col("target") / F.col("words"))
        step = gap / F.greatest(F.col("slope") / F.col("words"), F.lit(0.1))
        tilts = fs.written(reached.select("source", "target", (F.col("tilt") + step).alias("tilt"), F.abs(gap).alias("gap")), "tilts")
        worst = tilts.agg(F.max("gap")).first()[0]
        if worst is None or worst <= tolerance:
            break
        tilts = tilts.drop("gap")
    return tilts.select("source", "tilt")


def copies(rates: DataFrame, targets: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """Add ``copies``: each document's rate rounded so that sources meet their targets.

    Documents get the whole part of their rate.  One more copy goes to them in
    the order of hash / fraction until the target is reached; at the end,
    the largest documents that still fit fill the gap.
    """
    whole = F.floor("rate").cast("long")
    part = F.col("rate") - F.floor("rate")
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) + 1) / float(1 << 40) / part
    rows = rates.withColumn("whole", whole).withColumn("draw", F.when((part > 0) & (F.col("size") > 0), draw))
    rows = fs.written(rows.withColumn("slot", F.least(F.floor(F.col("draw") * (SLOTS // 4)), F.lit(SLOTS)).cast("int")), "draws")

    need = rows.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("sure")).join(
        targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
    ).select("s", (F.col("target") - F.col("sure")).alias("need"))
    slots = rows.where("slot is not null").groupBy("source", "slot").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(W.partitionBy("source").orderBy("slot"))
    slots = slots.withColumn("upto", upto).join(need, F.col("source").eqNullSafe(F.col("s")))
    edge = slots.where("upto > need").groupBy("s").agg(F.min("slot").alias("edge"), F.min_by(F.col("need") - F.col("upto") + F.col("words"), "slot").alias("room"))
    edge = need.select("s").join(edge.withColumnRenamed("s", "e"), F.col("s").eqNullSafe(F.col("e")), "left").drop("e")

    placed = rows.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    at_edge = placed.where("slot = edge").withColumn("upto", F.sum("size").over(W.partitionBy("source").orderBy("draw", "doc_id")))
    clear = placed.where("slot is null or edge is null or slot != edge")
    more = clear.withColumn("more", F.coalesce((F.col("slot") < F.col("edge")) | (F.col("slot").isNotNull() & F.col("edge").isNull()), F.lit(False)))
    more = more.unionByName(at_edge.withColumn("more", F.col("upto") <= F.col("room")).drop("upto"))
    out = fs.written(more.select(*rates.columns, (F.col("whole") + F.col("more").cast("long")).alias("copies"), ((F.col("draw").isNotNull()) & ~F.col("more")).alias("free")), "copies")

    # Only the last pick may overshoot, if that comes nearer.
    for reach in (1, 1, 1, 2):
        gaps = out.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("got")).join(
            targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
        ).select("s", (F.col("target") - F.col("got")).alias("gap"))
        fit = out.where("free").join(gaps, F.col("source").eqNullSafe(F.col("s"))).where(F.col("size") < reach * F.col("gap"))
        nearest = F.struct(F.abs(F.col("gap") - F.col("size")), "doc_id")
        picks = fit.groupBy("source").agg(F.min_by("doc_id", nearest).alias("pick")).select(F.col("source").alias("s"), "pick")
        hit = F.col("free") & F.col("doc_id").eqNullSafe(F.col("pick")) & F.col("pick").isNotNull()
        out = out.join(picks, F.col("source").eqNullSafe(F.col("s")), "left").select(
            *rates.columns, (F.col("copies") + hit.cast("long")).alias("copies"), (F.col("free") & ~hit).alias("free")
        )
        out = fs.written(out, "copies")
    return out.drop("free")


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, limit: int = MAX_COPIES, prior: str | None = None) -> DataFrame:
    """``doc_id, source, size, source_size, target, rate, copies, taken`` for every row.

    ``taken`` is the words the mix takes of a document, repeats counted, at
    most ``limit`` times its size.  ``prior`` names a column of prior rates (1
    by default; null is 1, and 0 leaves a document out).  Null and blank texts
    have size 0 and give nothing.  A null source is a source of its own.  Rows
    that repeat a ``doc_id`` each count.  Reruns give the same mix.
    """
    rates = F.coalesce(F.col(prior), F.lit(1.0)).cast("double") if prior else F.lit(1.0)
    base = docs.select("doc_id", "source", "text", rates.alias("prior"))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = fs.written(base.select("doc_id", "source", words.alias("size"), "prior"), "sizes")
    targets = fs.written(source_targets(sizes, weights, share, limit), "targets")
    tilts = balance(sizes.where("prior > 0").groupBy("source", "prior").agg(F.sum("size").alias("size")), targets, limit)
    known = targets.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumnRenamed("source", "t")
    rate = F.round(F.least(F.col("prior") * F.exp("tilt"), F.lit(float(limit))), 9)
    rated = sizes.join(known, F.col("source").eqNullSafe(F.col("t"))).drop("t").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce(rate, F.lit(0.0)).alias("rate")
    )
    return copies(rated, targets, limit).withColumn("taken", F.col("copies") * F.col("size"))
