"""Communities of correspondence: groups that write to each other more than to others.

Modularity is raised level by level.  On each level nodes move to the
neighbouring community that gains most, then every community becomes one node
of the next level.  In each round only half of the nodes may move, chosen by a
hash, so that neighbours don't keep changing places at once.

Weights are whole numbers and gains are compared exactly, so the result does
not depend on the order in which they are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.sources import fs

# A level ends once a round moves less than this share of its nodes, or after so many rounds.
FEW_MOVES, MAX_ROUNDS = 0.03, 8


def _exact(column: str):
    return F.col(column).cast("decimal(19,0)")


def _moved(links: DataFrame, state: DataFrame, total: int, step: int) -> DataFrame:
    """``node, community, degree, moves`` after one round; ``total`` is the sum of all degrees."""
    sums = state.groupBy("community").agg(F.sum("degree").alias("held"))
    may_move = F.pmod(F.xxhash64("node", F.lit(step)), F.lit(2)) == 0
    near = links.withColumnRenamed("u", "node").where(may_move).join(state.select(F.col("node").alias("v"), "community"), "v").select("node", "community", "w")
    # Every node may also stay, even if no neighbour is in its community.
    near = near.unionByName(state.where(may_move).select("node", "community", F.lit(0).cast("long").alias("w"))).groupBy("node", "community").agg(F.sum("w").alias("w"))
    options = near.join(state.select("node", F.col("community").alias("own"), "degree"), "node").join(sums, "community")
    options = options.withColumn("stays", F.col("community") == F.col("own")).withColumn("held", F.col("held") - F.when(F.col("stays"), F.col("degree")).otherwise(0))
    loss = _exact("degree") * _exact("held") - F.lit(total).cast("decimal(19,0)") * _exact("w")
    best = options.groupBy("node").agg(F.min(F.struct(loss.alias("loss"), (~F.col("stays")).alias("moves"), "community")).alias("b"))
    after = state.drop("moves").join(best, "node", "left")
    return after.select("node", F.coalesce("b.community", "community").alias("community"), "degree", F.coalesce("b.moves", F.lit(False)).alias("moves"))


def modularity(links: DataFrame, nodes: DataFrame, total: int) -> float:
    """The modularity of a division whose communities are the nodes ``node, degree``."""
    inside = links.where("u = v").agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    chance = nodes.agg(F.sum((F.col("degree") / F.lit(float(total))) ** 2)).first()[0]
    return inside / total - (chance or 0.0)


def communities(messages: DataFrame) -> DataFrame:
    """``address, community, size``: the community of every address, named after its smallest one.

    ``messages`` has ``sender, recipient, messages``.  Mail to oneself gives no
    tie, and an address without ties is a community of its own.
    """
    links = messages.select(F.col("sender").alias("u"), F.col("recipient").alias("v"), F.col("messages").alias("w"))
    links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"), "w"))
    links = fs.written(links.groupBy("u", "v").agg(F.sum("w").alias("w")), "ties")
    members = links.select(F.col("u").alias("address"), F.col("u").alias("community")).distinct()
    links = links.where("u <> v")
    nodes = fs.written(links.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("degree")), "tied-nodes")
    total, step = nodes.agg(F.sum("degree")).first()[0], 0
    best = modularity(links, nodes, total) if total else 0.0
    while total:
        state, count = nodes.select("node", F.col("node").alias("community"), "degree"), nodes.count()
        between = links.where("u <> v")
        quiet = 0
        for _ in range(MAX_ROUNDS):
            state, step = fs.written(_moved(between, state, total, step), "communities"), step + 1
            # Each half must have had its turn.
            quiet = quiet + 1 if state.where("moves").count() <= FEW_MOVES * count else 0
            if quiet == 2:
                break
        place = state.select("node", "community")
        ends = links.join(place.withColumnRenamed("node", "u"), "u").drop("u").withColumnRenamed("community", "u")
        ends = ends.join(place.withColumnRenamed("node", "v"), "v").drop("v").withColumnRenamed("community", "v")
        merged = fs.written(ends.groupBy("u", "v").agg(F.sum("w").alias("w")), "ties")
        held = fs.written(state.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")), "tied-nodes")
        reached = modularity(merged, held, total)
        if reached <= best + 1e-6:
            break
        moved = members.join(place.select(F.col("node").alias("community"), F.col("community").alias("joined")), "community", "left")
        members = fs.written(moved.select("address", F.coalesce("joined", "community").alias("community")), "members")
        links, nodes, best = merged, held, reached
    names = members.groupBy("community").agg(F.min("address").alias("name"), F.count(F.lit(1)).alias("size"))
    return members.join(names, "community").select("address", F.col("name").alias("community"), "size")
