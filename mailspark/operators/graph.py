"""Connected components and importance in graphs of correspondence.

For components, every round rewires the edges twice.  The first step points all larger
neighbours of a node at the smallest node in its neighbourhood; the second
does the same for the smaller neighbours.  Both keep the components as they
are and turn each into a star around its smallest node.  A chain of length L
needs about log L rounds whatever the order of its ids, so there is no limit
on rounds.  Edges never outgrow the input.  They are checkpointed each round:
lineage stays short, and a lost executor costs one round at most.  The
neighbours of a hub are never collected: minima combine before the shuffle
and joins may split a hub's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailspark.sources import fs


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the smallest node reachable from each node (itself included).

    Edges with a null end are ignored; a self-loop only names its node.
    """
    fs.ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u").isNotNull() & F.col("v").isNotNull())
    # Edges and nodes both come from the input, so it is computed once.
    e = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    links = e.where(F.col("u") != F.col("v"))
    state = _state(links)
    while state[0]:
        links = _smaller_neighbours(_larger_neighbours(links)).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Add ``size``: nodes per component, counted map-side before joining back."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")


def importance(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``address, importance``: the share of attention each address gets, 1 in total.

    ``links`` has ``sender, recipient, messages``.  Each address passes
    ``damping`` of its importance on to its recipients by number of messages;
    the rest, and all that addresses without sent mail hold, is spread evenly.
    Such even spreading only scales the result, so it is left to the end.
    Steps go on until five of them change no value by more than ``tolerance``
    of itself, which leaves an error below that.
    """
    links = fs.written(links, "links")
    sent = links.groupBy("sender").agg(F.sum("messages").alias("sent"))
    shares = fs.written(links.join(sent, "sender").select("sender", "recipient", (damping * F.col("messages") / F.col("sent")).alias("share")), "shares")
    ends = links.select(F.col("sender").alias("address")).unionByName(links.select(F.col("recipient").alias("address")))
    base = fs.written(ends.distinct().withColumn("score", F.lit(1.0)), "scores")
    scores, change = base, 1.0
    while change > tolerance:
        new = scores
        for _ in range(5):
            passed = shares.join(new.hint("shuffle_hash"), F.col("sender") == F.col("address")).select(F.col("recipient").alias("address"), (F.col("share") * F.col("score")).alias("score"))
            new = base.unionByName(passed).groupBy("address").agg(F.sum("score").alias("score"))
        new = fs.written(new, "scores")
        old = scores.withColumnRenamed("score", "old")
        change = new.join(old, "address").agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] or 0.0
        scores = new
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("address", (F.col("score") / F.lit(total).cast("double")).alias("importance"))
