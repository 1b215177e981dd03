"""Graphs held as edge lists, worked on by iterated DataFrame joins.

Connected components: each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Labels only decrease and stay
inside the component, so the loop ends when a round changes nothing; the
jump shortens long chains so the number of rounds grows roughly with the
logarithm of the component diameter.  Every round's labels are checkpointed
to the shared checkpoint folder, which keeps the plan short and lets a round
survive lost executors.  Only a change count reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, label`` for every node on an edge; ``label`` is the smallest node of its component."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    adj = cut_lineage(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(adj.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label")))
    while True:
        nbr = (
            adj.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("_nl"))
        )
        step = labels.join(nbr, "node", "left").select("node", F.least("label", "_nl").alias("label"))
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        jump = step.join(hop, "label", "left").select("node", F.least("label", "_hop").alias("label"))
        new = cut_lineage(jump)
        old = labels.withColumnRenamed("label", "_old")
        changed = new.join(old, "node").where(F.col("label") != F.col("_old")).count()
        labels = new
        if changed == 0:
            return labels


def strongest_forest(links: DataFrame, order: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """The links whose ends no path of stronger links connects; a tree for each connected group of nodes.

    Links are compared by the columns ``order``, the strongest link first; they must tell all links apart.  In each of
    Boruvka's rounds every group of nodes joined so far takes its strongest link to another group.  That at least
    halves the groups, and of the links between two groups only the strongest goes on to the next round.
    """
    left = cut_lineage(links.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.struct(*links.columns).alias("link")))
    strength = F.struct(*(F.col(f"link.{c}") for c in order))
    chosen = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"), "link"))
        best = cut_lineage(both.groupBy("a").agg(F.min_by(F.struct("b", "link"), strength).alias("best")).select("a", "best.*"))
        chosen.append(best.select("link"))
        groups = connected_components(best, "a", "b")
        for end in ("a", "b"):
            left = left.join(groups.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        left = cut_lineage(left.where("a != b").groupBy(*pair).agg(F.min_by("link", strength).alias("link")))
    if not chosen:
        return links.limit(0)
    return reduce(DataFrame.unionByName, chosen).distinct().select("link.*")
