"""Connected components of a link table, by Spark jobs that no large component overloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelens.session import ensure_checkpoint_dir


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them (or the node itself).

    ``upward`` moves the larger neighbours, otherwise the smaller ones move along with the node.
    The smallest neighbour is an aggregate that is joined back, so a node with very many links
    is summed up before the shuffle and its join can be split.
    """
    if upward:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links  # a > b in every link
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    hung = both.join(least, both["a"] == least["node"])
    if upward:
        moved = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node that has a link.

    ``links`` holds pairs ``a``, ``b`` of comparable values; order, repeats and links of a node
    to itself don't matter. Stars are formed around ever smaller nodes until no link changes,
    which takes about as many steps as the logarithm of the longest chain. Each step is
    checkpointed to the shared folder, so a lost executor costs one step at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where(F.col("a") > F.col("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = _stars(_stars(links, upward=True), upward=False).checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
