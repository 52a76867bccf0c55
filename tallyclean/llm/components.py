"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyclean.sources.workspace import checkpoint_root


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b of one task as (id, smallest id it is connected with), one for each id
    that is not itself the smallest: the same components with the fewest links."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """``links`` (a, b) as (id, component_id): the smallest id that each linked id reaches.

    Every round hangs each id's neighbours on its smallest neighbour, first the larger
    ones, then the smaller ones, until all hang on their component's smallest id; the number
    of rounds grows with the logarithm of the longest path. The links stay in Spark; rounds
    are cut off by reliable checkpoints.
    """
    checkpoint_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    for _ in range(most_rounds):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        down = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        new = down.unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct().checkpoint()
        same = new.count() == stars.count() and new.exceptAll(stars).isEmpty()
        stars = new
        if same:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
    raise RuntimeError(f"components not settled after {most_rounds} rounds")
