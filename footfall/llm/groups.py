"""Connected groups of a graph, in few rounds whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.scratch import stage


def connected(links: DataFrame) -> DataFrame:
    """Group of every end of the links (src, dst): id, and label, the smallest id it is connected with.

    In each round every id merges into its smallest neighbour's smallest
    neighbour, and only the links between merged ids go on to the next round.
    """
    links = stage(links.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "links")
    labels = None
    while True:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        near = stage(both.groupBy(F.col("src").alias("id")).agg(F.min(F.least("src", "dst")).alias("label")), "nearest")
        further = near.select(F.col("id").alias("label"), F.col("label").alias("next"))
        merged = stage(near.join(further, "label").select("id", F.col("next").alias("label")), "merged")
        if labels is None:
            labels = merged
        else:
            moved = merged.select(F.col("id").alias("label"), F.col("label").alias("next"))
            labels = stage(labels.join(moved, "label", "left").select("id", F.coalesce("next", "label").alias("label")), "labels")
        starts = merged.select(F.col("id").alias("src"), F.col("label").alias("a"))
        ends = merged.select(F.col("id").alias("dst"), F.col("label").alias("b"))
        kept = links.join(starts, "src").join(ends, "dst").where("a != b")
        links = stage(kept.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
        if links.isEmpty():
            return labels
