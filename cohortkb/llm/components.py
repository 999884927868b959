"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkb.llm.work import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: rows (id, component).

    `links` has columns a and b. In each turn every node offers the smallest label among its
    neighbours to itself and to the node it points at, and then takes the label of its label;
    the number of turns grows with the logarithm of the longest path, not with its length.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("component"))
    labels = saved(labels, "labels")
    while True:
        theirs = labels.toDF("b", "theirs")
        lowest = edges.join(theirs, "b").groupBy(F.col("a").alias("id")).agg(F.min("theirs").alias("theirs"))
        offers = lowest.join(labels, "id")
        jumps = labels.join(labels.toDF("component", "next"), "component").select("id", F.col("next").alias("component"))
        turn = (
            jumps.union(offers.select("id", "theirs"))
            .union(offers.select("component", "theirs"))
            .groupBy("id")
            .agg(F.min("component").alias("component"))
        )
        new = saved(turn, "labels")
        if new.join(labels, ["id", "component"], "left_anti").isEmpty():
            return new
        labels = new
