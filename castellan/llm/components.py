"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castellan.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node can reach, for nodes ``a`` and ``b`` of ``links``.

    Returns ``node`` and ``component`` for every node but the smallest of each
    component, for which both would be the same. Links may repeat, point either way
    or join a node to itself; those with a null end are ignored.

    Every round hangs each node's larger neighbours, then its smaller ones, onto the
    smallest node around it. Components shrink to stars in a number of rounds that
    grows with the logarithm of their width. A round writes a checkpoint, so neither
    the plan nor the work lost with an executor grows with the rounds.
    """
    checkpoint_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    stars = links.filter("a <> b").select(larger, smaller).distinct().checkpoint()
    state = _state(stars)
    while True:
        stars = _hang_smaller(_hang_larger(stars)).checkpoint()
        previous, state = state, _state(stars)
        if state == previous:
            return stars


def _state(stars: DataFrame) -> tuple:
    """Tells two sets of links apart without comparing them row by row."""
    mixed = F.xxhash64("node", "component")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first())


def _hang_larger(stars: DataFrame) -> DataFrame:
    turned = stars.select(F.col("component").alias("node"), F.col("node").alias("component"))
    around = stars.unionByName(turned)
    least = around.groupBy("node").agg(F.min("component").alias("least"))
    hung = around.filter("component > node").join(least, "node")
    return hung.select(F.col("component").alias("node"), F.least("node", "least").alias("component")).distinct()


def _hang_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    others = stars.join(least, "node").filter("component > least")
    return least.unionByName(others.select(F.col("component").alias("node"), "least")).toDF("node", "component").distinct()
