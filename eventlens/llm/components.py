"""Connected components of a link table, by contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import saved


def _to_roots(hooks: DataFrame) -> DataFrame:
    """Follow ``node -> to`` to the end of every chain, doubling the step each time."""
    while True:
        further = hooks.select(F.col("node").alias("to"), F.col("to").alias("next"))
        jumped = saved(hooks.join(further, "to").select("node", F.col("next").alias("to"),
                                                        (F.col("next") != F.col("to")).alias("moved")), "roots")
        if jumped.where("moved").isEmpty():
            return hooks
        hooks = jumped.select("node", "to")


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (two long columns) reaches: ``node``, ``component``.

    Every node hooks onto its smallest neighbour; the trees that arise become
    the nodes of a smaller graph, until no link is left between two trees.
    Links may repeat, in either direction; links of a node to itself and those with nulls don't
    count.  Each step is saved in the shared checkpoint folder, so a lost
    executor costs no earlier step.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                  .where(F.col("a") < F.col("b")).distinct(), "links")
    found = None
    while found is None or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = _to_roots(saved(ends.groupBy(F.col("a").alias("node"))
                                .agg(F.least(F.col("node"), F.min("b")).alias("to")), "hooks"))
        start, end = (hooks.select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        edges = saved(edges.join(start, "a").join(end, "b").where("to_a != to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                      "links")
        if found is None:
            found = hooks.withColumnRenamed("to", "component")
        else:
            found = saved(found.join(hooks.withColumnRenamed("node", "component"), "component", "left")
                          .select("node", F.coalesce("to", "component").alias("component")), "components")
    return found
