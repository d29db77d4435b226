"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join. The minimum is partially aggregated
before the shuffle and the join is eligible for AQE skew handling, so no task needs all edges of a
node. The number of iterations grows with the logarithm of a component's size, not its diameter.
"""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import lookup_join
from ebbline.sources.workspace import materialize, materialized


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node, given undirected ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and ``hub``, the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("hub"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's larger neighbours to its hub. Small-star then connects each
    node and its smaller neighbours to their minimum.
    """
    large_star = edges.join(hubs, F.col("low") == F.col("node")).select("high", "hub")
    min_hubs = large_star.groupBy("high").agg(F.min("hub").alias("low"))
    high = F.when(F.col("hub") == F.col("low"), F.col("high")).otherwise(F.col("hub"))
    return (
        lookup_join(large_star, min_hubs, ["high"])
        .select(high.alias("high"), "low")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ID (``hub``), given edges from ``high`` to ``low``.

    Every iteration is materialized to shared storage, so losing an executor only requires
    recomputing part of one iteration.
    """
    spark = edges.sparkSession
    edges = edges.distinct()
    with ExitStack() as stack:
        while True:
            with stack.pop_all():
                edges = stack.enter_context(materialized(spark, edges))
            hubs = stack.enter_context(
                materialized(spark, _summarize_neighbourhoods(edges))
            )
            if (
                hubs.filter(
                    (F.col("hub") < F.col("node")) & (F.col("degree") > 1)
                ).count()
                == 0
            ):
                return materialize(hubs.drop("degree"))
            edges = _contract_edges(edges, hubs)
