"""Connected components of linked records, in a number of rounds that grows with the logarithm of a chain.

Each round rewires the links in two steps: every node hands its larger neighbours to the
smallest node it knows, then every node links its smaller neighbours to the smallest of
them. Chains shrink by a constant factor each round, until every node links to the
smallest node of its component alone. Each round's links are written to the cluster's
checkpoint folder, so lineage stays one round long and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshift.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges``: (a long, b long). Returns (node, component) for every node with a link to another.

    ``component`` is the smallest node of the component. Repeated links and links of a node
    to itself don't matter.
    """
    links = stage_table(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        handed = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = handed.groupBy("u").agg(F.min("v").alias("m"))
        links = stage_table(handed.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                            .where("u <> v").distinct(), "components")
        before, state = state, _fingerprint(links)
        if state == before:
            roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("bit_xor(xxhash64(v, u, 1))")).first())


def link_components(links: DataFrame) -> DataFrame:
    """``links``: (node long, key string). Returns (node, component) for every node.

    Nodes that share a key are linked. Each links to the key's smallest node only, so a
    key held by very many nodes adds no more links than nodes.
    """
    first = links.groupBy("key").agg(F.min("node").alias("a"))
    found = connected_components(links.join(first, "key").select("a", F.col("node").alias("b")))
    return links.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
