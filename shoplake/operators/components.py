"""Connected components of links, and of nodes that share keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node reachable from it: columns (node, component).

    ``links`` are pairs of nodes in columns ``a`` and ``b``; pairs with a NULL or a node linked
    to itself add nothing. Every round first points the larger neighbours of a node at its smallest
    neighbour, then the smaller ones, and so shortens all chains at once: the number of rounds
    grows with the logarithm of the longest chain. Rounds go on until nothing changes. Only links
    are shuffled, and minima are taken per task before a shuffle.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    pairs, seen = cut_lineage(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        smallest = both.groupBy("u").agg(F.min("v").alias("v_min")).select("u", F.least("u", "v_min").alias("low"))
        pairs = both.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("low").alias("lo")).distinct()
        smallest = pairs.groupBy("hi").agg(F.min("lo").alias("low"))
        moved = pairs.join(smallest, "hi").where("lo != low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        pairs = cut_lineage(moved.union(smallest).distinct())
    roots = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label each node with the smallest node reachable through shared keys.

    ``edges`` holds (node, key) pairs; two nodes are linked when they share a key, and links are
    followed transitively. Each node is linked to the smallest node of each of its keys, so a key
    shared by many nodes gives one link per node. Returns (node, component) for every node that
    has a key.
    """
    known = edges.where(F.col(node).isNotNull() & F.col(key).isNotNull()).select(node, key)
    shared = known.groupBy(key).agg(F.min(node).alias("_low"), F.max(node).alias("_high")).where("_low != _high")
    found = link_components(known.join(shared, key).select(node, "_low"), node, "_low").withColumnRenamed("node", node)
    return known.select(node).distinct().join(found, node, "left") \
        .select(node, F.coalesce("component", node).alias("component"))
