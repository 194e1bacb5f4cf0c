"""Connected components implemented with joins and aggregations."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillroll.operators.lookup import LookupTable, join_lookup
from tillroll.session import materialize

# Reuse each salt for a few passes: once a hub has adopted the minimum hash in its neighbourhood,
# all its neighbours merge into it.
PASSES_PER_SALT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the
    minimum hash among itself and its neighbours. The graph shrinks by a constant fraction per pass, so long
    chains need logarithmically many passes, and the edge count never grows.
    """
    mappings = []
    for iteration in count():
        mapping = LookupTable(
            _find_min_neighbours(edges, salt=iteration // PASSES_PER_SALT)
        )
        mappings.append(mapping.table)
        a_mapped = mapping.join(edges.select(col("a").alias("node"), "b"), ["node"])
        both_mapped = mapping.join(
            a_mapped.select(
                col("b").alias("node"), col("component").alias("a")
            ).distinct(),
            ["node"],
        )
        endpoints = [
            least("a", "component").alias("a"),
            greatest("a", "component").alias("b"),
        ]
        edges = materialize(
            both_mapped.filter(col("a") != col("component"))
            .select(*endpoints)
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        relabelled = join_lookup(
            previous_mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = relabelled.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    def hash_node(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(salt)).alias("draw"), col(endpoint).alias("holder")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_node("a"), hash_node("b")).alias("ticket"),
    )
    return candidates.groupBy("node").agg(F.min("ticket")["holder"].alias("component"))
