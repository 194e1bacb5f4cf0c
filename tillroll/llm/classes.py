"""Cluster documents by the connected components of their fingerprint graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from tillroll.operators.components import connected_components
from tillroll.operators.lookup import join_lookup
from tillroll.session import materialize


def distinct_nodes(docs: DataFrame) -> DataFrame:
    """Return one row per ``node``, with its minimum document key (``first``) and its document ``count``.

    Duplicates are collapsed here with map-side aggregation, so downstream searches never see a group of them.
    """
    return materialize(
        docs.groupBy("node").agg(F.min("key").alias("first"), count("*").alias("count"))
    )


def with_component_ids(
    docs: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add ``leader``, the minimum ``key`` reachable from a document's ``node`` over edges between ``a`` and ``b``.

    ``nodes`` must be the result of ``distinct_nodes(docs)``.
    """
    linked = materialize(
        connected_components(materialize(edges)).join(
            nodes.select("node", "first"), "node"
        )
    )
    components = linked.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("count")
    )
    labels = join_lookup(
        linked.drop("first"), components.drop("count"), ["component"], counts=components
    ).drop("component")
    clustered = nodes.join(labels, "node", "left").filter(
        isnotnull("leader") | (col("count") > 1)
    )
    leaders = clustered.select("node", coalesce("leader", "first").alias("leader"))
    return join_lookup(docs, leaders, ["node"], "left", counts=nodes).withColumn(
        "leader", coalesce("leader", "key")
    )
