"""Identity resolution: which agent endpoints and scanner assets are the same machine.

Nodes are linked through shared keys (host keys and addresses), and identity
groups are the connected components of that graph. Components are found by
alternating minimum-label propagation over the node-key graph (each key takes
the least label of its nodes, each node the least label of its keys) plus
pointer jumping (a node takes its label's label), so the number of rounds
grows with the logarithm of the component diameter. Each round is a few
joins and map-side combined aggregations; its result is written to the shared
work folder to cut lineage, and the loop stops when a round
changes no label (a one-number count on the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure.functions.hosts import link_key
from exposure.session import materialize


def identity_graph(endpoints: DataFrame, assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (label, source) and edges (label, key) of the identity graph.

    Agent nodes link on the host key of their name; scanner nodes on the host
    keys of all host names and FQDNs, and on each IPv4 address. NULL and
    empty keys never link.
    """
    agent = endpoints.select(
        F.concat(F.lit("agent:"), F.col("endpointId").cast("string")).alias("label"),
        F.lit("agent").alias("source"),
        link_key(F.col("endpointName")).alias("key"))
    scanner_label = F.concat(F.lit("scanner:"), F.col("id"))
    names = assets.select(scanner_label.alias("label"),
                          F.explode(F.concat(F.coalesce("hostname", F.array()),
                                             F.coalesce("fqdn", F.array()))).alias("name")) \
        .select("label", link_key(F.col("name")).alias("key"))
    ips = assets.select(scanner_label.alias("label"), F.explode("ipv4").alias("key"))
    nodes = agent.select("label", "source").unionByName(
        assets.select(scanner_label.alias("label"), F.lit("scanner").alias("source"))).distinct()
    edges = (agent.select("label", "key").unionByName(names).unionByName(ips)
             .where(F.col("key").isNotNull() & (F.col("key") != "")).distinct())
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: the least label (by code point) reachable through shared keys."""
    labels = materialize(nodes.select("label", F.col("label").alias("component")), "identity-labels")
    while True:
        key_min = (edges.join(labels, "label")
                   .groupBy("key").agg(F.min("component").alias("key_component")))
        via_keys = (edges.join(key_min, "key")
                    .groupBy("label").agg(F.min("key_component").alias("candidate")))
        stepped = (labels.join(via_keys, "label", "left")
                   .select("label", F.least("component", F.coalesce("candidate", "component"))
                           .alias("component")))
        parent = stepped.select(F.col("label").alias("component"),
                                F.col("component").alias("parent_component"))
        jumped = (stepped.join(parent, "component", "left")
                  .select("label", F.least("component", F.coalesce("parent_component", "component"))
                          .alias("component")))
        jumped = materialize(jumped, "identity-labels")
        changed = (jumped.join(labels.withColumnRenamed("component", "previous"), "label")
                   .where(F.col("component") != F.col("previous")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def resolve_identities(endpoints: DataFrame, assets: DataFrame) -> DataFrame:
    """One row per node: label, source, component (least label) and component size."""
    nodes, edges = identity_graph(endpoints, assets)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (nodes.join(comps, "label").join(sizes, "component")
            .select("label", "source", "component", "size"))
