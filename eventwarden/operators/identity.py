"""Identity resolution: group devices and accounts that are linked by sign-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwarden.functions.logic import explode_structs, make_struct
from eventwarden.functions.params import string_params
from eventwarden.functions.text import is_not_blank
from eventwarden.operators.keyed import lookup
from eventwarden.sources.scratch import materialize

# Maximum distance from a node to its leader in one pass. Two hops already contract a star graph.
HOPS_PER_PASS = 4


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()


def _map_to_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    leader_mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_successor")
    )
    joined = lookup(df, leader_mapping, [column])
    return joined.withColumn(column, F.coalesce("_successor", column)).select(
        *df.columns
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node within ``HOPS_PER_PASS`` hops, including itself."""
    src, dst = F.col("one"), F.col("other")
    bidirectional_edges = explode_structs(
        [make_struct(node=src, neighbour=dst), make_struct(node=dst, neighbour=src)]
    )
    adjacency = edges.select(bidirectional_edges)

    def propagate_min_label(messages: DataFrame) -> DataFrame:
        recipient = F.explode(F.array("node", "neighbour")).alias("node")
        return (
            messages.select(recipient, "best")
            .groupBy("node")
            .agg(F.min("best").alias("best"))
        )

    initial_label = make_struct(rank=F.xxhash64(F.lit(seed), "node"), id=F.col("node"))
    labels = propagate_min_label(adjacency.withColumn("best", initial_label))
    for _ in range(HOPS_PER_PASS - 1):
        labels = propagate_min_label(lookup(adjacency, labels, ["node"]))
    return labels.select("node", F.col("best.id").alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the ``(one, other)`` edges a ``leader`` that identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a nearby
    node chosen by a hash reseeded on every pass, until no edges remain. Each pass removes a constant
    fraction of the nodes regardless of topology, so passes get smaller and their number is
    logarithmic even for long chains. Nodes with only self-loops are omitted from the result.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = materialize(
            _deduplicate_edges(
                _map_to_leaders(
                    _map_to_leaders(edges, "one", leaders), "other", leaders
                )
            )
        )

    components = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        components = _map_to_leaders(contraction, "leader", components)
    return components


def device_user_pairs(events: DataFrame) -> DataFrame:
    """Return distinct pairs of device and ``user_id``, including blank user ids."""
    device_events = events.filter(is_not_blank("user_pseudo_id"))
    return device_events.select("user_pseudo_id", *string_params("user_id")).distinct()


def identity_stitching(events: DataFrame, crm_users: DataFrame) -> DataFrame:
    """Assign each device to a group of devices transitively linked by shared CRM accounts.

    Only accounts known to the CRM link devices, so placeholder ids cannot merge unrelated
    users. The group id is the smallest device id in the group.
    """
    pairs = materialize(device_user_pairs(events))
    accounts = crm_users.filter(is_not_blank("user_id")).select("user_id").distinct()
    links = lookup(
        pairs.filter(is_not_blank("user_id")), accounts, ["user_id"], "inner"
    )

    # Represent each account by one of its devices. Most accounts have only one, so add no edge.
    anchors = materialize(
        links.groupBy("user_id").agg(F.min("user_pseudo_id").alias("anchor"))
    )
    edges = lookup(pairs, anchors, ["user_id"], "inner").select(
        "user_pseudo_id", "anchor"
    )
    components = connected_components(edges.toDF("one", "other"))

    anchor_devices = anchors.select(
        F.col("anchor").alias("user_pseudo_id"), F.lit(1).alias("accounts")
    )
    devices = (
        pairs.select("user_pseudo_id", F.lit(0).alias("accounts"))
        .unionByName(anchor_devices)
        .groupBy("user_pseudo_id")
        .agg(F.sum("accounts").alias("accounts"))
        .withColumn("component", F.col("user_pseudo_id"))
    )
    members = materialize(_map_to_leaders(devices, "component", components))
    groups = members.groupBy("component").agg(
        F.min("user_pseudo_id").alias("group_id"),
        F.count("*").alias("group_devices"),
        F.sum("accounts").alias("group_accounts"),
    )
    return lookup(members, groups, ["component"], "inner").drop("component", "accounts")
