"""Connected components over links or over group memberships.

Records are linked when they share a group key (an SSN, a name and birth
date, ...).  Instead of emitting every pair inside a group - quadratic for a
large group - each member is linked to the group's smallest member only.

The links are then contracted into stars, alternating two steps: every node
hands its larger neighbours to the smallest node it knows, and every node hands
its smaller neighbours to the smallest of them.  Chains shrink by a constant
factor each time, so long chains need few steps, and the work ends when a step
changes nothing; there is no limit on the number of steps.  Links are
checkpointed to the shared folder after each step, so the lineage stays short
and a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backoffice.session import ensure_checkpoint_dir


def component_labels(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two comparable columns of one type; order, repeats and links
    of a node to itself don't matter, links with a null end are left out.
    Returns ``node, component`` for the nodes that have a link to another node.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .where("node > root").distinct().checkpoint())
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = _contract(stars).checkpoint()
    return stars.select("node", F.col("root").alias("component"))


def _contract(stars: DataFrame) -> DataFrame:
    """One step over all neighbours, then one over the smaller ones."""
    both = stars.select("node", "root").union(stars.select(F.col("root"), F.col("node"))).toDF("hub", "other")
    nearest = both.groupBy("hub").agg(F.min("other").alias("low"))
    handed = (both.where("other > hub").join(nearest, "hub")
              .select(F.col("other").alias("node"), F.least("low", "hub").alias("root")).distinct())
    smallest = handed.groupBy("node").agg(F.min("root").alias("low"))
    passed_on = (handed.join(smallest, "node").where("root > low")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
    return passed_on.union(smallest.select("node", F.col("low").alias("root"))).distinct()


def _state(stars: DataFrame) -> tuple:
    """Number and order-free hash of the links, equal only if nothing changed."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         group: str = "group_key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node`` (distinct ids, comparable); ``memberships``
    has ``node`` and ``group``.  Returns ``node, component, component_size``.
    """
    members = memberships.select(F.col(node).alias("left"), F.col(group).alias("g"))
    heads = members.groupBy("g").agg(F.min("left").alias("right"))
    found = component_labels(members.join(heads, "g"))
    labels = (nodes.select(F.col(node).alias("node")).distinct().join(found, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias(node), "component", "component_size"))
