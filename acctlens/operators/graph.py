"""Connected components of items that share hubs, such as accounts and addresses.

Items and hubs form a bipartite graph (an edge per item and hub, e.g. a
successful login of an account from an address). Components come from
min-label propagation on that graph: each hub takes the smallest label of
its items, each item the smallest label of its hubs, then labels jump to
their own label's label. Working on the bipartite graph never builds the
item-to-item pairs of a busy hub, and ``groupBy`` with partial
aggregation handles a hot one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.session import checkpoint_root


def connected_items(edges: DataFrame, item: str, hub: str) -> DataFrame:
    """The component of every item in ``edges``: columns ``item`` and ``label``.

    The label is the component's smallest item. Rounds go on until no
    label changes; each is checkpointed to cut lineage and survive lost
    executors.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.select(F.col(item).alias("_item"), F.col(hub).alias("_hub"))
             .distinct().checkpoint())
    labels = edges.groupBy("_item").agg(F.first("_item").alias("label"))
    while True:
        hub_label = (edges.join(labels, "_item")
                     .groupBy("_hub").agg(F.min("label").alias("_hub_label")))
        pulled = (edges.join(hub_label, "_hub").groupBy("_item")
                  .agg(F.min("_hub_label").alias("_pulled")))
        step = (labels.join(pulled, "_item")
                .select("_item", F.col("label").alias("_old"),
                        F.least("label", "_pulled").alias("_near")))
        hop = step.select(F.col("_item").alias("_near"), F.col("_near").alias("_far"))
        step = (step.join(hop, "_near")
                .select("_item", "_old", F.least("_near", "_far").alias("label"))
                .checkpoint())
        labels = step.select("_item", "label")
        if step.where(F.col("label") != F.col("_old")).isEmpty():
            return labels.withColumnRenamed("_item", item)


def shared_ip_account_groups(sys_log: DataFrame) -> DataFrame:
    """Accounts in groups of two or more linked by successful-login addresses."""
    edges = sys_log.where(F.col("is_authenticated") & F.col("user_id").isNotNull()
                          & F.col("ip_address").isNotNull())
    labels = connected_items(edges, "user_id", "ip_address")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label").where(F.col("group_size") >= 2)
    return out.select("user_id", F.col("label").alias("group_id"),
                      F.col("group_size").cast("bigint"))
