"""Customer identity resolution: connected components of ids that share a key.

Two customer ids are linked when some of their staged rows share a valid
phone, a valid email or a non-empty name; identities are the connected
components of these links. Listing every linked pair would be quadratic in
the size of a popular key (think of one name held by a third of all rows), so
links are never materialised. Instead each id carries a label, initially
itself, and every round:

1. each key takes the smallest label among its ids (a grouped ``min``, which
   partial aggregation keeps cheap however large the key group is);
2. each id takes the smallest label among its keys;
3. each id jumps to its label's label (pointer jumping), which halves the
   remaining distance along chains.

Labels only ever decrease, so rounds repeat until none changes, at which
point every id carries the smallest id of its component. The memberships
and each round's labels are checkpointed, which cuts lineage and keeps a
round from recomputing the staged input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.rules import email_is_invalid


def identity_keys(staged: DataFrame) -> DataFrame:
    """Distinct (key_kind, key_value, customer_id) memberships of staged customers."""
    phone, email, name = F.col("clean_phone"), F.col("clean_email"), F.col("clean_name")
    keys = F.array_compact(F.array(
        F.when(phone.isNotNull() & (F.length(phone) == 12),
               F.struct(F.lit("phone").alias("key_kind"), phone.alias("key_value"))),
        F.when(~email_is_invalid(email),
               F.struct(F.lit("email").alias("key_kind"), email.alias("key_value"))),
        F.when(name.isNotNull() & (name != ""),
               F.struct(F.lit("name").alias("key_kind"), name.alias("key_value")))))
    return (staged.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.inline(keys))
            .distinct())


def connected_components(nodes: DataFrame, members: DataFrame, node: str,
                         key: list[str]) -> DataFrame:
    """Smallest ``node`` of each component: (node, label).

    ``nodes`` lists every node once; ``members`` holds (key..., node) and links
    all nodes sharing a key.
    """
    # Memberships are read twice per round: store them once instead of
    # recomputing them (from staging) in every round.
    members = members.checkpoint(eager=True)
    labels = nodes.select(F.col(node), F.col(node).alias("label")).checkpoint(eager=True)
    while True:
        by_key = members.join(labels, node).groupBy(*key).agg(F.min("label").alias("key_label"))
        offered = members.join(by_key, key).groupBy(node).agg(F.min("key_label").alias("offer"))
        stepped = (labels.join(offered, node, "left")
                   .select(node, F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = stepped.select(F.col(node).alias("_via"), F.col("label").alias("_via_label"))
        jumped = (stepped.join(hop, stepped["label"] == hop["_via"], "left")
                  .select(node, F.least("label", F.coalesce("_via_label", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.select(node, F.col("label").alias("_old")), node)
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def customer_identity_groups(staged: DataFrame) -> DataFrame:
    """One row per distinct customer id: its group (smallest id) and the group's size."""
    ids = staged.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    members = identity_keys(staged)
    labels = connected_components(ids, members, "customer_id", ["key_kind", "key_value"])
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").cast("int").alias("group_id"), "group_size")

