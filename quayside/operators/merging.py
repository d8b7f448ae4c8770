"""Finding dimension rows that are the same customer, and the row that survives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.identity import connected_components
from quayside.operators.rules import email_is_invalid


def shared_customer_keys(dim: DataFrame) -> DataFrame:
    """``(key_kind, key_value, customer_key)`` for every source id, full phone number and valid email of a row."""
    def key(kind: str, value: str):
        return F.struct(F.lit(kind).alias("key_kind"), F.col(value).cast("string").alias("key_value"))

    keys = F.array_compact(F.array(
        F.when(F.col("source_customer_id").isNotNull(), key("id", "source_customer_id")),
        F.when(F.length("phone") == 12, key("phone", "phone")),
        F.when(~email_is_invalid(F.col("email")), key("email", "email"))))
    return dim.select("customer_key", F.inline(keys))


def customer_survivors(dim: DataFrame) -> DataFrame:
    """``(customer_key, surviving_key)`` of every row: the lowest key reachable over shared ids, phones and emails."""
    keys = dim.select("customer_key")
    labels = connected_components(keys, shared_customer_keys(dim), "customer_key", ["key_kind", "key_value"])
    return labels.withColumnRenamed("label", "surviving_key")


def with_surviving_keys(facts: DataFrame, survivors: DataFrame) -> DataFrame:
    """``facts`` with every merged customer key replaced; keys without a dimension row stay.

    Only keys that change are joined. They are few beside the facts.
    """
    moved = survivors.where("customer_key <> surviving_key")
    key = F.coalesce("surviving_key", "customer_key").alias("customer_key")
    return facts.join(moved, "customer_key", "left").select(*[key if c == "customer_key" else c for c in facts.columns])


def merged_customer_value(dim: DataFrame, survivors: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows merged, orders and revenue of each surviving customer; ``dim`` and ``facts`` are merged already."""
    sizes = survivors.groupBy(F.col("surviving_key").alias("customer_key")).agg(F.count(F.lit(1)).alias("merged_rows"))
    value = facts.groupBy("customer_key").agg(F.count_distinct("order_id").alias("total_orders"),
                                              F.sum("revenue").cast("decimal(28,2)").alias("lifetime_value"))
    return (dim.select("customer_key", "customer_name", "country").join(sizes, "customer_key")
            .join(value, "customer_key", "left").fillna(0, ["total_orders"])
            .withColumn("lifetime_value", F.coalesce("lifetime_value", F.lit(0).cast("decimal(28,2)"))))
