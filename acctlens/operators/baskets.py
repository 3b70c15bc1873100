"""Products bought together: pair counts and frequent product sets.

Sets of any size come from Spark's parallel FP-growth. It ships each
basket's conditional prefixes to item groups, so a product on many lines only
makes its own group larger, not one basket. Pairs need no such search: they
are read off each basket and counted with partial sums. A basket is cut into
blocks for that, so that the pairs of a very large one are made in many rows and
tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 256  # products of one basket whose pairs are made in one row


def baskets(order_lines: DataFrame) -> DataFrame:
    """One row per order with lines: its distinct products."""
    return (order_lines.select("order_id", "product_id").distinct()
            .groupBy("order_id").agg(F.collect_set("product_id").alias("items")))


def _mine(b: DataFrame, min_count: int) -> DataFrame:
    total = b.count()
    if total == 0:
        return b.sparkSession.createDataFrame(
            [], "items array<bigint>, freq bigint")
    # FP-growth keeps itemsets with count >= ceil(minSupport * total);
    # half a basket below the count keeps float rounding on the right side.
    support = (min_count - 0.5) / total
    model = FPGrowth(itemsCol="items", minSupport=support,
                     minConfidence=1.0).fit(b)
    return model.freqItemsets


def frequent_product_sets(order_lines: DataFrame, share: float = 0.01,
                          floor: int = 2) -> DataFrame:
    """Every product set in at least ``max(floor, ceil(share * baskets))`` baskets."""
    b = baskets(order_lines)
    need = max(floor, math.ceil(share * b.count()))
    sets = _mine(b, need)
    return sets.select(F.array_sort("items").cast("array<bigint>").alias("itemset"),
                       F.col("freq").cast("bigint").alias("orders"))


def product_pairs(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of products in at least ``min_orders`` baskets, with the count.

    A product in fewer baskets cannot be part of such a pair and is left out
    before pairs are made.
    """
    lines = order_lines.select("order_id", "product_id").distinct()
    common = (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_orders).select("product_id"))
    items = F.array_sort(F.collect_list("product_id"))
    b = lines.join(common, "product_id").groupBy("order_id").agg(items.alias("items"))

    def block(number: str) -> F.Column:
        return F.slice("items", F.col(number) * BLOCK_PRODUCTS + 1, F.lit(BLOCK_PRODUCTS))

    # Every block meets itself and all later ones, whose products have greater ids.
    last = F.floor((F.size("items") - 1) / BLOCK_PRODUCTS).cast("int")
    blocks = (b.withColumn("i", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("j", F.explode(F.sequence("i", last)))
              .select("order_id", "i", "j", block("i").alias("left"), block("j").alias("right"))
              .repartition("order_id", "i", "j"))
    later = F.transform("left", lambda a, n: F.transform(
        F.slice("right", F.when(F.col("i") == F.col("j"), n + 2).otherwise(1), F.size("right")),
        lambda c: F.struct(a.alias("product_a"), c.alias("product_b"))))
    return (blocks.select(F.explode(F.flatten(later)).alias("pair"))
            .groupBy("pair.product_a", "pair.product_b")
            .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders))
