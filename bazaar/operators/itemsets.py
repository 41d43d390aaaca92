"""Products bought together: co-purchase pairs and all frequent itemsets.

Both prune by support first (a product in fewer than the minimum number of
baskets cannot be part of a frequent set), so baskets shrink to their
frequent products before any combination is formed. Pairs then come from a
self-join of the pruned baskets on ``order_id``; a large basket is cut into
parts, and each part meets the whole basket in a task of its own. Itemsets of any size come
from Spark ML's parallel FP-growth, which never enumerates combinations that
are not frequent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import rules
from bazaar.operators import sqltext as S
from bazaar.session import checkpointed


def live_baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of live orders."""
    live = rules.filter_orders(orders).select("order_id")
    return items.select("order_id", "product_id").join(live, "order_id", "left_semi").distinct()


def product_co_purchases(orders: DataFrame, items: DataFrame, min_support: int = 2, part_size: int = 1000) -> DataFrame:
    """Unordered product pairs in at least ``min_support`` live orders.

    A basket of more than ``part_size`` products is joined in parts of about that size.
    """
    baskets = checkpointed(live_baskets(orders, items))
    frequent = (
        baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_support)
    ).select("product_id")
    pruned = checkpointed(baskets.join(frequent, "product_id", "left_semi"))
    sizes = pruned.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    pruned = pruned.join(sizes.where("n > 1").drop("n"), "order_id")
    part = F.pmod(F.hash("product_id"), F.col("parts"))
    a = pruned.select("order_id", F.col("product_id").alias("product_a"), part.alias("part"))
    b = pruned.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return (
        a.join(b, ["order_id", "part"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .filter(F.col("n_orders") >= min_support)
    )


PRODUCT_CO_PURCHASES_SQL = f"""
WITH b AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE order_status IN {S.LIVE}))
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def frequent_itemsets(orders: DataFrame, items: DataFrame, min_count: int | None = None) -> DataFrame:
    """Every product set contained in at least ``min_count`` live baskets.

    The default ``min_count`` is max(2, ceil(B / 10000)) for B baskets.
    """
    from pyspark.ml.fpm import FPGrowth

    pairs = checkpointed(live_baskets(orders, items))
    n_baskets = pairs.select("order_id").distinct().count()
    if min_count is None:
        min_count = max(2, math.ceil(n_baskets / 10000))
    frequent = (
        pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
    ).select("product_id")
    baskets = checkpointed(
        pairs.join(frequent, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
    )
    n_left = baskets.count()
    if n_left == 0:
        return orders.sparkSession.createDataFrame([], "items array<string>, size int, n_orders bigint")
    # FP-growth keeps sets with freq >= ceil(minSupport * B) of the B baskets it
    # sees; half a basket below ``min_count`` makes that ceiling exactly ``min_count``.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_left).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n_orders"),
    ).filter(F.col("n_orders") >= min_count)
