"""Which products earn the revenue, and on which days a category sells unusually."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import cents, utc_date
from bazaar.operators import sqltext as S
from bazaar.operators.reports import distinct_items_by_order
from bazaar.operators.rules import filter_orders
from bazaar.session import checkpointed


def product_abc_classes(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its revenue, its rank by revenue, and class A, B or C.

    Products ranked before an A product hold less than 80% of all revenue, before a B
    product less than 95%. The ranking covers the whole table without sorting it in
    one task: products are laid out in ranges of revenue, and each range continues
    from the number and revenue of the products in the ranges before it.
    """
    live = filter_orders(orders).select("order_id")
    sold = distinct_items_by_order(items.select("order_id", "order_item_id", "product_id", "price")).where("price is not null")
    revenue = sold.join(live, "order_id", "left_semi").groupBy("product_id").agg(F.sum(cents(F.col("price"))).alias("revenue_cents"))
    rows = products.select("product_id").join(revenue, "product_id", "left").select(
        "product_id", F.coalesce("revenue_cents", F.lit(0)).alias("revenue_cents"))
    ranges = rows.repartitionByRange(F.desc("revenue_cents"), "product_id").withColumn("range", F.spark_partition_id())
    ranges = checkpointed(ranges)
    # One row per range from here: as many as the shuffle has partitions.
    totals = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue_cents").alias("earned"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("earned").over(earlier), F.lit(0)).alias("earned_before"), F.sum("earned").over(everything).alias("total"))
    within = Window.partitionBy("range").orderBy(F.desc("revenue_cents"), "product_id")
    running = F.sum("revenue_cents").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = ranges.withColumn("place", F.row_number().over(within)).withColumn("running", running).join(F.broadcast(totals), "range")
    ranked = ranked.withColumn("reached", F.col("earned_before") + F.col("running"))
    before = F.col("reached") - F.col("revenue_cents")
    abc = F.when(before * 100 < F.col("total") * 80, "A").when(before * 100 < F.col("total") * 95, "B").otherwise("C")
    return ranked.select(
        "product_id", "revenue_cents", (F.col("n_before") + F.col("place")).alias("revenue_rank"),
        F.try_divide("reached", "total").alias("cumulative_share"), abc.alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH i AS (SELECT order_id, order_item_id, any_value(product_id) AS product_id, any_value({S.cents('price')}) AS cents
           FROM order_items WHERE price IS NOT NULL GROUP BY 1, 2),
r AS (SELECT product_id, sum(cents) AS cents FROM i JOIN shop_orders USING (order_id) WHERE order_status IN {S.LIVE} GROUP BY 1),
p AS (SELECT product_id, coalesce(r.cents, 0)::BIGINT AS revenue_cents FROM products LEFT JOIN r USING (product_id)),
q AS (SELECT *, row_number() OVER w AS revenue_rank, sum(revenue_cents) OVER (w ROWS UNBOUNDED PRECEDING) AS reached,
             sum(revenue_cents) OVER () AS total FROM p WINDOW w AS (ORDER BY revenue_cents DESC, product_id))
SELECT product_id, revenue_cents, revenue_rank, CASE WHEN total > 0 THEN reached::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN (reached - revenue_cents) * 100 < total * 80 THEN 'A'
            WHEN (reached - revenue_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM q
"""


def category_sales_alerts(orders: DataFrame, items: DataFrame, products: DataFrame, days: int = 28, spreads: int = 3) -> DataFrame:
    """Dates on which a category sold far more or fewer items than on the ``days`` before.

    Items are first counted per category and date; the calendar without gaps and the
    moving mean and spread then work on these few counts. Sums are whole numbers, so
    a date exactly at the limit raises no alert. A spread below 1 item counts as 1.
    """
    placed = filter_orders(orders).where("order_purchase_timestamp is not null").select(
        "order_id", utc_date("order_purchase_timestamp").alias("sales_date"))
    named = products.where("product_category_name <> 'NULL'").select("product_id", "product_category_name")
    sold = distinct_items_by_order(items.select("order_id", "order_item_id", "product_id")).join(placed, "order_id").join(named, "product_id")
    counts = checkpointed(sold.groupBy("product_category_name", "sales_date").agg(F.count(F.lit(1)).alias("n_items")))
    last = counts.agg(F.max("sales_date")).scalar()
    spans = counts.groupBy("product_category_name").agg(F.min("sales_date").alias("first")).withColumn("last", last)
    calendar = spans.select("product_category_name", F.explode(F.sequence("first", "last")).alias("sales_date"))
    daily = calendar.join(counts, ["product_category_name", "sales_date"], "left").withColumn(
        "n", F.coalesce("n_items", F.lit(0)).cast("decimal(18,0)"))
    before = Window.partitionBy("product_category_name").orderBy("sales_date").rowsBetween(-days, -1)
    daily = daily.select(
        "product_category_name", "sales_date", "n", F.count(F.lit(1)).over(before).alias("n_days"),
        F.sum("n").over(before).alias("total"), F.sum(F.col("n") * F.col("n")).over(before).alias("squares"))
    # With all values times ``days``: the distance from the mean, and the variance.
    away, variance = F.col("n") * days - F.col("total"), F.col("squares") * days - F.col("total") * F.col("total")
    unusual = away * away > F.greatest(variance, F.lit(days * days)) * (spreads * spreads)
    return daily.where((F.col("n_days") == days) & unusual).select(
        "product_category_name", "sales_date", F.col("n").cast("bigint").alias("n_items"),
        (F.col("total").cast("double") / days).alias("expected"), (F.sqrt(variance.cast("double")) / days).alias("spread"),
        F.when(away > 0, "spike").otherwise("drop").alias("direction"))


CATEGORY_SALES_ALERTS_SQL = f"""
WITH i AS (SELECT order_id, order_item_id, any_value(product_id) AS product_id FROM order_items GROUP BY 1, 2),
c AS (SELECT p.product_category_name AS category, {S.utc_date('o.order_purchase_timestamp')} AS day, count(*) AS n
      FROM i JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)
      WHERE o.order_status IN {S.LIVE} AND o.order_purchase_timestamp IS NOT NULL AND p.product_category_name <> 'NULL'
      GROUP BY 1, 2),
d AS (SELECT category, unnest(generate_series(min(day), (SELECT max(day) FROM c), INTERVAL 1 DAY))::DATE AS day FROM c GROUP BY 1),
e AS (SELECT category, day, coalesce(n, 0) AS n FROM d LEFT JOIN c USING (category, day)),
f AS (SELECT a.category, a.day, any_value(a.n) AS n, sum(b.n) AS total, sum(b.n * b.n) AS squares
      FROM e a JOIN e b ON a.category = b.category AND b.day BETWEEN a.day - 28 AND a.day - 1
      GROUP BY 1, 2 HAVING count(*) = 28)
SELECT category, day, n, total / 28.0::DOUBLE AS expected, sqrt((28 * squares - total * total)::DOUBLE) / 28 AS spread,
       CASE WHEN 28 * n > total THEN 'spike' ELSE 'drop' END AS direction
FROM f WHERE (28 * n - total) ** 2 > 9 * greatest(28 * squares - total * total, 784)
"""
