"""Tables behind dashboards: sales with every subtotal, and delivery times to promise."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import utc_date, utc_day_number
from bazaar.operators import sqltext as S
from bazaar.operators.reports import distinct_items_by_order
from bazaar.operators.rules import filter_orders

CUBE = ("purchase_month", "product_category_name", "customer_state")


def sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Live sales by purchase month, category and buyer state, with a row for every subtotal and the total.

    ``level`` names the dimensions a row is about. ``n_orders`` counts distinct
    orders exactly without a distinct count per level: an order has one month and
    one state but may stand in several categories, so every cell counts its orders
    once per category, and one of the order's categories is marked as its first.
    Levels by category add up all, the others only the marked ones. The cube is then
    built from these cells, which are few, and not from the items.
    """
    named = products.where("product_category_name <> 'NULL'").select("product_id", "product_category_name")
    placed = (
        filter_orders(orders)
        .where("order_purchase_timestamp is not null")
        .select("order_id", "customer_id", F.trunc(utc_date("order_purchase_timestamp"), "month").alias("purchase_month"))
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    per_order = (
        distinct_items_by_order(items).select("order_id", "product_id", "price")
        .join(placed, "order_id")
        .join(named, "product_id")
        .groupBy("order_id", *CUBE)
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("sales"))
    )
    first = F.col("product_category_name") == F.min("product_category_name").over(Window.partitionBy("order_id"))
    cells = (
        per_order.withColumn("first", first.cast("long"))
        .groupBy(*CUBE)
        .agg(F.count(F.lit(1)).alias("by_category"), F.sum("first").alias("once"), F.sum("n_items").alias("n_items"),
             F.sum("sales").alias("sales"))
    )
    asked = [F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE]
    n_orders = F.when(F.grouping("product_category_name") == 0, F.sum("by_category")).otherwise(F.sum("once"))
    cube = cells.cube(*CUBE).agg(
        F.concat_ws("+", *asked).alias("level"), n_orders.alias("n_orders"), F.sum("n_items").alias("n_items"),
        F.sum("sales").alias("sales"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level"))
    return cube.select(level.alias("level"), *CUBE, "n_orders", "n_items", "sales")


SALES_CUBE_SQL = f"""
WITH i AS (SELECT order_id, order_item_id, any_value(product_id) AS product_id, any_value(price) AS price
           FROM order_items GROUP BY 1, 2),
s AS (SELECT date_trunc('month', {S.utc_date('o.order_purchase_timestamp')})::DATE AS purchase_month,
             p.product_category_name, c.customer_state, i.order_id, i.price
      FROM i JOIN shop_orders o USING (order_id) JOIN products p USING (product_id) JOIN customers c USING (customer_id)
      WHERE o.order_purchase_timestamp IS NOT NULL AND p.product_category_name <> 'NULL'
        AND o.order_status IN {S.LIVE})
SELECT coalesce(nullif(concat_ws('+',
           CASE WHEN grouping(purchase_month) = 0 THEN 'purchase_month' END,
           CASE WHEN grouping(product_category_name) = 0 THEN 'product_category_name' END,
           CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END), ''), 'total') AS level,
       purchase_month, product_category_name, customer_state,
       count(DISTINCT order_id) AS n_orders, count(*) AS n_items, sum(price) AS sales
FROM s GROUP BY CUBE (purchase_month, product_category_name, customer_state)
"""


def delivery_promise_by_lane(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, share: float = 0.95
) -> DataFrame:
    """Per seller and buyer state the fewest days within which ``share`` of the orders arrived.

    An order counts once in each of its lanes. Delivery times are whole days, so a
    lane is a short histogram: the quantile is the first day at which the running
    count reaches the share, compared in whole numbers. Nothing grows with a lane's
    orders.
    """
    days = utc_day_number("order_delivered_customer_date") - utc_day_number("order_purchase_timestamp")
    promised = utc_day_number("order_estimated_delivery_date") - utc_day_number("order_purchase_timestamp")
    delivered = (
        orders.where("order_purchase_timestamp is not null and order_delivered_customer_date is not null")
        .select("order_id", "customer_id", days.alias("days"), promised.alias("promised"))
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    shipped = items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state"), "seller_id")
    lane = ["seller_state", "customer_state"]
    histogram = (
        shipped.select("order_id", "seller_state").distinct()
        .join(delivered, "order_id")
        .groupBy(*lane, "days")
        .agg(F.count(F.lit(1)).alias("n"), F.count("promised").alias("n_promised"), F.sum("promised").alias("promised"))
    )
    wanted = Fraction(str(share))
    reached = F.sum("n").over(Window.partitionBy(*lane).orderBy("days"))
    total = F.sum("n").over(Window.partitionBy(*lane))
    enough = reached * wanted.denominator >= total * wanted.numerator
    return (
        histogram.withColumn("enough", F.when(enough, F.col("days")))
        .groupBy(*lane)
        .agg(F.sum("n").alias("n_orders"), F.min("enough").cast("int").alias("promise_days"),
             F.try_divide(F.sum("promised"), F.sum("n_promised")).alias("avg_promised_days"))
    )


DELIVERY_PROMISE_BY_LANE_SQL = f"""
WITH o AS (
    SELECT DISTINCT s.seller_state, c.customer_state, o.order_id,
           {S.utc_day('o.order_delivered_customer_date')} - {S.utc_day('o.order_purchase_timestamp')} AS days,
           {S.utc_day('o.order_estimated_delivery_date')} - {S.utc_day('o.order_purchase_timestamp')} AS promised
    FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id) JOIN sellers s USING (seller_id)
    WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS n_orders,
       list_sort(list(days))[CAST((count(*) * 19 + 19) // 20 AS INT)]::INT AS promise_days, avg(promised) AS avg_promised_days
FROM o GROUP BY 1, 2
"""
