"""Training data for predicting late deliveries: the facts known when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import seconds_between, utc_day_number
from bazaar.operators import sqltext as S
from bazaar.operators.sequences import totals_before


def order_training_features(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order and seller: the buyer's and the seller's record before the purchase, and the label ``is_late``.

    Only purchases and deliveries strictly before the purchase count, so no feature
    knows the future, and an order never counts in its own record. A seller's orders
    and deliveries form one sequence of events, added up hour by hour: a seller with
    a large part of all orders is spread over as many tasks as it has hours.
    """
    delivered, estimate = utc_day_number("order_delivered_customer_date"), utc_day_number("order_estimated_delivery_date")
    facts = orders.select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"),
        F.col("order_delivered_customer_date").alias("arrived"), (delivered > estimate).alias("is_late"),
        (estimate - utc_day_number("order_purchase_timestamp")).cast("int").alias("promised_days"))
    placed = facts.where("bought is not null").select("order_id", "customer_id", "bought", F.lit(1).alias("one")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    buyers = totals_before(placed, "customer_unique_id", "bought", {"prior_orders": "one"}, "previous")
    buyers = buyers.select("order_id", "prior_orders", (seconds_between("bought", "previous") / 3600).alias("hours_since_previous"))

    sold = items.select("order_id", "seller_id").distinct().join(facts.drop("customer_id").join(buyers, "order_id", "left"), "order_id")
    late = F.coalesce("is_late", F.lit(False)).cast("long")
    purchase = F.struct(F.col("bought").alias("at"), F.lit(0).alias("delivery"), F.lit(0).cast("long").alias("late"))
    delivery = F.struct(F.col("arrived").alias("at"), F.lit(1).alias("delivery"), late.alias("late"))
    events = sold.select("*", F.inline(F.array(purchase, delivery))).where("delivery = 1 or prior_orders is not null")
    known = totals_before(events, "seller_id", "at", {"seller_delivered": "delivery", "seller_late": "late"}).where("delivery = 0")
    # Some orders were delivered before their purchase, by their dates.
    own = F.coalesce(F.col("arrived") < F.col("bought"), F.lit(False)).cast("long")
    return known.select(
        "order_id", "seller_id", "prior_orders", "hours_since_previous", (F.col("seller_delivered") - own).alias("seller_delivered"),
        (F.col("seller_late") - own * late).alias("seller_late"), "promised_days", "is_late")


ORDER_TRAINING_FEATURES_SQL = f"""
WITH o AS (SELECT *, order_purchase_timestamp AS bought, order_delivered_customer_date AS arrived,
                  {S.utc_day('order_delivered_customer_date')} > {S.utc_day('order_estimated_delivery_date')} AS is_late,
                  ({S.utc_day('order_estimated_delivery_date')} - {S.utc_day('order_purchase_timestamp')})::INT AS promised_days
           FROM shop_orders),
p AS (SELECT o.*, customer_unique_id AS person FROM o JOIN customers USING (customer_id) WHERE bought IS NOT NULL),
h AS (SELECT a.order_id, count(b.order_id) AS prior_orders, (epoch_us(any_value(a.bought)) - epoch_us(max(b.bought))) / 3.6e9 AS hours
      FROM p a LEFT JOIN p b ON a.person = b.person AND b.bought < a.bought GROUP BY 1),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items),
d AS (SELECT seller_id, order_id, arrived, is_late FROM s JOIN o USING (order_id) WHERE arrived IS NOT NULL),
r AS (SELECT s.order_id, s.seller_id, count(d.order_id) AS delivered, count(*) FILTER (d.is_late) AS late
      FROM s JOIN p USING (order_id) LEFT JOIN d ON d.seller_id = s.seller_id AND d.arrived < p.bought AND d.order_id <> s.order_id
      GROUP BY 1, 2)
SELECT order_id, seller_id, prior_orders, hours AS hours_since_previous, delivered AS seller_delivered, late AS seller_late,
       promised_days, is_late
FROM r JOIN h USING (order_id) JOIN p USING (order_id)
"""
