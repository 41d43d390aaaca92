"""What each seller is paid for delivered orders.

An order's payments are shared among its sellers by what their items cost. Shares
are whole cents that add up to the payments exactly: each is rounded down, and the
cents left over go to the largest fractions cut off. All steps before the monthly
total work within one order, so payments, items and the shares need only one layout,
by ``order_id``, and a seller with very many orders is no larger task than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import cents, utc_date
from bazaar.operators import sqltext as S
from bazaar.operators.reports import distinct_items_by_order
from bazaar.operators.rules import dedupe_payments, filter_orders


def weigh_sellers(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per delivered live order and seller: what the order was paid, and the seller's and the whole weight.

    An item weighs its price plus freight, or 0 if either is null. ``paid_cents`` is
    null without a payment; ``seller_id`` and the weights are null without items.
    """
    delivered = filter_orders(orders).where("order_delivered_customer_date is not null").select(
        "order_id", F.trunc(utc_date("order_delivered_customer_date"), "month").alias("payout_month"))
    paid = dedupe_payments(payments.select("order_id", "payment_sequential", "payment_value").repartition("order_id"))
    paid = paid.groupBy("order_id").agg(F.sum(cents(F.col("payment_value"))).alias("paid_cents"))
    weight = F.coalesce(cents(F.col("price")) + cents(F.col("freight_value")), F.lit(0))
    sellers = distinct_items_by_order(items.select("order_id", "order_item_id", "seller_id", "price", "freight_value"))
    sellers = sellers.groupBy("order_id", "seller_id").agg(F.sum(weight).alias("weight"))
    sellers = sellers.withColumn("total_weight", F.sum("weight").over(Window.partitionBy("order_id")))
    return delivered.join(paid, "order_id", "left").join(sellers, "order_id", "left")


def unshared_orders(weighed: DataFrame) -> DataFrame:
    """Delivered orders that cannot be shared, with the reason."""
    reason = F.when(F.col("paid_cents").isNull(), "no payment").when(F.col("total_weight").isNull(), "no items")
    reason = reason.when(F.col("total_weight") == 0, "items without value")
    rows = weighed.select("order_id", "payout_month", "paid_cents", reason.alias("reason"))
    return rows.where("reason is not null").distinct()


def order_shares(weighed: DataFrame) -> DataFrame:
    """The cents of every shared order that each of its sellers gets."""
    exact = F.col("paid_cents") * F.col("weight")
    shared = weighed.where("paid_cents is not null and total_weight > 0").withColumn("cut", F.pmod(exact, F.col("total_weight")))
    shared = shared.withColumn("floor", F.expr("(paid_cents * weight - cut) div total_weight"))
    by_order = Window.partitionBy("order_id")
    left_over = F.col("paid_cents") - F.sum("floor").over(by_order)
    place = F.row_number().over(by_order.orderBy(F.desc("cut"), "seller_id"))
    share = F.col("floor") + (place <= left_over).cast("bigint")
    return shared.select("order_id", "seller_id", "payout_month", share.alias("share_cents"))


def seller_settlement(shares: DataFrame) -> DataFrame:
    """Orders and payout per seller and month of delivery."""
    return shares.groupBy("seller_id", "payout_month").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("share_cents").alias("payout_cents"))


SELLER_SETTLEMENT_SQL = f"""
WITH paid AS (
    SELECT order_id, sum({S.cents('v')})::BIGINT AS paid
    FROM (SELECT order_id, payment_sequential, min(payment_value) AS v FROM order_payments GROUP BY 1, 2)
    GROUP BY 1 HAVING count(v) > 0),
i AS (SELECT order_id, order_item_id, any_value(seller_id) AS seller_id,
             coalesce(any_value({S.cents('price')}) + any_value({S.cents('freight_value')}), 0) AS w
      FROM order_items GROUP BY 1, 2),
s AS (SELECT order_id, seller_id, sum(w)::BIGINT AS w FROM i GROUP BY 1, 2),
t AS (SELECT order_id, sum(w)::BIGINT AS total FROM s GROUP BY 1 HAVING sum(w) > 0),
x AS (SELECT order_id, seller_id, date_trunc('month', {S.utc_date('o.order_delivered_customer_date')})::DATE AS payout_month,
             paid, paid * w // total AS low, paid * w % total AS cut
      FROM s JOIN t USING (order_id) JOIN paid USING (order_id) JOIN shop_orders o USING (order_id)
      WHERE o.order_status IN {S.LIVE} AND o.order_delivered_customer_date IS NOT NULL),
y AS (SELECT *, paid - sum(low) OVER (PARTITION BY order_id) AS spare,
             row_number() OVER (PARTITION BY order_id ORDER BY cut DESC, seller_id) AS place FROM x)
SELECT seller_id, payout_month, count(*) AS n_orders, sum(low + (place <= spare)::INT)::BIGINT AS payout_cents
FROM y GROUP BY 1, 2
"""
