"""The nine business rules over orders, items, payments and products.

Each rule is a pure ``DataFrame -> DataFrame`` function: it never prints,
writes or creates a session, so the same code serves batch jobs and streams.
Constants (statuses, window, k, discount, defaults) are keyword parameters.
Beside each rule is the DuckDB statement stating what it returns over the
landed tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import hour_window, round2, utc_day_number
from bazaar.operators import sqltext as S
from bazaar.schemas import LIVE_STATUSES

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

PRODUCT_COLUMNS = [
    "product_id",
    "product_category_name",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


# --- filter_orders -----------------------------------------------------------


def filter_orders(orders: DataFrame, statuses: Iterable[str] = LIVE_STATUSES) -> DataFrame:
    """Orders whose status is exactly one of ``statuses`` (case and blanks count).

    A null status is dropped. The predicate is an IN list on a plain column,
    so Parquet scans get it pushed down.
    """
    return orders.filter(F.col("order_status").isin(list(statuses)))


FILTER_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE order_status IN {S.LIVE}"


# --- enrich_order_items ------------------------------------------------------


def order_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order row: its buyer record's city and state (inner join on customer_id)."""
    return orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_city", "customer_state"), "customer_id"
    )


def enrich_order_items(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Each item with its buyer's and seller's city and state (inner joins).

    Orphans vanish; repeated items stay repeated. Orders are joined to their
    buyers first, an order-sized join, so item rows are shuffled only for
    the order join and the seller join. Strategies are left to Catalyst and
    adaptive execution, which broadcasts a side only when its measured size
    is under the threshold and splits a hot seller's partition when skewed.
    """
    return (
        items.select("order_id", "product_id", "price", "seller_id")
        .join(order_buyers(orders, customers), "order_id")
        .join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id")
        .select(
            "order_id",
            "product_id",
            "price",
            "customer_id",
            "customer_city",
            "customer_state",
            "seller_id",
            "seller_city",
            "seller_state",
        )
    )


ENRICH_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.product_id, i.price, c.customer_id, c.customer_city, c.customer_state,
       s.seller_id, s.seller_city, s.seller_state
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
"""


# --- customer_hourly_value ---------------------------------------------------


def _order_item_totals(items: DataFrame, value) -> DataFrame:
    """Per order: the sum of ``value`` over its items (null when all are null).

    Summing per order first shrinks the join input to one row per order, and
    the aggregate's shuffle on ``order_id`` is reused by the join on it.
    """
    return items.groupBy("order_id").agg(F.sum(value).alias("order_value"))


def customer_hourly_value(items: DataFrame, orders: DataFrame, window: str = "1 hour") -> DataFrame:
    """Price plus freight per buyer record and purchase hour, highest first.

    An item with a null price or freight adds nothing; an all-null group is
    null. Groups are per ``customer_id`` (not per person). Windows are
    epoch-aligned, half-open; null purchase times are dropped.
    """
    per_order = _order_item_totals(items, F.col("price") + F.col("freight_value"))
    w = hour_window("order_purchase_timestamp", window)
    return (
        per_order.join(
            orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id"
        )
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id", w.alias("w"))
        .agg(round2(F.sum("order_value")).alias("Total_Order_Value"))
        .select(
            "customer_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "Total_Order_Value",
        )
        .orderBy(F.desc("Total_Order_Value"), "customer_id", "window_start")
    )


CUSTOMER_HOURLY_VALUE_SQL = f"""
SELECT o.customer_id,
       {S.hour_start('o.order_purchase_timestamp')} AS window_start,
       {S.hour_start('o.order_purchase_timestamp')} + INTERVAL 1 HOUR AS window_end,
       {S.round2('sum(i.price + i.freight_value)')} AS Total_Order_Value
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""


# --- delivery_delay ----------------------------------------------------------


def delivery_days(
    delivered: str = "order_delivered_customer_date",
    estimated: str = "order_estimated_delivery_date",
):
    """UTC calendar date of the estimate minus that of the delivery, in days."""
    return utc_day_number(estimated) - utc_day_number(delivered)


def delivery_delay(orders: DataFrame, positive_is_late: bool = False) -> DataFrame:
    """Orders with both delivery dates, plus ``Delivery_delay`` and ``Is_Late``.

    ``Delivery_delay`` is estimate minus delivery in UTC calendar days, time of
    day ignored. By default ``Is_Late`` is 'Yes' when the delay is positive,
    which marks orders that arrived *before* the estimate; this is the flag
    the downstream table has always carried. ``positive_is_late=True`` flips
    the sign so that positive means late and 'Yes' means late.
    """
    days = delivery_days()
    if positive_is_late:
        days = -days
    return (
        orders.filter(
            F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .withColumn("Delivery_delay", days.cast("bigint"))
        .withColumn("Is_Late", F.when(F.col("Delivery_delay") > 0, "Yes").otherwise("No"))
    )


DELIVERY_DELAY_SQL = f"""
SELECT * EXCLUDE (d), d AS Delivery_delay, CASE WHEN d > 0 THEN 'Yes' ELSE 'No' END AS Is_Late
FROM (SELECT *, {S.utc_day('order_estimated_delivery_date')} - {S.utc_day('order_delivered_customer_date')} AS d
      FROM shop_orders
      WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
"""


# --- high_value_payments -----------------------------------------------------


def high_value_payments(payments: DataFrame, k: int = 10, excluded: str = "not_defined") -> DataFrame:
    """Payments holding the ``k`` highest distinct values of their type, ties kept.

    Dense rank per type, largest first, nulls after all values. The rank bound
    is a literal, so Spark inserts a per-partition group limit before the
    shuffle and the hot type never moves more than its top rows.
    """
    w = Window.partitionBy("payment_type").orderBy(F.col("payment_value").desc_nulls_last())
    return (
        payments.filter(F.col("payment_type").isNotNull() & (F.col("payment_type") != excluded))
        .select("order_id", "payment_type", "payment_value")
        .withColumn("rank", F.dense_rank().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
    )


HIGH_VALUE_PAYMENTS_SQL = """
SELECT * FROM (
  SELECT order_id, payment_type, payment_value,
         CAST(dense_rank() OVER (PARTITION BY payment_type ORDER BY payment_value DESC NULLS LAST) AS BIGINT) AS rank
  FROM order_payments
  WHERE payment_type IS NOT NULL AND payment_type <> 'not_defined')
WHERE rank <= 10
"""


# --- category_hourly_sales ---------------------------------------------------


def category_hourly_totals(
    items: DataFrame, products: DataFrame, orders: DataFrame, window: str = "1 hour"
) -> DataFrame:
    """Unsorted per-category, per-hour sums of item price (rounded to cents)."""
    per_order_product = items.groupBy("order_id", "product_id").agg(F.sum("price").alias("p"))
    w = hour_window("order_purchase_timestamp", window)
    return (
        per_order_product.join(
            orders.select("order_id", "order_purchase_timestamp").filter(
                F.col("order_purchase_timestamp").isNotNull()
            ),
            "order_id",
        )
        .join(
            products.select("product_id", "product_category_name").filter(
                F.col("product_category_name").isNotNull()
                & (F.col("product_category_name") != "NULL")
            ),
            "product_id",
        )
        .groupBy("product_category_name", w.alias("w"))
        .agg(round2(F.sum("p")).alias("Total_Selling_Value"))
        .select(
            "product_category_name",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "Total_Selling_Value",
        )
    )


def category_hourly_sales(
    items: DataFrame, products: DataFrame, orders: DataFrame, window: str = "1 hour"
) -> DataFrame:
    """Sum of item price per product category and purchase hour, by category.

    Freight is excluded; null and the text 'NULL' categories are dropped (the
    filter is pushed to the products scan). Items are summed per order and
    product before the joins, so repeated rows cost one row each.
    """
    return category_hourly_totals(items, products, orders, window).orderBy(
        "product_category_name", "window_start"
    )


CATEGORY_HOURLY_SALES_SQL = f"""
SELECT p.product_category_name,
       {S.hour_start('o.order_purchase_timestamp')} AS window_start,
       {S.hour_start('o.order_purchase_timestamp')} + INTERVAL 1 HOUR AS window_end,
       {S.round2('sum(i.price)')} AS Total_Selling_Value
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
  AND p.product_category_name IS NOT NULL AND p.product_category_name <> 'NULL'
GROUP BY 1, 2, 3
"""


# --- payment_discount --------------------------------------------------------


def payment_discount(
    payments: DataFrame, items: DataFrame, card_type: str = "credit_card", rate: float = 0.05
) -> DataFrame:
    """Every item paired with every payment of its order; card payments get ``rate`` off.

    The discounted price is rounded half up to cents; other types keep the
    price unrounded. A split payment repeats the item, so summing the result
    overstates revenue; that is the table's meaning.
    """
    factor = 1.0 - rate
    return (
        items.select("order_id", "price")
        .join(payments.select("order_id", "payment_type"), "order_id")
        .select(
            "order_id",
            "price",
            "payment_type",
            F.when(F.col("payment_type") == card_type, round2(F.col("price") * F.lit(factor)))
            .otherwise(F.col("price"))
            .alias("discount_price"),
        )
    )


PAYMENT_DISCOUNT_SQL = f"""
SELECT i.order_id, i.price, p.payment_type,
       CASE WHEN p.payment_type = 'credit_card' THEN {S.round2('i.price * 0.95::DOUBLE')}
            ELSE i.price END AS discount_price
FROM order_items i JOIN order_payments p ON i.order_id = p.order_id
"""


# --- dedupe_payments ---------------------------------------------------------


def dedupe_payments(payments: DataFrame) -> DataFrame:
    """One payment per (order_id, payment_sequential), the smallest non-null value.

    A single hash aggregate with map-side combine; ``count`` is the number of
    rows per key and value after dedup, which is always 1.
    """
    return (
        payments.groupBy("order_id", "payment_sequential")
        .agg(F.min("payment_value").alias("payment_value"))
        .withColumn("count", F.lit(1).cast("bigint"))
    )


DEDUPE_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, min(payment_value) AS payment_value, CAST(1 AS BIGINT) AS count
FROM order_payments GROUP BY 1, 2
"""


def dedupe_payments_whole_row(payments: DataFrame) -> DataFrame:
    """Payments with exact repeated rows removed; conflicting amounts all stay."""
    return payments.distinct()


DEDUPE_PAYMENTS_WHOLE_ROW_SQL = "SELECT DISTINCT * FROM order_payments"


# --- fill_product_defaults ---------------------------------------------------


def fill_product_defaults(products: DataFrame, weight_g: int = 100, length_cm: int = 20) -> DataFrame:
    """Null weight becomes ``weight_g`` and null length ``length_cm``; zero stays."""
    return products.withColumns(
        {
            "product_weight_g": F.coalesce("product_weight_g", F.lit(weight_g)).cast("int"),
            "product_length_cm": F.coalesce("product_length_cm", F.lit(length_cm)).cast("int"),
        }
    ).select(*PRODUCT_COLUMNS)


FILL_PRODUCT_DEFAULTS_SQL = """
SELECT product_id, product_category_name, product_name_length, product_description_length,
       product_photos_qty, coalesce(product_weight_g, 100) AS product_weight_g,
       coalesce(product_length_cm, 20) AS product_length_cm, product_height_cm, product_width_cm
FROM products
"""
