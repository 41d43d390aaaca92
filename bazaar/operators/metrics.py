"""Business metrics over cleaned input.

Payment totals and top transactions read whole-row-distinct payments; order
metrics read the orders kept by ``filter_orders``; items are taken once per
``(order_id, order_item_id)`` where a metric says so. Aggregations reduce
items to one row per order (or per seller and order) before any join, so the
joins move per-order aggregates rather than raw item rows, and hot sellers or
buyers are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import seconds_between, utc_date, utc_day_number
from bazaar.operators import rules
from bazaar.operators import sqltext as S
from bazaar.operators.reports import distinct_items, distinct_items_by_order
from bazaar.operators.sequences import previous_within, sessionize

PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]


def _safe_div(num, den):
    return F.when(den != 0, num / den)


# --- payments ----------------------------------------------------------------


def payment_totals_by_type(payments: DataFrame) -> DataFrame:
    """Number and total amount of whole-row-distinct payments per type."""
    return (
        rules.dedupe_payments_whole_row(payments)
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("total_value"))
    )


PAYMENT_TOTALS_BY_TYPE_SQL = """
SELECT payment_type, count(*) AS n_payments, sum(payment_value) AS total_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1
"""


def top_transactions_overall(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct payments with a fixed tie order.

    The ``k``-th largest distinct amount is found first from one column
    (deduplicated map-side, then a per-partition top-k), so only payments at
    or above it (a filter pushed into the scan) are deduplicated and ordered:
    at least ``k`` distinct rows reach that amount, and no row of the answer
    is below it. The rank is numbered over the ``k`` survivors only.
    """
    order = [
        F.col("payment_value").desc(),
        F.col("order_id").asc(),
        F.col("payment_sequential").asc(),
        F.col("payment_type").asc_nulls_last(),
        F.col("payment_installments").asc(),
    ]
    valued = payments.filter(F.col("payment_value").isNotNull())
    floor = (
        valued.select("payment_value").distinct().orderBy(F.desc("payment_value")).limit(k)
        .agg(F.min("payment_value")).first()[0]
    )
    if floor is not None:
        valued = valued.filter(F.col("payment_value") >= F.lit(floor))
    top = rules.dedupe_payments_whole_row(valued).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *PAYMENT_COLUMNS
    )


TOP_TRANSACTIONS_OVERALL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_value DESC, order_id, payment_sequential,
                                  payment_type NULLS LAST, payment_installments) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT * FROM order_payments WHERE payment_value IS NOT NULL)
QUALIFY rank <= 10
"""


# --- delivery ----------------------------------------------------------------


def _days_late():
    return utc_day_number("order_delivered_customer_date") - utc_day_number("order_estimated_delivery_date")


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).withColumn("days_late", _days_late())


def _delay_aggs():
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("days_late").alias("avg_days_late"),
        F.avg(F.when(F.col("days_late") > 0, 1.0).otherwise(0.0)).alias("late_share"),
    ]


def average_delivery_delay(orders: DataFrame) -> DataFrame:
    """Mean days late and late share over orders with both delivery dates; positive is late."""
    return _delivered(orders).agg(*_delay_aggs())


AVERAGE_DELIVERY_DELAY_SQL = f"""
SELECT count(*) AS n_orders, avg(d) AS avg_days_late, avg(CASE WHEN d > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT {S.utc_day('order_delivered_customer_date')} - {S.utc_day('order_estimated_delivery_date')} AS d
      FROM shop_orders
      WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
"""


def average_delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``average_delivery_delay`` per buyer state (as written, null a group)."""
    return (
        _delivered(orders)
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(*_delay_aggs())
    )


AVERAGE_DELIVERY_DELAY_BY_STATE_SQL = f"""
SELECT c.customer_state, count(*) AS n_orders, avg(d) AS avg_days_late,
       avg(CASE WHEN d > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT customer_id,
             {S.utc_day('order_delivered_customer_date')} - {S.utc_day('order_estimated_delivery_date')} AS d
      FROM shop_orders
      WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) o
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1
"""


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Hours from purchase to approval, carrier hand-over and delivery, per live order."""
    p = "order_purchase_timestamp"
    return rules.filter_orders(orders).select(
        "order_id",
        "order_status",
        (seconds_between("order_approved_at", p) / 3600.0).alias("hours_to_approval"),
        (seconds_between("order_delivered_carrier_date", p) / 3600.0).alias("hours_to_carrier"),
        (seconds_between("order_delivered_customer_date", p) / 3600.0).alias("hours_to_delivery"),
    )


ORDER_FULFILMENT_TIMES_SQL = f"""
SELECT order_id, order_status,
       (epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600.0 AS hours_to_approval,
       (epoch(order_delivered_carrier_date) - epoch(order_purchase_timestamp)) / 3600.0 AS hours_to_carrier,
       (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 3600.0 AS hours_to_delivery
FROM shop_orders WHERE order_status IN {S.LIVE}
"""


# --- per-order values --------------------------------------------------------


def _order_values(items: DataFrame) -> DataFrame:
    """Per order: distinct item count, value (price + freight, nulls add nothing), sales, freight."""
    return (
        distinct_items_by_order(items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0.0)).alias("order_value"),
            F.sum("price").alias("sales"),
            F.sum("freight_value").alias("freight"),
        )
    )


def average_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean items-plus-freight value of live orders that have items."""
    return (
        rules.filter_orders(orders)
        .select("order_id")
        .join(_order_values(items), "order_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("order_value").alias("avg_order_value"))
    )


AVERAGE_ORDER_VALUE_SQL = f"""
WITH v AS (SELECT order_id, coalesce(sum(price + freight_value), 0.0) AS val
           FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1)
SELECT count(*) AS n_orders, avg(val) AS avg_order_value
FROM shop_orders o JOIN v ON o.order_id = v.order_id WHERE o.order_status IN {S.LIVE}
"""


def _live_person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return rules.filter_orders(orders).select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    )


def customer_lifetime_value(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: live orders, historical items-plus-freight spend, first and last purchase."""
    return (
        _live_person_orders(orders, customers)
        .join(_order_values(items).select("order_id", "order_value"), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.countDistinct("order_id").alias("n_orders"),
            F.coalesce(F.sum("order_value"), F.lit(0.0)).alias("lifetime_value"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH v AS (SELECT order_id, coalesce(sum(price + freight_value), 0.0) AS val
           FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1)
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n_orders, coalesce(sum(v.val), 0.0) AS lifetime_value,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN v ON o.order_id = v.order_id
WHERE o.order_status IN {S.LIVE}
GROUP BY 1
"""


def daily_sales_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Live orders, items, sales and freight per UTC purchase date."""
    return (
        rules.filter_orders(orders)
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", utc_date("order_purchase_timestamp").alias("purchase_date"))
        .join(_order_values(items), "order_id", "left")
        .groupBy("purchase_date")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
            F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
            F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"),
        )
    )


DAILY_SALES_TREND_SQL = f"""
WITH i AS (SELECT order_id, count(*) AS n, sum(price) AS s, sum(freight_value) AS f
           FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1)
SELECT {S.utc_date('o.order_purchase_timestamp')} AS purchase_date, count(*) AS n_orders,
       CAST(coalesce(sum(i.n), 0) AS BIGINT) AS n_items, coalesce(sum(i.s), 0.0) AS sales,
       coalesce(sum(i.f), 0.0) AS freight
FROM shop_orders o LEFT JOIN i ON o.order_id = i.order_id
WHERE o.order_status IN {S.LIVE} AND o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Live orders per number of distinct items (0 included)."""
    sizes = items.groupBy("order_id").agg(F.countDistinct("order_item_id").alias("n"))
    return (
        rules.filter_orders(orders)
        .select("order_id")
        .join(sizes, "order_id", "left")
        .select(F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("basket_size"))
        .groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT CAST(coalesce(n, 0) AS INTEGER) AS basket_size, count(*) AS n_orders
FROM shop_orders o LEFT JOIN (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_items GROUP BY 1) i
  ON o.order_id = i.order_id
WHERE o.order_status IN {S.LIVE}
GROUP BY 1
"""


def seller_scorecard(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller on live orders: orders, items, revenue, freight and punctuality.

    Items are first reduced to one row per (seller, order), so the per-seller
    aggregate needs no distinct counts and a hot seller is split across tasks.
    """
    live = rules.filter_orders(orders).select(
        "order_id",
        (
            F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        ).alias("delivered"),
        (_days_late() > 0).alias("late"),
    )
    per_order = (
        distinct_items_by_order(items)
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
        .join(live, "order_id")
    )
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        F.count_if(F.col("delivered")).cast("bigint").alias("n_delivered"),
        _safe_div(
            F.count_if(F.col("delivered") & F.col("late")).cast("double"),
            F.count_if(F.col("delivered")).cast("double"),
        ).alias("late_share"),
    )


SELLER_SCORECARD_SQL = f"""
WITH o AS (
  SELECT order_id,
         order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AS delivered,
         {S.utc_day('order_delivered_customer_date')} > {S.utc_day('order_estimated_delivery_date')} AS late
  FROM shop_orders WHERE order_status IN {S.LIVE}),
i AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
SELECT i.seller_id, count(DISTINCT i.order_id) AS n_orders, count(*) AS n_items, sum(price) AS revenue,
       sum(freight_value) AS freight,
       count(DISTINCT CASE WHEN delivered THEN i.order_id END) AS n_delivered,
       CAST(count(DISTINCT CASE WHEN delivered AND late THEN i.order_id END) AS DOUBLE)
         / nullif(count(DISTINCT CASE WHEN delivered THEN i.order_id END), 0) AS late_share
FROM i JOIN o ON i.order_id = o.order_id
GROUP BY 1
"""


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight's share of what buyers pay, per product category."""
    priced = distinct_items(items).filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_product = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("p"), F.sum("freight_value").alias("f")
    )
    return (
        per_product.join(_named_categories(products), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.sum("n").cast("bigint").alias("n_items"),
            F.sum("p").alias("total_price"),
            F.sum("f").alias("total_freight"),
        )
        .withColumn(
            "freight_share",
            _safe_div(F.col("total_freight"), F.col("total_price") + F.col("total_freight")),
        )
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = """
SELECT p.product_category_name, count(*) AS n_items, sum(price) AS total_price, sum(freight_value) AS total_freight,
       sum(freight_value) / nullif(sum(price) + sum(freight_value), 0) AS freight_share
FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i
JOIN products p ON i.product_id = p.product_id
WHERE price IS NOT NULL AND freight_value IS NOT NULL
  AND p.product_category_name IS NOT NULL AND p.product_category_name <> 'NULL'
GROUP BY 1
"""


def _named_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_category_name").filter(
        F.col("product_category_name").isNotNull() & (F.col("product_category_name") != "NULL")
    )


def category_price_outliers(items: DataFrame, products: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Items priced above their category's upper fence Q3 + whisker * (Q3 - Q1).

    Quartiles are exact with linear interpolation (``percentile``); its
    buffer holds one counter per distinct price of a category, and the fence
    table has one row per category, which adaptive execution broadcasts.
    """
    priced = (
        distinct_items(items)
        .filter(F.col("price").isNotNull())
        .select("order_id", "order_item_id", "product_id", "price")
        .join(_named_categories(products), "product_id")
    )
    fences = (
        priced.groupBy("product_category_name")
        .agg(F.percentile("price", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
        .select(
            "product_category_name",
            (F.col("q")[1] + F.lit(whisker) * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"),
        )
    )
    return (
        priced.join(fences, "product_category_name")
        .filter(F.col("price") > F.col("upper_fence"))
        .select("order_id", "order_item_id", "product_id", "product_category_name", "price", "upper_fence")
    )


CATEGORY_PRICE_OUTLIERS_SQL = """
WITH i AS (
  SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.price
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i
  JOIN products p ON i.product_id = p.product_id
  WHERE i.price IS NOT NULL AND p.product_category_name IS NOT NULL AND p.product_category_name <> 'NULL'),
f AS (
  SELECT product_category_name,
         quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS upper_fence
  FROM i GROUP BY 1)
SELECT i.*, f.upper_fence FROM i JOIN f USING (product_category_name) WHERE i.price > f.upper_fence
"""


def top_sellers_per_state(items: DataFrame, orders: DataFrame, sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the highest live item revenue per seller state, ties kept."""
    live = rules.filter_orders(orders).select("order_id").distinct()
    revenue = (
        distinct_items_by_order(items)
        .join(live, "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc_nulls_last())
    return (
        revenue.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .withColumn("rank", F.dense_rank().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("seller_state", "seller_id", "revenue", "rank")
    )


TOP_SELLERS_PER_STATE_SQL = f"""
WITH r AS (
  SELECT seller_id, sum(price) AS revenue
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status IN {S.LIVE})
  GROUP BY 1)
SELECT * FROM (
  SELECT s.seller_state, r.seller_id, r.revenue,
         CAST(dense_rank() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC NULLS LAST) AS BIGINT) AS rank
  FROM r JOIN sellers s ON r.seller_id = s.seller_id)
WHERE rank <= 3
"""


def regional_sales(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items and item value per (buyer state, seller state) of the enriched items.

    Items are first summed per (order, seller), so the joins to buyers and
    sellers move one row per pair instead of one per item; the counts and
    sums are the same as over the enriched item rows.
    """
    pairs = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_p")
    )
    return (
        pairs.join(rules.order_buyers(orders, customers).select("order_id", "customer_state"), "order_id")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("customer_state", "seller_state")
        .agg(F.sum("_n").alias("n_items"), F.sum("_p").alias("total_price"))
    )


REGIONAL_SALES_SQL = f"""
SELECT customer_state, seller_state, count(*) AS n_items, sum(price) AS total_price
FROM ({rules.ENRICH_ORDER_ITEMS_SQL}) GROUP BY 1, 2
"""


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons of each first-purchase month still buying in each later month."""
    months = (
        _live_person_orders(orders, customers)
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .select(
            "customer_unique_id",
            F.trunc(utc_date("order_purchase_timestamp"), "month").alias("month"),
        )
        .distinct()
    )
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(first, "customer_unique_id").withColumn(
        "month_offset",
        (
            (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
        ).cast("int"),
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "n_customers", "cohort_size")
    )


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH m AS (
  SELECT DISTINCT c.customer_unique_id AS p,
         date_trunc('month', {S.utc_date('o.order_purchase_timestamp')}) AS month
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IN {S.LIVE} AND o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT p, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(*) AS n_customers, s.cohort_size
FROM m JOIN f USING (p) JOIN s USING (cohort_month)
GROUP BY f.cohort_month, m.month, s.cohort_size
"""


# --- sequences per person ----------------------------------------------------


def rapid_repeat_purchases(orders: DataFrame, customers: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """Live orders placed at most ``gap_seconds`` after the same person's previous order."""
    base = _live_person_orders(orders, customers).filter(F.col("order_purchase_timestamp").isNotNull())
    return repeat_purchases(base, gap_seconds)


def repeat_purchases(person_orders: DataFrame, gap_seconds: float = 3600.0) -> DataFrame:
    """Rows of ``(order_id, customer_unique_id, order_purchase_timestamp)`` following
    the person's previous order within ``gap_seconds``."""
    prev = previous_within(
        person_orders.select("order_id", "customer_unique_id", "order_purchase_timestamp"),
        "customer_unique_id",
        "order_purchase_timestamp",
        "order_id",
        gap_seconds,
    )
    return prev.filter(F.col("_prev_ts").isNotNull()).select(
        "order_id",
        "customer_unique_id",
        "order_purchase_timestamp",
        F.col("_prev_tie").alias("previous_order_id"),
        F.col("_prev_ts").alias("previous_purchase"),
        seconds_between("order_purchase_timestamp", "_prev_ts").alias("gap_seconds"),
    )


RAPID_REPEAT_PURCHASES_SQL = f"""
SELECT * FROM (
  SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp,
         lag(o.order_id) OVER w AS previous_order_id, lag(o.order_purchase_timestamp) OVER w AS previous_purchase,
         (epoch_us(o.order_purchase_timestamp) - epoch_us(lag(o.order_purchase_timestamp) OVER w)) / 1e6 AS gap_seconds
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IN {S.LIVE} AND o.order_purchase_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id))
WHERE gap_seconds <= 3600
"""


def customer_purchase_sessions(orders: DataFrame, customers: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Each person's live purchases grouped into sessions split by pauses over ``gap_seconds``."""
    base = _live_person_orders(orders, customers).filter(F.col("order_purchase_timestamp").isNotNull())
    return (
        sessionize(base, "customer_unique_id", "order_purchase_timestamp", "order_id", gap_seconds)
        .groupBy("customer_unique_id", "session_start")
        .agg(F.max("order_purchase_timestamp").alias("session_end"), F.count(F.lit(1)).alias("n_orders"))
    )


CUSTOMER_PURCHASE_SESSIONS_SQL = f"""
WITH o AS (
  SELECT c.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp AS t
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_status IN {S.LIVE} AND o.order_purchase_timestamp IS NOT NULL),
f AS (
  SELECT *, CASE WHEN epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY p ORDER BY t, order_id)) <= 1800000000
                 THEN 0 ELSE 1 END AS s
  FROM o),
g AS (SELECT *, sum(s) OVER (PARTITION BY p ORDER BY t, order_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT p AS customer_unique_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_orders
FROM g GROUP BY p, sid
"""


# --- rankings ----------------------------------------------------------------


def top_categories(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best categories per purchase hour by rounded sales, ties kept."""
    hourly = rules.category_hourly_totals(items, products, rules.filter_orders(orders))
    w = Window.partitionBy("window_start").orderBy(F.col("Total_Selling_Value").desc_nulls_last())
    return (
        hourly.withColumn("rank", F.dense_rank().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select("window_start", "window_end", "product_category_name", "Total_Selling_Value", "rank")
    )


TOP_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end, product_category_name, Total_Selling_Value,
         CAST(dense_rank() OVER (PARTITION BY window_start ORDER BY Total_Selling_Value DESC NULLS LAST) AS BIGINT)
           AS rank
  FROM ({rules.CATEGORY_HOURLY_SALES_SQL.replace('JOIN shop_orders o', f'JOIN (SELECT * FROM shop_orders WHERE order_status IN {S.LIVE}) o')}))
WHERE rank <= 5
"""


def fraud_alerts(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order flagged as a high-value payment or a rapid repeat purchase."""
    hv = rules.high_value_payments(payments).groupBy("order_id").agg(F.min("rank").alias("best_rank"))
    rr = rapid_repeat_purchases(orders, customers).groupBy("order_id").agg(F.min("gap_seconds").alias("gap_seconds"))
    return (
        hv.withColumn("_hv", F.lit(True))
        .join(rr.withColumn("_rr", F.lit(True)), "order_id", "full")
        .select(
            "order_id",
            F.coalesce(F.col("_hv"), F.lit(False)).alias("high_value"),
            "best_rank",
            F.coalesce(F.col("_rr"), F.lit(False)).alias("rapid_repeat"),
            "gap_seconds",
        )
    )


FRAUD_ALERTS_SQL = f"""
WITH hv AS (SELECT order_id, min(rank) AS best_rank FROM ({rules.HIGH_VALUE_PAYMENTS_SQL}) GROUP BY 1),
rr AS (SELECT order_id, min(gap_seconds) AS gap_seconds FROM ({RAPID_REPEAT_PURCHASES_SQL}) GROUP BY 1)
SELECT coalesce(hv.order_id, rr.order_id) AS order_id, hv.order_id IS NOT NULL AS high_value, hv.best_rank,
       rr.order_id IS NOT NULL AS rapid_repeat, rr.gap_seconds
FROM hv FULL OUTER JOIN rr ON hv.order_id = rr.order_id
"""


# --- lifecycle and payment profiles ------------------------------------------


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per UTC purchase month: orders placed and how many reached approval, the carrier and the buyer.

    Reaching a milestone means its date is present, whatever the status says.
    """
    month = F.trunc(utc_date("order_purchase_timestamp"), "month")
    return (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month.alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count("order_approved_at").alias("n_approved"),
            F.count("order_delivered_carrier_date").alias("n_shipped"),
            F.count("order_delivered_customer_date").alias("n_delivered"),
        )
        .withColumn("delivered_share", F.col("n_delivered") / F.col("n_orders"))
    )


ORDER_STATUS_FUNNEL_SQL = f"""
SELECT CAST(date_trunc('month', {S.utc_date('order_purchase_timestamp')}) AS DATE) AS purchase_month,
       count(*) AS n_orders, count(order_approved_at) AS n_approved,
       count(order_delivered_carrier_date) AS n_shipped, count(order_delivered_customer_date) AS n_delivered,
       count(order_delivered_customer_date) / count(*) AS delivered_share
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""


def payment_installment_profile(payments: DataFrame) -> DataFrame:
    """Per payment type and installment count: payments, total and mean amount (exact repeats once)."""
    return (
        rules.dedupe_payments_whole_row(payments)
        .groupBy("payment_type", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.sum("payment_value").alias("total_value"),
            F.avg("payment_value").alias("avg_value"),
        )
    )


PAYMENT_INSTALLMENT_PROFILE_SQL = """
SELECT payment_type, payment_installments, count(*) AS n_payments, sum(payment_value) AS total_value,
       avg(payment_value) AS avg_value
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2
"""
