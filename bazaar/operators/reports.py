"""Data-quality reports and audits.

Counts and listings a team reads before trusting the business rules: status
and type counts, repeated payments, missing product measures, orphan items,
payment reconciliation, impossible milestones, landing-file accounting and
city spellings. Each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.money import round2
from bazaar.functions.text import city_key
from bazaar.operators import rules
from bazaar.operators import sqltext as S


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Rows of ``filter_orders`` per status."""
    return rules.filter_orders(orders).groupBy("order_status").count()


ORDER_STATUS_COUNTS_SQL = f"""
SELECT order_status, count(*) AS count FROM shop_orders WHERE order_status IN {S.LIVE} GROUP BY 1
"""


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per type, null and 'not_defined' included, before cleaning."""
    return payments.groupBy("payment_type").count()


PAYMENT_TYPE_COUNTS_SQL = "SELECT payment_type, count(*) AS count FROM order_payments GROUP BY 1"


def payment_duplicate_audit(payments: DataFrame) -> DataFrame:
    """Rows per (order, sequence, amount), every group listed."""
    return payments.groupBy("order_id", "payment_sequential", "payment_value").count()


PAYMENT_DUPLICATE_AUDIT_SQL = """
SELECT order_id, payment_sequential, payment_value, count(*) AS count FROM order_payments GROUP BY 1, 2, 3
"""


def product_null_audit(
    products: DataFrame, columns: tuple[str, ...] = ("product_weight_g", "product_length_cm")
) -> DataFrame:
    """Products with a null in each checked column, tagged with the column name."""
    parts = [
        products.filter(F.col(c).isNull()).select(F.lit(c).alias("null_column"), *rules.PRODUCT_COLUMNS)
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRODUCT_NULL_AUDIT_SQL = """
SELECT 'product_weight_g' AS null_column, * FROM products WHERE product_weight_g IS NULL
UNION ALL
SELECT 'product_length_cm' AS null_column, * FROM products WHERE product_length_cm IS NULL
"""


def cleaned_product_count(products: DataFrame) -> DataFrame:
    """Rows written by ``fill_product_defaults`` and how many weights and lengths it filled."""
    return products.agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(F.col("product_weight_g").isNull()).cast("bigint").alias("n_weight_filled"),
        F.count_if(F.col("product_length_cm").isNull()).cast("bigint").alias("n_length_filled"),
    )


CLEANED_PRODUCT_COUNT_SQL = """
SELECT count(*) AS n_products,
       count(*) FILTER (WHERE product_weight_g IS NULL) AS n_weight_filled,
       count(*) FILTER (WHERE product_length_cm IS NULL) AS n_length_filled
FROM products
"""


def _key_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def orphan_item_audit(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Items whose order, product or seller is missing from its table.

    Three left joins against the distinct keys of each table; a hot seller's
    partition is split by adaptive skew handling.
    """
    return (
        items.select("order_id", "order_item_id", "product_id", "seller_id")
        .join(_key_flag(orders, "order_id", "_o"), "order_id", "left")
        .join(_key_flag(products, "product_id", "_p"), "product_id", "left")
        .join(_key_flag(sellers, "seller_id", "_s"), "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            F.col("_o").isNull().alias("missing_order"),
            F.col("_p").isNull().alias("missing_product"),
            F.col("_s").isNull().alias("missing_seller"),
        )
        .filter("missing_order OR missing_product OR missing_seller")
    )


ORPHAN_ITEM_AUDIT_SQL = """
SELECT * FROM (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
         i.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS missing_order,
         i.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AS missing_product,
         i.seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) AS missing_seller
  FROM order_items i)
WHERE missing_order OR missing_product OR missing_seller
"""


def distinct_items(items: DataFrame) -> DataFrame:
    """One item per (order_id, order_item_id); rows equal in that key are copies."""
    return items.dropDuplicates(["order_id", "order_item_id"])


def distinct_items_by_order(items: DataFrame) -> DataFrame:
    """``distinct_items`` laid out by ``order_id``, for aggregates per order.

    Copies share their order, so one shuffle on ``order_id`` serves both the
    deduplication and a following per-order aggregate or join; deduplicating
    on both keys first would shuffle the items twice.
    """
    return items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order paid against its items plus freight.

    Both sides are reduced to one row per order before a full outer join, so
    the join moves two small per-order aggregates, never the raw rows.
    """
    item_totals = (
        distinct_items_by_order(items)
        .groupBy("order_id")
        .agg(round2(F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0.0))).alias("items_total"))
    )
    paid = (
        payments.distinct()
        .groupBy("order_id")
        .agg(round2(F.coalesce(F.sum("payment_value"), F.lit(0.0))).alias("paid_total"))
    )
    diff = round2(F.col("paid_total") - F.col("items_total"))
    return (
        item_totals.join(paid, "order_id", "full")
        .withColumn("difference", diff)
        .withColumn(
            "status",
            F.when(F.col("items_total").isNull(), "no_items")
            .when(F.col("paid_total").isNull(), "unpaid")
            .when(F.abs(F.col("difference")) < 0.005, "match")
            .otherwise("mismatch"),
        )
        .select("order_id", "items_total", "paid_total", "difference", "status")
    )


PAYMENT_RECONCILIATION_SQL = f"""
WITH it AS (
  SELECT order_id, {S.round2('coalesce(sum(price + freight_value), 0.0)')} AS items_total
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1),
pd AS (
  SELECT order_id, {S.round2('coalesce(sum(payment_value), 0.0)')} AS paid_total
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
j AS (
  SELECT coalesce(it.order_id, pd.order_id) AS order_id, items_total, paid_total,
         {S.round2('paid_total - items_total')} AS difference
  FROM it FULL OUTER JOIN pd ON it.order_id = pd.order_id)
SELECT *, CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'unpaid'
               WHEN abs(difference) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM j
"""


def order_milestone_violations(orders: DataFrame) -> DataFrame:
    """One row per order and broken milestone check.

    A comparison with a null side is not broken. Checks are evaluated as one
    array per row and exploded, so the table is scanned once.
    """
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    c, d = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    checks = [
        ("approved_before_purchase", a < p),
        ("carrier_before_approval", c < a),
        ("delivered_before_purchase", d < p),
        ("delivered_without_date", (F.lower(F.trim(F.col("order_status"))) == "delivered") & d.isNull()),
        ("missing_purchase_time", p.isNull()),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        orders.select("order_id", "order_status", F.explode(flags).alias("check"))
        .filter(F.col("check").isNotNull())
    )


ORDER_MILESTONE_VIOLATIONS_SQL = """
SELECT order_id, order_status, 'approved_before_purchase' AS "check" FROM shop_orders
  WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, order_status, 'carrier_before_approval' FROM shop_orders
  WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, order_status, 'delivered_before_purchase' FROM shop_orders
  WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL SELECT order_id, order_status, 'delivered_without_date' FROM shop_orders
  WHERE lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, order_status, 'missing_purchase_time' FROM shop_orders
  WHERE order_purchase_timestamp IS NULL
"""


def city_name_normalize(customers: DataFrame) -> DataFrame:
    """Buyer city spellings grouped by an accent-, case- and blank-insensitive key."""
    return (
        customers.filter(F.col("customer_city").isNotNull())
        .select(
            city_key(F.col("customer_city")).alias("city_key"),
            F.upper(F.trim(F.col("customer_state"))).alias("state_key"),
            "customer_city",
        )
        .groupBy("city_key", "state_key")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.countDistinct("customer_city").alias("n_spellings"),
        )
    )


CITY_NAME_NORMALIZE_SQL = r"""
SELECT trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')) AS city_key,
       upper(trim(customer_state)) AS state_key,
       count(*) AS n_customers, count(DISTINCT customer_city) AS n_spellings
FROM customers WHERE customer_city IS NOT NULL
GROUP BY 1, 2
"""
