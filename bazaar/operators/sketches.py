"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

* Distinct buyers use HyperLogLog++ (``approx_count_distinct``): a few KB of
  registers per group whatever the group's size.
* Price quantiles use Greenwald-Khanna summaries (``percentile_approx``).
* Heavy-hitter sellers use a frequent-items sketch (``approx_top_k``): a
  bounded number of counters per task, merged across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import utc_date
from bazaar.operators import metrics
from bazaar.operators.reports import distinct_items


def approx_daily_unique_buyers(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying per UTC day on live orders."""
    return (
        metrics._live_person_orders(orders, customers)
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(utc_date("order_purchase_timestamp").alias("purchase_date"))
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers"))
    )


def approx_category_price_quantiles(
    items: DataFrame, products: DataFrame, accuracy: int = 20000
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of item price per category."""
    priced = (
        distinct_items(items)
        .filter(F.col("price").isNotNull())
        .select("product_id", "price")
        .join(metrics._named_categories(products), "product_id")
    )
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        priced.groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("n_items"), q.alias("q"))
        .select(
            "product_category_name",
            "n_items",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


APPROX_CATEGORY_PRICE_QUANTILES_EXACT_SQL = """
WITH i AS (
  SELECT p.product_category_name AS c, i.price
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) i
  JOIN products p ON i.product_id = p.product_id
  WHERE i.price IS NOT NULL AND p.product_category_name IS NOT NULL AND p.product_category_name <> 'NULL'),
r AS (SELECT c, price, row_number() OVER (PARTITION BY c ORDER BY price) AS k, count(*) OVER (PARTITION BY c) AS n FROM i)
SELECT c AS product_category_name, any_value(n) AS n_items,
       min(price) FILTER (WHERE k >= 0.5 * n) AS p50,
       min(price) FILTER (WHERE k >= 0.9 * n) AS p90,
       min(price) FILTER (WHERE k >= 0.99 * n) AS p99
FROM r GROUP BY c
"""


def approx_top_sellers(items: DataFrame, share: float = 0.01, tracked: int = 20000) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows, with estimated counts.

    One pass keeps at most ``tracked`` counters. An estimate is off by at most
    about 3.5 / ``tracked`` of all rows, and a seller is reported when its estimate reaches the
    share less that bound, so every true heavy hitter is found and none far
    below the share is. Null sellers are not candidates but count as rows.
    """
    top = F.expr(f"approx_top_k(seller_id, {math.ceil(2 / share)}, {tracked})").alias("top")
    found = items.agg(F.count(F.lit(1)).alias("n"), top).select("n", F.inline("top"))
    rows = found.select(
        F.col("item").alias("seller_id"), F.col("count").cast("double").alias("approx_items"),
        (F.col("count") / F.col("n")).alias("approx_share"),
    )
    return rows.filter(F.col("seller_id").isNotNull() & (F.col("approx_share") >= share - 3.5 / tracked))
