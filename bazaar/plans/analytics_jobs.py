"""Jobs for segmentation, sketches, itemsets and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import itemsets, models, order_features, segments, sketches
from bazaar.sources.files import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def customer_rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend scores per person."""
    return segments.customer_rfm_segments(*_t(spark, root, "shop_orders", "order_items", "customers"))


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """k-means segments of persons."""
    return segments.customer_kmeans_segments(*_t(spark, root, "shop_orders", "order_items", "customers"))


def approx_daily_unique_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per day."""
    return sketches.approx_daily_unique_buyers(*_t(spark, root, "shop_orders", "customers"))


def approx_category_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated price quantiles per category."""
    return sketches.approx_category_price_quantiles(*_t(spark, root, "order_items", "products"))


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with at least one percent of items."""
    return sketches.approx_top_sellers(*_t(spark, root, "order_items"))


def product_co_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together."""
    return itemsets.product_co_purchases(*_t(spark, root, "shop_orders", "order_items"))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """All frequent product sets."""
    return itemsets.frequent_itemsets(*_t(spark, root, "shop_orders", "order_items"))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Late-delivery probability per order."""
    return models.late_delivery_model(
        *_t(spark, root, "shop_orders", "order_items", "customers", "sellers", "products")
    )


def category_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-hour and next-day category sales forecasts."""
    return models.category_sales_forecast(*_t(spark, root, "shop_orders", "order_items", "products"))


def payment_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score per payment."""
    return models.payment_anomaly_scores(*_t(spark, root, "order_payments", "order_items"))


def order_training_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each order when it was placed, and whether it came late."""
    return order_features.order_training_features(*_t(spark, root, "shop_orders", "order_items", "customers"))
