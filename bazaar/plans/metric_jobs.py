"""Jobs for the business metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import assortment, dashboards, metrics
from bazaar.sources.files import read_table
from bazaar.sources.tables import ensure_database, replace_sorted


def _written(df: DataFrame, database: str | None, table: str, key: str) -> DataFrame:
    """Write ``df`` as ``database.table`` (replacing it) when a database is given; return ``df``."""
    if database is not None:
        ensure_database(df.sparkSession, database)
        replace_sorted(df, f"`{database}`.`{table}`", key)
    return df


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def payment_totals_by_type(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Payments and amount per type, exact repeats removed; written to ``total_payment_by_type``."""
    df = metrics.payment_totals_by_type(*_t(spark, root, "order_payments"))
    return _written(df, database, "total_payment_by_type", "payment_type")


def top_transactions_overall(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The ten largest payments; written to ``overall_top_transactions``."""
    df = metrics.top_transactions_overall(*_t(spark, root, "order_payments"))
    return _written(df, database, "overall_top_transactions", "rank")


def average_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Mean days late and late share."""
    return metrics.average_delivery_delay(*_t(spark, root, "shop_orders"))


def average_delivery_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean days late and late share per buyer state."""
    return metrics.average_delivery_delay_by_state(*_t(spark, root, "shop_orders", "customers"))


def order_fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours to approval, carrier and delivery per live order."""
    return metrics.order_fulfilment_times(*_t(spark, root, "shop_orders"))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean live order value."""
    return metrics.average_order_value(*_t(spark, root, "shop_orders", "order_items"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Spend, orders and purchase span per person."""
    return metrics.customer_lifetime_value(*_t(spark, root, "shop_orders", "order_items", "customers"))


def daily_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily live orders, items, sales and freight."""
    return metrics.daily_sales_trend(*_t(spark, root, "shop_orders", "order_items"))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per basket size."""
    return metrics.basket_size_distribution(*_t(spark, root, "shop_orders", "order_items"))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-seller volume, revenue and punctuality."""
    return metrics.seller_scorecard(*_t(spark, root, "order_items", "shop_orders"))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Freight share per category."""
    return metrics.freight_share_by_category(*_t(spark, root, "order_items", "products"))


def category_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Items above their category's interquartile fence."""
    return metrics.category_price_outliers(*_t(spark, root, "order_items", "products"))


def top_sellers_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Three best sellers per state."""
    return metrics.top_sellers_per_state(*_t(spark, root, "order_items", "shop_orders", "sellers"))


def regional_sales(spark: SparkSession, root: str) -> DataFrame:
    """Items and value per buyer and seller state."""
    return metrics.regional_sales(*_t(spark, root, "order_items", "shop_orders", "customers", "sellers"))


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and their later months."""
    return metrics.monthly_cohort_retention(*_t(spark, root, "shop_orders", "customers"))


def rapid_repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases within an hour of the person's previous one."""
    return metrics.rapid_repeat_purchases(*_t(spark, root, "shop_orders", "customers"))


def customer_purchase_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Purchase sessions per person."""
    return metrics.customer_purchase_sessions(*_t(spark, root, "shop_orders", "customers"))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Five best categories per hour."""
    return metrics.top_categories(*_t(spark, root, "shop_orders", "order_items", "products"))


def fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Orders flagged by either fraud signal."""
    return metrics.fraud_alerts(*_t(spark, root, "shop_orders", "order_payments", "customers"))


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders and how many reached each milestone."""
    return metrics.order_status_funnel(*_t(spark, root, "shop_orders"))


def payment_installment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payments per type and installment count."""
    return metrics.payment_installment_profile(*_t(spark, root, "order_payments"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Live sales by month, category and buyer state with all subtotals."""
    return dashboards.sales_cube(*_t(spark, root, "shop_orders", "order_items", "products", "customers"))


def delivery_promise_by_lane(spark: SparkSession, root: str, share: float = 0.95) -> DataFrame:
    """Days to promise between each seller state and buyer state."""
    return dashboards.delivery_promise_by_lane(*_t(spark, root, "shop_orders", "order_items", "customers", "sellers"), share)


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products as A, B or C by the revenue they bring."""
    return assortment.product_abc_classes(*_t(spark, root, "shop_orders", "order_items", "products"))


def category_sales_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which a category sold unusually many or few items."""
    return assortment.category_sales_alerts(*_t(spark, root, "shop_orders", "order_items", "products"))
