"""Jobs for the nine business rules and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import reports, rules
from bazaar.sources.files import read_table
from bazaar.sources.tables import ensure_database, table_append


def _appended(df: DataFrame, database: str | None, table: str) -> DataFrame:
    """Append ``df`` to ``database.table`` when a database is given; return ``df``."""
    if database is not None:
        ensure_database(df.sparkSession, database)
        table_append(df, f"`{database}`.`{table}`")
    return df


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def filter_orders(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Live orders; appended to ``filtered_orders`` when a database is given."""
    df = rules.filter_orders(_t(spark, root, "shop_orders"))
    return _appended(df, database, "filtered_orders")


def enrich_order_items(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Items with buyer and seller city and state; appended to ``enriched_orders_items``."""
    df = rules.enrich_order_items(
        _t(spark, root, "order_items"),
        _t(spark, root, "shop_orders"),
        _t(spark, root, "customers"),
        _t(spark, root, "sellers"),
    )
    return _appended(df, database, "enriched_orders_items")


def customer_hourly_value(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Item value plus freight per buyer record and purchase hour; appended to ``customer_score_data``."""
    df = rules.customer_hourly_value(_t(spark, root, "order_items"), _t(spark, root, "shop_orders"))
    return _appended(df, database, "customer_score_data")


def delivery_delay(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Delivery delay in days per delivered order; appended to ``delivery_stat``."""
    df = rules.delivery_delay(_t(spark, root, "shop_orders"))
    return _appended(df, database, "delivery_stat")


def high_value_payments(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Payments among the ten highest distinct amounts of their type; appended to ``high_value_order_stat``."""
    df = rules.high_value_payments(_t(spark, root, "order_payments"))
    return _appended(df, database, "high_value_order_stat")


def category_hourly_sales(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Item price per category and purchase hour; appended to ``top_selling_product_category``."""
    df = rules.category_hourly_sales(
        _t(spark, root, "order_items"), _t(spark, root, "products"), _t(spark, root, "shop_orders")
    )
    return _appended(df, database, "top_selling_product_category")


def payment_discount(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Items paired with payments, credit cards discounted; appended to ``credit_card_dscns``."""
    df = rules.payment_discount(_t(spark, root, "order_payments"), _t(spark, root, "order_items"))
    return _appended(df, database, "credit_card_dscns")


def dedupe_payments(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """One payment per order and sequence number; appended to ``order_pymnts_dedup``."""
    df = rules.dedupe_payments(_t(spark, root, "order_payments"))
    return _appended(df, database, "order_pymnts_dedup")


def dedupe_payments_whole_row(spark: SparkSession, root: str) -> DataFrame:
    """Payments without exact repeated rows."""
    return rules.dedupe_payments_whole_row(_t(spark, root, "order_payments"))


def fill_product_defaults(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Products with default weight and length filled in; appended to ``products_cleaned``."""
    df = rules.fill_product_defaults(_t(spark, root, "products"))
    return _appended(df, database, "products_cleaned")


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live orders per status."""
    return reports.order_status_counts(_t(spark, root, "shop_orders"))


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows per type."""
    return reports.payment_type_counts(_t(spark, root, "order_payments"))


def payment_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows per order, sequence and amount."""
    return reports.payment_duplicate_audit(_t(spark, root, "order_payments"))


def product_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Products missing a weight or a length."""
    return reports.product_null_audit(_t(spark, root, "products"))


def cleaned_product_count(spark: SparkSession, root: str) -> DataFrame:
    """Products written and defaults filled by the cleaning."""
    return reports.cleaned_product_count(_t(spark, root, "products"))


def orphan_item_audit(spark: SparkSession, root: str) -> DataFrame:
    """Items pointing at a missing order, product or seller."""
    return reports.orphan_item_audit(
        _t(spark, root, "order_items"),
        _t(spark, root, "shop_orders"),
        _t(spark, root, "products"),
        _t(spark, root, "sellers"),
    )


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Paid amount against items plus freight, per order."""
    return reports.payment_reconciliation(_t(spark, root, "order_items"), _t(spark, root, "order_payments"))


def order_milestone_violations(spark: SparkSession, root: str) -> DataFrame:
    """Orders with impossible or missing milestones."""
    return reports.order_milestone_violations(_t(spark, root, "shop_orders"))


def city_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Buyer city spellings grouped by a folded key."""
    return reports.city_name_normalize(_t(spark, root, "customers"))
