"""Entity schemas, topic names and result-table layout.

The six entities are flat records. Every column is treated as nullable,
because decoding JSON and reading landed files both may leave any field
empty.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampType()),
        T.StructField("order_approved_at", T.TimestampType()),
        T.StructField("order_delivered_carrier_date", T.TimestampType()),
        T.StructField("order_delivered_customer_date", T.TimestampType()),
        T.StructField("order_estimated_delivery_date", T.TimestampType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]
)

ORDER_PAYMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", T.DoubleType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_length", T.IntegerType()),
        T.StructField("product_description_length", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.IntegerType()),
        T.StructField("product_length_cm", T.IntegerType()),
        T.StructField("product_height_cm", T.IntegerType()),
        T.StructField("product_width_cm", T.IntegerType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.IntegerType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]
)

SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code", T.IntegerType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]
)

# One message of a topic, with the columns a Kafka source yields.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One physical line of a landing CSV file.
CSV_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Landed entity tables and their schemas.
ENTITY_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
}

# Topic each entity is published to.
ENTITY_TOPICS: dict[str, str] = {
    "shop_orders": "orders",
    "order_items": "orderItems",
    "order_payments": "orderPayments",
    "products": "products",
    "customers": "customers",
    "sellers": "sellers",
}

# The columns that tell one entity of its kind from another.
ENTITY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
}

# Every topic and the schema its JSON values decode with.
TOPIC_SCHEMAS: dict[str, T.StructType] = {ENTITY_TOPICS[name]: schema for name, schema in ENTITY_SCHEMAS.items()}

# The three fact topics and the schema their JSON values decode with.
FACT_TOPIC_SCHEMAS: dict[str, T.StructType] = {
    "orders": ORDERS,
    "orderItems": ORDER_ITEMS,
    "orderPayments": ORDER_PAYMENTS,
}

# Order statuses of live orders, spelled exactly; everything else is dropped.
LIVE_STATUSES: tuple[str, ...] = (
    "shipped",
    "approved",
    "invoiced",
    "created",
    "delivered",
    "processing",
)

# Result tables of the nine business rules, in write order, with their sort keys.
RESULT_TABLES: dict[str, str] = {
    "filtered_orders": "order_id",
    "enriched_orders_items": "order_id",
    "customer_score_data": "Total_Order_Value",
    "delivery_stat": "order_id",
    "high_value_order_stat": "order_id",
    "top_selling_product_category": "product_category_name",
    "credit_card_dscns": "order_id",
    "order_pymnts_dedup": "order_id",
    "products_cleaned": "product_id",
}
