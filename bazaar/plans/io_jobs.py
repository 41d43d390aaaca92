"""Jobs that exercise the sources and sinks on the landed tables.

Each writes what it needs under a fresh folder of the cluster's shared
folder, reads it back through the operator it demonstrates, and returns the
result, so the work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import rules
from bazaar.schemas import CUSTOMERS, ENTITY_SCHEMAS
from bazaar.session import job_dir
from bazaar.sources import files, tables, topics
from bazaar.sources.files import read_table, table_path


def file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Customers landed as headed CSV files, scanned back with inferred types."""
    loc = job_dir(spark, "file_scan")
    # The writer would trim blanks at the ends of texts.
    blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    read_table(spark, root, "customers").write.options(header="true", **blanks).csv(f"{loc}/customers")
    return files.file_scan(spark, f"{loc}/customers", fmt="csv")


def load_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The six entity datasets with their topic, path and row count."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(d.name).alias("dataset"), F.lit(d.topic).alias("topic"), F.lit(d.path).alias("path"), "n_rows"
        )
        for d, df in zip(files.datasets(root), files.load_datasets(spark, root).values())
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Order items as keyless JSON messages."""
    return topics.json_encode(read_table(spark, root, "order_items"), "orderItems")


def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Payments published to a file-backed topic and read back from its earliest message."""
    loc = job_dir(spark, "topic_publish")
    topics.topic_publish(read_table(spark, root, "order_payments"), "orderPayments", fmt="parquet", path=loc)
    return topics.topic_read(spark, "orderPayments", fmt="parquet", path=loc)


def topic_read(spark: SparkSession, root: str) -> DataFrame:
    """Everything retained in the items topic."""
    return topics.topic_read(spark, "orderItems", fmt="parquet", path=table_path(root, "topic_messages"))


def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """The payments topic decoded against the payments schema."""
    msgs = topics.topic_read(spark, "orderPayments", fmt="parquet", path=table_path(root, "topic_messages"))
    return topics.json_decode(msgs, ENTITY_SCHEMAS["order_payments"], keep=("partition", "offset"))


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """Live orders appended in two parts, the second with its columns in another order."""
    db, _ = tables.run_database(spark, "table_append")
    live = rules.filter_orders(read_table(spark, root, "shop_orders"))
    delivered = F.col("order_status") == "delivered"
    tables.table_append(live.filter(delivered), f"`{db}`.`filtered_orders`")
    tables.table_append(live.filter(~delivered).select(*reversed(live.columns)), f"`{db}`.`filtered_orders`")
    return tables.table_scan(spark, f"`{db}`.`filtered_orders`")


def sorted_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Customer hourly values written as a table sorted by value, read back."""
    db, loc = tables.run_database(spark, "sorted_table_write")
    df = rules.customer_hourly_value(read_table(spark, root, "order_items"), read_table(spark, root, "shop_orders"))
    tables.replace_sorted(df, f"`{db}`.`customer_score_data`", "Total_Order_Value", path=f"{loc}/customer_score_data")
    return tables.table_scan(spark, f"`{db}`.`customer_score_data`")


def _landing_text(spark: SparkSession, root: str, kind: str, loc: str) -> str:
    path = f"{loc}/{kind}_text"
    (
        read_table(spark, root, "csv_lines")
        .filter(F.col("file_name").startswith(f"landing/{kind}/"))
        .select(F.regexp_replace(F.col("line"), "^\\x{FEFF}", "").alias("value"))
        .write.text(path)
    )
    return path


def external_text_table(spark: SparkSession, root: str) -> DataFrame:
    """A typed comma-delimited table over the raw customers landing lines."""
    db, loc = tables.run_database(spark, "external_text_table")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in CUSTOMERS.fields)
    return tables.external_text_table(spark, f"`{db}`.`customers_raw`", ddl, _landing_text(spark, root, "customers", loc))


def ctas_drop_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw customers landing table copied without its stray header rows."""
    db, loc = tables.run_database(spark, "ctas_drop_header_rows")
    ddl = ", ".join(f"{f.name} STRING" for f in CUSTOMERS.fields)
    tables.external_text_table(spark, f"`{db}`.`customers_raw`", ddl, _landing_text(spark, root, "customers", loc))
    return tables.ctas_drop_header_rows(
        spark, f"`{db}`.`customers_raw`", f"`{db}`.`customers`", "customer_id", "customer_id", path=f"{loc}/customers"
    )


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned products table written to the catalog and scanned whole."""
    db, loc = tables.run_database(spark, "table_scan")
    tables.replace_sorted(
        rules.fill_product_defaults(read_table(spark, root, "products")), f"`{db}`.`products_cleaned`", "product_id",
        path=f"{loc}/products_cleaned",
    )
    return tables.table_scan(spark, f"`{db}`.`products_cleaned`")
