"""Models: late-delivery probability, category sales forecast, payment anomaly scores.

Features are built with DataFrame aggregates and joins; training and
scoring use Spark ML, so nothing is gathered on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import seconds_between, utc_day_number
from bazaar.operators import rules
from bazaar.operators.reports import distinct_items, distinct_items_by_order
from bazaar.session import checkpointed


# --- late delivery -----------------------------------------------------------


def late_delivery_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per order with a purchase time and a promised date: features known at
    purchase time, plus ``is_late`` (1.0/0.0) for orders with a delivery date.

    Hour of day and day of week (0 = Sunday) are taken in UTC from the epoch,
    so features do not depend on the session time zone.
    """
    basket = (
        distinct_items(items)
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(products.select("product_id", "product_weight_g"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n_items"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_price"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("items_freight"),
            F.countDistinct("seller_id").cast("double").alias("n_sellers"),
            F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double").alias("weight_g"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    o = orders.filter(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = utc_day_number("order_delivered_customer_date") > utc_day_number("order_estimated_delivery_date")
    return (
        o.select(
            "order_id",
            "customer_id",
            (seconds_between("order_estimated_delivery_date", "order_purchase_timestamp") / 86400.0).alias(
                "promised_days"
            ),
            (F.floor(F.unix_seconds("order_purchase_timestamp") / 3600) % 24).cast("double").alias("purchase_hour"),
            ((utc_day_number("order_purchase_timestamp") + 4) % 7).cast("double").alias("purchase_dow"),
            F.when(delivered, F.when(late, 1.0).otherwise(0.0)).alias("is_late"),
        )
        .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(basket, "order_id", "left")
        .fillna({"n_items": 0.0, "items_price": 0.0, "items_freight": 0.0, "n_sellers": 0.0, "weight_g": 0.0})
        .fillna({"customer_state": "?", "seller_state": "?"})
    )


def late_delivery_model(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    test_share: float = 0.2,
) -> DataFrame:
    """Probability that an order arrives after its promised date, scored at purchase time.

    Logistic regression (which standardizes features itself) on purchase-time
    features; trained on delivered orders whose id hashes into the training
    share, evaluated on the rest.
    Returns every order with a promise: ``order_id, split, is_late, p_late``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = checkpointed(late_delivery_features(orders, items, customers, sellers, products).withColumn(
        "split",
        F.when(F.col("is_late").isNull(), "unlabeled")
        .when((F.abs(F.xxhash64("order_id")) % 1000) < int(test_share * 1000), "test")
        .otherwise("train"),
    ))
    numeric = ["promised_days", "purchase_hour", "purchase_dow", "n_items", "items_price", "items_freight", "n_sellers", "weight_g"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["customer_state", "seller_state"], outputCols=["_cs", "_ss"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_cs", "_ss"], outputCols=["_cs1", "_ss1"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "_cs1", "_ss1"], outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="is_late", maxIter=50, regParam=0.01, standardization=True),
        ]
    )
    model = pipeline.fit(feats.filter(F.col("split") == "train"))
    return model.transform(feats).select(
        "order_id", "split", "is_late", vector_to_array("probability")[1].alias("p_late")
    )


# --- category sales forecast -------------------------------------------------


def category_sales_forecast(
    orders: DataFrame, items: DataFrame, products: DataFrame, day_hours: int = 24, week_hours: int = 168
) -> DataFrame:
    """Next-hour and next-day sales forecasts per category, at every sales hour.

    The next hour is forecast by the mean hourly sales of the trailing day and
    the next day by the trailing week's mean daily sales (empty hours count
    as zero). Actuals of the following hour and day are kept beside each
    forecast for back-testing; they are null where the data ends too soon.
    Every category also has a row at the latest hour of all sales, its current
    forecast, even if it sold nothing then.
    Windows are per category over hourly rows, so a window's size is bounded
    by the time span, not by the number of items.
    """
    hourly = checkpointed(rules.category_hourly_totals(items, products, orders).select(
        "product_category_name",
        "window_start",
        (F.unix_seconds("window_start") / 3600).cast("bigint").alias("_h"),
        F.coalesce(F.col("Total_Selling_Value"), F.lit(0.0)).alias("_s"),
    ))
    last_hour = hourly.agg(F.max("_h").alias("h")).first()["h"]
    quiet = hourly.groupBy("product_category_name").agg(F.max("_h").alias("_h")).filter(F.col("_h") < F.lit(last_hour))
    now = F.lit(last_hour).cast("bigint")
    hourly = hourly.unionByName(quiet.select(
        "product_category_name", F.timestamp_seconds(now * 3600).alias("window_start"), now.alias("_h"), F.lit(0.0).alias("_s")
    ))
    w = Window.partitionBy("product_category_name").orderBy("_h")

    def span(lo: int, hi: int):
        return F.coalesce(F.sum("_s").over(w.rangeBetween(lo, hi)), F.lit(0.0))

    known = F.lit(last_hour if last_hour is not None else 0)
    return hourly.select(
        "product_category_name",
        "window_start",
        F.col("_s").alias("sales"),
        (span(-(day_hours - 1), 0) / day_hours).alias("forecast_next_hour"),
        (span(-(week_hours - 1), 0) * day_hours / week_hours).alias("forecast_next_day"),
        F.when(F.col("_h") + 1 <= known, span(1, 1)).alias("actual_next_hour"),
        F.when(F.col("_h") + day_hours <= known, span(1, day_hours)).alias("actual_next_day"),
    )


# --- payment anomaly scores --------------------------------------------------


def payment_anomaly_scores(payments: DataFrame, items: DataFrame) -> DataFrame:
    """How unusual each payment is for its type, installments, amount and basket.

    ``robust_z`` is the distance of log(1 + amount) from the median of its
    (type, installments) group in units of the group's median absolute
    deviation (of its mean absolute deviation where more than half of the group
    pays the same); a missing type or count is a group like any other. ``paid_ratio`` is the order's paid total over its items plus
    freight. ``anomaly_score`` adds |robust_z| and |log(paid_ratio)|.
    Group medians come from ``percentile_approx``; the group table is tiny and
    joined back by adaptive broadcast.
    """
    pays = checkpointed(
        rules.dedupe_payments_whole_row(payments)
        .withColumn("_lv", F.log1p(F.greatest(F.col("payment_value"), F.lit(0.0))))
        .withColumn("_group", F.to_json(F.struct("payment_type", "payment_installments")))
    )
    med = pays.groupBy("_group").agg(F.percentile_approx("_lv", 0.5, 10000).alias("_med"))
    away = F.abs(F.col("_lv") - F.col("_med"))
    groups = checkpointed(
        pays.join(med, "_group")
        .groupBy("_group", "_med")
        .agg(F.percentile_approx(away, 0.5, 10000).alias("_mad"), F.avg(away).alias("_mean"))
    )
    basket = (
        distinct_items_by_order(items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0.0)).alias("items_total"),
        )
    )
    paid = pays.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    # For normal values both factors turn the deviation into a standard deviation.
    scale = F.when(F.col("_mad") > 0, F.col("_mad") / 0.6745).when(F.col("_mean") > 0, F.col("_mean") * 1.2533)
    z = F.coalesce((F.col("_lv") - F.col("_med")) / scale, F.lit(0.0))
    ratio = F.when(F.col("items_total") > 0, F.col("_paid") / F.col("items_total"))
    return (
        pays.join(groups, "_group", "left")
        .join(basket, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
            F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
            "items_total",
            z.alias("robust_z"),
            ratio.alias("paid_ratio"),
        )
        .withColumn(
            "anomaly_score",
            F.abs(F.coalesce(F.col("robust_z"), F.lit(0.0)))
            + F.coalesce(F.abs(F.log(F.greatest(F.col("paid_ratio"), F.lit(1e-6)))), F.lit(0.0))
            + F.when(F.col("n_items") == 0, F.lit(1.0)).otherwise(F.lit(0.0)),
        )
    )
