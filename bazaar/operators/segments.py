"""Customer segmentation: RFM scores and k-means clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import utc_day_number
from bazaar.operators import metrics
from bazaar.operators.ranking import count_below_many, cut_point_aggs, cut_points_from
from bazaar.session import checkpointed


def rfm_base(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with a purchase: ``recency_days`` (days before the day after the last
    purchase of anyone), ``n_orders`` and ``lifetime_value``."""
    clv = checkpointed(
        metrics.customer_lifetime_value(orders, items, customers)
        .filter(F.col("last_purchase").isNotNull())
        .withColumn("_ld", utc_day_number("last_purchase"))
    )
    ref = (clv.agg(F.max("_ld")).first()[0] or 0) + 1
    return clv.withColumn("recency_days", (F.lit(ref) - F.col("_ld")).cast("int")).drop("_ld")


def _score(below: str, n: int):
    return (F.lit(1) + F.floor(F.lit(5.0) * F.col(below) / F.lit(float(max(n, 1))))).cast("int")


def customer_rfm_segments(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores 1-5 per person, relative to all persons.

    A score is 1 + floor(5 * persons strictly worse / N); equal values share
    it. Counts of strictly worse persons are exact (see ``count_below_many``).
    A person with strictly greater recency has a strictly earlier last
    purchase day, so recency ranks are ranks of that day. The person table is
    checkpointed once; N, the reference day and all cut points come from one
    aggregate over it.
    """
    clv = checkpointed(
        metrics.customer_lifetime_value(orders, items, customers)
        .filter(F.col("last_purchase").isNotNull())
        .withColumn("_ld", utc_day_number("last_purchase"))
    )
    measures = {"_ld": "_r", "n_orders": "_f", "lifetime_value": "_m"}
    stats = clv.agg(F.max("_ld").alias("_max"), F.count(F.lit(1)).alias("_n"), *cut_point_aggs(list(measures))).first()
    n, ref = stats["_n"], (stats["_max"] or 0) + 1
    scored = count_below_many(clv, measures, cuts=cut_points_from(stats, list(measures)))
    return scored.select(
        "customer_unique_id",
        (F.lit(ref) - F.col("_ld")).cast("int").alias("recency_days"),
        _score("_r", n).alias("r_score"),
        _score("_f", n).alias("f_score"),
        _score("_m", n).alias("m_score"),
    ).withColumn(
        "segment",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def customer_rfm_segments_sql() -> str:
    """DuckDB statement for ``customer_rfm_segments`` over the landed tables."""
    return f"""
WITH c AS ({metrics.CUSTOMER_LIFETIME_VALUE_SQL}),
d AS (SELECT *, CAST(floor(epoch(last_purchase) / 86400) AS BIGINT) AS ld FROM c WHERE last_purchase IS NOT NULL),
g AS (SELECT max(ld) + 1 AS ref, count(*) AS n FROM d),
r AS (
  SELECT customer_unique_id, CAST(ref - ld AS INTEGER) AS recency_days, n,
         rank() OVER (ORDER BY ref - ld DESC) - 1 AS rb,
         rank() OVER (ORDER BY n_orders) - 1 AS fb,
         rank() OVER (ORDER BY lifetime_value) - 1 AS mb
  FROM d, g)
SELECT customer_unique_id, recency_days,
       CAST(1 + floor(5.0 * rb / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * fb / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * mb / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5.0 * rb / n) AS INTEGER) AS VARCHAR) || CAST(CAST(1 + floor(5.0 * fb / n) AS INTEGER) AS VARCHAR)
         || CAST(CAST(1 + floor(5.0 * mb / n) AS INTEGER) AS VARCHAR) AS segment
FROM r
"""


CUSTOMER_RFM_SEGMENTS_SQL = customer_rfm_segments_sql()


def customer_kmeans_segments(
    orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = 5, seed: int = 7
) -> DataFrame:
    """k-means clusters of persons on standardised recency, log orders and log spend.

    Training and assignment run on Spark ML (k-means||), so the feature table
    stays distributed; the model is a handful of centres.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    base = rfm_base(orders, items, customers).select(
        "customer_unique_id",
        "recency_days",
        "n_orders",
        "lifetime_value",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("n_orders").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("lifetime_value"), F.lit(0.0))).alias("_m"),
    )
    base = checkpointed(base)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed, maxIter=30),
        ]
    )
    model = pipeline.fit(base)
    return model.transform(base).select(
        "customer_unique_id", "recency_days", "n_orders", "lifetime_value", F.col("segment").cast("int")
    )
