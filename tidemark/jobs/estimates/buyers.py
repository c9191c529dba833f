"""Buyer models trained on orders with a non-null user and date."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    avg,
    bool_or,
    collect_set,
    count,
    count_if,
    date_diff,
    exp,
    inline,
    lit,
    log1p,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tidemark.functions.nulls import sum_or_zero
from tidemark.functions.times import truncate_to_date
from tidemark.session import materialize
from tidemark.shop.data import current_shop

# Label smoothing: offset labels from 0 and 1 so coefficients stay finite even under perfect separation.
_SMOOTHING = 1e-4

# K-means is seeded per partition, so derive the partition count from the data size, not the Spark cluster size.
_USERS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8
_SEED = 7


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 10, 1),
    training_quarters: int = 4,
) -> DataFrame:
    """Predict each existing buyer's `probability` of ordering in the quarter from `as_of`, with the actual outcome.

    Trains a logistic regression on every buyer in each of the preceding `training_quarters` quarters. The
    features are order count, active days, and days since the last and first orders, as of the start of the
    quarter. The label is whether the buyer ordered again in that quarter. Data on or after `as_of` is
    excluded from training.
    """
    day = F.col("day")

    def build_quarter_features(quarters_back: int) -> Column:
        quarter_start = add_months(lit(as_of), -3 * quarters_back)
        prior_order_day = when(day < quarter_start, day)
        return struct(
            lit(quarters_back).alias("quarters_back"),
            F.sum(when(day < quarter_start, F.col("count")).otherwise(0)).alias(
                "earlier_orders"
            ),
            count(prior_order_day).alias("active_days"),
            date_diff(quarter_start, F.max(prior_order_day)).alias("days_since_last"),
            date_diff(quarter_start, F.min(prior_order_day)).alias("days_since_first"),
            bool_or(
                (day >= quarter_start) & (day < add_months(quarter_start, 3))
            ).alias("ordered_again"),
        )

    by_user = (
        _read_dated_orders(spark, data_dir)
        .groupBy("user_id", "day")
        .count()
        .groupBy("user_id")
    )
    features_df = by_user.agg(
        array(*map(build_quarter_features, range(training_quarters + 1))).alias(
            "standings"
        )
    )
    features_df = materialize(
        features_df.select("user_id", inline("standings")).filter("earlier_orders > 0"),
        "standings",
    )

    features = [
        log1p(name)
        for name in (
            "earlier_orders",
            "active_days",
            "days_since_last",
            "days_since_first",
        )
    ]
    log_odds = _fit_log_odds(
        features_df.filter("quarters_back > 0"), features, F.col("ordered_again")
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return features_df.filter("quarters_back = 0").select(
        "user_id", "earlier_orders", "ordered_again", probability
    )


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster buyers on log-transformed, standardized recency, frequency and monetary (RFM) features.

    Segments are numbered in ascending order of spend and are reproducible across runs.
    """
    buyers_df = (
        _read_dated_orders(spark, data_dir)
        .groupBy("user_id")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("order_count"),
            sum_or_zero(when(F.col("total_price") > 0, F.col("total_price"))).alias(
                "spend"
            ),
        )
    )
    buyers_df = materialize(buyers_df, "buyers")
    num_users, last_day = buyers_df.agg(count("*"), F.max("last_day")).first()
    recency = date_diff(lit(last_day).cast("date"), "last_day").alias("recency_days")
    buyers_df = buyers_df.select("user_id", recency, "order_count", "spend")

    log_features = [log1p(name) for name in ("recency_days", "order_count", "spend")]
    stats = buyers_df.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    scaled_features = [
        (col - mean) / std
        for col, (mean, std) in zip(log_features, stats)
        if num_users and std > 1e-12
    ]
    if not scaled_features:
        return buyers_df.withColumn("segment", lit(0))
    features_df = buyers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    num_partitions = max(_MIN_PARTITIONS, math.ceil(num_users / _USERS_PER_PARTITION))
    training_df = features_df.repartition(
        num_partitions, "user_id"
    ).sortWithinPartitions("user_id")
    model = KMeans(k=num_segments, seed=_SEED, maxIter=200, tol=1e-3).fit(training_df)

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *buyers_df.columns, segment.cast("int").alias("segment")
    )


def _read_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders_df = (
        current_shop(spark, data_dir)
        .table("orders")
        .dropna(subset=["user_id", "added"])
    )
    return orders_df.select(
        "user_id", truncate_to_date("added").alias("day"), "total_price"
    )


def _fit_log_odds(
    examples_df: DataFrame, features: list[Column], outcome: Column
) -> Column:
    """Fit a logistic regression and return the log-odds of `outcome` as an expression over `features`.

    A single fit learns separate coefficients for each quarter, and the result is the median of the per-quarter
    predictions. An outlier quarter, such as one with a major sale, is still used for training but does not
    dominate the result. If either class is missing, returns the empirical log-odds with add-one smoothing.
    """
    quarters, num_positive, num_negative = examples_df.agg(
        sort_array(collect_set("quarters_back")), count_if(outcome), count_if(~outcome)
    ).first()
    if not (num_positive and num_negative):
        return lit(math.log((num_positive + 1) / (num_negative + 1)))
    terms = [*features, lit(1.0)]
    quarter_terms = [
        when(F.col("quarters_back") == q, term).otherwise(0.0)
        for q in quarters
        for term in terms
    ]
    label = when(outcome, 1 - _SMOOTHING).otherwise(_SMOOTHING)
    training_df = examples_df.select(
        array_to_vector(array(*quarter_terms)).alias("features"), label.alias("label")
    )
    model = GeneralizedLinearRegression(
        family="binomial", fitIntercept=False, regParam=1e-4, tol=1e-9
    ).fit(training_df)
    # Round away floating-point noise from partition summation order so reruns give identical results.
    weights = (
        model.coefficients.toArray()
        .round(7)
        .reshape(len(quarters), len(terms))
        .tolist()
    )
    logits = sort_array(
        array(
            *(
                sum(weight * term for weight, term in zip(coefs, terms))
                for coefs in weights
            )
        )
    )
    return (logits[(len(quarters) - 1) // 2] + logits[len(quarters) // 2]) / 2
