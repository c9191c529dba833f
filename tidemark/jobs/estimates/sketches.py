"""Approximate statistics from mergeable sketches, computed in a single pass with constant memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile_approx,
    posexplode,
)

from tidemark.functions.times import microseconds_between, truncate_to_month
from tidemark.operators.merge import union_all
from tidemark.shop.data import current_shop, order_extracts
from tidemark.shop.order_lines import get_collection_sales

# 2^14 registers give a standard error of 0.8%, and small sets are counted exactly.
HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The rank error of a KLL sketch of this size is about 0.05%.
KLL_SIZE = 8_192

# The error of an estimated count is at most 3.5 * total rows / MAX_TRACKED_KEYS.
MAX_TRACKED_KEYS = 8_192

JOIN_COLUMNS = (
    ("order_details", "product_id"),
    ("order_details", "order_id"),
    ("orders", "user_id"),
)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines and approximate distinct buyers per collection, with a grand total under a null ID."""
    return (
        get_collection_sales(current_shop(spark, data_dir))
        .groupBy("collection_id")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("sketch"),
        )
        .rollup("collection_id")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_extract_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of extraction lag in seconds. Use p99 as a guide for the lookback window."""
    lag_seconds = (
        microseconds_between(col("updated_at"), col("extracted_at")) / 1_000_000
    )
    percentiles = (50, 95, 99)
    monthly_df = (
        order_extracts(spark, data_dir)
        .filter(col("updated_at").isNotNull())
        .groupBy(truncate_to_month("extracted_at").alias("extract_month"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx(
                lag_seconds, [p / 100 for p in percentiles], QUANTILE_ACCURACY
            ).alias("lags"),
        )
    )
    percentile_cols = [
        col("lags")[index].alias(f"p{p}_seconds") for index, p in enumerate(percentiles)
    ]
    return monthly_df.select("extract_month", "row_count", *percentile_cols)


def approx_key_split_points(
    spark: SparkSession, data_dir: str, num_ranges: int = 10
) -> DataFrame:
    """Find keys that split the order lines into `num_ranges` similarly sized ranges, regardless of key distribution.

    The KLL sketch stores keys as integers. `percentile_approx` uses doubles and would lose precision on large keys.
    """
    lines_df = current_shop(spark, data_dir).table("order_details")
    sketch = kll_sketch_agg_bigint("order_detail_id", KLL_SIZE)
    summary_df = lines_df.agg(sketch.alias("sketch"), count("*").alias("row_count"))
    quantiles = array(
        *[lit(split_no / num_ranges) for split_no in range(1, num_ranges)]
    )
    split_keys = posexplode(kll_sketch_get_quantile_bigint("sketch", quantiles)).alias(
        "index", "upper_key"
    )
    splits_df = summary_df.filter(col("row_count") > 0).select(split_keys, "row_count")
    return splits_df.select(
        (col("index") + 1).alias("split_no"), "upper_key", "row_count"
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find hot keys that make up at least `min_fraction` of a join column's non-null values and would cause skew.

    The reporting threshold is 75% of `min_fraction` so that sketch error causes no false negatives.
    """
    shop = current_shop(spark, data_dir)
    threshold = 0.75 * min_fraction

    def find_heavy_hitters(table: str, column: str) -> DataFrame:
        top_k = call_function(
            "approx_top_k",
            col(column),
            lit(int(1 / threshold) + 1),
            lit(MAX_TRACKED_KEYS),
        )
        non_null_df = shop.table(table).filter(col(column).isNotNull())
        counts_df = non_null_df.agg(
            top_k.alias("top"), count("*").alias("rows")
        ).select(inline("top"), "rows")
        return counts_df.filter(col("count") >= threshold * col("rows")).select(
            lit(f"{shop.file_names[table]}.{column}").alias("column_name"),
            col("item").alias("key_value"),
            col("count").alias("estimated_rows"),
            col("rows").alias("non_null_rows"),
        )

    return union_all(
        find_heavy_hitters(table, column) for table, column in JOIN_COLUMNS
    )
