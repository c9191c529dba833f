"""Item recommendations by matrix factorization of purchase histories: implicit ALS (Hu, Koren and Volinsky, 2008).

Training uses every user-item pair and never builds item-item pairs, so the cost of an iteration is linear
in the number of purchases. Scoring multiplies blocks of user factors with blocks of item factors.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    explode,
    floor,
    lit,
    log,
    posexplode,
)

from tidemark.operators.merge import union_all
from tidemark.operators.ranks import add_rank_bounds
from tidemark.operators.schema import INT, create_empty_df, schema_of
from tidemark.session import ScratchSpace, materialize

# ALS is seeded per block, so for reproducibility the block count depends on the data and not on the cluster.
_PAIRS_PER_BLOCK = 2_000_000
_MIN_BLOCKS = 4
_ALS_PARAMS = {
    "implicitPrefs": True,
    "alpha": 5.0,
    "regParam": 1.0,
    "maxIter": 8,
    "seed": 7,
}


def recommend_items(histories_df: DataFrame, top_k: int, rank: int = 32) -> DataFrame:
    """Recommend up to `top_k` unseen items per `user`, given their distinct `items`, ranked by `list_rank`."""
    spark = histories_df.sparkSession
    schema = histories_df.schema
    with ScratchSpace(spark, "suggestion-model") as scratch:
        pairs_df = scratch.keep(
            histories_df.select("user", explode("items").alias("item"))
        )
        if not (num_pairs := pairs_df.count()):
            item_type = schema["items"].dataType.elementType
            return create_empty_df(
                spark,
                schema_of(user=schema["user"].dataType, list_rank=INT, item=item_type),
            )
        users_df, items_df = (
            scratch.keep(_index_distinct_values(pairs_df, column))
            for column in ("user", "item")
        )
        interactions_df = scratch.keep(
            pairs_df.join(users_df, "user").join(items_df, "item").drop("item")
        )

        num_blocks = max(_MIN_BLOCKS, math.ceil(num_pairs / _PAIRS_PER_BLOCK))
        als = ALS(
            rank=rank,
            userCol="user_no",
            itemCol="item_no",
            ratingCol="owned",
            **_ALS_PARAMS,
        )
        model = als.setNumBlocks(num_blocks).fit(
            interactions_df.withColumn("owned", lit(1))
        )
        seen_df = scratch.keep(
            interactions_df.groupBy("user", "user_no").agg(
                collect_list("item_no").alias("own")
            )
        )
        recommendations_df = _recommend_unseen_items(model, seen_df, top_k).join(
            items_df, "item_no"
        )
        return materialize(
            recommendations_df.select("user", "list_rank", "item"), "suggestions"
        )


def _index_distinct_values(pairs_df: DataFrame, column: str) -> DataFrame:
    """Map each distinct value of `column` to the 32-bit integer id that ALS requires."""
    ranked_df = add_rank_bounds(
        pairs_df.select(column, lit(1).alias("count")).distinct(), [], column
    )
    return ranked_df.select(column, col("last_rank").cast(INT).alias(f"{column}_no"))


def _recommend_unseen_items(
    model: ALSModel, seen_df: DataFrame, top_k: int
) -> DataFrame:
    """Over-fetch candidates, then drop each user's `own` items. Fetch sizes are rounded up to limit scoring calls."""
    requests_df = seen_df.withColumn(
        "length", F.pow(lit(4), floor(log(4.0, F.size("own") + top_k)) + 1).cast(INT)
    )
    fetch_sizes = [
        size for (size,) in requests_df.select("length").distinct().collect()
    ]
    candidates_df = union_all(
        model.recommendForUserSubset(requests_df.filter(col("length") == size), size)
        for size in fetch_sizes
    )
    unseen_items = F.slice(array_except("recommendations.item_no", "own"), 1, top_k)
    ranked_df = seen_df.join(candidates_df, "user_no").select(
        "user", posexplode(unseen_items).alias("place", "item_no")
    )
    return ranked_df.withColumn("list_rank", col("place") + 1)
